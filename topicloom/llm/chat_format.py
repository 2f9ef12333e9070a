"""Chat transcripts as token ids with a loss mask.

A turn becomes: start id, role, separator id, text, end id. The three ids lie
beyond the vocabulary and are spliced between separately encoded segments, so
no text can produce them. Written out as a string they are ``<|im_start|>``,
``<|im_sep|>`` and ``<|im_end|>``; a text that holds such a control string gets
a backslash after its ``<``, and one more for every backslash already there,
which can be taken back exactly. The loss mask covers the assistant's texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.tokens import encoder, vocabulary_path
from topicloom.session import ship_package

START, SEPARATOR, END = 50257, 50258, 50259
CONTROL = {START: "<|im_start|>", SEPARATOR: "<|im_sep|>", END: "<|im_end|>"}


def escape(text: str) -> str:
    """Make ``<|`` impossible in ``text``; ``unescape`` gives the text back."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def assemble(turns: list[tuple[str, str]], encode) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of (role, text) turns."""
    parts, edges, at = [], [], 0
    for role, text in turns:
        head, body = (np.frombuffer(encode(escape(x)), "<u4") for x in (role, text))
        parts += [[START], head, [SEPARATOR], body, [END]]
        first = at + len(head) + 2
        at = first + len(body) + 1
        if role == "assistant":
            edges.append((first, at - 1))
    # +1 where a masked text begins and -1 behind its end; the running sum is the mask.
    steps = np.zeros(at + 1, np.int64)
    for first, end in edges:
        steps[first] += 1
        steps[end] -= 1
    ids = np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)
    return ids, np.cumsum(steps)[:at].astype(bool)


def read_turns(ids: np.ndarray, mask: np.ndarray, decode) -> tuple[list[tuple[str, str]], list[str], str]:
    """The turns, the texts under the loss mask, and the whole as a string."""
    bounds = np.flatnonzero(ids >= START)
    turns, learned, written = [], [], []
    for first, middle, end in bounds.reshape(-1, 3):
        role, text = (decode(ids[a + 1:b].astype("<u4").tobytes()) for a, b in ((first, middle), (middle, end)))
        under = mask[middle + 1:end]
        if under.any():
            learned.append(unescape(decode(ids[middle + 1:end][under].astype("<u4").tobytes())))
        turns.append((unescape(role), unescape(text)))
        written += [CONTROL[START], role, CONTROL[SEPARATOR], text, CONTROL[END]]
    return turns, learned, "".join(written)


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per ``conv_id`` with ``input_ids`` and ``loss_mask`` arrays.

    Takes columns conv_id, turn, role and text. Turns follow ``turn``, then role
    and text where it repeats; repeated rows stay. Null roles and texts are
    empty; null ids form one conversation. A conversation is one training
    example and is assembled in one place.
    """
    ship_package(turns.sparkSession)
    path = vocabulary_path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            rows = [assemble([(t["role"], t["text"]) for t in conv], encode)
                    for conv in batch["turns"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([i for i, _ in rows], pa.list_(pa.int32())),
                 pa.array([m for _, m in rows], pa.list_(pa.bool_()))], ["conv_id", "input_ids", "loss_mask"])

    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return (turns.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
            .mapInArrow(run, "conv_id long, input_ids array<int>, loss_mask array<boolean>"))


def read_back(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Turns, learned texts and the written-out string of formatted conversations."""
    path = vocabulary_path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(path).decode
        for batch in batches:
            rows = [read_turns(np.asarray(i, np.int32), np.asarray(m, bool), decode) for i, m in
                    zip(batch["input_ids"].to_pylist(), batch["loss_mask"].to_pylist())]
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([[{"role": r, "text": t} for r, t in x[0]] for x in rows], pa.list_(turn)),
                 pa.array([x[1] for x in rows], pa.list_(pa.string())), pa.array([x[2] for x in rows], pa.string())],
                ["conv_id", "turns", "learned", "formatted"])

    return formatted.mapInArrow(run, "conv_id long, turns array<struct<role string, text string>>, "
                                     "learned array<string>, formatted string")


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, read them back and summarise what was read."""
    back = read_back(format_conversations(turns, tokenizer_dir), tokenizer_dir)
    digest = lambda c: F.sha2(F.encode(c, "UTF-8"), 256)
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(whole).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
