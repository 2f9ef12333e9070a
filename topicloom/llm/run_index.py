"""Removal of byte strings that occurred earlier, by run-length suffix indexes.

*Segments.* Every window of 100 bytes has an anchor: the 20 bytes in it with the
smallest hash. Equal windows have equal anchors, so only segments (neighbouring
windows with one anchor) whose anchor occurs elsewhere need comparing. Segments
that repeat an earlier one byte for byte are settled by their hash. Equal windows
also agree on the 40 bytes before their anchor or on the 40 after it, so segments
that share only the anchor itself are left out.

*Index.* The few others, which differ somewhere around a shared anchor, meet in
units by anchor. Each unit builds the Burrows-Wheeler transform of its segments
and compresses it into runs. Only at run ends are neighbouring suffixes compared
byte by byte. All other match lengths are streamed in text order: inside a run,
the match one byte further left is one byte longer. Matches of 100 bytes or more
form groups, of which the earliest member stays.

*Crowded anchors.* Where a passage begins or ends, every document that holds it
has another segment with the same anchor. Above a bound on their number such
segments are compared window by window instead: equal windows meet by their hash,
so the work spreads over all units.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.llm.exchange import (
    BUCKET_KEYS, PACKED, gathered, joined, packed_answer, row_id, text_bytes, with_places)
from topicloom.llm.textblocks import Block, _byte_values, blocks, mix, span_hashes
from topicloom.session import read_table, ship_package

SPAN, ANCHOR = 100, 20
SIDE = (SPAN - ANCHOR) // 2
UNIT_BYTES = 1 << 20
COMPARED = 1 << 15
VARIANTS = 1000
_PLACE_BITS = np.uint64(28)


@dataclass
class Segments:
    """Runs of window starts ``first..last`` (block bytes) with one anchor each."""

    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def segments(block: Block) -> Segments:
    values, n = _byte_values(False)[block.data], len(block.data)
    none = np.zeros(0, np.int64)
    if n < SPAN:
        return Segments(none, none, none, none, none.view(np.uint64), none.view(np.uint64))
    at = np.arange(n - ANCHOR + 1)
    grams = span_hashes(values, at, at + ANCHOR)
    # Hash above, place below: the leftmost of equal anchors wins.
    low = (grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    width, reach = SPAN - ANCHOR + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:n - SPAN + 1], low[width - reach:][:n - SPAN + 1])
    place = (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    doc = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    valid = np.flatnonzero(doc[:n - SPAN + 1] == doc[SPAN - 1:])
    place = place[valid]
    new = np.ones(len(valid), bool)
    new[1:] = (place[1:] != place[:-1]) | (doc[valid[1:]] != doc[valid[:-1]])
    heads = np.flatnonzero(new)
    first, last = valid[heads], valid[np.append(heads[1:], len(valid)) - 1] if len(valid) else none
    return Segments(doc[first], first, last, place[heads], grams[place[heads]], span_hashes(values, first, last + SPAN))


def sides(block: Block, found: Segments) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of each anchor with the bytes before it and with those after it.

    Zero where no window of the segment reaches so far. Two segments hold an equal
    window only if they agree on one of the two.
    """
    values, place = _byte_values(False)[block.data], found.place
    out = []
    for reached, start, end in ((found.first <= place - SIDE, place - SIDE, place + ANCHOR),
                                (found.last + SPAN >= place + ANCHOR + SIDE, place, place + ANCHOR + SIDE)):
        hashes = np.zeros(len(place), np.uint32)
        hashes[reached] = np.maximum(span_hashes(values, start[reached], end[reached]).astype(np.uint32), 1)
        out.append(hashes)
    return out[0], out[1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the sorted length.

    Each round sorts only the suffixes that still equal a neighbour so far.
    """
    n, length = len(text), 7
    key = np.zeros(n, np.uint64)
    # Nine bits for a byte: the end of the text sorts before a zero byte.
    for i in range(min(length, n)):
        key[:n - i] |= (text[i:].astype(np.uint64) + np.uint64(1)) << np.uint64(9 * (length - 1 - i))
    order = np.argsort(key)
    key = key[order]
    head = np.ones(n + 1, bool)
    head[1:-1] = key[1:] != key[:-1]
    # A suffix ranks by the first place of its group, which later rounds leave as it is.
    rank = np.zeros(n + length, np.uint64)
    rank[order] = np.maximum.accumulate(np.where(head[:-1], np.arange(n), 0)) + 1
    open_at = np.flatnonzero(~(head[:-1] & head[1:]))
    while len(open_at):
        some = order[open_at]
        key = rank[some] << np.uint64(32) | rank[np.minimum(some + length, n)]
        by = np.argsort(key)
        some, key = some[by], key[by]
        order[open_at] = some
        new = np.append(True, key[1:] != key[:-1])
        rank[some] = np.maximum.accumulate(np.where(new, open_at, 0)) + 1
        open_at = open_at[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def match_lengths(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common length of each suffix with the one sorted before it, in text order.

    Compared at the run ends of the transform alone, else streamed.
    """
    n = len(text)
    before = np.append(text, 0).astype(np.int64)[order - 1]
    before[order == 0] = -1
    head = np.ones(n, bool)
    head[1:] = before[1:] != before[:-1]
    known = np.full(n, -1, np.int64)
    if n:
        known[order[0]] = 0
    at = np.flatnonzero(head)[1:]
    left, right = order[at - 1], order[at]
    same, padded = np.zeros(len(at), np.int64), np.append(text, np.zeros(64, np.uint8))
    grid = np.arange(32)
    for first in range(0, len(at), COMPARED):
        unsure = np.arange(first, min(first + COMPARED, len(at)))
        while len(unsure):
            a, b = left[unsure] + same[unsure], right[unsure] + same[unsure]
            equal = padded[np.minimum(a[:, None] + grid, n + 31)] == padded[np.minimum(b[:, None] + grid, n + 31)]
            equal &= np.maximum(a, b)[:, None] + grid < n
            more = np.where(equal.all(1), 32, equal.argmin(1))
            same[unsure] += more
            unsure = unsure[more == 32]
    known[right] = same
    sampled = np.flatnonzero(known >= 0)
    since = np.searchsorted(sampled, np.arange(n), "right") - 1
    return known[sampled[since]] - (np.arange(n) - sampled[since]) if n else known


def later_windows(texts: list[bytes]) -> np.ndarray:
    """Window starts in the joined texts that repeat a window before them.

    One zero byte follows each text; windows do not reach over it.
    """
    text = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    order = suffix_array(text)
    matched = match_lengths(text, order)[order]
    ends = np.cumsum([len(x) + 1 for x in texts]) - 1
    valid = order + SPAN <= ends[np.minimum(np.searchsorted(ends, order), len(ends) - 1)]
    group = np.cumsum(matched < SPAN)[valid]
    order = order[valid]
    if not len(order):
        return order
    first = np.minimum.reduceat(order, np.flatnonzero(np.append(True, group[1:] != group[:-1])))
    return np.sort(order[first[np.cumsum(np.append(False, group[1:] != group[:-1]))] != order])


_ASKED = ("rows", "order", "places", "anchors", "contents", "before", "after")


def _ask(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send every segment's anchor and content hash to the anchor's bucket."""
        for block in blocks(batches):
            found = segments(block)
            before, after = sides(block, found)
            nth = np.arange(len(found.doc)) - np.searchsorted(found.doc, found.doc)
            rows, order = (block.batch[c].to_numpy()[found.doc] for c in ("row", "order"))
            # Of equal segments in the block only the earliest is sent.
            by = np.lexsort((nth, order, found.content, found.anchor))
            again = np.zeros(len(by), bool)
            again[1:] = ((found.anchor[by[1:]] == found.anchor[by[:-1]])
                         & (found.content[by[1:]] == found.content[by[:-1]]))
            out = []
            for own, known in ((by[~again], False), (by[again], True)):
                bucket = (mix(found.anchor[own]) % np.uint64(buckets)).astype(np.int64)
                own = own[np.argsort(bucket, kind="stable")]
                bounds = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(bounds)):
                    part = np.sort(own[bounds[b]:bounds[b + 1]])
                    out.append((b, known, rows[part].tobytes(), order[part].tobytes(), nth[part].astype(np.int32).tobytes(),
                                *(x[part].tobytes() for x in (found.anchor, found.content, before, after))))
            kinds = [pa.int32(), pa.bool_()] + [pa.binary()] * len(_ASKED)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds)],
                                             ["bucket", "known", *_ASKED])
    return run


def _shared(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which segments have the anchor and the bytes on one side of it in common with another."""
    by = np.lexsort((side, anchor))
    same = np.zeros(len(by) + 1, bool)
    same[1:-1] = (anchor[by[1:]] == anchor[by[:-1]]) & (side[by[1:]] == side[by[:-1]])
    out = np.zeros(len(by), bool)
    out[by] = same[1:] | same[:-1]
    return out & (side > 0)


def _settle(parts: int, most: int):
    def run(bucket: pa.Table) -> pa.Table:
        """Four times the number of each segment that repeats an earlier one.

        Plus one for those to compare, or two where an anchor has over ``most``.
        """
        known = bucket.filter(bucket["known"])
        asked = bucket.filter(pc.invert(bucket["known"]))
        rows, order, anchor, content = (joined(asked[c], k) for c, k in
                                        (("rows", "i8"), ("order", "i8"), ("anchors", "u8"), ("contents", "u8")))
        place = joined(asked["places"], "i4").astype(np.int64)
        by = np.lexsort((place, order, content, anchor))
        anchor, content = anchor[by], content[by]
        same_anchor = np.append(False, anchor[1:] == anchor[:-1]) if len(by) else np.zeros(0, bool)
        later = same_anchor & np.append(False, content[1:] == content[:-1])[:len(by)]
        distinct = by[~later]
        compare = np.zeros(len(by), bool)
        compare[~later] = np.logical_or(*(_shared(anchor[~later], joined(asked[c], "u4")[distinct])
                                          for c in ("before", "after")))
        group = np.cumsum(~same_anchor)
        variants = np.bincount(group, weights=compare, minlength=1)[group]
        how = np.where(variants > most, 2, 1)[compare]
        return packed_answer(
            np.concatenate([rows[by[later]], rows[by[compare]], joined(known["rows"], "i8")]),
            np.concatenate([4 * place[by[later]], 4 * place[by[compare]] + how,
                            4 * joined(known["places"], "i4").astype(np.int64)]), parts)
    return run


def _repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows (hash, order, row, start) repeat an earlier one, and the first of each hash."""
    by = np.lexsort(windows.T[::-1])
    new = np.append(True, np.diff(windows[by, 0]) != 0)[:len(by)]
    first = by[new]
    later = np.zeros(len(by), bool)
    # A document that is there twice does not repeat itself.
    later[by] = (windows[by, 2:] != windows[first[np.cumsum(new) - 1], 2:]).any(axis=1)
    return later, first


def _spans(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and spans of windows, neighbouring ones joined."""
    row, start = windows[np.lexsort((windows[:, 3], windows[:, 2])), 2:].T
    first = np.flatnonzero(np.append(True, (np.diff(start) > 1) | (row[1:] != row[:-1]))[:len(row)])
    last = np.append(first[1:], len(row))[:len(first)] - 1
    return row[first], np.stack([start[first], start[last] + SPAN], 1)


def _crowded_windows(block: Block, found: Segments, at: np.ndarray) -> np.ndarray:
    """Hash, order, row and start of every window in the segments ``at``."""
    n = found.last[at] - found.first[at] + 1
    start = np.arange(n.sum()) + np.repeat(found.first[at] - np.cumsum(n) + n, n)
    doc = np.repeat(found.doc[at], n)
    hashes = span_hashes(_byte_values(False)[block.data], start, start + SPAN)
    order, row = (block.batch[c].to_numpy()[doc] for c in ("order", "row"))
    return np.stack([hashes.view(np.int64), order, row, start - block.bounds[doc]], 1)


def _fetch(units: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spans of settled segments, and the bytes or windows of those to compare."""
        for block in blocks(batches):
            found, data = segments(block), block.data.tobytes()
            heads = np.searchsorted(found.doc, np.arange(len(block.bounds)))
            out, crowded = [], [np.zeros(0, np.int64)]
            for i, parts in enumerate(block.batch["places"].to_pylist()):
                if not parts:
                    continue
                row, order = block.batch["row"][i].as_py(), block.batch["order"][i].as_py()
                answers = np.frombuffer(parts, np.int32).astype(np.int64)
                at = heads[i] + (answers >> 2)
                crowded.append(at[answers & 3 == 2])
                start, end = found.first[at], found.last[at] + SPAN
                settled = answers & 3 == 0
                spans = (np.stack([start[settled], end[settled]], 1) - block.bounds[i]).astype(np.int32)
                if len(spans):
                    out.append((abs(row) % units, row, order, 0, spans.tobytes(), None, None))
                for j in np.flatnonzero(answers & 3 == 1):
                    out.append((int(found.anchor[at[j]] >> np.uint64(8)) % units, row, order,
                                int(start[j] - block.bounds[i]), None, data[start[j]:end[j]], None))
            windows = _crowded_windows(block, found, np.concatenate(crowded))
            later, first = _repeats(windows)
            for row, span in zip(*_spans(windows[later])):
                out.append((abs(int(row)) % units, int(row), 0, 0, span.astype(np.int32).tobytes(), None, None))
            # Of equal windows in the block only the earliest is sent.
            unit = (mix(windows[first, 0].view(np.uint64)) % np.uint64(units)).astype(np.int64)
            first, unit = first[np.argsort(unit, kind="stable")], np.sort(unit)
            cuts = np.flatnonzero(np.append(True, np.diff(unit) > 0)[:len(unit)])
            for u, part in zip(unit[cuts], np.split(first, cuts[1:])):
                out.append((int(u), None, None, None, None, None, windows[part].tobytes()))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], k) for i, k in enumerate(kinds)],
                                             ["unit", "row", "order", "start", "spans", "bytes", "windows"])
    return run


def _index(parts: int):
    def run(unit: pa.Table) -> pa.Table:
        """Spans to remove: those of settled segments and what the index finds."""
        settled = unit.filter(unit["spans"].is_valid())
        known = [np.frombuffer(x, np.int32) for x in settled["spans"].to_pylist()]
        rows = [np.repeat(settled["row"].to_numpy(), [len(x) for x in known])]
        windows = joined(unit["windows"], np.int64).reshape(-1, 4)
        row, spans = _spans(windows[_repeats(windows)[0]])
        rows.append(np.repeat(row, 2))
        known.append(spans.ravel())
        unit = unit.filter(unit["bytes"].is_valid()).sort_by(
            [("order", "ascending"), ("row", "ascending"), ("start", "ascending")])
        if unit.num_rows:
            texts = unit["bytes"].to_pylist()
            at = later_windows(texts)
            heads = np.cumsum([0, *(len(x) + 1 for x in texts)])
            owner = np.searchsorted(heads, at, "right") - 1
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(owner) > 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at))[:len(first)] - 1
            start = unit["start"].to_numpy()[owner[first]] + at[first] - heads[owner[first]]
            known.append(np.stack([start, start + at[last] - at[first] + SPAN], 1).ravel())
            rows.append(np.repeat(unit["row"].to_numpy()[owner[first]], 2))
        return packed_answer(np.concatenate(rows), np.concatenate([np.zeros(0, np.int64), *known]), parts)
    return run


def drop_earlier_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte in a 100-byte string that also starts earlier.

    Earlier means under a smaller ``key`` or further left in the same document.
    Returns ``key``, ``kept`` (binary: a cut may split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs). Null text is empty. ``key`` must
    be an integer; null sorts first. Rows equal in key and text are one document
    and do not remove each other's text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(key, F.coalesce(text, F.lit("")).alias("text")).select(
        "*", row_id(key, "text").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("order"))
    size = text_bytes(docs, "text")
    buckets = max(1, -(-size // (40 * BUCKET_KEYS)))
    answers = (docs.mapInArrow(_ask(buckets), "bucket int, known boolean, " + ", ".join(f"{c} binary" for c in _ASKED))
               .groupBy("bucket").applyInArrow(_settle(buckets, VARIANTS), PACKED))
    units = max(1, -(-size // (4 * UNIT_BYTES)))
    spans = (with_places(docs, gathered(answers))
             .mapInArrow(_fetch(units), "unit int, row long, order long, start int, spans binary, bytes binary, "
                                     "windows binary")
             .groupBy("unit").applyInArrow(_index(buckets), PACKED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            n = len(block.data)
            steps = np.zeros(n + 1, np.int64)
            for first, parts in zip(block.bounds, block.batch["places"].to_pylist()):
                span = np.frombuffer(parts or b"", np.int32).reshape(-1, 2) + first
                np.add.at(steps, span[:, 0], 1)
                np.add.at(steps, span[:, 1], -1)
            gone = np.cumsum(steps)[:n] > 0
            begins = gone.copy()
            inner = np.ones(n, bool)
            inner[block.bounds[:-1][block.bounds[:-1] < n]] = False
            begins[1:] &= ~(gone[:-1] & inner[1:])
            total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[block.bounds])
            offsets = np.concatenate([[0], np.cumsum(~gone)])[block.bounds]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(block.data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [block.batch[key], kept.cast(pa.binary()), pa.array(np.diff(block.bounds)), pa.array(total(gone)),
                 pa.array(total(begins))], [key, "kept", "n_bytes", "n_removed", "n_spans"])

    zero = F.lit(0).cast("long")
    schema = docs.select(key, F.encode("text", "UTF-8").alias("kept"), zero.alias("n_bytes"),
                         zero.alias("n_removed"), zero.alias("n_spans")).schema
    return with_places(docs, gathered(spans)).mapInArrow(cut, schema)


def documents_without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and the SHA-256 of what stays, for every document."""
    return drop_earlier_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
