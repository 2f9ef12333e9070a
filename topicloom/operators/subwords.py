"""Subword encoding with a tokenizer file, in Arrow batches.

The tokenizer is loaded once per Python worker (cached by file path) and
encodes a few texts at a time, since an encoding takes far more memory than its
text; rows are truncated and padded to a fixed length with an attention mask.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.session import ship_package

_CACHE: dict = {}
# Texts whose full encodings a worker holds at once.
ENCODED_TEXTS = 128


def _tokenizer(path: str):
    tok = _CACHE.get(path)
    if tok is None:
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(path)
        tok.encode_special_tokens = True
        _CACHE[path] = tok
    return tok


def fixed_rows(tok, texts: pa.Array, max_length: int, pad_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and attention masks of ``texts``, one row of ``max_length`` each."""
    ids = np.full((len(texts), max_length), pad_id, np.int32)
    mask = np.zeros_like(ids)
    for at in range(0, len(texts), ENCODED_TEXTS):
        part = [t or "" for t in texts.slice(at, ENCODED_TEXTS).to_pylist()]
        for i, encoding in enumerate(tok.encode_batch(part, add_special_tokens=False), at):
            found = encoding.ids[:max_length]
            ids[i, :len(found)] = found
            mask[i, :len(found)] = 1
    return ids, mask


def encode(df: DataFrame, text_col: str, tokenizer_file: str, max_length: int = 128,
           pad_id: int = 0) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` (both ``array<int>`` of
    ``max_length``); the text column is dropped."""
    ship_package(df.sparkSession)
    spark_files = df.sparkSession.sparkContext
    spark_files.addFile(tokenizer_file)
    import os
    name = os.path.basename(tokenizer_file)
    keep = [c for c in df.columns if c != text_col]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields
                        if f.name != text_col] +
                       ["input_ids array<int>", "attention_mask array<int>"])

    def run(batches):
        from pyspark import SparkFiles
        tok = _tokenizer(SparkFiles.get(name))
        for batch in batches:
            bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * max_length)
            made = [pa.ListArray.from_arrays(bounds, pa.array(m.ravel()))
                    for m in fixed_rows(tok, batch[text_col], max_length, pad_id)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *made],
                                             [*keep, "input_ids", "attention_mask"])

    return df.mapInArrow(run, schema)
