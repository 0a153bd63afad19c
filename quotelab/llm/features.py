"""Features of texts for linear models: hashed n-grams and a few shares.

A text becomes one row of numbers: square roots of the relative frequencies of
its hashed words and byte trigrams, then shares of repeated words, capitals and
symbols and the logarithm of its length. Null and empty texts are all zero but
for the constant in the last column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.chunks import Chunk, chunks

WORD_BINS = 512
TRIGRAM_BINS = 1024
WIDTH = WORD_BINS + TRIGRAM_BINS + 6

_KIND = np.zeros(256, np.uint8)
_KIND[65:91] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'\"()-:;?"]] = 2


def _binned(text_of: np.ndarray, values: np.ndarray, texts: int, bins: int) -> np.ndarray:
    where = text_of * bins + (values & values.dtype.type(bins - 1)).astype(np.int64)
    counts = np.bincount(where, minlength=texts * bins).reshape(texts, bins).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _of_chunk(chunk: Chunk) -> np.ndarray:
    texts, data = len(chunk), chunk.data
    sizes = np.diff(chunk.bounds)
    byte_text = np.repeat(np.arange(texts), sizes)
    wide = data.astype(np.uint32)
    codes = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D))
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(12)
    whole = byte_text[:-2] == byte_text[2:]
    words, text_of = chunk.words, chunk.text_of
    n_words = np.bincount(text_of, minlength=texts)

    def share(of: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.bincount(of, minlength=texts) / np.maximum(total, 1)

    again = np.flatnonzero((words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1]))
    kinds = _KIND[data]
    shares = [
        share(text_of[again], n_words),
        share(byte_text[kinds == 1], sizes),
        share(byte_text[kinds == 2], sizes),
        share(byte_text[data == 10], sizes) * 10,
        np.log1p(n_words) / 10,
        np.ones(texts),
    ]
    return np.hstack([
        _binned(text_of, words, texts, WORD_BINS),
        _binned(byte_text[:-2][whole], codes[whole], texts, TRIGRAM_BINS),
        np.stack(shares, 1).astype(np.float32),
    ])


def features(texts: pa.Array):
    """Blocks of feature rows, in the order of the texts."""
    return map(_of_chunk, chunks(texts))


def linear(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The product of each text's features and the weights."""
    found = [block @ weights for block in features(texts)]
    return np.concatenate(found) if found else np.zeros(0)


def feature_rows(sample: DataFrame, text_col: str) -> np.ndarray:
    """Features of a bounded sample of texts, computed on the executors and
    brought to Spark's driver, where small models are fitted."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        rows = [row.tobytes() for block in features(texts) for row in block.astype(np.float16)]
        return pa.array(rows, pa.binary())

    got = sample.select(packed(text_col).alias("x")).toArrow()["x"]
    rows = b"".join(x.as_py() for x in got)
    return np.frombuffer(rows, np.float16).reshape(-1, WIDTH).astype(np.float32)
