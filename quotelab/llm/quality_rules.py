"""Quality rules: simple counts, then a calibrated classifier.

The counts catch texts that are too short or repeat themselves. All others are
judged by a logistic regression over hashed word and character n-grams, fitted
on labelled texts. Its raw scores are turned into probabilities on labelled
texts that it was not fitted on, so that a fixed threshold means the same
everywhere.

A null or empty text has no words and fails. Without labels of both kinds, the
classifier keeps everything and only the counts decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.chunks import Chunk, chunks
from quotelab.llm.features import WIDTH, feature_rows, linear
from quotelab.llm.sampling import fold, rows_of, sampled_ids

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
KEEP_FROM = 0.5
#: Labelled texts of each kind that the classifier is fitted on at most.
SAMPLE_ROWS = 6_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(SYMBOLS.encode())] = 1


def _repeated_words(chunk: Chunk) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in it."""
    first, windows = chunk.windows(WINDOW)
    text_of = chunk.text_of[first]
    order = np.lexsort((windows, text_of))
    same = (windows[order][1:] == windows[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    inside = np.zeros(len(chunk.words) + 1, np.int64)
    np.add.at(inside, first[order[repeated]], 1)
    np.add.at(inside, first[order[repeated]] + WINDOW, -1)
    covered = np.cumsum(inside)[:-1] > 0
    return np.bincount(chunk.text_of[covered], minlength=len(chunk))


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _counts(texts: pa.Array) -> pa.Array:
    found = [np.zeros((4, 0), np.int64)]
    for chunk in chunks(texts):
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[chunk.bounds])
        characters = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
        lengths = (characters[chunk.ends] - characters[chunk.starts]).astype(np.float64)
        found.append(np.stack([
            np.bincount(chunk.text_of, minlength=len(chunk)),
            np.bincount(chunk.text_of, lengths, len(chunk)).astype(np.int64),
            sums(_SYMBOL[chunk.data]),
            _repeated_words(chunk),
        ]))
    words, characters, symbols, repeated = np.concatenate(found, 1)
    lines = [_repeated_lines(text.as_py()) for text in texts]
    columns = (words, characters, symbols, lines, repeated)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], COUNTS)


def text_counts(text: Column | str) -> Column:
    """Struct of words, characters in words, symbols, repeated lines and words
    in repeated five-word windows."""
    return F.arrow_udf(_counts, "struct<" + ",".join(f"{name}:long" for name in COUNTS) + ">")(text)


def failed(counts: Column) -> Column:
    """Whether the counts alone rule a text out."""
    return (counts["n_words"] < LEAST_WORDS) | (
        counts["n_repeat_words"] * 100 > counts["n_words"] * MOST_REPEATED_PERCENT
    )


def fit_logistic(x: np.ndarray, y: np.ndarray, decay: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression in which both classes weigh the same
    in total, by accelerated gradient steps."""
    share = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())).astype(x.dtype)
    y = y.astype(x.dtype)  # mixed types would copy x in every step
    # Rows are no longer than `longest`, which bounds the curvature of the loss.
    longest = float((x * x).sum(1).max(initial=1e-9))
    size = 1 / (longest / 4 + decay)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y
        after = ahead - size * (x.T @ (share * error) + decay * ahead)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


@dataclass(frozen=True)
class RulesModel:
    """Weights of the features, then slope and offset of the calibration."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: Column | str) -> Column:
        model = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            raw = linear(texts, model.weights) * model.slope + model.offset
            return pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))), pa.float64())

        return scored(text)


def calibrated(raw: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn raw scores into log odds, by Newton steps on
    softened labels, which keep the slope finite for separable scores."""
    good, bad = y.sum(), (1 - y).sum()
    aim = np.where(y == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([raw, np.ones(len(raw))], 1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (p - aim))
        found = found - np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return float(found[0]), float(found[1])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> RulesModel:
    """Fit on labelled documents; a fifth of them only calibrates."""
    docs = docs.select(id_col, text_col)
    fitted, held = [], []
    for label in (0, 1):
        ids = sampled_ids(labels.where(F.col(label_col) == label), id_col, sample_rows)
        rows = rows_of(docs, ids, id_col)
        fitted.append(feature_rows(rows.where(fold(id_col, 5) != 0), text_col))
        held.append(feature_rows(rows.where(fold(id_col, 5) == 0), text_col))
    if not all(map(len, fitted)):
        return RulesModel(np.zeros(WIDTH), 0.0, 30.0)
    marks = lambda parts: np.repeat([0.0, 1.0], [len(part) for part in parts])
    weights = fit_logistic(np.concatenate(fitted), marks(fitted))
    tried = held if all(map(len, held)) else fitted
    return RulesModel(weights, *calibrated(np.concatenate(tried) @ weights, marks(tried)))


def judge(
    docs: DataFrame,
    model: RulesModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_from: float = KEEP_FROM,
) -> DataFrame:
    """doc_id, the counts, base_failed, probability and kept of each document."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.select(
        "doc_id", text_counts("text").alias("counts"), model.probability("text").alias("probability")
    )
    base_failed = failed(F.col("counts"))
    return rows.select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        "probability",
        (~base_failed & (F.col("probability") >= keep_from)).alias("kept"),
    )
