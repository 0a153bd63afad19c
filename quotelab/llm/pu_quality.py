"""Quality scores learned from trusted good texts and unlabelled web text.

Positive-unlabelled learning: unlabelled text is a mixture in which good texts
have the share `prior`. The risk of calling a text bad is therefore that of the
unlabelled texts less `prior` times that of the positives. Where this estimate
turns negative by more than sampling explains, the model has begun to learn the
sample by heart, and the step goes back up that part of the risk instead of down
(the non-negative estimator).

The model is linear over `features`, with the logistic loss, so its scores are
probabilities of being good. A null or empty text gets the score of a text
without words. Without positives or unlabelled texts, every score is the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.llm.features import WIDTH, feature_rows, linear
from quotelab.llm.sampling import rows_of, sampled_ids

#: The model is fitted on so many positives and so many unlabelled texts at most.
SAMPLE_ROWS = 6_000
STEPS = 300
STEP_SIZE = 0.05
DECAY = 1e-4
#: The estimated risk may fall below zero by so many of its standard errors. With
#: none, a model that separates both kinds well would be pushed back too early.
TOLERANCE = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk, by Adam on full batches."""
    # All in single precision: mixed types would copy the samples in every step.
    weights, mean, square = np.zeros((3, WIDTH), np.float32)
    if not len(positive) or not len(unlabelled):
        weights[-1] = np.log(prior / (1 - prior))
        return weights
    for step in range(1, STEPS + 1):
        p, u = positive @ weights, unlabelled @ weights
        # Slopes of the loss log(1 + exp(-x)) of "good" and log(1 + exp(x)) of "bad".
        good = prior * (positive.T @ (_sigmoid(p) - 1)) / len(p)
        bad = unlabelled.T @ _sigmoid(u) / len(u) - prior * (positive.T @ _sigmoid(p)) / len(p)
        of_p, of_u = np.logaddexp(0, p), np.logaddexp(0, u)
        bad_risk = of_u.mean() - prior * of_p.mean()
        error = np.sqrt(of_u.var() / len(u) + prior**2 * of_p.var() / len(p))
        slope = (good + bad if bad_risk >= -TOLERANCE * error else -bad) + DECAY * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Probability that a text is good, from 0 to 1."""
        weights = self.weights

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(linear(texts, weights)), pa.float64())

        return scored(text)


def estimated_prior(labels: DataFrame, label_col: str) -> float:
    """Share of good texts among the labelled ones, kept inside (0, 1)."""
    good, n = labels.select(F.sum((F.col(label_col) == 1).cast("long")), F.count(label_col)).first()
    return ((good or 0) + 1) / (n + 2)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> QualityModel:
    """Fit on `docs`, of which `labels` marks good ones with 1. Bad labels only
    enter the prior; the texts of all documents serve as unlabelled ones."""
    prior = estimated_prior(labels, label_col)
    docs = docs.select(id_col, text_col)
    trusted = sampled_ids(labels.where(F.col(label_col) == 1), id_col, sample_rows)
    unlabelled = sampled_ids(docs, id_col, sample_rows)
    rows = [feature_rows(rows_of(docs, ids, id_col), text_col) for ids in (trusted, unlabelled)]
    return QualityModel(fit_non_negative(*rows, prior), prior)
