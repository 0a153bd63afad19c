"""Forecast of an instrument's volatility later in a bucket.

A linear function of the three features of the first part of a bucket gives the
mean rolling volatility of the rest. It is fitted by least squares with MLlib,
which adds up a matrix of four rows over all tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.operators.rolling import rolling_features
from quotelab.operators.summary import METRICS, complete_sessions

SPLIT_SECOND = 300
ACTUAL = "actual_volatility"
PREDICTED = "predicted_volatility"


def split_features(clean: DataFrame, split_second: int = SPLIT_SECOND) -> DataFrame:
    """Per (stock_id, time_id): the features of the quotes before
    `split_second`, and the mean volatility of those from then on.

    No frame or price change reaches across the split. Series with a feature
    that is missing or NaN are left out.
    """
    is_late = (F.col("seconds_in_bucket") >= split_second).alias("is_rest")
    rolled = rolling_features(clean.select("*", is_late), apart=["is_rest"])
    first = [F.when(~F.col("is_rest"), c) for c in (F.col("avg_spread_rolling"), F.col("volatility"), F.abs("price_change"))]
    pairs = rolled.groupBy("stock_id", "time_id").agg(
        *(F.avg(value).alias(name) for name, value in zip(METRICS, first)),
        F.avg(F.when(F.col("is_rest"), F.col("volatility"))).alias(ACTUAL),
    )
    return complete_sessions(pairs, (*METRICS, ACTUAL))


def _vectors(pairs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(METRICS), outputCol="_features").transform(pairs)


def fit_forecast(pairs: DataFrame) -> LinearRegressionModel:
    """Least squares over all pairs, equally weighted and without penalty."""
    regression = LinearRegression(featuresCol="_features", labelCol=ACTUAL, predictionCol=PREDICTED, solver="normal")
    return regression.fit(_vectors(pairs))


def forecast(model: LinearRegressionModel, pairs: DataFrame) -> DataFrame:
    """`pairs` with the volatility that the model predicts."""
    return model.transform(_vectors(pairs)).drop("_features")
