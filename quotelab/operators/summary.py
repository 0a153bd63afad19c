"""Per-instrument and per-bucket summaries of rolling statistics, and rankings.

The summaries take the rows of `rolling_features`. Each quote weighs the same,
and NULL metrics are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("mean_spread", "mean_volatility", "mean_price_change")


def _metric_aggs() -> list[Column]:
    return [
        F.avg("avg_spread_rolling").alias("mean_spread"),
        F.avg("volatility").alias("mean_volatility"),
        F.avg(F.abs("price_change")).alias("mean_price_change"),
    ]


def stock_summary(rolled: DataFrame) -> DataFrame:
    """Per instrument: mean rolling spread, mean rolling volatility and mean
    absolute price change over all its clean quotes."""
    return rolled.groupBy("stock_id").agg(*_metric_aggs())


def session_features(rolled: DataFrame, by: Sequence[str] = ("time_id",)) -> DataFrame:
    """The three regime features per bucket, pooled over instruments (or per
    any other grouping `by`)."""
    return rolled.groupBy(*by).agg(*_metric_aggs())


def stock_session_features(rolled: DataFrame) -> DataFrame:
    """The three features per (instrument, bucket) series, with `n_rows`, the
    clean quotes of the series."""
    return rolled.groupBy("stock_id", "time_id").agg(F.count("*").alias("n_rows"), *_metric_aggs())


def complete_sessions(features: DataFrame, cols: Sequence[str] = ("time_id", *METRICS)) -> DataFrame:
    """Rows whose key and metrics are all present and not NaN: the buckets fit
    for clustering."""
    cond = F.lit(True)
    types = dict(features.dtypes)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return features.filter(cond)


def top_volatile_stocks(summary: DataFrame, k: int = 10) -> DataFrame:
    """The `k` instruments with the highest mean volatility (NULLs last, ties
    by `stock_id`), with their `rank` from 1. A top-k without a full sort."""
    ranked = summary.orderBy(F.desc_nulls_last("mean_volatility"), F.asc("stock_id")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("mean_volatility"), F.asc("stock_id"))
    return ranked.select(F.row_number().over(w).alias("rank"), *summary.columns)


def top_volatile_stocks_by_session(stock_sessions: DataFrame, k: int = 10) -> DataFrame:
    """In each bucket, the `k` instruments with the highest mean volatility
    (NULLs last, ties by `stock_id`)."""
    w = Window.partitionBy("time_id").orderBy(F.desc_nulls_last("mean_volatility"), F.asc("stock_id"))
    return (
        stock_sessions.select("time_id", "stock_id", "mean_volatility", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("time_id", "rank", "stock_id", "mean_volatility")
    )
