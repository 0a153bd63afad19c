"""Table profiling: sizes, completeness and descriptive statistics.

Every profile here is a single aggregation pass: Spark computes partial
aggregates map-side and merges a handful of rows, so the cost is one scan of
the referenced columns however large the book is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions import quote_columns as qc

# Features of the descriptive-statistics job, in report order.
QUOTE_FEATURES = ("spread_lvl1", "spread_lvl2", "liquidity_lvl1", "order_imbalance")


def row_counts(df: DataFrame, cap: int = 1_000_000) -> DataFrame:
    """`total_rows` and `analysed_rows`, the rows a profile capped at `cap`
    would see, without materialising the capped table."""
    total = F.count(F.lit(1))
    return df.agg(total.alias("total_rows")).select(
        "total_rows", F.least(F.col("total_rows"), F.lit(cap).cast("bigint")).alias("analysed_rows")
    )


def _per_series(df: DataFrame) -> DataFrame:
    """Spread sums and counts per (stock_id, time_id): a map-side combined
    pre-aggregation that leaves one row per series, so that distinct counts
    run over series instead of expanding every book row."""
    s1, s2 = qc.spread(), qc.spread_lvl2()
    return df.groupBy("stock_id", "time_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(s1).alias("_s1"), F.count(s1).alias("_n1"),
        F.sum(s2).alias("_s2"), F.count(s2).alias("_n2"),
    )


def overview(df: DataFrame) -> DataFrame:
    """`total_rows`, mean level-1 and level-2 spreads, and exact distinct
    instruments and buckets, in one pass over the book."""
    return _per_series(df).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.try_divide(F.sum("_s1"), F.sum("_n1")).alias("avg_spread1"),
        F.try_divide(F.sum("_s2"), F.sum("_n2")).alias("avg_spread2"),
        F.countDistinct("stock_id").alias("unique_stocks"),
        F.countDistinct("time_id").alias("unique_times"),
    )


def market_overview(df: DataFrame) -> DataFrame:
    """Mean level-1 and level-2 spreads and exact distinct counts of
    instruments and buckets, over all rows as given."""
    return overview(df).drop("total_rows")


def approx_market_overview(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """`market_overview` with HyperLogLog++ distinct counts (relative standard
    deviation `rsd`): one pass with fixed-size sketches instead of the
    distinct-key expansion of exact counting."""
    return df.agg(
        F.avg(qc.spread()).alias("avg_spread1"),
        F.avg(qc.spread_lvl2()).alias("avg_spread2"),
        F.approx_count_distinct("stock_id", rsd).alias("unique_stocks"),
        F.approx_count_distinct("time_id", rsd).alias("unique_times"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based `position`, `column_name`, `data_type` (SQL
    form) and `null_count`. NaN and empty text are values, not NULL. All
    columns are counted in one pass."""
    fields = df.schema.fields
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "position int, column_name string, data_type string, null_count bigint"
        )
    counts = df.agg(*[F.count_if(df[f.name].isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def with_quote_features(df: DataFrame) -> DataFrame:
    """The book with the four quote features added under their report names."""
    return df.select(
        "*",
        qc.spread().alias("spread_lvl1"),
        qc.spread_lvl2().alias("spread_lvl2"),
        qc.liquidity().alias("liquidity_lvl1"),
        qc.imbalance().alias("order_imbalance"),
    )


def describe_features(df: DataFrame, cols: Sequence[str] = QUOTE_FEATURES) -> DataFrame:
    """Typed descriptive statistics, one row per feature: non-NULL `count`,
    `mean`, sample `stddev` (NULL below two values), `min`, `max`.

    All features are summarised in the same aggregation pass.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"c{i}").cast("bigint").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.inline(rows))


def updates_per_second(df: DataFrame) -> DataFrame:
    """Row count per `seconds_in_bucket` over all instruments and buckets,
    ascending. Offsets without rows give no row."""
    return df.groupBy("seconds_in_bucket").agg(F.count(F.lit(1)).alias("count")).orderBy(
        "seconds_in_bucket"
    )


def seconds_bounds(df: DataFrame) -> DataFrame:
    """`min_second` and `max_second`, the offsets a dashboard may select."""
    return df.agg(
        F.min("seconds_in_bucket").alias("min_second"),
        F.max("seconds_in_bucket").alias("max_second"),
    )
