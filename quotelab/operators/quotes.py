"""Per-quote projections and filters.

All of these are narrow transformations (no shuffle) built from JVM
expressions, so they fuse into the scan's code-generated stage and let
Catalyst push predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions import quote_columns as qc


def with_spread(df: DataFrame, name: str = "spread") -> DataFrame:
    """Add the signed level-1 spread `ask_price1 - bid_price1`."""
    return df.withColumn(name, qc.spread())


def with_spread_lvl2(df: DataFrame, name: str = "spread_lvl2") -> DataFrame:
    """Add the level-2 spread `ask_price2 - bid_price2`."""
    return df.withColumn(name, qc.spread_lvl2())


def with_mid_price(df: DataFrame, name: str = "mid_price") -> DataFrame:
    """Add the unweighted mid price of the best quotes."""
    return df.withColumn(name, qc.mid_price())


def with_liquidity(df: DataFrame, name: str = "liquidity_lvl1") -> DataFrame:
    """Add top-of-book depth `bid_size1 + ask_size1` (bigint)."""
    return df.withColumn(name, qc.liquidity())


def with_imbalance(df: DataFrame, name: str = "order_imbalance") -> DataFrame:
    """Add the order imbalance, NULL at zero depth."""
    return df.withColumn(name, qc.imbalance())


def quote_features(df: DataFrame) -> DataFrame:
    """Per snapshot: both spreads, level-1 depth and order imbalance, with the
    row's identity columns. One output row per input row."""
    keys = [c for c in ("seq", "stock_id", "time_id", "seconds_in_bucket") if c in df.columns]
    return df.select(
        *keys,
        qc.spread().alias("spread_lvl1"),
        qc.spread_lvl2().alias("spread_lvl2"),
        qc.liquidity().alias("liquidity_lvl1"),
        qc.imbalance().alias("order_imbalance"),
    )


def clean_quotes(df: DataFrame, drop_nan: bool = False) -> DataFrame:
    """Keep quotes with a known instrument and positive best bid and ask.

    Crossed quotes, zero depth and repeated copies stay. NaN prices pass
    (NaN > 0 in Spark) unless `drop_nan` is set.
    """
    out = df.filter(qc.is_clean())
    if drop_nan:
        out = out.filter(~F.isnan("bid_price1") & ~F.isnan("ask_price1"))
    return out


def rejected_quotes(df: DataFrame) -> DataFrame:
    """The quotes `clean_quotes` removes, each with the first failing reason:
    missing_stock, bad_bid or bad_ask."""
    keys = [c for c in ("seq", "stock_id", "time_id", "seconds_in_bucket") if c in df.columns]
    return (
        df.select(*keys, "bid_price1", "ask_price1", qc.reject_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def seconds_range(df: DataFrame, lo: int = 0, hi: int = 59) -> DataFrame:
    """Keep snapshots with `lo <= seconds_in_bucket <= hi` (both ends included).
    An empty or inverted range selects nothing."""
    return df.filter(F.col("seconds_in_bucket").between(F.lit(lo), F.lit(hi)))
