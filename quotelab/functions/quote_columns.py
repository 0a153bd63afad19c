"""Quote-level column expressions.

These are plain `Column` builders so that every operator stays inside
whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread(bid: str = "bid_price1", ask: str = "ask_price1") -> Column:
    """Signed bid-ask spread in price units; NULL when either side is NULL."""
    return F.col(ask) - F.col(bid)


def spread_lvl2() -> Column:
    """Spread of the second price level."""
    return spread("bid_price2", "ask_price2")


def mid_price(bid: str = "bid_price1", ask: str = "ask_price1") -> Column:
    """Unweighted mid price of the best quotes."""
    return (F.col(ask) + F.col(bid)) / 2


def liquidity(bid_size: str = "bid_size1", ask_size: str = "ask_size1") -> Column:
    """Top-of-book depth. Sizes are bigint after loading, so the sum cannot
    overflow for any real quantity."""
    return F.col(bid_size) + F.col(ask_size)


def imbalance(bid_size: str = "bid_size1", ask_size: str = "ask_size1") -> Column:
    """Order imbalance (bid - ask) / (bid + ask): positive when bids dominate,
    in [-1, 1] for non-negative sizes and NULL at zero depth."""
    b = F.col(bid_size).cast("double")
    a = F.col(ask_size).cast("double")
    return F.try_divide(b - a, b + a)


def bad_price(name: str) -> Column:
    """True when a price is NULL or not above zero. NaN compares above zero in
    Spark, so a NaN price is not bad."""
    return F.col(name).isNull() | ~(F.col(name) > 0)


def is_clean() -> Column:
    """A quote usable for rolling analysis: a known instrument and positive
    best bid and ask (NaN passes, as NaN > 0 holds in Spark)."""
    return (
        F.col("stock_id").isNotNull()
        & (F.col("bid_price1") > 0)
        & (F.col("ask_price1") > 0)
    )


def reject_reason() -> Column:
    """The first reason a quote fails cleaning, or NULL for a clean quote."""
    return (
        F.when(F.col("stock_id").isNull(), F.lit("missing_stock"))
        .when(bad_price("bid_price1"), F.lit("bad_bid"))
        .when(bad_price("ask_price1"), F.lit("bad_ask"))
    )


def content_hash_unit(columns: list[str], seed: int) -> Column:
    """A pseudo-random number in [0, 1) decided only by a row's content and the
    seed, so that identical rows always draw the same number however the data
    is ordered or partitioned."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
