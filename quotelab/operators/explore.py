"""Dashboard statistics of a selection of snapshots.

Everything is computed by Spark over the whole selection; nothing is drawn
into one process. Statistics that a second pass needs (histogram bounds,
box-plot fences) are attached as scalar subqueries: Spark evaluates the
one-row aggregate once and inlines its value into the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelab.functions import quote_columns as qc


def quote_kpis(df: DataFrame) -> DataFrame:
    """Row count, mean spread, mean best bid and mean best ask of a selection.
    An empty selection gives 0 and NULL means."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(qc.spread()).alias("avg_spread"),
        F.avg("bid_price1").alias("avg_bid_price"),
        F.avg("ask_price1").alias("avg_ask_price"),
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def second_totals(df: DataFrame) -> DataFrame:
    """Per `seconds_in_bucket`: rows, sums and counts of spread, bid and ask,
    and the limits of the finite spreads. A few hundred rows, from which the
    KPIs, the spread per second and the histogram's limits of any range follow."""
    x = qc.spread()
    sums = {"spread": x, "bid": F.col("bid_price1"), "ask": F.col("ask_price1")}
    return df.groupBy("seconds_in_bucket").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(value).alias(f"sum_{name}") for name, value in sums.items()],
        *[F.count(value).alias(f"n_{name}") for name, value in sums.items()],
        F.min(F.when(_finite(x), x)).alias("least_spread"),
        F.max(F.when(_finite(x), x)).alias("most_spread"),
    )


def spread_histogram(df: DataFrame, bins: int = 50, totals: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of the finite level-1 spreads.

    With m and M the smallest and largest spread and w = (M - m) / bins,
    `bin = least(floor((x - m) / w), bins - 1)` so that M falls in the last
    bin; all rows fall in bin 0 when M = m. One row per non-empty bin with
    its `lo`, `hi` edges and `count`. `totals`, the `second_totals` of the same
    rows, save the pass that finds m and M.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    x = df.select(qc.spread().alias("x")).filter(_finite(F.col("x")))
    if totals is None:
        limits = x.agg(F.struct(F.min("x").alias("m"), F.max("x").alias("mx")))
    else:
        limits = totals.agg(F.struct(F.min("least_spread").alias("m"), F.max("most_spread").alias("mx")))
    bounds = limits.scalar()
    m, mx = bounds["m"], bounds["mx"]
    w = (mx - m) / F.lit(float(bins))
    b = F.when(mx == m, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - m) / w), F.lit(bins - 1))
    ).cast("int")
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    lo = F.when(mx == m, m).otherwise(m + F.col("bin") * w)
    hi = F.when(mx == m, m).otherwise(m + F.col("bin") * w + w)
    return counts.select("bin", lo.alias("lo"), hi.alias("hi"), "count").orderBy("bin")


def spread_by_second(df: DataFrame) -> DataFrame:
    """Mean level-1 spread per `seconds_in_bucket`, ascending."""
    return df.groupBy("seconds_in_bucket").agg(F.avg(qc.spread()).alias("avg_spread")).orderBy(
        "seconds_in_bucket"
    )


def liquidity_box(df: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics of level-1 depth: `n`, quartiles, Tukey whiskers
    (extreme values within 1.5 IQR of the box) and `n_outliers`.

    The selection is read once, to count the rows of each depth; depth is an
    integer, so these counts stay small. Exact quartiles interpolate linearly
    at p * (n - 1). `exact=False` uses `percentile_approx` with rank error
    1 / `accuracy` and fixed memory, in a pass of its own.
    """
    v = F.col("v")
    values = df.select(qc.liquidity().cast("double").alias("v")).filter(v.isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    if exact:
        quartiles = counts.agg(F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")))
    else:
        quartiles = values.agg(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy))
    q = quartiles.scalar()
    q1, q3 = q[0], q[2]
    lo_fence, hi_fence = q1 - F.lit(1.5) * (q3 - q1), q3 + F.lit(1.5) * (q3 - q1)
    outside = (v < lo_fence) | (v > hi_fence)
    tails = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.min(F.when(v >= lo_fence, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_hi"),
        F.coalesce(F.sum(F.when(outside, F.col("n"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )
    return tails.select(
        "n", q1.alias("q1"), q[1].alias("median"), q3.alias("q3"), "whisker_lo", "whisker_hi", "n_outliers"
    )
