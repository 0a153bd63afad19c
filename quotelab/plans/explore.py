"""Dashboard jobs over a chosen range of seconds of the whole raw book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import explore as X
from quotelab.operators import regimes as R
from quotelab.operators.quotes import seconds_range
from quotelab.plans import common
from quotelab.plans.regimes import session_clustering

RANGE_KPIS_SQL = """
SELECT count(*) AS n_rows, avg(ask_price1 - bid_price1) AS avg_spread,
       avg(bid_price1) AS avg_bid_price, avg(ask_price1) AS avg_ask_price
FROM book_snapshots WHERE seconds_in_bucket BETWEEN 0 AND 59
"""

SPREAD_HISTOGRAM_SQL = """
WITH x AS (
  SELECT ask_price1 - bid_price1 AS x FROM book_snapshots
  WHERE seconds_in_bucket BETWEEN 0 AND 59 AND ask_price1 IS NOT NULL AND bid_price1 IS NOT NULL
    AND isfinite(ask_price1 - bid_price1)
), b AS (SELECT min(x) AS m, max(x) AS mx, (max(x) - min(x)) / 50.0 AS w FROM x),
binned AS (
  SELECT CASE WHEN b.mx = b.m THEN 0 ELSE CAST(least(floor((x.x - b.m) / b.w), 49) AS INTEGER) END AS bin,
         b.m, b.mx, b.w
  FROM x, b
)
SELECT bin,
       CASE WHEN mx = m THEN m ELSE m + bin * w END AS lo,
       CASE WHEN mx = m THEN m ELSE m + bin * w + w END AS hi,
       count(*) AS count
FROM binned GROUP BY bin, m, mx, w ORDER BY bin
"""

SPREAD_BY_SECOND_SQL = """
SELECT seconds_in_bucket, avg(ask_price1 - bid_price1) AS avg_spread
FROM book_snapshots WHERE seconds_in_bucket BETWEEN 0 AND 59
GROUP BY seconds_in_bucket ORDER BY seconds_in_bucket
"""

LIQUIDITY_BOX_SQL = """
WITH v AS (
  SELECT CAST(bid_size1 + ask_size1 AS DOUBLE) AS v FROM book_snapshots
  WHERE seconds_in_bucket BETWEEN 0 AND 59 AND bid_size1 IS NOT NULL AND ask_size1 IS NOT NULL
), q AS (
  SELECT count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM v
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.n, f.q1, f.median, f.q3,
       (SELECT min(v) FROM v WHERE v >= f.lo) AS whisker_lo,
       (SELECT max(v) FROM v WHERE v <= f.hi) AS whisker_hi,
       (SELECT count(*) FROM v WHERE v < f.lo OR v > f.hi) AS n_outliers
FROM f
"""

EXPLORE_DASHBOARD_SQL = """
SELECT min(seconds_in_bucket) AS min_second, max(seconds_in_bucket) AS max_second,
       count(*) FILTER (WHERE seconds_in_bucket BETWEEN 0 AND 59) AS n_rows,
       avg(ask_price1 - bid_price1) FILTER (WHERE seconds_in_bucket BETWEEN 0 AND 59) AS avg_spread,
       avg(bid_price1) FILTER (WHERE seconds_in_bucket BETWEEN 0 AND 59) AS avg_bid_price,
       avg(ask_price1) FILTER (WHERE seconds_in_bucket BETWEEN 0 AND 59) AS avg_ask_price
FROM book_snapshots
"""


def _selection(spark: SparkSession, data_dir: str, lo: int, hi: int) -> DataFrame:
    return seconds_range(common.book(spark, data_dir), lo, hi)


def range_kpis_job(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 59) -> DataFrame:
    """Row count, mean spread, bid and ask of the selected seconds."""
    return X.quote_kpis(_selection(spark, data_dir, lo, hi))


def spread_histogram_job(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 59, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of the spread of the selected seconds."""
    return X.spread_histogram(_selection(spark, data_dir, lo, hi), bins)


def spread_by_second_job(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 59) -> DataFrame:
    """Mean spread per offset of the selected seconds."""
    return X.spread_by_second(_selection(spark, data_dir, lo, hi))


def liquidity_box_job(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 59) -> DataFrame:
    """Exact box statistics of level-1 depth of the selected seconds."""
    return X.liquidity_box(_selection(spark, data_dir, lo, hi), exact=True)


def liquidity_box_approx_job(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 59) -> DataFrame:
    """Sketch-based box statistics of level-1 depth of the selected seconds."""
    return X.liquidity_box(_selection(spark, data_dir, lo, hi), exact=False)


def dashboard_row(totals: DataFrame, lo: int = 0, hi: int = 59) -> DataFrame:
    """Selectable bounds of the whole table and the KPIs of the selection, from
    the totals per second."""
    sel = F.col("seconds_in_bucket").between(F.lit(lo), F.lit(hi))
    chosen = lambda name: F.sum(F.when(sel, F.col(name)))
    return totals.agg(
        F.min("seconds_in_bucket").alias("min_second"),
        F.max("seconds_in_bucket").alias("max_second"),
        F.coalesce(chosen("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.try_divide(chosen("sum_spread"), chosen("n_spread")).alias("avg_spread"),
        F.try_divide(chosen("sum_bid"), chosen("n_bid")).alias("avg_bid_price"),
        F.try_divide(chosen("sum_ask"), chosen("n_ask")).alias("avg_ask_price"),
    )


def explore_dashboard_job(
    spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 59, bins: int = 50, out_dir: str | None = None
) -> DataFrame:
    """All dashboard data for [lo, hi]: the returned row holds the selectable
    bounds and the KPIs; the spread histogram, spread per second, depth box
    statistics and regime volatility are written as tables beside it.

    The book is read three times, besides the clustering: for the totals per
    second, the bins of the histogram and the depths."""
    base = common.out_dir(spark, "dashboard", data_dir, out_dir)
    book = common.book(spark, data_dir)
    selected = seconds_range(book, lo, hi)
    totals = common.materialise(X.second_totals(book))
    of_range = seconds_range(totals, lo, hi)
    X.spread_histogram(selected, bins, of_range).write.mode("overwrite").parquet(f"{base}/spread_histogram")
    by_second = of_range.select("seconds_in_bucket", F.try_divide("sum_spread", "n_spread").alias("avg_spread"))
    by_second.orderBy("seconds_in_bucket").write.mode("overwrite").parquet(f"{base}/spread_by_second")
    X.liquidity_box(selected).write.mode("overwrite").parquet(f"{base}/liquidity_box")
    try:
        regimes = R.regime_volatility(session_clustering(spark, data_dir).assignments)
    except R.NoCompleteSessionError:
        regimes = spark.createDataFrame([], "cluster int, regime string, n_sessions bigint, avg_volatility double")
    regimes.write.mode("overwrite").parquet(f"{base}/regime_volatility")
    return dashboard_row(totals, lo, hi)
