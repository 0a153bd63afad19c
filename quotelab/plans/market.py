"""Market jobs: prices at common times, betas, and what quotes foretell.

The reports are tables that replace the previous ones of the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import market as M
from quotelab.operators.quotes import clean_quotes
from quotelab.plans import common

_CLEAN = "stock_id IS NOT NULL AND bid_price1 > 0 AND ask_price1 > 0"

DAILY_LIQUIDITY_SQL = f"""
WITH q AS (
  SELECT stock_id, time_id, ask_price1 - bid_price1 AS spread, bid_size1 + ask_size1 AS depth,
         COALESCE(lead(seconds_in_bucket) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
                  - seconds_in_bucket, 0) AS s
  FROM book_snapshots WHERE {_CLEAN}
)
SELECT trade_date, stock_id, CAST(sum(s) AS BIGINT) AS quoted_seconds,
       sum(spread * s) FILTER (s > 0) / NULLIF(sum(s), 0) AS avg_spread,
       sum(depth * s) FILTER (s > 0) / NULLIF(sum(s) FILTER (depth IS NOT NULL), 0) AS avg_depth
FROM q JOIN sessions USING (time_id)
GROUP BY trade_date, stock_id
"""

IMBALANCE_SIGNAL_SQL = f"""
WITH q AS (SELECT DISTINCT ON (seq) * FROM book_snapshots WHERE {_CLEAN}),
n AS (
  SELECT *, lead((ask_price1 + bid_price1) / 2) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, seq)
            - (ask_price1 + bid_price1) / 2 AS next_change
  FROM q
)
SELECT CAST(least(10 * bid_size1 // (bid_size1 + ask_size1), 9) AS INTEGER) AS band,
       count(*) AS n_quotes, avg(next_change) AS avg_next_change
FROM n
WHERE next_change IS NOT NULL AND bid_size1 >= 0 AND ask_size1 >= 0 AND bid_size1 + ask_size1 > 0
GROUP BY band
"""

ALIGNED_MID_PRICES_SQL = f"""
WITH q AS (SELECT *, (ask_price1 + bid_price1) / 2 AS mid_price FROM book_snapshots WHERE {_CLEAN}),
t AS (
  SELECT DISTINCT time_id, stock_id, CAST(s.range AS INTEGER) AS seconds_in_bucket
  FROM q CROSS JOIN range(0, 600, 10) s
)
SELECT t.time_id, t.seconds_in_bucket, t.stock_id,
       arg_max(mid_price, (q.seconds_in_bucket, q.seq)) AS mid_price,
       t.seconds_in_bucket - max(q.seconds_in_bucket) AS quote_age
FROM t JOIN q ON q.time_id = t.time_id AND q.stock_id = t.stock_id AND q.seconds_in_bucket <= t.seconds_in_bucket
GROUP BY t.time_id, t.seconds_in_bucket, t.stock_id
"""

MARKET_BETAS_SQL = f"""
WITH p AS ({ALIGNED_MID_PRICES_SQL}),
m AS (
  SELECT *, mid_price - lag(mid_price) OVER (PARTITION BY time_id, stock_id ORDER BY seconds_in_bucket) AS move FROM p
),
k AS (
  SELECT *, avg(move) OVER (PARTITION BY time_id, seconds_in_bucket) AS market FROM m WHERE isfinite(move)
)
SELECT stock_id, count(*) AS n_moves,
       CASE WHEN max(market) > min(market) THEN regr_slope(move, market) END AS beta,
       CASE WHEN max(market) > min(market) AND max(move) > min(move) THEN corr(move, market) END AS correlation
FROM k GROUP BY stock_id
"""


def _clean_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_quotes(common.book(spark, data_dir))


def _reported(report: DataFrame, job: str, data_dir: str, out_dir: str | None) -> DataFrame:
    """Write a report, and return it as written."""
    path = common.out_dir(report.sparkSession, job, data_dir, out_dir)
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def aligned_mid_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mid prices of all instruments every ten seconds."""
    return M.aligned_mid_prices(_clean_book(spark, data_dir))


def market_betas_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How strongly each instrument moves with the market, as a report."""
    return _reported(M.market_betas(aligned_mid_prices_job(spark, data_dir)), "market_betas", data_dir, out_dir)


def imbalance_signal_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean next price change for each band of order imbalance, as a report."""
    return _reported(M.imbalance_signal(_clean_book(spark, data_dir)), "imbalance_signal", data_dir, out_dir)


def daily_liquidity_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spread and depth per day and instrument, weighted by time, as a report."""
    found = M.daily_liquidity(_clean_book(spark, data_dir), common.sessions(spark, data_dir))
    return _reported(found, "daily_liquidity", data_dir, out_dir)
