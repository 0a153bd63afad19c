"""Data-quality jobs: the book checked against its reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import quality as Q
from quotelab.operators.quotes import clean_quotes
from quotelab.operators.revisions import feature_revisions
from quotelab.plans import common

BOOK_VALIDATION_SUMMARY_SQL = """
SELECT count(*) AS total_rows,
       count(*) - count(DISTINCT seq) AS repeated_rows,
       count(*) FILTER (WHERE stock_id IS NULL) AS missing_stock,
       count(*) FILTER (WHERE bid_price1 IS NULL OR NOT (bid_price1 > 0)) AS bad_bid,
       count(*) FILTER (WHERE ask_price1 IS NULL OR NOT (ask_price1 > 0)) AS bad_ask,
       count(*) FILTER (WHERE bid_price1 > 0 AND ask_price1 > 0 AND ask_price1 < bid_price1) AS crossed,
       count(*) FILTER (WHERE bid_size1 = 0 AND ask_size1 = 0) AS zero_depth,
       count(*) FILTER (WHERE bid_price2 IS NULL OR ask_price2 IS NULL) AS missing_level2,
       count(*) FILTER (WHERE isnan(bid_price1) OR isnan(ask_price1) OR isnan(bid_price2)
                        OR isnan(ask_price2)) AS nan_price,
       count(*) FILTER (WHERE stock_id IS NOT NULL
                        AND stock_id NOT IN (SELECT stock_id FROM instruments)) AS unknown_stock,
       count(*) FILTER (WHERE time_id NOT IN (SELECT time_id FROM sessions)) AS unknown_session
FROM book_snapshots
"""

UNKNOWN_STOCKS_SQL = """
SELECT stock_id, count(*) AS n_rows, min(received_at) AS first_received, max(received_at) AS last_received
FROM book_snapshots
WHERE stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM instruments)
GROUP BY stock_id
"""

LATE_SNAPSHOTS_BY_SESSION_SQL = """
SELECT b.time_id, count(*) AS n_rows,
       count(*) FILTER (WHERE b.received_at > s.ends_at) AS n_late,
       max(epoch_us(b.received_at) - epoch_us(s.ends_at)) FILTER (WHERE b.received_at > s.ends_at)
         / 1000000.0 AS max_delay_seconds
FROM book_snapshots b JOIN sessions s ON b.time_id = s.time_id
GROUP BY b.time_id
"""


def book_validation_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality counts of the raw book."""
    return Q.book_validation_summary(
        common.book(spark, data_dir), common.instruments(spark, data_dir), common.sessions(spark, data_dir)
    )


def unknown_stocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted instruments missing from the reference data."""
    return Q.unknown_stocks(common.book(spark, data_dir), common.instruments(spark, data_dir))


def late_snapshots_by_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogued bucket, snapshots that reached the feed after it ended."""
    return Q.late_snapshots_by_session(common.book(spark, data_dir), common.sessions(spark, data_dir))


#: The rolling features of two books: all clean quotes, and those received in time.
LATE_FEATURE_REVISIONS_SQL = """
WITH clean AS (
  SELECT b.*, b.received_at > s.ends_at AS late
  FROM book_snapshots b JOIN sessions s ON b.time_id = s.time_id
  WHERE b.stock_id IS NOT NULL AND b.bid_price1 > 0 AND b.ask_price1 > 0
),
states AS (
  SELECT 'final' AS state, * FROM clean UNION ALL SELECT 'known', * FROM clean WHERE NOT late
),
rolled AS (
  SELECT state, time_id,
         avg(ask_price1 - bid_price1) OVER w6 AS spread,
         stddev_samp((ask_price1 + bid_price1) / 2) OVER w6 AS volatility,
         abs((ask_price1 + bid_price1) / 2 - lag((ask_price1 + bid_price1) / 2) OVER w) AS price_change
  FROM states
  WINDOW w AS (PARTITION BY state, stock_id, time_id ORDER BY seconds_in_bucket, seq),
         w6 AS (PARTITION BY state, stock_id, time_id ORDER BY seconds_in_bucket, seq
                ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT time_id, count(*) FILTER (state = 'final') - count(*) FILTER (state = 'known') AS late_rows,
       avg(spread) FILTER (state = 'known') AS known_spread,
       avg(volatility) FILTER (state = 'known') AS known_volatility,
       avg(price_change) FILTER (state = 'known') AS known_price_change,
       avg(spread) FILTER (state = 'final') AS final_spread,
       avg(volatility) FILTER (state = 'final') AS final_volatility,
       avg(price_change) FILTER (state = 'final') AS final_price_change
FROM rolled GROUP BY time_id
"""


def late_feature_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bucket's features as known when it ended, next to the final ones."""
    return feature_revisions(clean_quotes(common.book(spark, data_dir)), common.sessions(spark, data_dir))
