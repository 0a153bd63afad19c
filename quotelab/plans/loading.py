"""Jobs that load, tag, lay out, clean and select book rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators.bars import minute_bars
from quotelab.operators.quotes import clean_quotes, quote_features, rejected_quotes, seconds_range
from quotelab.operators.sampling import head_rows
from quotelab.plans import common
from quotelab.sources.book import read_by_stock, write_by_stock

# SQL statements of the results (DuckDB dialect), over views named after the tables.
READ_BOOK_SQL = "SELECT * FROM book_snapshots"

TAG_SOLO_BOOK_SQL = """
SELECT 0 AS stock_id, CAST(time_id AS INTEGER) AS time_id,
       CAST(seconds_in_bucket AS INTEGER) AS seconds_in_bucket,
       CAST(bid_price1 AS DOUBLE) AS bid_price1, CAST(ask_price1 AS DOUBLE) AS ask_price1,
       CAST(bid_price2 AS DOUBLE) AS bid_price2, CAST(ask_price2 AS DOUBLE) AS ask_price2,
       CAST(bid_size1 AS BIGINT) AS bid_size1, CAST(ask_size1 AS BIGINT) AS ask_size1,
       CAST(bid_size2 AS BIGINT) AS bid_size2, CAST(ask_size2 AS BIGINT) AS ask_size2
FROM solo_book
"""

QUOTE_FEATURES_SQL = """
SELECT seq, stock_id, time_id, seconds_in_bucket,
       ask_price1 - bid_price1 AS spread_lvl1,
       ask_price2 - bid_price2 AS spread_lvl2,
       bid_size1 + ask_size1 AS liquidity_lvl1,
       CAST(bid_size1 - ask_size1 AS DOUBLE) / NULLIF(bid_size1 + ask_size1, 0) AS order_imbalance
FROM book_snapshots
"""

CLEAN_QUOTES_SQL = """
SELECT * FROM book_snapshots
WHERE stock_id IS NOT NULL AND bid_price1 > 0 AND ask_price1 > 0
"""

REJECTED_QUOTES_SQL = """
SELECT seq, stock_id, time_id, seconds_in_bucket, bid_price1, ask_price1,
       CASE WHEN stock_id IS NULL THEN 'missing_stock'
            WHEN bid_price1 IS NULL OR NOT (bid_price1 > 0) THEN 'bad_bid'
            ELSE 'bad_ask' END AS reason
FROM book_snapshots
WHERE NOT (stock_id IS NOT NULL AND COALESCE(bid_price1 > 0, FALSE) AND COALESCE(ask_price1 > 0, FALSE))
"""

SECONDS_RANGE_SQL = "SELECT * FROM book_snapshots WHERE seconds_in_bucket BETWEEN 0 AND 59"


def read_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw book with a checked, widened schema; every row kept."""
    return common.book(spark, data_dir)


def tag_solo_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single-instrument export widened and tagged with instrument 0."""
    return common.solo_book(spark, data_dir)


def book_by_stock_folders_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the book as one folder per instrument (replacing earlier output)
    and read it back; a filter on `stock_id` then reads only its folder."""
    path = common.out_dir(spark, "book_by_stock", data_dir, out_dir)
    write_by_stock(common.book(spark, data_dir), path)
    return read_by_stock(spark, path)


def book_preview_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few rows of the raw book with all its columns."""
    return head_rows(common.book(spark, data_dir), n)


def quote_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spreads, depth and imbalance per raw snapshot."""
    return quote_features(common.book(spark, data_dir))


def clean_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots usable for rolling analysis."""
    return clean_quotes(common.book(spark, data_dir))


def rejected_quotes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshots that cleaning removes, with their reason. They are also written
    to a quarantine folder, which replaces the previous one of this input."""
    path = common.out_dir(spark, "quarantine", data_dir, out_dir)
    rejected = rejected_quotes(common.book(spark, data_dir))
    rejected.write.mode("overwrite").parquet(path)
    return rejected


def seconds_range_job(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 59) -> DataFrame:
    """Snapshots whose offset lies in [lo, hi]."""
    return seconds_range(common.book(spark, data_dir), lo, hi)


#: Bars of one minute over the cleaned book.
MINUTE_BARS_SQL = """
SELECT stock_id, time_id, (seconds_in_bucket // 60)::INT AS minute,
       arg_min((ask_price1 + bid_price1) / 2, (seconds_in_bucket, seq)) AS open,
       max((ask_price1 + bid_price1) / 2) AS high, min((ask_price1 + bid_price1) / 2) AS low,
       arg_max((ask_price1 + bid_price1) / 2, (seconds_in_bucket, seq)) AS close,
       avg(ask_price1 - bid_price1) AS avg_spread, count(*) AS n_updates
FROM book_snapshots
WHERE stock_id IS NOT NULL AND bid_price1 > 0 AND ask_price1 > 0
GROUP BY ALL
"""


def minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute price bars per instrument and bucket."""
    return minute_bars(clean_quotes(common.book(spark, data_dir)))
