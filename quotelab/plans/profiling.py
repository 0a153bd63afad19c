"""Profiling and descriptive-statistics jobs over the raw book."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import profile as P
from quotelab.operators.reports import as_text, fixed, report_lines, write_report
from quotelab.operators.sampling import sample_fraction, sample_n
from quotelab.plans import common
from quotelab.sources.book import BOOK_SCHEMA, read_by_stock, write_by_stock

MARKET_OVERVIEW_SQL = """
SELECT avg(ask_price1 - bid_price1) AS avg_spread1,
       avg(ask_price2 - bid_price2) AS avg_spread2,
       count(DISTINCT stock_id) AS unique_stocks,
       count(DISTINCT time_id) AS unique_times
FROM book_snapshots
"""

PROFILE_BOOK_SQL = """
SELECT count(*) AS total_rows,
       avg(ask_price1 - bid_price1) AS avg_spread1,
       avg(ask_price2 - bid_price2) AS avg_spread2,
       count(DISTINCT stock_id) AS unique_stocks,
       count(DISTINCT time_id) AS unique_times
FROM book_snapshots
"""

PROFILE_SOLO_BOOK_SQL = """
SELECT count(*) AS total_rows,
       avg(CAST(ask_price1 AS DOUBLE) - CAST(bid_price1 AS DOUBLE)) AS avg_spread1,
       avg(CAST(ask_price2 AS DOUBLE) - CAST(bid_price2 AS DOUBLE)) AS avg_spread2,
       CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS unique_stocks,
       count(DISTINCT time_id) AS unique_times
FROM solo_book
"""

ROW_COUNTS_SQL = """
SELECT count(*) AS total_rows, least(count(*), 1000000) AS analysed_rows FROM book_snapshots
"""

UPDATES_PER_SECOND_SQL = """
SELECT seconds_in_bucket, count(*) AS count FROM book_snapshots
GROUP BY seconds_in_bucket ORDER BY seconds_in_bucket
"""

SECONDS_BOUNDS_SQL = """
SELECT min(seconds_in_bucket) AS min_second, max(seconds_in_bucket) AS max_second FROM book_snapshots
"""

# One UNION ALL branch per column of the loaded book, with its SQL type name.
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) - count({f.name}) AS null_count FROM book_snapshots"
    for i, f in enumerate(BOOK_SCHEMA.fields)
)

DESCRIBE_FEATURES_SQL = """
WITH f AS (
  SELECT ask_price1 - bid_price1 AS spread_lvl1,
         ask_price2 - bid_price2 AS spread_lvl2,
         CAST(bid_size1 + ask_size1 AS DOUBLE) AS liquidity_lvl1,
         CAST(bid_size1 - ask_size1 AS DOUBLE) / NULLIF(bid_size1 + ask_size1, 0) AS order_imbalance
  FROM book_snapshots
), s AS (
  SELECT 'spread_lvl1' AS feature, count(spread_lvl1) AS count, avg(spread_lvl1) AS mean,
         stddev_samp(spread_lvl1) AS stddev, min(spread_lvl1) AS min, max(spread_lvl1) AS max FROM f
  UNION ALL
  SELECT 'spread_lvl2', count(spread_lvl2), avg(spread_lvl2), stddev_samp(spread_lvl2),
         min(spread_lvl2), max(spread_lvl2) FROM f
  UNION ALL
  SELECT 'liquidity_lvl1', count(liquidity_lvl1), avg(liquidity_lvl1), stddev_samp(liquidity_lvl1),
         min(liquidity_lvl1), max(liquidity_lvl1) FROM f
  UNION ALL
  SELECT 'order_imbalance', count(order_imbalance), avg(order_imbalance), stddev_samp(order_imbalance),
         min(order_imbalance), max(order_imbalance) FROM f
)
SELECT * FROM s
"""


def market_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spreads and exact distinct instruments and buckets of the raw book."""
    return P.market_overview(common.book(spark, data_dir))


def approx_market_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean spreads with sketch-based distinct counts."""
    return P.approx_market_overview(common.book(spark, data_dir))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the raw book, in one pass."""
    return P.null_profile(common.book(spark, data_dir))


def row_counts_job(spark: SparkSession, data_dir: str, cap: int = 1_000_000) -> DataFrame:
    """All rows, and the rows a profile capped at `cap` would analyse."""
    return P.row_counts(common.book(spark, data_dir), cap)


def describe_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact descriptive statistics of the quote features over the whole book."""
    return P.describe_features(P.with_quote_features(common.book(spark, data_dir)))


def updates_per_second_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book updates per offset in the bucket."""
    return P.updates_per_second(common.book(spark, data_dir))


def seconds_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offsets a dashboard user may select."""
    return P.seconds_bounds(common.book(spark, data_dir))


def _profile_report(overview: DataFrame, nulls: DataFrame, path: str) -> None:
    head = report_lines(
        overview.withColumn("_order", F.lit(0)),
        [
            ("total_rows", as_text("total_rows")),
            ("avg_spread1", as_text("avg_spread1")),
            ("avg_spread2", as_text("avg_spread2")),
            ("unique_stocks", as_text("unique_stocks")),
            ("unique_times", as_text("unique_times")),
        ],
        keys=["_order"],
        prefix="market: ",
    )
    body = nulls.select(
        F.col("position").alias("_order"),
        F.concat(F.lit("null "), F.col("column_name"), F.lit(" : "), F.col("null_count").cast("string")).alias("line"),
    )
    write_report(head.unionByName(body), path, ["_order"])


def profile_book_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile of the raw book: size, mean spreads, distinct instruments and
    buckets; the text report adds the NULL count of every column.

    All rows count (no sampling cap). Both results are one small pass each
    and are materialised once for the report and the returned row.
    """
    book = common.book(spark, data_dir)
    overview = common.materialise(P.overview(book))
    nulls = common.materialise(P.null_profile(book))
    _profile_report(overview, nulls, common.out_dir(spark, "profile_book", data_dir, out_dir))
    return overview


def profile_solo_book_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same profile for the single-instrument export, tagged with
    instrument 0 and widened to double before any arithmetic."""
    solo = common.solo_book(spark, data_dir)
    overview = common.materialise(P.overview(solo))
    nulls = common.materialise(P.null_profile(solo))
    _profile_report(overview, nulls, common.out_dir(spark, "profile_solo_book", data_dir, out_dir))
    return overview


STOCK_FOLDER_PROFILE_SQL = """
SELECT CAST(7 AS BIGINT) AS stock_id, count(*) AS total_rows,
       avg(ask_price1 - bid_price1) AS avg_spread1, avg(ask_price2 - bid_price2) AS avg_spread2,
       count(DISTINCT time_id) AS unique_times
FROM book_snapshots WHERE stock_id = 7
"""


def stock_folder_profile_job(
    spark: SparkSession, data_dir: str, stock_id: int = 7, layout: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Profile of one instrument, read from its own folder only. `layout` is a
    book with one folder per instrument; without it, one is written first. The
    text report adds the NULL count of every column."""
    base = common.out_dir(spark, "stock_folder_profile", data_dir, out_dir)
    if layout is None:
        layout = f"{base}/book"
        write_by_stock(common.book(spark, data_dir), layout)
    own = read_by_stock(spark, layout).where(F.col("stock_id") == stock_id)
    overview = common.materialise(P.overview(own))
    _profile_report(overview, common.materialise(P.null_profile(own)), f"{base}/report-{stock_id}")
    return overview.select(
        F.lit(stock_id).cast("bigint").alias("stock_id"), "total_rows", "avg_spread1", "avg_spread2", "unique_times"
    )


def sample_one_percent_job(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the raw book."""
    return sample_fraction(common.book(spark, data_dir), fraction, seed)


def sample_fixed_size_job(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of exactly min(n, rows) book rows."""
    return sample_n(common.book(spark, data_dir), n, seed)


def describe_book_job(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Descriptive statistics of a one-percent content-hash sample.

    The sample is drawn once and persisted for its three uses: the feature
    statistics (with the sample size), the update counts per second and the
    text report that holds both with the total row count.
    """
    book = common.book(spark, data_dir)
    sample = sample_fraction(book, fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = P.describe_features(P.with_quote_features(sample))
        sample_rows = sample.agg(F.count(F.lit(1))).scalar()
        described = common.materialise(
            stats.select("feature", sample_rows.alias("sample_rows"), "count", "mean", "stddev", "min", "max")
        )
        per_second = common.materialise(P.updates_per_second(sample))
    finally:
        sample.unpersist()
    total = common.materialise(P.row_counts(book).select("total_rows"))
    sampled = described.agg(F.max("sample_rows")).scalar()
    head = report_lines(
        total.select("total_rows", sampled.alias("sample_rows"), F.lit(0).alias("_o1"), F.lit(0).alias("_o2")),
        [("total_rows", as_text("total_rows")), ("sample_rows", as_text("sample_rows"))],
        keys=["_o1", "_o2"],
        prefix="rows: ",
    )
    feats = described.select(
        F.lit(1).alias("_o1"),
        F.when(F.col("feature") == "spread_lvl1", 0).when(F.col("feature") == "spread_lvl2", 1)
        .when(F.col("feature") == "liquidity_lvl1", 2).otherwise(3).alias("_o2"),
        F.concat_ws(
            " | ", F.col("feature"), as_text("count"), fixed("mean"), fixed("stddev"), fixed("min"), fixed("max")
        ).alias("line"),
    )
    seconds = per_second.select(
        F.lit(2).alias("_o1"),
        F.col("seconds_in_bucket").alias("_o2"),
        F.concat(F.lit("second="), as_text("seconds_in_bucket"), F.lit(" : "), as_text("count")).alias("line"),
    )
    write_report(
        head.select("_o1", "_o2", "line").unionByName(feats).unionByName(seconds),
        common.out_dir(spark, "describe_book", data_dir, out_dir),
        ["_o1", "_o2"],
    )
    return described
