"""Data-quality checks of the book against its reference data.

Counts per key are taken before the join with a reference table. Only late
snapshots need the bucket's end for every row, so there the book itself is
joined. The planner broadcasts a reference table only under its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.functions import quote_columns as qc


def book_validation_summary(book: DataFrame, instruments: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row of data-quality counts over all book rows.

    The conditions are counted per (stock_id, time_id) series straight from the
    scan, so only one row per task and series is shuffled. These rows meet the
    reference tables, to find unknown instruments and buckets, before the final
    sum. Distinct deliveries need a pass of their own, over `seq` alone.
    """
    prices = ["bid_price1", "ask_price1", "bid_price2", "ask_price2"]
    pos = (F.col("bid_price1") > 0) & (F.col("ask_price1") > 0)
    per_series = book.groupBy("stock_id", "time_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("stock_id").isNull()).alias("missing_stock"),
        F.count_if(qc.bad_price("bid_price1")).alias("bad_bid"),
        F.count_if(qc.bad_price("ask_price1")).alias("bad_ask"),
        F.count_if(pos & (F.col("ask_price1") < F.col("bid_price1"))).alias("crossed"),
        F.count_if((F.col("bid_size1") == 0) & (F.col("ask_size1") == 0)).alias("zero_depth"),
        F.count_if(F.col("bid_price2").isNull() | F.col("ask_price2").isNull()).alias("missing_level2"),
        F.count_if(F.greatest(*[F.isnan(c) for c in prices])).alias("nan_price"),
    )
    distinct_seq = book.agg(F.countDistinct("seq")).scalar()
    known_stock = instruments.select("stock_id").distinct().withColumn("_known_stock", F.lit(True))
    known_time = sessions.select("time_id").distinct().withColumn("_known_time", F.lit(True))
    tagged = per_series.join(known_stock, "stock_id", "left").join(known_time, "time_id", "left")
    counts = [
        "total_rows", "missing_stock", "bad_bid", "bad_ask", "crossed",
        "zero_depth", "missing_level2", "nan_price",
    ]
    out = tagged.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        distinct_seq.cast("bigint").alias("_distinct"),
        F.coalesce(
            F.sum(F.when(F.col("stock_id").isNotNull() & F.col("_known_stock").isNull(), F.col("total_rows"))),
            F.lit(0),
        ).cast("bigint").alias("unknown_stock"),
        F.coalesce(F.sum(F.when(F.col("_known_time").isNull(), F.col("total_rows"))), F.lit(0))
        .cast("bigint").alias("unknown_session"),
    )
    return out.select(
        "total_rows",
        (F.col("total_rows") - F.col("_distinct")).alias("repeated_rows"),
        "missing_stock", "bad_bid", "bad_ask", "crossed", "zero_depth",
        "missing_level2", "nan_price", "unknown_stock", "unknown_session",
    )


def unknown_stocks(book: DataFrame, instruments: DataFrame) -> DataFrame:
    """Instruments quoted in the book but absent from the reference data, with
    their row counts and first and last arrival times."""
    per_stock = (
        book.filter(F.col("stock_id").isNotNull())
        .groupBy("stock_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return per_stock.join(instruments.select("stock_id"), "stock_id", "left_anti")


def late_snapshots_by_session(book: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per catalogued bucket with book rows: `n_rows`, `n_late` (received after
    the bucket ended) and the largest delay in seconds among late rows."""
    ends = sessions.select("time_id", "ends_at")
    delay = (F.unix_micros("received_at") - F.unix_micros("ends_at")) / F.lit(1_000_000.0)
    late = F.col("received_at") > F.col("ends_at")
    return (
        book.select("time_id", "received_at")
        .join(ends, "time_id", "inner")
        .groupBy("time_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(late).cast("bigint").alias("n_late"),
            F.max(F.when(late, delay)).alias("max_delay_seconds"),
        )
    )


def label_instruments(ranked: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach ticker, name and sector to ranked instruments. Tickers are
    trimmed of surrounding white space and upper-cased; instruments missing
    from the reference data keep their row with NULL labels."""
    ref = instruments.select(
        "stock_id",
        F.upper(F.regexp_replace("symbol", r"^\s+|\s+$", "")).alias("symbol"),
        "name",
        "sector",
    )
    return ranked.join(ref, "stock_id", "left")
