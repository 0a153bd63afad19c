"""The curation job: from the raw feed to a table filed by trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators.curation import curated_snapshots, quarantined_snapshots
from quotelab.operators.reports import as_text, report_lines, write_report
from quotelab.plans import common

CURATED_BOOK_SQL = """
WITH usable AS (
  SELECT DISTINCT ON (seq) * FROM book_snapshots
  WHERE stock_id IS NOT NULL AND bid_price1 > 0 AND ask_price1 > 0
)
SELECT u.seq, u.stock_id, u.time_id, s.trade_date, u.* EXCLUDE (seq, stock_id, time_id)
FROM usable u LEFT JOIN sessions s ON u.time_id = s.time_id
"""


def curated_book_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each usable snapshot once, written with one folder per trading day.

    Unusable snapshots go to the folder `quarantine` with their reason. A text
    report counts delivered rows, repeats, quarantined and kept snapshots. A
    rerun replaces all three.
    """
    base = common.out_dir(spark, "curated_book", data_dir, out_dir)
    book = common.book(spark, data_dir)
    curated = curated_snapshots(book, common.sessions(spark, data_dir))
    curated.write.mode("overwrite").partitionBy("trade_date").parquet(f"{base}/book")
    quarantined_snapshots(book).write.mode("overwrite").parquet(f"{base}/quarantine")

    kept = spark.read.schema(curated.schema).parquet(f"{base}/book").select(curated.columns)
    count = F.count(F.lit(1))
    counts = book.agg(
        count.alias("delivered"),
        kept.agg(count).scalar().alias("kept"),
        spark.read.parquet(f"{base}/quarantine").agg(count).scalar().alias("quarantined"),
    ).withColumn("repeats", F.col("delivered") - F.col("kept") - F.col("quarantined"))
    fields = [(name, as_text(name)) for name in ("delivered", "repeats", "quarantined", "kept")]
    write_report(report_lines(counts, fields, ["delivered"], prefix="snapshots: "), f"{base}/report", ["delivered"])
    return kept
