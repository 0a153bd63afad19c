"""Helpers shared by the jobs: table locations and materialising small results.

A job reads its tables from a data folder holding one Parquet file per
table (`book_snapshots`, `solo_book`, `instruments`, `sessions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelab.sources.book import read_book, read_solo_book, read_table
from quotelab.sources.paths import ensure_checkpoint_dir, output_root, source_tag, table_path

BOOK = "book_snapshots"
SOLO_BOOK = "solo_book"
INSTRUMENTS = "instruments"
SESSIONS = "sessions"


def book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw multi-instrument book, checked and widened."""
    return read_book(spark, table_path(data_dir, BOOK))


def solo_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single-instrument export, widened and tagged with instrument 0."""
    return read_solo_book(spark, table_path(data_dir, SOLO_BOOK))


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, INSTRUMENTS))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, SESSIONS))


def out_dir(spark: SparkSession, job: str, data_dir: str, given: str | None = None) -> str:
    """The output folder of a job: `given`, or one under the shared folder that
    belongs to this input, so that jobs over other inputs leave it alone."""
    return given or output_root(spark, "jobs", job, source_tag(data_dir))


def materialise(df: DataFrame) -> DataFrame:
    """Compute a small result once and cut its lineage with a reliable
    checkpoint, so that writing a report and returning the result do not
    run the whole plan twice, and a lost executor does not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
