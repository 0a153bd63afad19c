"""Loading and laying out order-book tables.

The book is the only large input. `read_book` checks the required columns
from the Parquet footer before any row is read, then widens narrow types so
that later arithmetic is exact and cannot overflow: prices become double
(float -> double is exact) and sizes bigint. Everything else passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns every book must carry.
REQUIRED_COLUMNS = (
    "time_id",
    "seconds_in_bucket",
    "bid_price1",
    "ask_price1",
    "bid_price2",
    "ask_price2",
    "bid_size1",
    "ask_size1",
)
PRICE_COLUMNS = ("bid_price1", "ask_price1", "bid_price2", "ask_price2")
SIZE_COLUMNS = ("bid_size1", "ask_size1", "bid_size2", "ask_size2")

# Schema of the multi-instrument feed after loading; used to fix the schema of
# streams up front and to read partitioned layouts back with exact types.
BOOK_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("stock_id", T.LongType()),
        T.StructField("time_id", T.LongType()),
        T.StructField("seconds_in_bucket", T.IntegerType()),
        T.StructField("bid_price1", T.DoubleType()),
        T.StructField("ask_price1", T.DoubleType()),
        T.StructField("bid_price2", T.DoubleType()),
        T.StructField("ask_price2", T.DoubleType()),
        T.StructField("bid_size1", T.LongType()),
        T.StructField("ask_size1", T.LongType()),
        T.StructField("bid_size2", T.LongType()),
        T.StructField("ask_size2", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("quote_condition", T.StringType()),
    ]
)

_NARROW_INTS = (T.ByteType, T.ShortType)


class MissingColumnsError(ValueError):
    """Raised when a book lacks required columns; the message names each one."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("book is missing required column(s): " + ", ".join(missing))


def check_columns(schema: T.StructType, required=REQUIRED_COLUMNS) -> None:
    """Fail with the name of every required column absent from `schema`."""
    present = set(schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def conform_book(df: DataFrame, stock_id: int = 0) -> DataFrame:
    """Check and widen a book DataFrame.

    Prices become double and sizes bigint; bucket keys and offsets narrower
    than int become int. A missing `stock_id` is added as the constant
    `stock_id` (an int literal, first column); a present one is kept as is,
    NULLs included. Column order and all other columns are preserved.
    """
    check_columns(df.schema)
    out = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        if name in PRICE_COLUMNS and not isinstance(dtype, T.DoubleType):
            out.append(F.col(name).cast("double").alias(name))
        elif name in SIZE_COLUMNS and not isinstance(dtype, T.LongType):
            out.append(F.col(name).cast("bigint").alias(name))
        elif name in ("time_id", "seconds_in_bucket") and isinstance(dtype, _NARROW_INTS):
            out.append(F.col(name).cast("int").alias(name))
        else:
            out.append(F.col(name))
    if "stock_id" not in df.columns:
        out.insert(0, F.lit(int(stock_id)).alias("stock_id"))
    return df.select(*out)


def read_book(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet book with its stored schema, checked and widened.

    The column check uses only the footer schema, so a bad file fails before
    any row is decoded.
    """
    return conform_book(spark.read.parquet(path))


def tag_stock(df: DataFrame, stock_id: int = 0) -> DataFrame:
    """Give a single-instrument book a constant instrument key.

    A book that already has `stock_id` keeps its own values.
    """
    if "stock_id" in df.columns:
        return df
    return df.select(F.lit(int(stock_id)).alias("stock_id"), *df.columns)


def read_solo_book(spark: SparkSession, path: str, stock_id: int = 0) -> DataFrame:
    """Read a single-instrument export (no instrument column, narrow types),
    widen it and tag every row with `stock_id`."""
    return conform_book(spark.read.parquet(path), stock_id=stock_id)


def write_by_stock(df: DataFrame, path: str, spread_key: str | None = "seq") -> None:
    """Write a book as one folder per instrument, replacing earlier output.

    The rows are range-partitioned on (stock_id, spread key) first: a heavily
    quoted instrument is split over several balanced tasks, while small
    instruments share tasks, so each task writes few files and no task holds
    a hot instrument alone. Without a spread key a content hash plays its part.
    """
    if spread_key is not None and spread_key in df.columns:
        second = F.col(spread_key)
    else:
        second = F.xxhash64(*[F.col(c) for c in df.columns])
    (
        df.repartitionByRange(F.col("stock_id"), second)
        .write.mode("overwrite")
        .partitionBy("stock_id")
        .parquet(path)
    )


def read_by_stock(spark: SparkSession, path: str, schema: T.StructType = BOOK_SCHEMA) -> DataFrame:
    """Read a per-instrument folder layout back as a book.

    The instrument comes from the folder names (NULL from the default
    partition), typed by `schema`; a filter on `stock_id` prunes folders.
    Columns return in the order of `schema`.
    """
    df = spark.read.schema(schema).parquet(path)
    return conform_book(df.select(*[c for c in schema.fieldNames() if c in df.columns]))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a reference table (instruments, sessions) as stored."""
    return spark.read.parquet(path)
