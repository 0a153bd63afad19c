from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from quotelab.operators import quotes as Qo
from quotelab.sources.book import MissingColumnsError, conform_book, read_book, read_by_stock, write_by_stock
from tests import books


def test_quote_features_values(spark):
    rows = {r["seq"]: r for r in Qo.quote_features(books.book(spark)).collect()}
    assert rows[1]["spread_lvl1"] == 2.0 and rows[1]["spread_lvl2"] == 4.0
    assert rows[1]["liquidity_lvl1"] == 40 and rows[1]["order_imbalance"] == -0.5
    assert rows[4]["order_imbalance"] is None  # zero depth
    assert rows[5]["spread_lvl2"] is None  # NULL level-2 ask
    assert rows[15]["liquidity_lvl1"] is None and rows[15]["order_imbalance"] is None
    for r in rows.values():
        if r["order_imbalance"] is not None:
            assert -1.0 <= r["order_imbalance"] <= 1.0


def test_clean_and_rejected_partition_the_book(spark):
    df = books.book(spark).union(spark.createDataFrame(
        [(16, None, 5, 2, 1.0, 2.0, 1.0, 2.0, 1, 1), (17, 3, 5, 2, 1.0, None, 1.0, 2.0, 1, 1),
         (18, 3, 5, 2, -1.0, 2.0, 1.0, 2.0, 1, 1), (19, 3, 5, 2, float("nan"), 2.0, 1.0, 2.0, 1, 1)],
        books.BOOK_DDL))
    clean = {r["seq"] for r in Qo.clean_quotes(df).collect()}
    rejected = {r["seq"]: r["reason"] for r in Qo.rejected_quotes(df).collect()}
    assert rejected == {9: "bad_bid", 16: "missing_stock", 17: "bad_ask", 18: "bad_bid"}
    assert 19 in clean  # NaN compares above zero and passes
    assert 11 in clean  # crossed quotes stay
    assert clean.isdisjoint(rejected) and len(clean) + len(rejected) == df.count()
    assert 19 not in {r["seq"] for r in Qo.clean_quotes(df, drop_nan=True).collect()}
    assert Qo.clean_quotes(Qo.clean_quotes(df)).count() == len(clean)


def test_seconds_range_inclusive_and_empty(spark):
    df = books.book(spark)
    assert Qo.seconds_range(df, 0, 59).count() == 13
    assert Qo.seconds_range(df, 59, 0).count() == 0
    assert Qo.seconds_range(df, 1000, 2000).count() == 0


def test_missing_columns_are_named(spark):
    df = books.book(spark).drop("ask_price2", "bid_size1")
    with pytest.raises(MissingColumnsError) as err:
        conform_book(df)
    assert "ask_price2" in str(err.value) and "bid_size1" in str(err.value)


def test_widening_and_default_stock(spark):
    narrow = spark.createDataFrame(
        [(5, 1, 0.5, 0.75, 0.25, 1.0, 30000, 30000)],
        "time_id int, seconds_in_bucket smallint, bid_price1 float, ask_price1 float, "
        "bid_price2 float, ask_price2 float, bid_size1 smallint, ask_size1 smallint",
    )
    out = conform_book(narrow)
    types = dict(out.dtypes)
    assert types["stock_id"] == "int" and types["seconds_in_bucket"] == "int"
    assert types["bid_price1"] == "double" and types["bid_size1"] == "bigint"
    row = out.select("stock_id", (F.col("bid_size1") + F.col("ask_size1")).alias("liq")).first()
    assert row["stock_id"] == 0 and row["liq"] == 60000


def test_float_prices_widen_exactly(spark):
    narrow = spark.createDataFrame([(1, 0, 0.1, 0.3, 0.1, 0.3, 1, 1)],
                                   "time_id int, seconds_in_bucket int, bid_price1 float, ask_price1 float, "
                                   "bid_price2 float, ask_price2 float, bid_size1 int, ask_size1 int")
    got = conform_book(narrow).first()["bid_price1"]
    import numpy as np
    assert got == float(np.float32(0.1))


def test_extra_columns_pass_through(spark):
    df = books.book(spark).withColumn("note", F.lit("x"))
    assert "note" in conform_book(df).columns


def test_stock_folders_round_trip(spark, scratch):
    df = books.book(spark).withColumn("stock_id", F.col("stock_id").cast("bigint"))
    df = df.union(df.filter("seq <= 2")).union(spark.createDataFrame(
        [(20, None, 5, 9, 1.0, 2.0, 1.0, 2.0, 1, 1)], books.BOOK_DDL).withColumn(
            "stock_id", F.col("stock_id").cast("bigint")))
    path = f"{scratch}/by_stock"
    write_by_stock(df, path)
    write_by_stock(df, path)  # a second run replaces the first
    schema = df.schema
    back = read_by_stock(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    one = read_by_stock(spark, path, schema).filter(F.col("stock_id") == 1)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one.explain()
    assert "PartitionFilters: [isnotnull(stock_id" in plan.getvalue()
    assert one.count() == 3


def test_read_book_real_table(spark, sf001):
    df = read_book(spark, f"{sf001}/book_snapshots.parquet")
    assert df.columns[:4] == ["seq", "stock_id", "time_id", "seconds_in_bucket"]
    assert df.count() > 0
