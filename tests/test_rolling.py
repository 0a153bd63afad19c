from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelab.operators import rolling as R
from quotelab.operators import summary as S
from quotelab.operators.quotes import clean_quotes
from tests import books


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


@pytest.mark.parametrize("chunk_seconds", [120, 1])
def test_rolling_matches_expected(spark, chunk_seconds):
    got = R.rolling_features(clean_quotes(books.book(spark)), chunk_seconds=chunk_seconds).collect()
    assert len(got) == len(books.ROLLING_EXPECTED)
    for r in got:
        exp = books.ROLLING_EXPECTED[r["seq"]]
        vals = (r["spread"], r["mid_price"], r["avg_spread_rolling"], r["avg_mid_price_rolling"],
                r["price_change"], r["volatility"])
        assert all(_close(a, b) for a, b in zip(vals, exp)), (r["seq"], vals, exp)


def _random_book(spark, n=600, seed=7):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for _ in range(n):
        seq += 1
        stock, t = rnd.choice([(1, 1), (1, 2), (2, 1), (3, 3)])
        sec = rnd.randrange(0, 30)
        bid = round(rnd.uniform(0.9, 1.1), 4)
        ask = round(bid + rnd.choice([0.0001, 0.0002, -0.0001]), 4)
        row = (seq, stock, t, sec, bid, ask, bid, ask, 1, 1)
        rows.append(row)
        for _ in range(rnd.choice([0, 0, 0, 1, 9])):  # repeated deliveries
            rows.append(row)
    return spark.createDataFrame(rows, books.BOOK_DDL)


@pytest.mark.parametrize("n,chunk_seconds", [(6, 120), (6, 7), (6, 1), (1, 3), (2, 1), (40, 2)])
def test_chunks_equal_plain_window(spark, n, chunk_seconds):
    df = clean_quotes(_random_book(spark))
    w = Window.partitionBy("stock_id", "time_id").orderBy("seconds_in_bucket", "seq")
    frame = w.rowsBetween(-(n - 1), 0)
    mid = (F.col("ask_price1") + F.col("bid_price1")) / 2
    plain = df.select(
        "seq", F.avg(F.col("ask_price1") - F.col("bid_price1")).over(frame), F.avg(mid).over(frame),
        F.lag(mid).over(w), mid - F.lag(mid).over(w), F.stddev_samp(mid).over(frame),
    )
    chunked = R.rolling_features(df, n, chunk_seconds=chunk_seconds).select("seq", *R.ROLLING_COLUMNS[2:])

    def canon(d):
        return sorted((tuple(None if x is None else round(x, 9) + 0.0 for x in r) for r in d.collect()), key=str)

    assert canon(chunked) == canon(plain)


def test_summaries_count_every_copy(spark):
    df = clean_quotes(_random_book(spark))
    found = S.stock_session_features(R.rolling_features(df, chunk_seconds=5)).collect()
    counts = {(r["stock_id"], r["time_id"]): r["count"] for r in df.groupBy("stock_id", "time_id").count().collect()}
    assert {(r["stock_id"], r["time_id"]): r["n_rows"] for r in found} == counts


def test_single_column_operators(spark):
    df = clean_quotes(books.book(spark))
    out = R.rolling_volatility(R.price_change(R.rolling_spread(df)))
    r = {x["seq"]: x for x in out.collect()}
    assert _close(r[7]["avg_spread_rolling"], 3.333333) and _close(r[7]["volatility"], 3.188521)
    assert r[10]["price_change"] == 2.0 and r[8]["price_change"] is None


def test_summaries_expected(spark):
    frame = R.rolling_features(clean_quotes(books.book(spark)))
    stocks = {r["stock_id"]: r for r in S.stock_summary(frame).collect()}
    assert _close(stocks[1]["mean_volatility"], 2.414214) and _close(stocks[1]["mean_price_change"], 3)
    assert _close(stocks[0]["mean_spread"], 2.17) and _close(stocks[0]["mean_volatility"], 1.578972)
    assert stocks[2]["mean_volatility"] is None and stocks[2]["mean_price_change"] is None
    top = S.top_volatile_stocks(S.stock_summary(frame)).collect()
    assert [r["stock_id"] for r in top] == [1, 0, 2] and [r["rank"] for r in top] == [1, 2, 3]
    sessions = {r["time_id"]: r for r in S.session_features(frame).collect()}
    assert _close(sessions[5]["mean_spread"], 2.47) and _close(sessions[5]["mean_volatility"], 1.808377)
    complete = {r["time_id"] for r in S.complete_sessions(S.session_features(frame)).collect()}
    assert complete == {5, 11}


def test_whole_series_take_one_window_step(spark):
    clean = _random_book(spark)
    whole = R.rolling_features(clean, chunk_seconds=None)
    assert whole._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
    cut = R.rolling_features(clean, chunk_seconds=30)
    assert whole.exceptAll(cut).count() == cut.exceptAll(whole).count() == 0
