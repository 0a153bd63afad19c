from __future__ import annotations

from pyspark.sql import functions as F

from quotelab.operators import explore as X
from quotelab.operators import profile as P
from quotelab.operators.quotes import seconds_range
from tests import books


def _close(a, b, tol=1e-6):
    return a is not None and abs(a - b) <= tol


def test_market_overview_and_counts(spark):
    df = books.book(spark)
    r = P.market_overview(df).first()
    assert _close(r["avg_spread1"], 5.666667) and _close(r["avg_spread2"], 7.714286)
    assert r["unique_stocks"] == 3 and r["unique_times"] == 4
    rc = P.row_counts(df, cap=10).first()
    assert (rc["total_rows"], rc["analysed_rows"]) == (15, 10)


def test_null_profile(spark):
    df = books.book(spark).withColumn("extra", F.lit(float("nan")))
    rows = {r["column_name"]: r for r in P.null_profile(df).collect()}
    assert rows["ask_price2"]["null_count"] == 1 and rows["bid_size1"]["null_count"] == 1
    assert rows["seq"]["null_count"] == 0 and rows["extra"]["null_count"] == 0
    assert rows["seq"]["position"] == 1 and rows["stock_id"]["data_type"] == "int"


def test_describe_features(spark):
    stats = {r["feature"]: r for r in P.describe_features(P.with_quote_features(books.book(spark))).collect()}
    s1 = stats["spread_lvl1"]
    assert s1["count"] == 15 and _close(s1["mean"], 5.666667) and _close(s1["stddev"], 12.904410)
    assert s1["min"] == -1 and s1["max"] == 52
    assert stats["spread_lvl2"]["count"] == 14
    liq = stats["liquidity_lvl1"]
    assert liq["count"] == 14 and _close(liq["mean"], 100.714286) and liq["max"] == 1000
    imb = stats["order_imbalance"]
    assert imb["count"] == 13 and _close(imb["mean"], 0.038462) and _close(imb["stddev"], 0.403422)


def test_empty_input(spark):
    empty = books.book(spark).limit(0)
    r = P.market_overview(empty).first()
    assert r["avg_spread1"] is None and r["unique_stocks"] == 0
    assert all(r["null_count"] == 0 for r in P.null_profile(empty).collect())
    assert P.describe_features(P.with_quote_features(empty)).filter("count = 0").count() == 4
    k = X.quote_kpis(empty).first()
    assert k["n_rows"] == 0 and k["avg_spread"] is None
    assert X.spread_histogram(empty).count() == 0
    b = X.liquidity_box(empty).first()
    assert b["n"] == 0 and b["q1"] is None and b["n_outliers"] == 0


def test_updates_and_bounds(spark):
    df = books.book(spark)
    ups = {r["seconds_in_bucket"]: r["count"] for r in P.updates_per_second(df).collect()}
    assert ups[0] == 5 and ups[1] == 2 and ups[300] == 1 and sum(ups.values()) == 15
    b = P.seconds_bounds(df).first()
    assert (b["min_second"], b["max_second"]) == (0, 300)


def test_range_kpis(spark):
    r = X.quote_kpis(seconds_range(books.book(spark), 0, 59)).first()
    assert r["n_rows"] == 13 and _close(r["avg_spread"], 6.076923)
    assert _close(r["avg_bid_price"], 50.769231) and _close(r["avg_ask_price"], 56.846154)


def test_spread_histogram(spark):
    h = {r["bin"]: r for r in X.spread_histogram(seconds_range(books.book(spark), 0, 59)).collect()}
    assert {b: r["count"] for b, r in h.items()} == {0: 1, 2: 9, 4: 1, 6: 1, 49: 1}
    assert _close(h[0]["lo"], -1) and _close(h[49]["hi"], 52)
    const = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0)], "bid_price1 double, ask_price1 double")
    rows = X.spread_histogram(const).collect()
    assert len(rows) == 1 and rows[0]["bin"] == 0 and rows[0]["count"] == 2 and rows[0]["lo"] == rows[0]["hi"] == 1.0


def test_histogram_counts_sum_to_finite_rows(spark, sf001):
    from quotelab.sources.book import read_book
    df = read_book(spark, f"{sf001}/book_snapshots.parquet")
    finite = df.select((F.col("ask_price1") - F.col("bid_price1")).alias("x")).filter(
        F.col("x").isNotNull() & ~F.isnan("x")).count()
    total = X.spread_histogram(df).agg(F.sum("count")).first()[0]
    assert total == finite


def test_spread_by_second(spark):
    r = {x["seconds_in_bucket"]: x["avg_spread"] for x in X.spread_by_second(seconds_range(books.book(spark), 0, 59)).collect()}
    assert _close(r[0], 1.4) and _close(r[1], 27) and _close(r[5], 4) and _close(r[59], 6) and _close(r[2], 2)


def test_liquidity_box(spark):
    b = X.liquidity_box(seconds_range(books.book(spark), 0, 59)).first()
    assert b["n"] == 12 and (b["q1"], b["median"], b["q3"]) == (27.5, 35, 40)
    assert (b["whisker_lo"], b["whisker_hi"], b["n_outliers"]) == (20, 50, 2)
    a = X.liquidity_box(books.book(spark)).first()
    assert a["n"] == 14 and (a["q1"], a["median"], a["q3"]) == (22.5, 35, 40)
    assert (a["whisker_lo"], a["whisker_hi"], a["n_outliers"]) == (0, 60, 1)


def test_liquidity_box_approx_rank_error(spark, sf001):
    from quotelab.sources.book import read_book
    df = seconds_range(read_book(spark, f"{sf001}/book_snapshots.parquet"), 0, 59)
    approx = X.liquidity_box(df, exact=False).first()
    values = sorted(r[0] for r in df.select((F.col("bid_size1") + F.col("ask_size1")).alias("v"))
                    .filter("v is not null").collect())
    n = len(values)
    assert approx["n"] == n
    for p, q in ((0.25, approx["q1"]), (0.5, approx["median"]), (0.75, approx["q3"])):
        lo = sum(1 for v in values if v < q)
        hi = sum(1 for v in values if v <= q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
