from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from quotelab.operators import regimes as R
from quotelab.operators.reports import fixed, read_report, regime_lines, volatility_lines, write_report
from quotelab.operators.sampling import head_rows, sample_fraction, sample_n
from quotelab.sources.book import read_book
from tests import books


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_sample_fraction_is_content_decided(spark, sf001):
    df = read_book(spark, f"{sf001}/book_snapshots.parquet")
    a = sample_fraction(df, 0.01, 42)
    b = sample_fraction(df.repartition(7).orderBy(F.rand(3)), 0.01, 42)
    assert _rows(a) == _rows(b)
    n = df.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(0.01 * n) + 5
    # identical copies are kept or dropped together
    per_seq = a.groupBy("seq").count().join(df.groupBy("seq").count().withColumnRenamed("count", "all"), "seq")
    assert per_seq.filter("count != all").count() == 0


def test_sample_n_exact_and_reproducible(spark, sf001):
    df = read_book(spark, f"{sf001}/book_snapshots.parquet")
    a = sample_n(df, 1000, 42)
    assert a.count() == 1000
    assert _rows(a) == _rows(sample_n(df.repartition(5), 1000, 42))
    full = df.groupBy(*df.columns).count()
    got = a.groupBy(*df.columns).count().withColumnRenamed("count", "got")
    assert got.join(full, df.columns).filter("got > count").count() == 0
    assert sample_n(books.book(spark), 50, 42).count() == 15


def test_head_rows(spark):
    df = books.book(spark)
    assert head_rows(df, 5).count() == 5
    assert [r["seq"] for r in head_rows(df, 3, ["seq"]).collect()] == [1, 2, 3]


def test_clusters_recover_planted_groups(spark):
    c = R.cluster_sessions(books.session_table(spark))
    got = {r["time_id"]: (r["cluster"], r["regime"]) for r in c.assignments.collect()}
    assert got == {t: ((t - 1) // 3, ("Calm", "Active", "Stress")[(t - 1) // 3]) for t in range(1, 10)}
    prof = R.cluster_profile(c.assignments).collect()
    assert [r["nb_sessions"] for r in prof] == [3, 3, 3]
    vols = [r["avg_volatility"] for r in R.regime_volatility(c.assignments).collect()]
    assert vols == sorted(vols) and len(set(vols)) == 3


def test_cluster_partition_is_stable(spark, sf001):
    from quotelab.plans.regimes import complete_features
    data_dir = sf001
    feats = complete_features(spark, data_dir)
    c = R.cluster_sessions(feats, k=3)
    rows = c.assignments.collect()
    cols = list(R.FEATURES)
    means = {}
    for k in {r["cluster"] for r in rows}:
        members = [r for r in rows if r["cluster"] == k]
        means[k] = [sum(m[c_] for m in members) / len(members) for c_ in cols]
    for r in rows:
        d = {k: sum((r[c_] - m[i]) ** 2 for i, c_ in enumerate(cols)) for k, m in means.items()}
        assert d[r["cluster"]] <= min(d.values()) * (1 + 1e-9) + 1e-30
    assert sorted(means) == list(range(len(means)))


def test_fewer_distinct_vectors_than_k(spark):
    two = spark.createDataFrame([(1, 0.1, 0.1, 0.1), (2, 0.1, 0.1, 0.1), (3, 0.5, 0.5, 0.5)],
                                "time_id bigint, mean_spread double, mean_volatility double, mean_price_change double")
    c = R.cluster_sessions(two, k=3)
    got = {r["time_id"]: r["regime"] for r in c.assignments.collect()}
    assert got == {1: "regime_0", 2: "regime_0", 3: "regime_1"}


def test_no_session_raises(spark):
    empty = books.session_table(spark).limit(0)
    with pytest.raises(R.NoCompleteSessionError):
        R.cluster_sessions(empty)


def test_fixed_format(spark):
    df = spark.createDataFrame([(0.1234565,), (None,), (2.0,)], "x double")
    assert [r[0] for r in df.select(fixed("x")).collect()] == ["0.123457", "NULL", "2.000000"]


def test_report_round_trip(spark, scratch):
    ranked = spark.createDataFrame(
        [(i, 100 + i, 0.5 * i, None if i == 3 else 0.25 / i, 0.001 * i) for i in range(1, 11)],
        "rank int, stock_id bigint, mean_spread double, mean_volatility double, mean_price_change double",
    )
    lines = volatility_lines(ranked)
    path = f"{scratch}/report"
    write_report(lines, path, ["rank"])
    write_report(lines, path, ["rank"])
    back = [r["line"] for r in read_report(spark, path).collect()]
    assert back == [r["line"] for r in lines.orderBy("rank").collect()]
    assert "mean_volatility=NULL" in back[2]
    prof = spark.createDataFrame([(0, "Calm", 3, 0.1, 0.2, 0.3)],
                                 "cluster int, regime string, nb_sessions bigint, avg_spread double, "
                                 "avg_volatility double, avg_price_change double")
    assert regime_lines(prof).first()["line"] == (
        "- cluster=0 | regime=Calm | sessions=3 | spread=0.100000 | volatility=0.200000 | price_change=0.300000"
    )
