"""Live jobs must end with the batch result, across stops and restarts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelab.operators import explore, rolling
from quotelab.operators import profile as P
from quotelab.operators import regimes as R
from quotelab.operators import summary as S
from quotelab.operators.quotes import clean_quotes
from quotelab.operators.rolling import rolling_features
from quotelab.operators.sampling import sample_n
from quotelab.plans import regimes as plans
from quotelab.sources.book import read_book
from quotelab.streaming import jobs, live, merged
from quotelab.streaming.live import StreamPaths

DELIVERIES = 4


def _canon(df, ndigits=9):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, ndigits) + 0.0 if isinstance(v, float) else v for v in r))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def book(spark, data_root):
    return read_book(spark, f"{data_root}/sf0.001/book_snapshots.parquet")


@pytest.fixture
def few_folders(monkeypatch):
    """One file a batch and a merge after every second batch, so that a short feed
    reaches three levels."""
    monkeypatch.setattr(merged, "FAN", 2)
    monkeypatch.setattr(live, "BATCH_BYTES", 1)


@pytest.fixture
def delivered(book, tmp_path, few_folders):
    """Run a live query while the feed grows: `delivered(query)` calls it after
    one and after all deliveries, the second time as a restart, and returns the
    last result. Every series has rows in every delivery."""

    def run(query):
        folder = str(tmp_path / "feed")
        for i in range(DELIVERIES):
            part = book.where(F.pmod(F.xxhash64("seq"), F.lit(DELIVERIES)) == i)
            part.coalesce(1).write.mode("append").parquet(folder)
            if i in (0, DELIVERIES - 1):
                found = query(folder, StreamPaths(str(tmp_path / "live")))
        return found

    return run


def test_ingest_resumes(spark, book, delivered):
    assert _canon(delivered(lambda feed, paths: live.ingest(spark, feed, paths))) == _canon(book)


@pytest.mark.parametrize(
    "query,plain",
    [
        (live.range_kpis, lambda book: explore.quote_kpis(book.where("seconds_in_bucket BETWEEN 0 AND 59"))),
        (live.updates_per_second, P.updates_per_second),
        (live.null_profile, P.null_profile),
        (live.market_overview, P.market_overview),
        (lambda *feed: live.sample_fixed_size(*feed, n=700), lambda book: sample_n(book, 700)),
    ],
    ids=["range_kpis", "updates_per_second", "null_profile", "market_overview", "sample_fixed_size"],
)
def test_aggregates_resume(spark, book, delivered, query, plain):
    expected = plain(book)
    found = delivered(lambda feed, paths: query(spark, feed, paths))
    assert set(expected.columns) <= set(found.columns)
    assert _canon(found.select(expected.columns)) == _canon(expected)


def test_depth_box_keeps_its_rank_error(spark, book, delivered):
    found = delivered(lambda feed, paths: live.liquidity_box(spark, feed, paths, 0, 599)).first()
    depth = np.sort([r[0] for r in book.selectExpr("bid_size1 + ask_size1 AS v").where("v IS NOT NULL").collect()])
    n = len(depth)
    assert found["n"] == n

    def off(value, share):
        """Distance of a value's rank from a share of all rows."""
        low, high = np.searchsorted(depth, value, "left"), np.searchsorted(depth, value, "right")
        assert high > low  # the value is one of the feed's
        return max(low - share * n, share * n - high, 0)

    assert all(off(found[c], share) <= 0.01 * n + 1 for c, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)))
    reach = 1.5 * (found["q3"] - found["q1"])
    low, high = found["q1"] - reach, found["q3"] + reach
    inside = depth[(depth >= low) & (depth <= high)]
    assert low <= found["whisker_lo"] and found["whisker_hi"] <= high
    assert (inside < found["whisker_lo"]).sum() <= 0.02 * n + 1
    assert (inside > found["whisker_hi"]).sum() <= 0.02 * n + 1
    assert abs(found["n_outliers"] - (n - len(inside))) <= 0.02 * n + 1


def test_live_results_without_rows(spark, book, tmp_path):
    nothing = str(tmp_path / "nothing")
    book.limit(0).write.parquet(nothing)
    box = live.liquidity_box(spark, nothing, StreamPaths(str(tmp_path / "box"))).first()
    assert box["n"] == box["n_outliers"] == 0 and tuple(box)[1:6] == (None,) * 5
    assert live.rolling_features(spark, nothing, StreamPaths(str(tmp_path / "rolling"))).count() == 0
    assert live.sample_fixed_size(spark, nothing, StreamPaths(str(tmp_path / "sample"))).count() == 0


@pytest.mark.parametrize(
    "query,plain",
    [
        (live.rolling_features, lambda rolled: rolled),
        (live.session_features, S.session_features),
        (
            live.top_volatile_stocks,
            lambda rolled: S.top_volatile_stocks(S.stock_summary(rolled)),
        ),
    ],
    ids=["rolling_features", "session_features", "top_volatile_stocks"],
)
def test_late_rows_revise_their_series(spark, book, delivered, query, plain):
    expected = plain(rolling_features(clean_quotes(book)))
    assert _canon(delivered(lambda feed, paths: query(spark, feed, paths))) == _canon(expected)


def test_a_late_row_rewrites_only_its_own_series(spark, book, tmp_path):
    feed, paths = str(tmp_path / "feed"), StreamPaths(str(tmp_path / "live"))
    clean = clean_quotes(book)
    late = clean.where("seconds_in_bucket > 100").orderBy("seq").limit(1)
    key = late.select("stock_id", "time_id").first()
    book.join(late.select("seq"), "seq", "left_anti").coalesce(1).write.parquet(feed)
    live.rolling_features(spark, feed, paths)
    late.coalesce(1).write.mode("append").parquet(feed)
    found = live.rolling_features(spark, feed, paths)
    second = spark.read.parquet(f"{paths.table('results')}/merge_level=0/merge_folder=1")
    assert {tuple(r) for r in second.select("stock_id", "time_id").distinct().collect()} == {tuple(key)}
    assert _canon(found) == _canon(rolling_features(clean))


@pytest.mark.parametrize(
    "query",
    [
        lambda *feed: live.regime_assignments(*feed, [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0)]),
        live.session_features,
        live.rolling_features,
        live.top_volatile_stocks,
    ],
)
def test_small_files_share_a_batch(spark, book, tmp_path, query):
    feed, paths = str(tmp_path / "feed"), StreamPaths(str(tmp_path / "live"))
    book.repartition(5).write.parquet(feed)
    query(spark, feed, paths)
    assert len([f for f in os.listdir(f"{paths.checkpoint}/commits") if f.isdigit()]) == 1


@pytest.mark.parametrize("longest,chunks", [(100_000, [None]), (1, [120])])
def test_only_long_series_are_cut_into_chunks(spark, book, tmp_path, monkeypatch, longest, chunks):
    used, rolled = [], rolling.rolling_features

    def noted(quotes, chunk_seconds=120):
        used.append(chunk_seconds)
        return rolled(quotes, chunk_seconds=chunk_seconds)

    monkeypatch.setattr(live, "WHOLE_SERIES", longest)
    monkeypatch.setattr(rolling, "rolling_features", noted)
    feed = str(tmp_path / "feed")
    book.coalesce(1).write.parquet(feed)
    found = live.session_features(spark, feed, StreamPaths(str(tmp_path / "live")))
    assert used[1:] == chunks  # the first call only finds the schema
    assert _canon(found) == _canon(S.session_features(rolled(clean_quotes(book))))


def test_a_batch_is_not_read_back_from_the_stored_quotes(spark, book, tmp_path, monkeypatch):
    read, rolled = [], rolling.rolling_features

    def noted(quotes, **options):
        read.append([r[0] for r in quotes.select(F.input_file_name()).distinct().collect()])
        return rolled(quotes, **options)

    monkeypatch.setattr(rolling, "rolling_features", noted)
    feed, paths = str(tmp_path / "feed"), StreamPaths(str(tmp_path / "live"))
    book.coalesce(1).write.parquet(feed)
    found = live.top_volatile_stocks(spark, feed, paths)
    assert read[1] and all("/feed/" in file for file in read[1])
    assert _canon(found) == _canon(S.top_volatile_stocks(S.stock_summary(rolled(clean_quotes(book)))))


def test_folders_do_not_grow_with_the_number_of_buckets(spark, book, tmp_path, monkeypatch):
    monkeypatch.setattr(merged, "PARTS", 4)
    feed, paths = str(tmp_path / "feed"), StreamPaths(str(tmp_path / "live"))
    many = book.limit(300).withColumn("time_id", F.col("seq"))
    many.coalesce(1).write.parquet(feed)
    assert _canon(live.rolling_features(spark, feed, paths)) == _canon(rolling_features(clean_quotes(many)))
    for table in ("quotes", "results"):
        assert len([d for d, _, files in os.walk(paths.table(table)) if any(f.endswith(".parquet") for f in files)]) <= 4


def test_regimes_follow_changed_features(spark, data_root, book, delivered):
    centres = plans.session_clustering(spark, f"{data_root}/sf0.001").centers
    found = delivered(lambda feed, paths: live.regime_assignments(spark, feed, paths, centres))
    features = S.complete_sessions(S.session_features(rolling_features(clean_quotes(book))))
    assert _canon(found) == _canon(R.label_regimes(features, centres))


def test_only_changed_buckets_are_assigned_again(spark, book, tmp_path):
    feed, paths = str(tmp_path / "feed"), StreamPaths(str(tmp_path / "live"))
    centres = [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0)]
    book.coalesce(1).write.parquet(feed)
    first = live.regime_assignments(spark, feed, paths, centres).collect()
    bucket = clean_quotes(book).select("stock_id", "time_id").first()
    # One row with a NaN price makes its bucket incomplete; one unusable row changes nothing.
    wrong = book.where(F.col("time_id") == bucket["time_id"]).where(F.col("stock_id") == bucket["stock_id"]).limit(1)
    unusable = book.where(F.col("time_id") != bucket["time_id"]).limit(1).withColumn("stock_id", F.lit(None).cast("bigint"))
    late = wrong.withColumn("bid_price1", F.lit(float("nan"))).withColumn("ask_price1", F.lit(1.0)).unionByName(unusable)
    late.coalesce(1).write.mode("append").parquet(feed)
    again = live.regime_assignments(spark, feed, paths, centres).collect()
    assert sorted(again) == sorted(r for r in first if r["time_id"] != bucket["time_id"])
    second = spark.read.parquet(f"{paths.table('regimes')}/merge_level=0/merge_folder=1")
    assert [r["time_id"] for r in second.collect()] == [bucket["time_id"]]


def test_live_regime_job_keeps_its_centres(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", str(tmp_path / "regimes")
    found = _canon(jobs.stream_regime_assignments_job(spark, folder, root))
    assert found == _canon(jobs.stream_regime_assignments_job(spark, folder, root))
    assert found == _canon(plans.session_regimes_job(spark, folder))


def test_merged_tables_stay_few_folders(spark, tmp_path, few_folders):
    path = str(tmp_path / "table")
    rows = lambda i: spark.createDataFrame([(i % 3, i, i)], "key long, batch_id long, value long")
    table = merged.MergedTable(spark, path, rows(0).schema, merged.newest("key"))
    for i in range(12):
        if i in (3, 8):  # a batch that failed after writing something else runs again
            table.add(rows(99), i)
        table.add(rows(i), i)
        expected = {j % 3: j for j in range(i + 1)}
        assert {r["key"]: r["value"] for r in table.read(i + 1).collect()} == expected
    levels = [os.listdir(f"{path}/{level}") for level in os.listdir(path) if level.startswith("merge")]
    assert len(levels) == 4 and all(len([f for f in own if f.startswith("merge")]) == 1 for own in levels)


def test_source_without_required_column_is_rejected(spark, scratch):
    path = f"{scratch}/bad_feed"
    spark.createDataFrame([(1, 2)], "time_id bigint, seconds_in_bucket int").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError, match="bid_price1"):
        live.book_stream(spark, path)
