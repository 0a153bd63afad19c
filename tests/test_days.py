"""Jobs that follow the trading calendar: curation, scoring of new days, late
revisions and the volatility forecast."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelab.operators import regimes as R
from quotelab.operators.curation import curated_snapshots
from quotelab.operators.forecast import split_features
from quotelab.operators.quotes import clean_quotes
from quotelab.operators.reports import read_report
from quotelab.operators.revisions import feature_revisions
from quotelab.operators.rolling import rolling_features
from quotelab.operators.summary import METRICS, session_features
from quotelab.plans import curation, forecasting
from quotelab.plans import regimes as jobs
from tests import books


def rows_of(df):
    return sorted((tuple(round(v, 12) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)


def folder_with(spark, scratch, name, source, book, sessions=None) -> str:
    """A data folder with a changed book, and perhaps a changed calendar."""
    folder = f"{scratch}/{name}"
    book.write.parquet(f"{folder}/book_snapshots.parquet")
    sessions = sessions if sessions is not None else spark.read.parquet(f"{source}/sessions.parquet")
    sessions.write.parquet(f"{folder}/sessions.parquet")
    return folder


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return spark.read.parquet(f"{sf001}/book_snapshots.parquet")


def test_snapshots_delivered_again_change_nothing(spark, sf001, scratch, feed):
    first = f"{scratch}/curated"
    expected = rows_of(curation.curated_book_job(spark, sf001, out_dir=first))
    twice = folder_with(spark, scratch, "twice", sf001, feed.union(feed).orderBy(F.rand(5)))
    # The second run replaces the output of the first.
    assert rows_of(curation.curated_book_job(spark, twice, out_dir=first)) == expected

    quarantine = spark.read.parquet(f"{first}/quarantine")
    distinct, delivered = feed.select("seq").distinct().count(), 2 * feed.count()
    assert distinct == len(expected) + quarantine.count()
    assert quarantine.groupBy("seq").count().where("count > 1").isEmpty()
    assert read_report(spark, f"{first}/report").first()["line"] == (
        f"snapshots: delivered={delivered} | repeats={delivered - distinct}"
        f" | quarantined={quarantine.count()} | kept={len(expected)}"
    )
    days = {row[0] for row in spark.read.parquet(f"{sf001}/sessions.parquet").select("trade_date").distinct().collect()}
    folders = {name for name in os.listdir(f"{first}/book") if name.startswith("trade_date=")}
    assert folders <= {f"trade_date={day}" for day in days} | {"trade_date=__HIVE_DEFAULT_PARTITION__"}
    assert len(folders) > 1


def test_curation_shuffles_the_book_once(spark, sf001, feed):
    sessions = spark.read.parquet(f"{sf001}/sessions.parquet")
    plan = curated_snapshots(feed, sessions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_new_days_never_change_the_regimes(spark, sf001, scratch, feed):
    found = jobs.regime_scoring_job(spark, sf001, out_dir=f"{scratch}/scoring").collect()
    centres = R.saved_centres(spark, f"{scratch}/scoring")
    latest = max(row.trade_date for row in found)
    assert {row.trade_date for row in found if row.is_new} == {latest}
    assert not any(row.trade_date == latest for row in found if not row.is_new)
    members = [[row for row in found if row.cluster == i and not row.is_new] for i in range(len(centres))]
    for own, centre in zip(members, centres):
        assert np.allclose(np.mean([[row[c] for c in R.FEATURES] for row in own], axis=0), centre, rtol=1e-9)
    for row in found:
        apart = [sum((row[c] - v) ** 2 for c, v in zip(R.FEATURES, centre)) for centre in centres]
        assert apart[row.cluster] <= min(apart) * (1 + 1e-9)
    assert [row[0] for row in spark.read.parquet(f"{scratch}/scoring").orderBy("cluster").select("regime").collect()] == [
        "Calm", "Active", "Stress",
    ]

    # Much wider quotes on the latest day: other features there, the same centres.
    new = [row.time_id for row in found if row.is_new]
    wild = feed.withColumn("ask_price1", F.when(F.col("time_id").isin(new), F.col("ask_price1") * 2).otherwise(F.col("ask_price1")))
    folder = folder_with(spark, scratch, "wild", sf001, wild)
    again = jobs.regime_scoring_job(spark, folder, out_dir=f"{scratch}/scoring-wild").collect()
    assert np.allclose(R.saved_centres(spark, f"{scratch}/scoring-wild"), centres, rtol=1e-12)
    regimes = {row.time_id: row.regime for row in found if not row.is_new}
    assert regimes == {row.time_id: row.regime for row in again if not row.is_new}
    assert {row.regime for row in again if row.is_new} == {"Stress"}


def test_scoring_and_forecast_need_an_earlier_day(spark, sf001, scratch, feed):
    sessions = spark.read.parquet(f"{sf001}/sessions.parquet").withColumn("trade_date", F.lit(date(2025, 1, 6)))
    folder = folder_with(spark, scratch, "one-day", sf001, feed, sessions)
    with pytest.raises(R.NoCompleteSessionError):
        jobs.regime_scoring_job(spark, folder)
    with pytest.raises(ValueError, match="earlier trading day"):
        forecasting.volatility_forecast_job(spark, folder)


def test_revisions_of_late_and_punctual_buckets(spark):
    end = datetime(2025, 1, 6, 14, 40)
    calendar = spark.createDataFrame([(5, end), (11, end), (16, end), (99, end)], "time_id int, ends_at timestamp")
    late = F.when((F.col("time_id") == 11) | F.col("seq").isin(3, 13), 1).otherwise(-1)
    quotes = clean_quotes(books.book(spark)).withColumn("received_at", F.lit(end) + late * F.lit(timedelta(minutes=1)))
    found = {row.time_id: row for row in feature_revisions(quotes, calendar).collect()}
    assert {i: row.late_rows for i, row in found.items()} == {5: 2, 11: 2, 16: 0}

    def features(rows):
        return {row.time_id: tuple(row)[1:] for row in session_features(rolling_features(rows)).collect()}

    known, final = features(quotes.where(~F.col("seq").isin(3, 13))), features(quotes)
    assert tuple(found[11])[2:5] == (None, None, None)
    assert tuple(found[16])[2:5] == tuple(found[16])[5:]
    assert tuple(found[5])[2:5] == pytest.approx(known[5])
    for i, row in found.items():
        assert [v for v in tuple(row)[5:] if v is not None] == pytest.approx([v for v in final[i] if v is not None])


def test_forecast_equals_least_squares_on_earlier_days(spark, sf001, scratch, feed):
    found = forecasting.volatility_forecast_job(spark, sf001, out_dir=f"{scratch}/forecast").collect()
    # Halves as series of their own, each by the plain features of its quotes.
    halves = [session_features(rolling_features(clean_quotes(feed).where(half)), ("stock_id", "time_id")).toPandas()
              for half in ("seconds_in_bucket < 300", "seconds_in_bucket >= 300")]
    pairs = halves[0].merge(halves[1][["stock_id", "time_id", "mean_volatility"]], on=["stock_id", "time_id"], suffixes=("", "_rest"))
    calendar = spark.read.parquet(f"{sf001}/sessions.parquet").select("time_id", "trade_date").toPandas()
    pairs = pairs.merge(calendar, on="time_id").dropna()
    is_new = pairs["trade_date"] == pairs["trade_date"].max()
    inputs = np.column_stack([np.ones(len(pairs)), pairs[list(METRICS)]])
    weights = np.linalg.lstsq(inputs[~is_new], pairs["mean_volatility_rest"][~is_new], rcond=None)[0]
    expected = dict(zip(zip(pairs["stock_id"], pairs["time_id"]), zip(pairs["mean_volatility_rest"], inputs @ weights, is_new)))
    expected = {key: value[:2] for key, value in expected.items() if value[2]}
    assert len(found) == len(expected) > 0
    for row in found:
        assert tuple(row)[2:] == pytest.approx(expected[row.stock_id, row.time_id], rel=1e-6)
    error = np.mean([abs(actual - predicted) for actual, predicted in expected.values()])
    assert f"mean_absolute_error={error:.9f}" in read_report(spark, f"{scratch}/forecast/report").first()["line"]


def test_one_sided_series_give_no_pair(spark):
    assert {(row.stock_id, row.time_id) for row in split_features(clean_quotes(books.book(spark))).collect()} == set()
    assert len(split_features(clean_quotes(books.book(spark)), 5).collect()) == 1
