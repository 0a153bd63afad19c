"""Results stay readable after other runs, and clusterings are reproducible."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quotelab.operators import regimes as R
from quotelab.plans import explore, loading
from quotelab.plans import regimes as jobs


@pytest.mark.parametrize("job", [loading.rejected_quotes_job, loading.book_by_stock_folders_job])
def test_results_survive_a_run_on_another_input(spark, data_root, job):
    first = job(spark, os.path.join(data_root, "sf0.001"))
    n = first.count()
    second = job(spark, os.path.join(data_root, "odd"))
    assert second.count() > 0 and first.count() == n


def test_stored_centres_give_the_regimes_again(spark, sf001):
    centres = jobs.regime_centres_job(spark, sf001).orderBy("cluster").collect()
    assert [row.regime for row in centres] == ["Calm", "Active", "Stress"]
    for row in jobs.session_regimes_job(spark, sf001).collect():
        apart = [sum((row[c] - centre[c]) ** 2 for c in R.FEATURES) for centre in centres]
        assert row.cluster == apart.index(min(apart))


def test_refinement_that_does_not_end_is_an_error(spark):
    rows = spark.range(40).select(*[(F.col("id") * F.col("id")).cast("double").alias(c) for c in R.FEATURES])
    with pytest.raises(RuntimeError, match="still change"):
        R._refine(rows, list(R.FEATURES), [(0.0, 0.0, 0.0), (1.0, 1.0, 1.0)], 2, max_steps=1)


def test_dashboard_tables_equal_their_own_jobs(spark, sf001, scratch):
    base = f"{scratch}/dashboard"
    explore.explore_dashboard_job(spark, sf001, out_dir=base)
    jobs_of = {
        "spread_histogram": explore.spread_histogram_job,
        "spread_by_second": explore.spread_by_second_job,
        "liquidity_box": explore.liquidity_box_job,
        "regime_volatility": jobs.regime_volatility_job,
    }
    for name, job in jobs_of.items():
        expected = job(spark, sf001)
        got = spark.read.parquet(f"{base}/{name}").select(expected.columns)
        for a, b in zip(sorted(map(tuple, got.collect())), sorted(map(tuple, expected.collect())), strict=True):
            assert a == pytest.approx(b)
