"""Jobs without one exact result: estimates within their error, and regimes that
are stable partitions."""

from __future__ import annotations

from math import sqrt

import numpy as np
import pytest

from quotelab.operators import regimes as R
from quotelab.plans import profiling, volatility
from quotelab.plans import regimes as jobs


def test_approximate_overview_is_near_the_exact_one(spark, sf001):
    exact = profiling.market_overview_job(spark, sf001).first()
    found = profiling.approx_market_overview_job(spark, sf001).first()
    assert tuple(found)[:2] == pytest.approx(tuple(exact)[:2])
    for name in ("unique_stocks", "unique_times"):
        assert abs(found[name] - exact[name]) <= 0.05 * exact[name]


def test_sampled_statistics_are_near_those_of_the_book(spark, sf001):
    whole = {r.feature: r for r in profiling.describe_features_job(spark, sf001).collect()}
    rows = profiling.row_counts_job(spark, sf001).first()["total_rows"]
    found = profiling.describe_book_job(spark, sf001).collect()
    assert {r.feature for r in found} == set(whole) and len(found) == 4
    for r in found:
        own = whole[r.feature]
        for got, all_rows in ((r.sample_rows, rows), (r["count"], own["count"])):
            assert abs(got - 0.01 * all_rows) <= 5 * sqrt(0.01 * all_rows) + 5
        assert own["min"] <= r["min"] <= r["mean"] <= r["max"] <= own["max"]
        assert abs(r["mean"] - own["mean"]) <= 5 * own["stddev"] / sqrt(r["count"])


def distances(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the mean of each cluster."""
    means = np.array([points[clusters == i].mean(0) for i in range(clusters.max() + 1)])
    return ((points[:, None] - means) ** 2).sum(2)


def test_regimes_per_instrument_are_stable(spark, sf001):
    features = volatility.stock_session_features_job(spark, sf001).toPandas().dropna()
    found = jobs.stock_session_regimes_job(spark, sf001).toPandas()
    both = features.merge(found, on=["stock_id", "time_id"])
    assert len(both) == len(features) == len(found)
    points, clusters = both[list(R.FEATURES)].to_numpy(), both["cluster"].to_numpy()
    apart = distances(points, clusters)
    assert (apart[range(len(points)), clusters] <= apart.min(1) * (1 + 1e-9) + 1e-30).all()
    means = both.groupby("cluster")["mean_volatility"].mean()
    assert list(means.index) == [0, 1, 2] and means.is_monotonic_increasing
    assert set(zip(both["cluster"], both["regime"])) == set(enumerate(R.REGIME_NAMES))


def test_cost_falls_from_one_cluster_to_many(spark, data_root):
    folder = f"{data_root}/sf0.001"
    points = jobs.complete_features(spark, folder).select(*R.FEATURES).toPandas().to_numpy()
    one = ((points - points.mean(0)) ** 2).sum()
    found = jobs.regime_k_scan_job(spark, folder, ks=(2, 3)).collect()
    assert [(r.k, r.n_clusters) for r in found] == [(2, 2), (3, 3)]
    assert all(0 < r.cost < one for r in found)
    regimes = jobs.session_regimes_job(spark, folder).toPandas()
    own = distances(regimes[list(R.FEATURES)].to_numpy(), regimes["cluster"].to_numpy()).min(1).sum()
    assert found[1].cost == pytest.approx(own)


def test_timeline_places_every_regime(spark, sf001):
    calendar = {r.time_id: (r.trade_date, r.starts_at) for r in spark.read.parquet(f"{sf001}/sessions.parquet").collect()}
    expected = {r.time_id: (r.cluster, r.regime) for r in jobs.session_regimes_job(spark, sf001).collect()}
    found = jobs.regime_timeline_job(spark, sf001).collect()
    assert len(found) == len(expected)
    for r in found:
        assert (r.cluster, r.regime) == expected[r.time_id]
        assert (r.trade_date, r.starts_at) == calendar.get(r.time_id, (None, None))
