"""Regime jobs: cluster buckets (or instrument-buckets) on their features.

The feature table has one row per bucket, so it is small next to the book;
it is checkpointed once, which cuts the lineage back to the book before the
iterative fit and lets every later result read the stored table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.operators import regimes as R
from quotelab.operators import summary as S
from quotelab.operators.reports import regime_lines, write_report
from quotelab.plans import common
from quotelab.plans.volatility import _frame


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpointed complete bucket features."""
    return common.materialise(S.complete_sessions(S.session_features(_frame(spark, data_dir))))


def session_clustering(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> R.Clustering:
    return R.cluster_sessions(complete_features(spark, data_dir), k=k, seed=seed)


def session_regimes_job(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Each complete bucket with its features, cluster and regime name."""
    c = session_clustering(spark, data_dir, k, seed)
    return c.assignments.select(
        "time_id", "mean_spread", "mean_volatility", "mean_price_change", "cluster", "regime"
    )


def regime_centres_job(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """The centres of the clustering, one row per regime, also written as a
    table that replaces the previous one. Sending each bucket to its nearest
    centre gives the regimes again without another fit."""
    centres = session_clustering(spark, data_dir, k, seed).centers
    return R.save_centres(spark, centres, common.out_dir(spark, "regime_centres", data_dir, out_dir))


def regime_scoring_job(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """Regimes learned on all trading days but the latest, whose buckets are
    labelled from the saved centres without another fit.

    One row per complete bucket of the trading calendar; `is_new` marks those of
    the latest day. Raises `NoCompleteSessionError` if there is no earlier day.
    """
    path = common.out_dir(spark, "regime_scoring", data_dir, out_dir)
    calendar = common.sessions(spark, data_dir).select("time_id", "trade_date")
    dated = complete_features(spark, data_dir).join(calendar.where("trade_date IS NOT NULL"), "time_id")
    latest = dated.agg(F.max("trade_date")).first()[0]
    is_new = F.col("trade_date") == F.lit(latest).cast("date")
    R.save_centres(spark, R.cluster_sessions(dated.where(~is_new), k=k, seed=seed).centers, path)
    return R.label_regimes(dated, R.saved_centres(spark, path)).select(
        "time_id", "trade_date", is_new.alias("is_new"), *R.FEATURES, "cluster", "regime"
    )


def regime_clustering_job(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """The clustering job: profile of each regime (sessions and mean
    features), also written as a text report in cluster order."""
    c = session_clustering(spark, data_dir, k, seed)
    profile = common.materialise(
        R.cluster_profile(c.assignments).select(
            "cluster", "regime", "nb_sessions", "avg_spread", "avg_volatility", "avg_price_change"
        )
    )
    write_report(regime_lines(profile), common.out_dir(spark, "regime_report", data_dir, out_dir), ["cluster"])
    return profile


def regime_report_lines_job(
    spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """The regime profile rendered as report lines, written in cluster order."""
    profile = regime_clustering_job(spark, data_dir, k, seed, out_dir)
    return regime_lines(profile).select("cluster", "line")


def regime_volatility_job(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Mean volatility per regime, computed from the assignment."""
    c = session_clustering(spark, data_dir, k, seed)
    return R.regime_volatility(c.assignments).select("cluster", "regime", "n_sessions", "avg_volatility")


def stock_session_regimes_job(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Regimes of each instrument's buckets, clustered on their own features."""
    feats = common.materialise(
        S.complete_sessions(
            S.stock_session_features(_frame(spark, data_dir)),
            cols=("stock_id", "time_id", *S.METRICS),
        ).select("stock_id", "time_id", *S.METRICS)
    )
    c = R.cluster_sessions(feats, k=k, seed=seed, key=("stock_id", "time_id"))
    return c.assignments.select("stock_id", "time_id", "cluster", "regime")


def regime_k_scan_job(
    spark: SparkSession, data_dir: str, ks: Iterable[int] = range(2, 9), seed: int = 42
) -> DataFrame:
    """Within-cluster cost of stable bucket clusterings for each k."""
    feats = complete_features(spark, data_dir)
    rows = []
    for k in ks:
        c = R.cluster_sessions(feats, k=k, seed=seed)
        cost = R.clustering_cost(c).first()["cost"]
        rows.append((int(k), int(c.k), float(cost)))
    return spark.createDataFrame(rows, "k int, n_clusters int, cost double")


def regime_timeline_job(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Each complete bucket's regime placed on the trading calendar."""
    c = session_clustering(spark, data_dir, k, seed)
    cal = common.sessions(spark, data_dir).select("time_id", "trade_date", "starts_at")
    return c.assignments.join(cal, "time_id", "left").select(
        "time_id", "trade_date", "starts_at", "cluster", "regime"
    )

