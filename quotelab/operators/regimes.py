"""Market regimes: K-Means clustering of bucket features.

The fit is MLlib's distributed K-Means (k-means|| start, Euclidean). Its
result is then refined with Lloyd steps written as DataFrame aggregations
until no assignment changes, so the returned partition is stable: every row
is at least as near the mean of its own cluster as to any other cluster's
mean, and no cluster is empty. Clusters are finally renumbered by ascending
mean volatility, which makes the numbering independent of MLlib's random
start, and named Calm, Active and Stress when there are exactly three.

Only the centres (k x 3 doubles) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isclose

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("mean_spread", "mean_volatility", "mean_price_change")
# Names of the three regimes, from calmest to most stressed.
REGIME_NAMES = ("Calm", "Active", "Stress")
# The fit input is hash-partitioned on its key into so many partitions and
# sorted within them, so that MLlib sees the same row order whatever the
# partitioning of the book and the settings of the session are.
FIT_PARTITIONS = 8
MAX_REFINE_STEPS = 100


class NoCompleteSessionError(ValueError):
    """Raised when there is nothing to cluster."""


@dataclass
class Clustering:
    """A fitted clustering: the MLlib model, the refined centres in final
    cluster order, and the rows with `cluster` and `regime` columns."""

    model: KMeansModel | None
    centers: list[tuple[float, ...]]
    assignments: DataFrame

    @property
    def k(self) -> int:
        return len(self.centers)


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES, output: str = "features") -> DataFrame:
    """Add the unscaled feature vector [mean_spread, mean_volatility,
    mean_price_change]."""
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def regime_name(cluster: Column, k: int) -> Column:
    """Calm, Active, Stress for exactly three clusters, else regime_<i>."""
    if k == len(REGIME_NAMES):
        return F.element_at(F.array(*[F.lit(n) for n in REGIME_NAMES]), cluster + 1)
    return F.concat(F.lit("regime_"), cluster.cast("string"))


def _sqdist(cols: Sequence[str], center: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for c, v in zip(cols, center):
        total = total + (F.col(c) - F.lit(float(v))) ** 2
    return total


def _nearest(cols: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (the first on ties)."""
    dists = [_sqdist(cols, c) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        best = F.when(dists[j] < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def _means(df: DataFrame, cols: Sequence[str], cluster: Column) -> dict[int, tuple[float, ...]]:
    rows = df.groupBy(cluster.alias("_k")).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {r["_k"]: tuple(float(r[c]) for c in cols) for r in rows}


def _farthest(df: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]]) -> tuple[float, ...]:
    """The row farthest from its nearest centre (a top-1, not a sort)."""
    far = (
        df.select(*cols, F.least(*[_sqdist(cols, c) for c in centers]).alias("_d"))
        .orderBy(F.desc("_d"), *cols)
        .first()
    )
    return tuple(float(far[c]) for c in cols)


def _refine(
    df: DataFrame, cols: Sequence[str], centers: list[tuple[float, ...]], k: int, max_steps: int = MAX_REFINE_STEPS
) -> list[tuple[float, ...]]:
    """Lloyd steps until the centres are the means of their own members,
    re-seeding any empty cluster at the row farthest from its centre. Raises
    RuntimeError if that takes more than `max_steps` steps."""
    while len(centers) < k:
        centers = centers + [_farthest(df, cols, centers)]
    for _ in range(max_steps):
        means = _means(df, cols, _nearest(cols, centers))
        if len(means) < len(centers):
            kept = [means[j] for j in sorted(means)]
            centers = kept + [_farthest(df, cols, kept)]
            continue
        new = [means[j] for j in range(len(centers))]
        # Means that differ by rounding only are those of the same members.
        if all(isclose(a, b, rel_tol=1e-12) for x, y in zip(new, centers) for a, b in zip(x, y)):
            return centers
        centers = new
    raise RuntimeError(f"the clusters still change after {max_steps} refinement steps")


def cluster_sessions(
    features: DataFrame,
    k: int = 3,
    seed: int = 42,
    tol: float = 1e-4,
    cols: Sequence[str] = FEATURES,
    key: Sequence[str] = ("time_id",),
    max_iter: int = 20,
    partitions: int = FIT_PARTITIONS,
) -> Clustering:
    """Cluster rows of `features` (one per bucket, or per instrument and
    bucket) into at most `k` regimes.

    Uses min(k, distinct feature vectors) clusters; equal vectors always
    share a cluster. The input is cached around the fit. Raises
    `NoCompleteSessionError` when there is no row.
    """
    cols = list(cols)
    prepared = (
        features.repartition(partitions, *key)
        .sortWithinPartitions(*key)
        .cache()
    )
    try:
        distinct = prepared.select(*cols).distinct().count()
        if distinct == 0:
            raise NoCompleteSessionError("no complete session to cluster")
        k_eff = min(k, distinct)
        if k_eff == 1:
            model = None
            centers = [next(iter(_means(prepared, cols, F.lit(0)).values()))]
        else:
            vectors = assemble_features(prepared, cols, "_features")
            model = KMeans(
                k=k_eff, seed=seed, tol=tol, maxIter=max_iter,
                featuresCol="_features", predictionCol="_cluster",
            ).fit(vectors)
            centers = [tuple(float(v) for v in c) for c in model.clusterCenters()]
        centers = _refine(prepared, cols, centers, k_eff)
    finally:
        prepared.unpersist()

    # Renumber by ascending mean volatility (ties by the other features).
    vol = cols.index("mean_volatility") if "mean_volatility" in cols else 0
    order = sorted(range(len(centers)), key=lambda j: (centers[j][vol], centers[j]))
    centers = [centers[j] for j in order]
    return Clustering(model=model, centers=centers, assignments=label_regimes(features, centers, cols))


def label_regimes(
    features: DataFrame, centers: Sequence[Sequence[float]], cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Add `cluster`, the number of the nearest centre, and its `regime` name."""
    labelled = features.withColumn("cluster", _nearest(cols, centers).cast("int"))
    return labelled.withColumn("regime", regime_name(F.col("cluster"), len(centers)))


def save_centres(
    spark: SparkSession, centers: Sequence[Sequence[float]], path: str, cols: Sequence[str] = FEATURES
) -> DataFrame:
    """Write the centres as a table, one row per regime, which replaces an
    earlier one, and return it. Other rows can be labelled from it later."""
    schema = ", ".join(["cluster int", *(f"{c} double" for c in cols)])
    rows = spark.createDataFrame([(i, *centre) for i, centre in enumerate(centers)], schema)
    rows = rows.select("cluster", regime_name(F.col("cluster"), len(centers)).alias("regime"), *cols)
    rows.coalesce(1).write.mode("overwrite").parquet(path)
    return rows


def saved_centres(spark: SparkSession, path: str, cols: Sequence[str] = FEATURES) -> list[tuple[float, ...]]:
    """The centres of a saved table, in the order of their clusters."""
    return [tuple(row[c] for c in cols) for row in spark.read.parquet(path).orderBy("cluster").collect()]


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Per cluster, ascending: `nb_sessions` and the unweighted means of the
    member features."""
    return (
        clustered.groupBy("cluster", "regime")
        .agg(
            F.count(F.lit(1)).alias("nb_sessions"),
            F.avg("mean_spread").alias("avg_spread"),
            F.avg("mean_volatility").alias("avg_volatility"),
            F.avg("mean_price_change").alias("avg_price_change"),
        )
        .orderBy("cluster")
    )


def regime_volatility(clustered: DataFrame) -> DataFrame:
    """Mean volatility of each regime, the numbers behind a regime chart."""
    return (
        clustered.groupBy("cluster", "regime")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.avg("mean_volatility").alias("avg_volatility"))
        .orderBy("cluster")
    )


def clustering_cost(clustering: Clustering, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Within-cluster sum of squared distances to the cluster means."""
    cols = list(cols)
    d = F.lit(0.0)
    for j, c in enumerate(clustering.centers):
        d = F.when(F.col("cluster") == j, _sqdist(cols, c)).otherwise(d)
    return clustering.assignments.agg(F.coalesce(F.sum(d), F.lit(0.0)).alias("cost"))
