"""Live jobs over the book feed of a data folder.

Each job keeps its checkpoint and tables under the shared output folder, in
a sub-folder named after the job and the feed path, so running a job again
resumes its stream (with no new input it only reads the tables back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelab.operators import regimes as R
from quotelab.plans.regimes import session_clustering
from quotelab.sources.paths import output_root, source_tag, table_path
from quotelab.streaming import live
from quotelab.streaming.live import StreamPaths

BOOK = "book_snapshots"


def _paths(spark: SparkSession, job: str, source: str, root: str | None) -> StreamPaths:
    return StreamPaths(root or output_root(spark, "streams", job, source_tag(source)))


def _series_paths(spark: SparkSession, job: str, source: str, root: str | None) -> StreamPaths:
    """Folders of a job that keeps quotes by series. The name tells how its tables
    are laid out, so that a job never resumes from tables of another layout."""
    return _paths(spark, f"{job}-parts", source, root)


def stream_book_ingest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the feed into a table, every delivered row exactly once."""
    source = table_path(data_dir, BOOK)
    return live.ingest(spark, source, _paths(spark, "ingest", source, root))


def stream_range_kpis_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live KPIs of seconds 0 to 59."""
    source = table_path(data_dir, BOOK)
    return live.range_kpis(spark, source, _paths(spark, "range_kpis", source, root))


def stream_updates_per_second_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running update counts per offset."""
    source = table_path(data_dir, BOOK)
    return live.updates_per_second(spark, source, _paths(spark, "updates_per_second", source, root))


def stream_null_profile_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running NULL counts per column."""
    source = table_path(data_dir, BOOK)
    return live.null_profile(spark, source, _paths(spark, "null_profile", source, root))


def stream_market_overview_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running market overview with exact distinct counts."""
    source = table_path(data_dir, BOOK)
    return live.market_overview(spark, source, _paths(spark, "market_overview", source, root))


def stream_rolling_features_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rolling features maintained from the feed."""
    source = table_path(data_dir, BOOK)
    return live.rolling_features(spark, source, _series_paths(spark, "rolling_features", source, root))


def stream_session_features_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bucket regime features maintained from the feed."""
    source = table_path(data_dir, BOOK)
    return live.session_features(spark, source, _series_paths(spark, "session_features", source, root))


def stream_top_volatile_stocks_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live top-ten volatility ranking maintained from the feed."""
    source = table_path(data_dir, BOOK)
    return live.top_volatile_stocks(spark, source, _series_paths(spark, "top_volatile_stocks", source, root))


def stream_liquidity_box_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live box statistics of depth in seconds 0 to 59."""
    source = table_path(data_dir, BOOK)
    return live.liquidity_box(spark, source, _paths(spark, "liquidity_box", source, root))


def stream_sample_fixed_size_job(
    spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 42, root: str | None = None
) -> DataFrame:
    """Live uniform sample of book rows."""
    source = table_path(data_dir, BOOK)
    return live.sample_fixed_size(spark, source, _paths(spark, f"sample-{n}-{seed}", source, root), n, seed)


def stream_regime_assignments_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live market regime of each bucket.

    The centres are fitted on the book before the stream first starts. They are
    saved with it, and stay the same whenever it resumes.
    """
    source = table_path(data_dir, BOOK)
    paths = _series_paths(spark, "regime_assignments", source, root)
    centres = paths.table("centres")
    if not live.exists(spark, f"{centres}/_SUCCESS"):
        R.save_centres(spark, session_clustering(spark, data_dir).centers, centres)
    return live.regime_assignments(spark, source, paths, R.saved_centres(spark, centres))
