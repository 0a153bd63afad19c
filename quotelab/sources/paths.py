"""Where tables are read from and where jobs keep their output.

Jobs write reports, quarantine tables, stream checkpoints and per-instrument
layouts under one shared folder. On a cluster that folder must be visible to
every executor, so it is taken from the session: `spark.checkpoint.dir`
(the folder the cluster names for reliable checkpoints) or, when that is not
set, the SQL warehouse folder. No machine-local temporary folder is used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_SUBDIR = "quotelab"


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` in a folder holding one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_base(spark: SparkSession) -> str:
    """The shared folder configured on the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def output_root(spark: SparkSession, *parts: str) -> str:
    """A folder for job output under the shared base, e.g.
    `output_root(spark, "reports", "volatility")`."""
    return "/".join([shared_base(spark), OUTPUT_SUBDIR, *parts])


def source_tag(path: str) -> str:
    """A short stable tag for an input path, so that output derived from
    different inputs never shares a folder (streams resume per source)."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable: point the SparkContext at the
    configured checkpoint folder when it has none yet, and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = "/".join([shared_base(spark), OUTPUT_SUBDIR, "checkpoints"])
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
