"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quotelab.sources.paths import output_root

#: Folders of the tables written since the innermost `finished` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for `name` under the session's shared folder."""
    return output_root(spark, "text", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared folder and read it back.

    The result no longer depends on the tasks that computed it, so a lost
    executor costs a read instead of a recomputation. The folder stays, as the
    returned DataFrame reads it whenever it is evaluated, unless `finished`
    removes it.
    """
    path = new_folder(df.sparkSession, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, name: str, result: Callable[[], DataFrame]) -> DataFrame:
    """Write what `result()` returns, then remove the tables that were written on
    the way to it."""
    made: list[str] = []
    outer = _passing.set(made)
    try:
        found = written(result(), name)
        kept = made.pop()
    finally:
        _passing.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    if (passing := _passing.get()) is not None:
        passing.append(kept)
    return found
