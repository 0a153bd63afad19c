"""Tables that a stream adds to batch by batch, and that stay few files.

Each batch writes one folder. Once a level has `FAN` - 1 folders, the next
batch merges them with its own rows into one folder of the level above, as a
counter carries. So after n batches a table has at most FAN - 1 folders on each
of log(n) levels, and each row is written again at most once per level.

The number of batches tells which folders count, and a batch never writes one
that counts already. So a batch that failed half way can simply run again. The
folders of a level are used again after a merge, and Spark replaces their
content: a table that is read while its stream goes on may have to be read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAN = 8
LEVEL, FOLDER, PART = "merge_level", "merge_folder", "merge_part"
#: Folders over which the rows of a batch are spread in a table that is searched
#: by key. Their number doesn't grow with the number of keys.
PARTS = 64


def folders_after(batches: int) -> list[tuple[int, int]]:
    """(level, folder) of all folders that count after so many batches."""
    found, level = [], 0
    while batches:
        batches, taken = divmod(batches, FAN)
        found += [(level, folder) for folder in range(taken)]
        level += 1
    return found


class MergedTable:
    """A table whose rows of several batches `merge` turns into fewer rows with
    the same columns. Rows that are equal in the columns `by` lie in the same part
    of the table, so that `matching` finds them without reading the other parts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        by: Sequence[str] = (),
    ):
        self.spark, self.path, self.schema, self.merge, self.by = spark, path, schema, merge, list(by)

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(PART, F.pmod(F.hash(*self.by), F.lit(PARTS))) if self.by else rows

    def _placed(self, folders: list[tuple[int, int]]) -> DataFrame:
        """The rows of some folders, with their part."""
        if not folders:
            # The planner knows that nothing passes this filter, and runs no tasks.
            return self._with_part(self.spark.createDataFrame([], self.schema).where(F.lit(False)))
        places = [T.StructField(name, T.IntegerType()) for name in (LEVEL, FOLDER, *([PART] if self.by else []))]
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, *places])).parquet(self.path)
        place = F.col(LEVEL) * FAN + F.col(FOLDER)
        return rows.where(place.isin([level * FAN + folder for level, folder in folders])).drop(LEVEL, FOLDER)

    def _rows(self, folders: list[tuple[int, int]]) -> DataFrame:
        return self._placed(folders).select(self.schema.names)

    def read(self, batches: int) -> DataFrame:
        """The merged rows of the first `batches` batches."""
        folders = folders_after(batches)
        rows = self._rows(folders)
        return rows if len(folders) == 1 else self.merge(rows)  # one folder is merged already

    def matching(self, batches: int, keys: DataFrame) -> DataFrame:
        """The merged rows of the first `batches` batches that have one of the
        `keys` in their columns; the columns `by` are among those."""
        keys = self._with_part(keys)
        return self.merge(self._placed(folders_after(batches)).join(keys, keys.columns, "left_semi").select(self.schema.names))

    def parts(self, batches: int) -> DataFrame:
        """The same rows as they were written, not merged yet."""
        return self._rows(folders_after(batches))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of the batch that follows `batch_id` earlier ones."""
        after = folders_after(batch_id + 1)
        full = [place for place in folders_after(batch_id) if place not in after]
        level, folder = next(place for place in after if place not in folders_after(batch_id))
        rows = rows.select(self.schema.names)
        if full:
            rows = self.merge(self._rows(full).unionByName(rows))
        parts = [PART] if self.by else []
        if parts:
            rows = self._with_part(rows).hint("rebalance", PART)
        rows.write.mode("overwrite").partitionBy(*parts).parquet(f"{self.path}/{LEVEL}={level}/{FOLDER}={folder}")


def added_up(*by: str) -> Callable[[DataFrame], DataFrame]:
    """Merge partial sums and counts: add them up per value of `by`."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in by]).select(rows.columns)

    return merge


def newest(*keys: str, version: str = "batch_id") -> Callable[[DataFrame], DataFrame]:
    """Merge groups of rows that replace one another: of each key, only the rows
    with the greatest version stay."""

    def merge(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(*keys).agg(F.max(version).alias(version))
        return rows.join(latest, [*keys, version], "left_semi").select(rows.columns)

    return merge
