"""Bounded, repeatable samples of rows on which small models are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo `folds`."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sampled_ids(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most `most` ids, the same ones whenever the rows are the same."""
    return rows.select(id_col).where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(most)


def rows_of(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The documents with the sampled ids, which are few enough to broadcast."""
    return docs.join(F.broadcast(ids), id_col, "left_semi")
