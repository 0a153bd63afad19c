"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per
distinct text ever seen. New documents are reduced to one row per digest,
joined to the index by a sort-merge anti-join that shuffles only the new side,
and what is new is appended. Running the same documents again adds nothing.

Two texts are equal when they differ only in white space (space and `\\t` to
`\\r`). A null text counts as empty, and all empty texts are equal. Of equal
texts, the one that came in the earliest batch stays; within a batch the one
with the most characters, then the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm.storage import new_folder, written

WHITE_SPACE = " \t\n\v\f\r"
BUCKETS = 64


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_chars of the text as it is, and the SHA-256 digest of the text
    without white space (32 bytes)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).cast("long").alias("n_chars"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, ""), 256)).alias("digest"),
    )


class DigestIndex:
    """Digests of all texts seen so far, kept at `path` in `buckets` buckets.

    An existing index is opened with the number of buckets it was made with.
    One writer at a time may add to it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path
        self.buckets = buckets
        self.table = "digest_index_" + "".join(c if c.isalnum() else "_" for c in path[-48:]).lower()
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        """digest and keep_id, the document that stays for it."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the digests that the index lacks; one row per digest."""
        unseen = groups.join(self.read().hint("merge"), "digest", "left_anti")
        unseen.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)

    def deduplicate(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add the documents and say for each whether it stays.

        Returns doc_id, keep_id, group_size (documents of this batch with the
        text), kept and digest, one row per document.
        """
        rows = written(text_digests(docs, id_col, text_col), "digests")
        best = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
        groups = rows.groupBy("digest").agg(best.alias("keep_id"), F.count("*").alias("group_size"))
        self.add(groups)
        # Both sides of the last join are plain tables, so that adaptive
        # execution can split the partition of a text with very many copies.
        sizes = groups.select("digest", "group_size")
        decided = written(sizes.join(self.read().hint("merge"), "digest"), "digest-groups")
        return rows.join(decided.hint("merge"), "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "digest",
        )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deduplicate one table on its own, with an index of its own."""
    spark = docs.sparkSession
    return DigestIndex(spark, new_folder(spark, "digest-index")).deduplicate(docs, id_col, text_col)
