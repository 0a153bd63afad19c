"""From raw documents to packed training sequences.

`STAGES` lists the steps in order. Each takes (spark, docs, data_dir), works on
all documents that the step before it kept, and returns the next documents with
the same columns; the last one returns packed pieces. `run` applies them to the
`documents` table, writing every step to the shared folder so that a lost
executor never costs more than the step it was working on.

Documents need distinct ids. One without an id can't be named as a duplicate
and is kept. Null and empty texts are one text, so at most one of them is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm import exact_dedup, jaccard_join, packing, pii, pu_quality, queries
from quotelab.llm.storage import written

GOOD_FROM = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below `GOOD_FROM`."""
    model = pu_quality.fit(docs, queries.labels(spark, data_dir))
    return docs.where(model.score("text") >= GOOD_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    copies = exact_dedup.exact_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four
    fifths of its five-word runs."""
    groups = jaccard_join.near_duplicates(docs.where("doc_id IS NOT NULL"), size=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    docs = docs.withColumn("text", pii.redact("text", pii.find_spans("text")))
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and their place in the training sequences."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
