"""The text operators applied to a folder of Parquet tables.

Most functions take (spark, data_dir), run one operator over the whole
`documents` table and return one row per document or piece. Others read the
`embeddings` or `pages`, or take conversations as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelab.llm import (
    byte_bpe,
    conversation_trie,
    exact_dedup,
    jaccard_join,
    language_id,
    lattice_lm,
    packing,
    pii,
    pu_quality,
    quality_rules,
    repeated_passages,
    url_reputation,
    whitening,
)
from quotelab.llm.sampling import fold
from quotelab.sources.paths import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    docs = documents(spark, data_dir).select("doc_id", byte_bpe.encode("text").alias("ids"))
    docs = docs.withColumn("decoded", byte_bpe.decode("ids"))
    return docs.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with the same text."""
    found = exact_dedup.exact_duplicates(documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; a tenth takes no part in learning."""
    return lattice_lm.score_documents(documents(spark, data_dir), fold("doc_id", 10) == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages; a quarter of the documents takes no part in fitting."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard_join.near_duplicates(documents(spark, data_dir), size=3, percent=90)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without passages that occur elsewhere."""
    found = repeated_passages.remove_repeats(documents(spark, data_dir))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packing.token_pieces(documents(spark, data_dir))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores; a third of the documents takes no part in fitting."""
    docs = documents(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    model = pu_quality.fit(docs.where(~held_out), labels(spark, data_dir).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of personal data by kind, and all spans as text."""
    found = documents(spark, data_dir).select("doc_id", pii.find_spans("text").alias("found"))
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(_joined(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept."""
    docs = documents(spark, data_dir)
    return quality_rules.judge(docs, quality_rules.fit(docs, labels(spark, data_dir)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of all embeddings, one row for each value."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    model = whitening.fit(vectors)
    found = vectors.where(model.fits("embedding")).select("vec_id", model.whiten("embedding").alias("found"))
    found = found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.lit(model.explained).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error(vectors)).cast("double").alias("identity_error"),
    )


#: Verdicts for hosts and the starts of their paths.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow, by rules and by the reputation of their hosts.

    The last number in the path of a url names the document made from the page.
    A page is bad if that document is labelled as toxic or of low quality.
    """
    marks = labels(spark, data_dir).groupBy("doc_id").agg(
        F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    number = F.regexp_extract(url_reputation.path_of("url"), r"([0-9]+)[^0-9]*$", 1).try_cast("long")
    pages = pages.withColumn("doc_id", number).join(marks, "doc_id", "left")
    judged = url_reputation.judge(pages, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The beginnings that conversations share, with a digest of those that end there."""
    tree = conversation_trie.shared_beginnings(turns, conversations)
    nodes = tree.nodes.join(conversation_trie.ends_digests(tree.ends), ["high", "low"], "left")
    return nodes.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
