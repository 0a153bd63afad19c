"""The stages on real documents with a few made-up ones among them."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    text = docs.where("length(text) > 900 AND doc_id > 5").orderBy("doc_id").first().text
    # Made up for the test: copies of one text, and an address that is nobody's.
    rows = [(-5, text + " nobody@example.com"), (-4, text + " nobody@example.com"), (-3, text + "  nobody@example.com"), (-2, None), (-1, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "NULL AS lang", "NULL AS source", "length(text) AS n_chars")
    kept = docs.unionByName(made)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
    left = {row.doc_id: row.text for row in kept.collect()}
    assert len({-5, -4, -3} & left.keys()) == 1
    assert len(left) > 100
    assert not any("@example.com" in (text or "") for text in left.values())


def test_run_packs_what_is_kept(spark, data_root):
    rows = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} <= set(rows.columns)
    assert 0 < rows.select("doc_id").distinct().count() < 200
