"""Passages that repeat and document likelihoods, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelab.llm import lattice_lm, repeated_passages


def kept_of(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    """By listing every string of `length` bytes."""
    data = {i: (text or "").encode() for i, text in texts.items()}
    places = defaultdict(list)
    for i, own in data.items():
        for at in range(len(own) - length + 1):
            places[own[at : at + length]].append((i, at))
    gone = {i: bytearray(len(own)) for i, own in data.items()}
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i][at : at + length] = b"\1" * length
    return {
        i: (len(own), sum(gone[i]), len(re.findall(b"\1+", gone[i])), bytes(b for b, g in zip(own, gone[i]) if not g))
        for i, own in data.items()
    }


def overlapping_texts() -> dict[int, str | None]:
    """Made-up texts that share passages of many lengths."""
    draw = random.Random(8)
    noise = lambda n: "".join(draw.choice("abcdefé ") for _ in range(n))
    passages = [noise(n) for n in (20, 39, 40, 41, 45, 80, 200)]
    texts: list[str | None] = [None, "", "short", "z" * 300, "ab" * 90, noise(400)]
    for _ in range(60):
        texts.append("".join(draw.choice([noise(draw.randint(0, 60)), draw.choice(passages)]) for _ in range(6)))
    for text in texts[-8:]:
        copy = list(text)
        for _ in range(3):
            copy[draw.randrange(len(copy))] = "X"
        texts += [text, "".join(copy)]
    return dict(enumerate(texts))


def test_suffixes_are_sorted():
    draw = random.Random(1)
    for letters in (b"ab", b"abcxyz", bytes(range(256)), b"a"):
        for _ in range(60):
            data = bytes(draw.choice(letters) for _ in range(draw.randint(1, 120)))
            order = repeated_passages.suffix_order(data, len(data)).tolist()
            assert order == sorted(range(len(data)), key=lambda i: data[i:])
            prefixes = repeated_passages.common_prefixes(data, np.array(order), 20)
            for (a, b), got in zip(pairwise(order), prefixes[1:]):
                same = next((n for n in range(20) if data[a : a + n + 1] != data[b : b + n + 1]), 20)
                assert got >= same if max(a, b) + got >= len(data) else got == same


@pytest.mark.parametrize("core", [20, 30])
def test_repeats_equal_those_of_all_strings(spark, core):
    texts = overlapping_texts()
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int")
    got = repeated_passages.remove_repeats(rows.repartition(3), length=40, core=core).collect()
    want = kept_of(texts, 40)
    assert len(got) == len(want)
    for row in got:
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == want[row.doc_id], texts[row.doc_id]


def test_passage_in_more_texts_than_one_task_sorts(spark, monkeypatch):
    draw = random.Random(6)
    noise = lambda n: "".join(draw.choice("abcdefghij ") for _ in range(n))
    passage = noise(42)
    texts = {i: noise(draw.randint(20, 40)) + passage + noise(draw.randint(20, 40)) for i in range(12_000)}
    sorted_together, sort_blocks = [], repeated_passages._sort_blocks

    def watched(blocks, length):
        per_anchor = blocks.groupBy("core").agg(F.sum(F.length("piece")).alias("n"))
        sorted_together.append(per_anchor.agg(F.max("n")).first()[0] or 0)
        return sort_blocks(blocks, length)

    monkeypatch.setattr(repeated_passages, "_sort_blocks", watched)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = repeated_passages.remove_repeats(rows, length=40, core=30).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in got} == kept_of(texts, 40)
    assert max(sorted_together) <= repeated_passages.BLOCK_BYTES


@pytest.mark.parametrize("core", [20, 30])
def test_repeats_compared_by_hash_equal_those_of_all_strings(spark, monkeypatch, core):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 0)
    test_repeats_equal_those_of_all_strings(spark, core)


def test_no_documents(no_docs):
    assert repeated_passages.remove_repeats(no_docs).count() == 0
    assert lattice_lm.score_documents(no_docs, F.lit(False)).count() == 0


def all_cuts(data: bytes, pieces: dict[bytes, float]) -> float:
    if not data:
        return 1.0
    return sum(np.exp(pieces[data[:n]]) * all_cuts(data[n:], pieces) for n in range(1, len(data) + 1) if data[:n] in pieces)


def test_word_probability_sums_over_all_cuts():
    pieces = {lattice_lm.SPACE_MARK: -1.0, lattice_lm.SPACE_MARK + b"a": -2.0, b"a": -1.5, b"b": -3.0, b"ab": -2.5, b"ba": -2.2}
    beginnings = {piece[:i] for piece in pieces for i in range(1, len(piece))}
    model = lattice_lm.PieceModel(pieces, -4.0)
    for word in (b"a", b"ab", b"abab", b"bbaab"):
        assert isclose(model.word_log10(word, beginnings), log10(all_cuts(lattice_lm.SPACE_MARK + word, pieces)))


def test_document_scores(docs, texts):
    rows = lattice_lm.score_documents(docs, F.col("doc_id") % 4 == 0).collect()
    words = {
        i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
        for i, text in texts.items()
    }
    counts = Counter(word for i, own in words.items() if i % 4 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        assert (row.n_tokens, row.train_tokens, row.held_out) == (len(own), total, row.doc_id % 4 == 0)
        assert row.n_known == sum(counts[word] > 0 for word in own)
        assert isclose(row.base_score, sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own), rel_tol=1e-9)
        assert row.score < 0
