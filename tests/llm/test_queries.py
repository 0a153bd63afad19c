"""The columns of the document queries against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelab.llm import byte_bpe, packing, queries


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, folder) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in queries.documents(spark, folder).collect()}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_encoded_documents(spark, folder, stored):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = set()
    for i, text in stored.items():
        ids = own.encode_ordinary(text)
        want.add((i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(text.encode())))
    assert {tuple(row) for row in queries.encoded_documents(spark, folder).collect()} == want


def test_exact_duplicates(spark, folder, stored):
    groups = defaultdict(list)
    for i, text in stored.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    want = set()
    for text, members in groups.items():
        keep = min(members)[1]
        want |= {(i, keep, len(members), i == keep, sha256(text.encode())) for _, i in members}
    assert {tuple(row) for row in queries.exact_duplicates(spark, folder).collect()} == want


def test_packed_documents(spark, folder, stored):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    want, size = set(), packing.CAPACITY
    for i, text in stored.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_TOKEN]
        for start in range(0, len(ids), size):
            own = np.array(ids[start : start + size], "<u4")
            want.add((i, start // size, start, len(own), zlib.crc32(own.tobytes())))
    found = queries.packed_documents(spark, folder)
    assert {tuple(row) for row in found.select("doc_id", "piece", "start", "length", "ids_crc32").collect()} == want


def test_counts_behind_the_rules(spark, folder, stored):
    found = {row.doc_id: row for row in queries.rule_verdicts(spark, folder).collect()}
    assert found.keys() == stored.keys()
    for i, text in stored.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({j + k for j, window in enumerate(windows) if times[window] > 1 for k in range(5)})
        row = found[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert (row.n_dup_lines, row.n_repeat_words) == (sum(lines.values()) - len(lines), repeated)
        assert row.base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
        assert not (row.base_failed and row.kept)


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.document_likelihoods, 10, 0), (queries.document_languages, 4, 2), (queries.document_quality, 3, 1)],
)
def test_held_out_documents(spark, folder, stored, query, folds, fold):
    found = {row.doc_id: row.held_out for row in query(spark, folder).select("doc_id", "held_out").collect()}
    assert found == {i: zlib.crc32(str(i).encode()) % folds == fold for i in stored}


def test_quality_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = queries.document_quality(spark, folder).where("held_out").join(queries.labels(spark, folder), "doc_id")
    right = {row.quality: row.right for row in found.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")
    ).collect()}
    assert right[0] >= 0.9 and right[1] >= 0.98
