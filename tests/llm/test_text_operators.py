"""The text operators against plain Python versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelab.llm import byte_bpe, exact_dedup, language_id, packing, pii, pu_quality, quality_rules
from quotelab.llm.chunks import chunks
from quotelab.llm.storage import new_folder

SPACE = " \t\n\v\f\r"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_and_windows_of_a_batch(texts):
    got_words, got_windows, before = [], [], 0
    for chunk in chunks(pa.array(list(texts.values()), pa.string()), lower=True):
        raw = chunk.data.tobytes()
        got_words += [
            (before + int(t), raw[a:b].decode()) for t, a, b in zip(chunk.text_of, chunk.starts, chunk.ends)
        ]
        first, hashes = chunk.windows(3)
        got_windows += zip((before + chunk.text_of[first]).tolist(), hashes.tolist())
        before += len(chunk)
    assert got_words == [(i, w) for i, text in texts.items() for w in words_of(text)]
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    want = [
        (i, tuple(map(lower, words[j : j + 3])))
        for i, text in texts.items() for words in [words_of(text)] for j in range(len(words) - 2)
    ]
    assert [i for i, _ in got_windows] == [i for i, _ in want]
    pairs = {(h, w) for (_, h), (_, w) in zip(got_windows, want)}
    assert len(pairs) == len({h for h, _ in pairs}) == len({w for _, w in pairs})


def test_bpe_equals_the_public_library_and_decodes_exactly(docs, texts):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = docs.select("doc_id", byte_bpe.encode("text").alias("ids"))
    for i, ids, text in encoded.withColumn("decoded", byte_bpe.decode("ids")).collect():
        if len(texts[i] or "") < 100_000:  # the library's own time is quadratic in such a word
            assert np.frombuffer(ids, "<u4").tolist() == own.encode_ordinary(texts[i] or "")
        assert text == (texts[i] or "")


def test_bpe_transducer_on_random_bytes():
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, draw = byte_bpe.Encoder(ranks), random.Random(2)
    for letters in ("abethinosr", "aA1 .\n'", "éßñ日本👍 "):
        for _ in range(1500):
            text = "".join(draw.choice(letters) for _ in range(draw.randint(1, 50)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == own.encode_ordinary(text)


@pytest.mark.parametrize("kept", [30, 150_000])
def test_new_words_are_read_together(monkeypatch, kept):
    monkeypatch.setattr(byte_bpe, "MAX_PIECES", kept)
    monkeypatch.setattr(byte_bpe, "TOGETHER", 3_000)
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    # Made-up words of all lengths, with suffixes, digits and characters of several planes.
    word = lambda: "".join(draw.choices("aeinorstTHé日𝒳👍'5²_-\u00a0\x1c", k=draw.randint(1, 30)))
    made_up = [draw.choice([" ", "  ", "\n", " \n "]).join(word() for _ in range(200)) for _ in range(20)]
    encoder = byte_bpe.Encoder(ranks)
    for found, text in zip(encoder.encode_all([None, "", *made_up]), ["", "", *made_up], strict=True):
        assert np.frombuffer(found, "<u4").tolist() == own.encode_ordinary(text)
    assert len(encoder.machine.states) == 1  # no word needed states of its own


def test_decoding_keeps_characters_that_span_blocks():
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    ids = byte_bpe.Encoder(ranks).encode("👍🏽 日本語")
    blocks = [ids[i : i + 4] for i in range(0, len(ids), 4)]
    assert "".join(byte_bpe.Decoder(ranks).stream(blocks)) == "👍🏽 日本語"


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(c for c in text or "" if c not in SPACE)].append((-len(text or ""), i))
    got = {row.doc_id: row for row in exact_dedup.exact_duplicates(docs).collect()}
    assert got.keys() == texts.keys()
    for text, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            row = got[i]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), i == keep)
            assert bytes(row.digest) == hashlib.sha256(text.encode()).digest()


def test_digest_index_grows_by_unseen_texts_only(spark, docs, texts):
    path = new_folder(spark, "index-test")
    index = exact_dedup.DigestIndex(spark, path, 4)
    first = index.deduplicate(docs.where("doc_id % 2 = 0")).where("kept").count()
    assert index.read().count() == first
    again = exact_dedup.DigestIndex(spark, path, 4)
    kept_again = again.deduplicate(docs.where("doc_id % 2 = 0")).where("kept").count()
    assert (kept_again, again.read().count()) == (first, first)
    again.deduplicate(docs)
    distinct = {"".join(c for c in text or "" if c not in SPACE) for text in texts.values()}
    assert again.read().count() == len(distinct)


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert packing.pack(packing.token_pieces(no_docs)).count() == 0
    assert no_docs.select(byte_bpe.encode("text")).count() == 0
    model = language_id.fit(no_docs)
    assert no_docs.select(model.predict("text")).count() == 0
    labels = no_docs.selectExpr("doc_id", "1 AS quality")
    assert no_docs.select(pu_quality.fit(no_docs, labels).score("text")).count() == 0
    assert quality_rules.judge(no_docs, quality_rules.fit(no_docs, labels)).count() == 0


def test_full_memories_change_no_ids(monkeypatch, texts):
    monkeypatch.setattr(packing, "REMEMBERED", 20)
    monkeypatch.setattr(byte_bpe, "MAX_PIECES", 20)
    monkeypatch.setattr(byte_bpe, "MAX_STATES", 50)
    some = [text for text in texts.values() if len(text or "") < 5_000] * 2
    words = packing.WordTokenizer(packing.default_tokenizer_path())
    for text, ids in zip(some, words.encode(some), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_path())
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(ranks)
    for text in some:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == own.encode_ordinary(text or "")


def test_new_words_are_merged_together_as_the_tokenizer_would():
    rng = random.Random(5)
    # Made-up words of plain, accented and rarer characters.
    plain = [c for c in map(chr, range(33, 0x180)) if c.isprintable() and c != "'"]
    rare = [*plain, *"' \n\x0b\x85\xa0\u0301\u2019ΣİǅȺ１漢", "'s", "<|endoftext|>"]
    some = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for letters in (plain, rare, "abein") for _ in range(300)]
    some += ["a" * n for n in range(60)]
    words = packing.WordTokenizer(packing.default_tokenizer_path())
    for text, ids in zip(some, words.encode(some), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    words.remembered.clear()
    list(words.encode(["Unheardofly Wörtchen, 1234!"]))
    assert not words.remembered, "only rare characters need the tokenizer itself"


def test_packing_places_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_path())
    rows = packing.pack(packing.token_pieces(docs)).collect()
    ids, used = defaultdict(dict), defaultdict(list)
    for row in rows:
        assert len(row.ids) == 4 * row.length and 0 < row.length <= packing.CAPACITY
        assert row.start == row.piece * packing.CAPACITY
        ids[row.doc_id][row.piece] = np.frombuffer(row.ids, "<u4").tolist()
        used[row.sequence_id].append((row.offset, row.length))
    for i, text in texts.items():
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]
        assert sum((ids[i][piece] for piece in range(len(ids[i]))), []) == want
    for places in used.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    total = sum(row.length for row in rows)
    assert len(used) <= -(-total // packing.CAPACITY) + 2


def test_merging_rounds_fill_sequences(spark):
    draw = random.Random(1)
    lengths = [(i, draw.randint(1, 90)) for i in range(9000)]
    pieces = spark.createDataFrame(lengths, "doc_id long, length long").repartition(9)
    rows = packing.pack(pieces, capacity=100).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == lengths
    filled = Counter()
    for row in rows:
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 100
    together = packing.best_fit(np.array([length for _, length in lengths]), 100)
    assert len(filled) <= 1.02 * len(together)


@pytest.mark.parametrize("partitions", [1, 4])
def test_long_and_short_pieces_from_different_places_share_sequences(spark, partitions):
    length = F.when(F.col("doc_id") < 70_000, 51 + F.col("doc_id") % 47).otherwise(1 + F.col("doc_id") % 29)
    pieces = spark.range(0, 210_000, 1, partitions).toDF("doc_id").withColumn("length", length)
    lengths = np.array([row.length for row in pieces.select("length").collect()])
    used = packing.pack(pieces, capacity=100).select("sequence_id").distinct().count()
    assert used <= 1.02 * len(packing.best_fit(lengths, 100))


def luhn(digits: str) -> bool:
    turned = [int(d) for d in reversed(digits)]
    return sum(turned[::2] + [sum(divmod(2 * d, 10)) for d in turned[1::2]]) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The four plain kinds, by the patterns without any speed-up."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


@pytest.fixture(scope="module")
def private_texts() -> list[str | None]:
    """Made-up addresses and numbers; none belongs to anybody."""
    draw, made = random.Random(4), [None, "", "é 👍 a.b@c.example.com, x@y", "1" * 5_000, "1 " * 9_000, "a" * 5_000]
    made += ["a@b.com_x@y.org a@b@c.de @x.y +1 (407) 555-0101.", "4111 1111 1111 1111 and 4111-1111-1111-1112"]
    made += ["300.1.1.1 1.2.3.4.5.6.7.8 0001.002.3.4 99999999999999999999.1.1.1", "DE89 3704 0044 0532 0130 00, DE88370400440532013000"]
    made += ["her social security number: 078-05-1120", "part 078-05-1120 of the list"]
    for letters in ("a@.b-_+", "0123456789 -", "12.345", "+1 ()-.5"):
        made += ["".join(draw.choice(letters) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    return made


def test_personal_data_spans(spark, private_texts):
    rows = spark.createDataFrame(list(enumerate(private_texts)), "doc_id long, text string")
    for i, spans in rows.select("doc_id", pii.find_spans("text")).collect():
        got = [(s.kind, s.start, s.end) for s in spans]
        want = base_spans(private_texts[i] or "")
        assert [s for s in got if s[0] not in ("iban", "ssn")] == want, private_texts[i][:80]
        extra = [(private_texts[i] or "")[a:b] for kind, a, b in got if kind in ("iban", "ssn")]
        assert extra in ([], ["DE89 3704 0044 0532 0130 00"], ["078-05-1120"])
        assert extra == [] or "part" not in private_texts[i]


def test_redaction_joins_overlapping_spans(spark):
    text = "write to a.b@c.example.com or +1 407 555 0101, é 10.0.0.1"
    rows = spark.createDataFrame([(text,), (None,), ("clean",)], "text string")
    got = [row[0] for row in rows.select(pii.redact("text", pii.find_spans("text"))).collect()]
    assert got == ["write to [email] or [phone], é [ip]", None, "clean"]
    both = F.expr("array(named_struct('kind', 'a', 'start', 1L, 'end', 4L), named_struct('kind', 'b', 'start', 2L, 'end', 6L))")
    assert spark.range(1).select(pii.redact(F.lit("01234567"), both)).first()[0] == "0[a]67"


def test_rule_counts(docs, texts):
    for i, got in docs.select("doc_id", quality_rules.text_counts("text")).collect():
        text = texts[i] or ""
        words = words_of(text)
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j + k for j, window in enumerate(windows) if often[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert tuple(got) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated),
        )


def held_out_accuracy(rows, label, predicted) -> float:
    return sum(row[label] == row[predicted] for row in rows) / len(rows)


@pytest.fixture(scope="module")
def given(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    return read("documents"), read("labels")


def test_quality_models_on_held_out_labels(given):
    documents, labels = given
    held_out = F.col("doc_id") % 3 == 0
    known, tried = labels.where(~held_out), documents.join(labels.where(held_out), "doc_id").drop("n_words")
    learned = pu_quality.fit(documents.where(~held_out), known)
    rows = tried.select("quality", (learned.score("text") >= 0.5).cast("int").alias("guess")).collect()
    assert held_out_accuracy(rows, "quality", "guess") > 0.93
    verdicts = quality_rules.judge(tried, quality_rules.fit(documents.where(~held_out), known)).join(labels, "doc_id")
    rows = verdicts.where("n_words >= 10").select("quality", F.col("kept").cast("int").alias("guess")).collect()
    assert held_out_accuracy(rows, "quality", "guess") > 0.93


def test_languages_of_held_out_documents(given, docs, texts):
    documents, _ = given
    model = language_id.fit(documents.where("doc_id % 4 != 1"))
    tried = documents.where("doc_id % 4 = 1 AND lang IS NOT NULL AND length(text) > 40")
    rows = tried.select("lang", model.predict("text")["lang"].alias("guess")).collect()
    assert held_out_accuracy(rows, "lang", "guess") > 0.97
    for i, found in docs.select("doc_id", model.predict("text")).collect():
        assert 0 <= found.score <= 1
        assert (found.lang == "und") == (not any(c.isalpha() for c in texts[i] or ""))


def test_a_rare_language_is_known(spark, monkeypatch):
    """Made-up languages that share most letters and some words."""
    monkeypatch.setattr(language_id, "WORDS", 100)
    monkeypatch.setattr(language_id, "GRAMS", 100)
    draw = random.Random(9)
    words = {
        lang: ["".join(draw.choice(letters) for _ in range(draw.randint(3, 7))) for _ in range(300)] + ["both", "same"]
        for lang, letters in (("common", "abcdefghijklm"), ("rare", "ijklmnopqrstu"))
    }
    text = lambda lang: " ".join(draw.choice(words[lang]) for _ in range(30))
    langs = ["common"] * 4000 + ["rare"] * 4
    docs = spark.createDataFrame([(i, lang, text(lang)) for i, lang in enumerate(langs)], "doc_id long, lang string, text string")
    model = language_id.fit(docs, sample_rows=200)
    tried = spark.createDataFrame([(lang, text(lang)) for lang in words for _ in range(50)], "lang string, text string")
    rows = tried.select("lang", model.predict("text")["lang"].alias("guess")).collect()
    assert held_out_accuracy(rows, "lang", "guess") == 1
