"""Log probabilities of documents from a lattice of subword pieces.

The model draws pieces of an existing vocabulary independently, and a text can
be cut into pieces in many ways. Its probability is the sum over all of them,
found by a forward recursion in log space. Pieces never cross white space, so
the probability of a text is the product of its words' and of one end mark; the
recursion therefore runs once per distinct word of the corpus.

The scores of the pieces are learned: each word of the training documents adds
its count to the pieces that the vocabulary's own tokenizer cuts it into.

Words are runs of characters other than space and `\\t` to `\\r`, with A-Z in
lower case. Next to the lattice score stands a plain baseline: the smoothed
relative frequency of each whole word and of the end mark. A null or empty text
is just the end mark.

Common words are looked up while a document is read; there can only be
`COMMON` of them, whatever the size of the corpus. The others are joined.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import exp, inf, log, log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotelab.llm.storage import written

#: A word is common if it makes up at least this part of all words, so there
#: are at most as many common words as the inverse.
COMMON = 2**19
WORD_SMOOTHING = 0.1
PIECE_SMOOTHING = 0.1
SPACE_MARK = "▁".encode()


def default_vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@cache
def _tokenizer(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def _piece_bytes(tokenizer: SentencePieceProcessor) -> list[bytes]:
    """The text of each piece; control pieces have none."""
    found = []
    for i in range(tokenizer.get_piece_size()):
        piece = tokenizer.id_to_piece(i)
        if tokenizer.is_byte(i):
            found.append(bytes([int(piece[3:5], 16)]))
        else:
            found.append(b"" if tokenizer.is_control(i) or tokenizer.is_unknown(i) else piece.encode())
    return found


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of the pieces and of the end mark."""

    pieces: dict[bytes, float]
    end: float

    def word_log10(self, word: bytes, beginnings: set[bytes]) -> float:
        """Sum over all ways to cut the word into pieces. `beginnings` holds
        the first bytes of every piece, to end the search early."""
        data = SPACE_MARK + word
        size = len(data)
        paths: list[list[float]] = [[] for _ in range(size + 1)]
        paths[0].append(0.0)
        total = -inf
        for start in range(size + 1):
            ways = paths[start]
            paths[start] = []
            if not ways:
                continue
            top = max(ways)
            total = top if len(ways) == 1 else top + log(sum([exp(way - top) for way in ways]))
            for to in range(start + 1, size + 1):
                piece = data[start:to]
                score = self.pieces.get(piece)
                if score is not None:
                    paths[to].append(total + score)
                if piece not in beginnings:
                    break
        return total / log(10)


def _words(text: str | None) -> list[bytes]:
    # For bytes, lower() changes A-Z only and split() knows the same six spaces.
    return (text or "").encode().lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        learned, others = Counter(), Counter()
        for text, learn in zip(batch["text"], batch["learn"]):
            (learned if learn.as_py() else others).update(_words(text.as_py()))
        for counts, known in ((learned, True), (others, False)):
            n = pa.array(counts.values(), pa.int64())
            zeros = pa.array(np.zeros(len(n), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), n if known else zeros, n], ["word", "n", "n_all"]
            )


def learn_pieces(words: DataFrame, n_docs: int, vocabulary_path: str | None = None) -> PieceModel:
    """Scores of the vocabulary's pieces from rows (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary_path or default_vocabulary_path())
        counts = np.zeros(tokenizer.get_piece_size(), np.int64)
        for batch in batches:
            texts = [word.decode() for word in batch["word"].to_pylist()]
            ids = tokenizer.encode(texts, num_threads=1)
            sizes = [len(own) for own in ids]
            flat = np.fromiter((i for own in ids for i in own), np.int64, sum(sizes))
            counts += np.bincount(flat, np.repeat(batch["n"].to_numpy(), sizes), len(counts)).astype(np.int64)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["piece", "n"])

    found = words.where("n > 0").select("word", "n").mapInArrow(count, "piece long, n long")
    counts = dict(found.groupBy("piece").agg(F.sum("n")).collect())  # one row per piece of the vocabulary
    texts = _piece_bytes(_tokenizer(vocabulary_path or default_vocabulary_path()))
    weights: Counter[bytes] = Counter()
    for i, text in enumerate(texts):
        if text:
            weights[text] += counts.get(i, 0) + PIECE_SMOOTHING
    total = sum(weights.values()) + n_docs + PIECE_SMOOTHING
    pieces = {text: log(weight / total) for text, weight in weights.items()}
    return PieceModel(pieces, log((n_docs + PIECE_SMOOTHING) / total))


def _scored_words(words: DataFrame, model: PieceModel, base: Column) -> DataFrame:
    """word, n_all, known, base and score of every distinct word."""

    def score(found: pa.Array) -> pa.Array:
        beginnings = {piece[:i] for piece in model.pieces for i in range(1, len(piece))}
        return pa.array([model.word_log10(word, beginnings) for word in found.to_pylist()], pa.float64())

    scores = F.arrow_udf(score, "double")("word").alias("score")
    return words.select("word", "n_all", (F.col("n") > 0).cast("long").alias("known"), base.alias("base"), scores)


def _read_documents(rows: DataFrame, common: dict[bytes, tuple[int, float, float]]) -> DataFrame:
    """One row per document: sums over its common words, and its other words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, rare, counts, ends = [], [], [], [0]
            for text in batch["text"]:
                words = _words(text.as_py())
                known = base = score = 0
                for word, n in Counter(words).items():
                    found = common.get(word)
                    if found is None:
                        rare.append(word)
                        counts.append(n)
                    else:
                        known += n * found[0]
                        base += n * found[1]
                        score += n * found[2]
                ends.append(len(rare))
                sums.append((len(words), known, float(base), float(score)))
            columns = [pa.array(column) for column in zip(*sums)] if sums else []
            offsets = pa.array(ends, pa.int32())
            if sums:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + len(sums))),
                        batch["doc_id"],
                        batch["held_out"],
                        *columns,
                        pa.ListArray.from_arrays(offsets, pa.array(rare, pa.binary())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
                    ],
                    ["row", "doc_id", "held_out", "n_words", "known", "base", "score", "words", "times"],
                )
            row += len(sums)

    schema = (
        "row long, doc_id long, held_out boolean, n_words long, known long, base double, score double, "
        "words array<binary>, times array<long>"
    )
    return rows.mapInArrow(read, schema)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Learn from the documents where `held_out` is false, and score all.

    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in the
    training documents), train_tokens, base_score and score, both log10.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    counted = rows.select("text", (~F.col("held_out")).alias("learn"))
    counted = counted.mapInArrow(_count_words, "word binary, n long, n_all long")
    words = written(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "word-counts")

    n_docs = rows.where("NOT held_out").count()
    tokens, distinct, everything = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("n_all"), F.lit(0))
    ).first()
    tokens, distinct = tokens + n_docs, distinct + (n_docs > 0)
    below = tokens + WORD_SMOOTHING * (distinct + 1)

    model = learn_pieces(words, n_docs, vocabulary_path)
    base = F.log10((F.col("n") + WORD_SMOOTHING) / below)
    scored = written(_scored_words(words, model, base), "word-scores")
    is_common = F.col("n_all") * COMMON >= everything
    common = scored.where(is_common).select("word", "known", "base", "score").toArrow().to_pydict()
    common = dict(zip(common["word"], zip(common["known"], common["base"], common["score"])))

    read = written(_read_documents(rows.select("doc_id", "held_out", "text"), common), "documents-read")
    rare = read.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
    rare = rare.select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    rare = rare.join(scored.where(~is_common).drop("n_all"), "word").groupBy("row").agg(
        *[F.sum(F.col(c) * F.col("times")).alias(f"{c}_rare") for c in ("known", "base", "score")]
    )
    both = lambda c: F.col(c) + F.coalesce(f"{c}_rare", F.lit(0))
    return read.drop("words", "times").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (both("known") + int(n_docs > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base") + log10((n_docs + WORD_SMOOTHING) / below)).alias("base_score"),
        (both("score") + model.end / log(10)).alias("score"),
    )
