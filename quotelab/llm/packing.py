"""Pack tokenised documents into sequences of a fixed length.

Hierarchical residual packing. Pieces are first mixed, so that long and short
ones meet wherever they lie in the input. Every partition then fills sequences
of its own by best fit, longest pieces first. Nearly full sequences are final. The others
travel on as single items, several partitions are merged, and best fit joins
their sequences, until one partition is left. A merge hands on at most
`CARRIED` sequences, the emptiest ones, because full ones gain nothing from
another round; so no task's input grows with the data.

A document is never cut unless it is longer than a sequence; then all pieces
but the last fill a sequence each. A null or empty text is one end token.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelab.llm.chunks import chunks
from quotelab.llm.storage import written
from quotelab.llm.word_merges import WordMerges, stretches

CAPACITY = 4096
END_TOKEN = 1
#: Sequences that lack at most this share of their places are final at once.
NEARLY_FULL = 1 / 512
MERGED = 8
CARRIED = 4_000
#: Items that one best-fit pass takes together; longer partitions take several.
ITEMS = 100_000
#: Words with rarer characters whose ids are remembered.
REMEMBERED = 50_000
#: Bytes of the texts whose words are encoded together.
TOGETHER = 2**20


def default_tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Packed ids of texts by a tokenizer that never joins across white space.

    Each distinct word of neighbouring texts is encoded once. Most words are merged
    all together; the tokenizer itself encodes those with rarer characters, whose
    ids are remembered. Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.merges = WordMerges(spec) if WordMerges.serves(spec) else None
        self.remembered: dict[str, np.ndarray] = {}

    def encode(self, texts: Sequence[str | None] | pa.Array) -> Iterator[bytes]:
        for chunk in chunks(pa.array(texts, pa.large_string()), most=TOGETHER):
            _, one, word = np.unique(chunk.words, return_index=True, return_inverse=True)
            starts, sizes = chunk.starts[one], chunk.ends[one] - chunk.starts[one]
            data = np.full(sizes.sum() + len(sizes), 10, np.uint8)
            data[stretches(np.cumsum(sizes + 1) - sizes - 1, sizes)] = chunk.data[stretches(starts, sizes)]
            ids, counts = self._ids(data)
            begins = np.cumsum(counts) - counts
            packed = ids[stretches(begins[word], counts[word])].tobytes()
            ends = np.append(0, np.cumsum(counts[word]))[np.searchsorted(chunk.text_of, np.arange(len(chunk) + 1))] * 4
            yield from (packed[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist()))

    def _ids(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, each followed by a line feed, and how many each has."""
        text = data.tobytes().decode()
        plain = self.merges.takes(text) if self.merges else np.zeros((data == 10).sum(), bool)
        words = text.split("\n")
        rare = [words[i] for i in np.flatnonzero(~plain)]
        new = [word for word in rare if word not in self.remembered]
        got = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        found = self.remembered | {word: np.array(one.ids, "<u4") for word, one in zip(new, got)}
        others = [found[word] for word in rare]
        self.remembered = found if len(found) <= REMEMBERED else dict(zip(rare, others))
        own = np.repeat(plain, np.diff(np.flatnonzero(data == 10), prepend=-1))
        ids, own_counts = self.merges.encode(data[own].tobytes().decode()) if plain.any() else (np.zeros(0, "<u4"), 0)
        counts = np.zeros(len(plain), np.int64)
        counts[plain], counts[~plain] = own_counts, [len(one) for one in others]
        merged = np.repeat(plain, counts)
        result = np.zeros(len(merged), "<u4")
        result[merged] = ids
        result[~merged] = np.concatenate([np.zeros(0, "<u4"), *others])
        return result, counts


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """doc_id, piece, start, length and ids (packed little-endian unsigned
    32-bit integers) of every piece; each document ends with an end token."""

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder = _tokenizer(tokenizer_path or default_tokenizer_path())
        end, size = np.array([END_TOKEN], "<u4").tobytes(), 4 * capacity
        ids = (got + end for got in encoder.encode(texts))
        return pa.array([[x[i : i + size] for i in range(0, len(x), size)] for x in ids], pa.list_(pa.binary()))

    cut = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(pieces(text_col)).alias("piece", "ids"))
    return cut.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: each item, the longest first, goes where it leaves least."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while a bin has r free places
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            found = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[found].append(item)
        else:
            room, found = capacity, len(bins)
            bins.append([item])
        left = room - length
        if left:
            by_room.setdefault(left, []).append(found)
            rooms |= 1 << left
    return bins


def _pack_round(items: DataFrame, capacity: int, number: int, last: bool) -> DataFrame:
    """Rows (length, members) packed into rows of the same kind, with a
    sequence_id where they are final and null where they go on."""
    schema = items.select("length", "members").schema.add("sequence_id", "long")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        task = TaskContext.get().partitionId()
        for table in _blocks(batches):
            lengths = table["length"].to_numpy()
            bins = best_fit(lengths, capacity)
            used = np.array([lengths[own].sum() for own in bins], np.int64)
            final = np.full(len(bins), last) | (capacity - used <= NEARLY_FULL * capacity)
            going_on = np.flatnonzero(~final)
            final[going_on[np.argsort(used[going_on], kind="stable")[CARRIED:]]] = True
            ids = (number << 56) + (task << 32) + made + np.arange(len(bins))
            made += len(bins)
            order = np.concatenate([np.array(own, np.int64) for own in bins])
            members = table["members"].combine_chunks().take(pa.array(order))
            ends = np.concatenate([[0], np.cumsum([len(own) for own in bins])])
            bounds = members.offsets.to_numpy()[ends]
            joined = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), members.values)
            yield from pa.table(
                [pa.array(used), joined, pa.array(ids, pa.int64(), mask=~final)], ["length", "members", "sequence_id"]
            ).to_batches(max_chunksize=10_000)

    return items.select("length", "members").mapInArrow(packed, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= ITEMS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces, whose `length` is at most
    `capacity`. All other columns stay. Sequence numbers are distinct, not
    dense; offsets leave no gaps."""
    columns = pieces.columns
    members = F.array(F.struct(*[F.col(f"`{c}`") for c in columns])).alias("members")
    items, final, number = pieces.select(F.col("length").cast("long").alias("length"), members), [], 0
    parts = items.rdd.getNumPartitions()
    # Sorted by hash, every block of a partition is mixed as well.
    items = items.repartition(parts).sortWithinPartitions(F.xxhash64("members"))
    while True:
        done = written(_pack_round(items, capacity, number, parts == 1), f"packed-{number}")
        final.append(done.where("sequence_id IS NOT NULL"))
        if parts == 1:
            break
        parts, number = -(-parts // MERGED), number + 1
        items = done.where("sequence_id IS NULL").repartition(parts)
    everything = reduce(DataFrame.union, final)
    lengths = F.transform("members", lambda member: member["length"].cast("long"))
    offsets = F.aggregate(
        lengths,
        F.array(F.lit(0).cast("long")),
        lambda ends, length: F.concat(ends, F.array(F.element_at(ends, -1) + length)),
    )
    placed = everything.select("sequence_id", F.explode(F.arrays_zip("members", offsets.alias("offset"))).alias("m"))
    placed = placed.where("m.members IS NOT NULL")
    return placed.select(*[F.col("m.members")[c].alias(c) for c in columns], "sequence_id", F.col("m.offset").alias("offset"))
