"""Groups of documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their n-gram sets reaches
`percent`, and a group is what links connect. No link between different sets is
missed. Candidates come from signatures by partition and enumeration:

* Sets of similar size form a band. Within a band, the similarity bounds the
  number d of n-grams that only one of two linked sets has.
* The n-grams are dealt by hash over more than d / 2 partitions, so two linked
  sets differ by at most one n-gram in some partition. Each partition has three
  parts; leaving out each part in turn gives three signatures, one of which
  the two sets share.

Sets that share a signature are compared with the smallest of them only, then
with one that each signature picks by hash. What that leaves unconnected is
compared pair by pair, so a large group of near copies costs a few comparisons
per document instead of one for each pair. Sets that are similar but don't link
can share very many signatures; they are paired in the first of them, and passed
over in nearly all others.
Before n-grams are compared exactly, a summary of each set rules out nearly all
pairs that differ too much. It has one size for all sets: of a large set it
holds a sample, chosen by hash. Two linked sets are then ruled out with a
probability below 1e-15, which is that of equal hashes of different n-grams.

Words are runs of characters other than space and `\\t` to `\\r`, with A-Z in
lower case. A document with fewer words than an n-gram has its whole sequence
as its only one. Null texts and texts without words link with nothing. N-grams
and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelab.llm.chunks import Chunk, chunks, mixed
from quotelab.llm.components import components
from quotelab.llm.storage import finished, written

PARTS = 3
#: One spare partition for so many n-grams that linked sets can differ in.
SPARE_EVERY = 32
#: Summary of a set: 512 cells with a bit each, set where an odd number of
#: n-grams falls. Two sets differ in at least as many n-grams as bits. In bands
#: of sets of more than SAMPLED n-grams, all sets are halved by hash, `level`
#: times, until they are as small. A signature holds the level of its band in its
#: last bits, and a set has a summary for each of its two bands.
SAMPLED = 512
LEVELS = 32
WORDS = range(8)
SUMMARY = ["level", *(f"own_{i}" for i in WORDS), *(f"next_{i}" for i in WORDS)]
#: A linked pair is ruled out with a probability below exp(-DOUBT).
DOUBT = 35
#: A set remembers so many of its signatures before each one. Two sets that share
#: one of these have met there already.
EARLIER = 8


def shingle_sets(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct n-gram, sorted by text, then hash."""
    first, found = chunk.windows(size)
    text_of = chunk.text_of[first]
    n_words = np.bincount(chunk.text_of, minlength=len(chunk))
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        begins = np.searchsorted(chunk.text_of, short)
        whole = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            there = i < n_words[short]
            step = mixed(whole * np.uint64(31) + chunk.words[np.where(there, begins + i, 0)] + np.uint64(1))
            whole = np.where(there, step, whole)
        text_of, found = np.concatenate([text_of, short]), np.concatenate([found, whole])
    order = np.lexsort((found, text_of))
    text_of, found = text_of[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text_of[1:] != text_of[:-1])
    return text_of[new], found[new]


class Bands:
    """Bands of set sizes, each a little wider than linked sizes can differ."""

    def __init__(self, percent: int, largest: int):
        self.percent = percent
        tops = [0]
        while tops[-1] < largest:
            tops.append(max(tops[-1] + 1, tops[-1] * 10_000 // percent**2))
        self.tops = np.array(tops)

    def of(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sets and the bands in which they take part: their own, and the next
        one if it holds sizes they can link with."""
        band = np.searchsorted(self.tops, sizes)
        reaches = np.flatnonzero(sizes * 100 >= (self.tops[band] + 1) * self.percent)
        return [(np.arange(len(sizes)), band), (reaches, band[reaches] + 1)]

    def top(self, band: np.ndarray) -> np.ndarray:
        """The largest size in a band."""
        return np.append(self.tops, max(self.tops[-1] + 1, self.tops[-1] * 10_000 // self.percent**2))[band]

    def most_different(self, band: np.ndarray) -> np.ndarray:
        """The most n-grams that only one of two linked sets of a band has."""
        return 2 * self.top(band) * (100 - self.percent) // (100 + self.percent)

    def level(self, band: np.ndarray) -> np.ndarray:
        """How often the sets of a band are halved for their summaries."""
        return np.ceil(np.log2(np.maximum(self.top(band), SAMPLED) / SAMPLED)).astype(np.int64)


def _signatures(text_of: np.ndarray, found: np.ndarray, sizes: np.ndarray, percent: int):
    """Pairs (text, signature) of the sets of one chunk."""
    bands = Bands(percent, int(sizes.max(initial=1)))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for texts, band in bands.of(sizes):
        # Where linked sets can't differ they are equal and have one key.
        wanted = (sizes[texts] > 0) & (bands.most_different(band) > 0)
        texts, band = texts[wanted], band[wanted]
        if not len(texts):
            continue
        different = bands.most_different(band)
        # Some partitions more than needed: that many agree besides the one
        # that must. Half as many without content can be passed over, and
        # linked sets still share the number that `_shared_at_least` states.
        spare = 1 + different // SPARE_EVERY
        partitions = different // 2 + 1 + spare
        cells = PARTS * partitions
        first = np.concatenate([[0], np.cumsum(cells)])
        own = np.repeat(np.arange(len(texts)), sizes[texts])
        grams = found[np.arange(len(own)) + np.repeat(starts[texts] - np.concatenate([[0], np.cumsum(sizes[texts])[:-1]]), sizes[texts])]
        cell = first[own] + (mixed(grams + np.uint64(3)) % cells[own].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, cell, grams)
        filled = np.bincount(cell, minlength=first[-1]).reshape(-1, PARTS) > 0
        sums = sums.reshape(-1, PARTS)
        of = np.repeat(np.arange(len(texts)), partitions)
        number = np.arange(len(of)) - np.repeat(np.cumsum(partitions) - partitions, partitions)
        thin = np.bincount(of[filled.sum(1) <= 1], minlength=len(texts))
        with_empty = (thin > (spare + 1) // 2)[of]
        level = bands.level(band)[of].astype(np.uint64)
        for left_out in range(PARTS):
            a, b = (left_out + 1) % PARTS, (left_out + 2) % PARTS
            tag = (band[of] * 2**32 + number * PARTS + left_out).astype(np.uint64)
            value = mixed(mixed(mixed(tag) + sums[:, a]) + sums[:, b])
            value = value - value % np.uint64(LEVELS) + level
            kept = filled[:, a] | filled[:, b] | with_empty
            yield texts[of[kept]], value[kept]


def _lists(of: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """One list of values for each of n texts."""
    order = np.argsort(of, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order].view(np.int64)))


def _set_keys(text_of: np.ndarray, found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set, the same for equal sets only."""
    keys = np.zeros(len(sizes), np.uint64)
    np.add.at(keys, text_of, mixed(found))
    return mixed(keys + sizes.astype(np.uint64)).view(np.int64)


def _parities(text_of: np.ndarray, found: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Summaries of the sets of a chunk, each halved `level` times."""
    shift = level[text_of].astype(np.uint64)
    sampled = found >> shift << shift == found
    cells = 64 * len(WORDS)
    cell = text_of[sampled] * cells + (found[sampled] >> np.uint64(32)).astype(np.int64) % cells
    odd = np.bincount(cell, minlength=len(level) * cells) % 2 == 1
    return np.packbits(odd).view(np.int64).reshape(len(level), len(WORDS))


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: number of n-grams, key of the set, summaries."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(batch["text"], lower=True):
                n = len(chunk)
                text_of, found = shingle_sets(chunk, size)
                sizes = np.bincount(text_of, minlength=n)
                bands = Bands(percent, int(sizes.max(initial=1)))
                band = np.searchsorted(bands.tops, sizes)
                level = bands.level(band)
                bits = [_parities(text_of, found, own) for own in (level, bands.level(band + 1))]
                keys = _set_keys(text_of, found, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, n), *map(pa.array, (sizes, keys, level, *np.hstack(bits).T.copy()))],
                    ["doc_id", "n_shingles", "key", *SUMMARY],
                )
                at += n

    schema = ", ".join(f"{c} long" for c in ("doc_id", "n_shingles", "key", *SUMMARY))
    return docs.mapInArrow(sketch, schema)


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (signature, key) of all sets. `salt` tells rows of equal sets apart,
    so that many copies can be sorted by several tasks."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], lower=True):
                text_of, found = shingle_sets(chunk, size)
                sizes = np.bincount(text_of, minlength=len(chunk))
                keys = _set_keys(text_of, found, sizes)
                for of, values in _signatures(text_of, found, sizes, percent):
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, (values.view(np.int64), keys[of], (of % 64).astype(np.int8)))],
                        ["signature", "key", "salt"],
                    )

    return docs.select("text").mapInArrow(sign, "signature long, key long, salt byte")


def _meeting(signed: DataFrame) -> DataFrame:
    """Distinct rows (signature, key) whose signature other keys have too.

    In the order of signatures such rows are neighbours, wherever the order is
    cut into tasks, so a signature of very many sets is spread over tasks. The
    first and last row of a task stay as well: their neighbours are elsewhere.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, met = np.zeros((2, 0), np.int64), True
        for batch in batches:
            rows = np.stack([batch["signature"].to_numpy(), batch["key"].to_numpy()])
            rows = np.concatenate([held, rows], axis=1)
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]]
            if not rows.shape[1]:
                continue
            same = rows[0, 1:] == rows[0, :-1]
            kept = np.append(met, same) | np.append(same, False)
            yield pa.RecordBatch.from_arrays([*map(pa.array, rows[:, :-1][:, kept[:-1]])], ["signature", "key"])
            held, met = rows[:, -1:], kept[-1]
        yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["signature", "key"])

    ordered = signed.repartitionByRange("signature", "key", "salt").sortWithinPartitions("signature", "key")
    return ordered.select("signature", "key").mapInArrow(neighbours, "signature long, key long")


def _with_set(rows: DataFrame, sets: DataFrame, end: str) -> DataFrame:
    """Add the size and summary of the set whose key is in column `end`, for the
    `level` of each row."""
    found = rows.join(sets.select(F.col("key").alias(end), "n_shingles", F.col("level").alias("own"), *SUMMARY[1:]), end)
    bits = [F.when(F.col("level") == F.col("own"), F.col(f"own_{i}")).otherwise(F.col(f"next_{i}")) for i in WORDS]
    named = [bit.alias(f"bits_{i}_{end}") for i, bit in zip(WORDS, bits)]
    return found.select(*rows.columns, F.col("n_shingles").alias(f"n_shingles_{end}"), *named)


def _plausible(percent: int) -> Column:
    """Whether the summaries of sets a and b differ in no more bits than those of
    linked sets can."""
    apart = sum(F.bit_count(F.col(f"bits_{i}_a").bitwiseXOR(F.col(f"bits_{i}_b"))) for i in WORDS)
    most = (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent) / (100 + percent)
    # Of a sample, this is the mean. The margin is that of Bernstein's inequality.
    mean = most / F.pow(F.lit(2.0), F.col("level"))
    margin = F.when(F.col("level") == 0, 0.0).otherwise(DOUBT / 3 + F.sqrt((DOUBT / 3) ** 2 + 2 * DOUBT * mean))
    return apart <= mean + margin


def _shared_at_least(percent: int) -> Column:
    """The fewest signatures that sets a and b share if they link."""
    larger = F.greatest("n_shingles_a", "n_shingles_b")
    different = F.floor(2 * larger * (100 - percent) / (100 + percent))
    return 1 + F.floor((1 + F.floor(different / SPARE_EVERY)) / 2)


def _labels(links: DataFrame) -> DataFrame:
    """Nodes of links, each with a `group`: a node it is connected to, the
    smallest within two steps at least. Nodes of one group are connected; large
    groups of near copies, which share a neighbour, nearly always get one."""
    both = links.union(links.select("b", "a")).toDF("key", "other")
    nearest = both.groupBy("key").agg(F.least("key", F.min("other")).alias("group"))
    further = nearest.toDF("group", "next")
    return nearest.join(further, "group").select("key", F.col("next").alias("group"))


def _level() -> Column:
    """The level that a signature holds."""
    return F.pmod("signature", F.lit(LEVELS)).alias("level")


def _unconnected(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The members of signatures whose members are in different groups, each
    with its group."""
    placed = shared.join(_labels(links), "key", "left").select("signature", "key", F.coalesce("group", "key").alias("group"))
    split = placed.groupBy("signature").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
    return written(placed.join(split.select("signature"), "signature"), "unconnected")


def _first_meetings(placed: DataFrame, members: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs a < b of different groups that share a signature: one row for the
    first signature they share, and few for later ones."""
    before = Window.partitionBy("key").orderBy("signature").rowsBetween(-EARLIER, -1)
    placed = placed.withColumn("earlier", F.collect_list("signature").over(before))
    met_before = F.arrays_overlap("earlier_a", "earlier_b")
    both = members(placed, "a").join(members(placed, "b"), ["signature", "level"])
    return both.where(F.expr("a < b AND group_a <> group_b") & ~met_before)


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of set keys that link, by exact comparison of their n-grams."""

    def grams(texts: pa.Array) -> pa.Array:
        found = [_lists(*shingle_sets(chunk, size), len(chunk)) for chunk in chunks(texts, lower=True)]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))

    pairs = written(pairs.distinct(), "pairs")
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    chosen = sets.select("key", "doc_id").join(keys, "key")
    texts = docs.join(chosen, "doc_id").select("key", F.arrow_udf(grams, "array<long>")("text").alias("grams"))
    texts = written(texts, "shingles")
    both = pairs.join(texts.toDF("a", "grams_a"), "a").join(texts.toDF("b", "grams_b"), "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    either = F.size("grams_a") + F.size("grams_b") - common
    return written(both.where(common * 100 >= either * percent).select("a", "b"), "linked")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id in the group.

    `size` is the number of words in an n-gram. Documents must have an id.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return finished(docs.sparkSession, "near-duplicates", lambda: _groups(docs, size, percent))


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    rows = written(_sketches(docs, size, percent), "sketches")
    some = rows.where("n_shingles > 0")
    sets = some.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", *SUMMARY)]
    )
    sets = written(sets, "sets")

    signed = written(_meeting(_signed(docs, size, percent)), "signatures")
    lowest = signed.groupBy("signature").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    shared = written(signed.join(lowest.select("signature", "low"), "signature").distinct(), "candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        return _linked(pairs.select("a", "b"), sets, docs, size, percent)

    def members(placed: DataFrame, end: str) -> DataFrame:
        own = [F.col(c).alias(f"{c}_{end}") for c in placed.columns if c not in ("signature", "key")]
        return _with_set(placed.select("signature", _level(), F.col("key").alias(end), *own), sets, end)

    enough = F.col("count") >= _shared_at_least(percent)
    stars = shared.where("key <> low").groupBy(F.col("low").alias("a"), F.col("key").alias("b"))
    stars = stars.agg(F.count("*").alias("count"), F.min(_level()).alias("level"))
    links = linked(_with_set(_with_set(stars, sets, "a"), sets, "b").where(_plausible(percent) & enough))
    # Then every signature whose members are still in different groups compares
    # them with another of them, a different one for each signature.
    placed = _unconnected(shared.drop("low"), links)
    chosen = placed.groupBy("signature").agg(F.min_by("key", F.xxhash64("signature", "key")).alias("key"))
    some_of = members(placed.join(chosen, ["signature", "key"]), "a")
    stars = some_of.join(members(placed, "b"), ["signature", "level"]).where("group_a <> group_b")
    links = links.union(linked(stars.where(_plausible(percent))))

    # What is left in different groups is compared pair by pair.
    placed = _unconnected(shared.drop("low"), links)
    apart = _first_meetings(placed, members).where(_plausible(percent))
    links = links.union(linked(apart))

    groups = components(links).withColumnRenamed("node", "key")
    named = sets.select("key", "doc_id").join(groups, "key", "left")
    named = named.select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("key", "component_id")
    found = some.select("doc_id", "n_shingles", "key").join(named, "key").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone)
