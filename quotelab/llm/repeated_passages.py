"""Remove passages that occur more than once in a corpus.

A byte goes if a string of `length` bytes that covers it also starts anywhere
else, in the same text or in another. Texts are UTF-8 bytes, matches never
cross texts, and everything is judged on the texts as they came in. Null and
too short texts lose nothing.

1. Anchors. In every string of `length` bytes, the stretch of `CORE` bytes with
   the smallest hash is an anchor, so equal strings have equal anchors. An
   anchor whose stretch is unique in the corpus is in no repeated string. The
   neighbourhood of an anchor holds all strings that it stands for.
2. Equal neighbourhoods are repeated as a whole and need no text.
3. Other neighbourhoods of repeated anchors are sorted by suffix in blocks that
   hold equal anchors together. Of all suffixes, only those smaller than their
   successor are sorted directly. One scan over the buckets of first bytes puts
   each remaining suffix in place from its successor. Neighbours with a common
   prefix of `length` bytes that start at different places are repeats.
4. An anchor with more text around it than a block holds, such as a licence in
   very many texts, is not sorted by one task. The hashes of all strings of
   `length` bytes in its neighbourhoods are sorted over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelab.llm.chunks import CHUNK_BYTES, Chunk, chunks
from quotelab.llm.storage import written

LENGTH = 400
CORE = 300
#: Neighbourhoods are sorted together up to this many bytes. Those of an anchor
#: that has more are compared by hash.
BLOCK_BYTES = 400_000


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every `size` neighbouring values."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, size)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[size - 1 : size - 1 + n])


def anchors(chunk: Chunk, length: int, core: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and position in the chunk of every anchor."""
    texts, places = [], []
    low = np.uint64(0xFFFFFFFF)
    for text in np.flatnonzero(np.diff(chunk.bounds) >= length):
        start, end = int(chunk.bounds[text]), int(chunk.bounds[text + 1])
        at = np.arange(start, end - core + 1)
        # The leftmost of equal stretches counts, wherever the string stands.
        ranked = (chunk.hashes(at, at + core) & ~low) | (at - start).astype(np.uint64)
        least = sliding_least(ranked, length - core + 1)
        new = np.ones(len(least), bool)
        new[1:] = least[1:] != least[:-1]
        found = np.unique((least[new] & low).astype(np.int64)) + start
        texts.append(np.full(len(found), text))
        places.append(found)
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(texts), np.concatenate(places)


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """Suffixes of `data` in the order of their first `depth` bytes."""
    size = len(data)
    values = np.frombuffer(data, np.uint8).astype(np.int16)
    ahead = np.append(values[1:], -1)
    # Smaller than the successor: decided by the next byte that differs.
    differs = np.flatnonzero(values != ahead)
    decided_by = differs[np.searchsorted(differs, np.arange(size))]
    smaller = values[decided_by] < ahead[decided_by]
    direct = sorted(np.flatnonzero(smaller).tolist(), key=lambda i: data[i : i + depth])
    counts = np.bincount(values, minlength=256)
    ends = np.cumsum(counts)
    # In a bucket, suffixes larger than their successor come first.
    order = np.full(size, -1, np.int64)
    firsts = values[direct]
    n_direct = np.bincount(firsts, minlength=256)
    rank = np.arange(len(direct)) - (np.cumsum(n_direct) - n_direct)[firsts]
    order[(ends - n_direct)[firsts] + rank] = direct
    heads = (ends - counts).tolist()
    out, larger = order.tolist(), (~smaller).tolist()
    last = size - 1  # its successor is the empty suffix, smaller than all
    out[heads[data[last]]] = last
    heads[data[last]] += 1
    for i in range(size):
        before = out[i] - 1
        if before >= 0 and larger[before]:
            byte = data[before]
            out[heads[byte]] = before
            heads[byte] += 1
    return np.array(out)


def common_prefixes(data: bytes, order: np.ndarray, most: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it, up to `most`."""
    padded = np.frombuffer(data + bytes(most), np.uint8)
    found = np.zeros(len(order), np.int64)
    going = np.arange(1, len(order))
    for step in range(most):
        going = going[padded[order[going] + step] == padded[order[going - 1] + step]]
        if not len(going):
            break
        found[going] = step + 1
    return found


def repeats_in_block(texts: list[bytes], places: np.ndarray, length: int) -> list[np.ndarray]:
    """Where in each text strings start that also start at another place.
    `places` tells where each text lies; texts may overlap."""
    data = b"".join(texts)
    sizes = np.array([len(text) for text in texts])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    within = np.arange(len(data)) - starts[owner]
    order = suffix_order(data, length)
    order_whole = order[sizes[owner[order]] - within[order] >= length]
    # Leaving out suffixes that are too short keeps the order of the others.
    same = common_prefixes(data, order_whole, length) >= length
    group = np.cumsum(~same)
    place = places[owner[order_whole]] + within[order_whole]
    begins = np.flatnonzero(~same) if len(same) else np.zeros(0, np.int64)
    if not len(begins):
        return [np.zeros(0, np.int64)] * len(texts)
    several = np.minimum.reduceat(place, begins) != np.maximum.reduceat(place, begins)
    found = order_whole[several[group - 1]]
    found = np.sort(found)
    return np.split(within[found], np.searchsorted(owner[found], np.arange(1, len(texts))))


def runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Stretches covered by strings of `length` bytes with the given starts."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > length)
    firsts, lasts = np.append(0, breaks + 1), np.append(breaks, len(starts) - 1)
    return list(zip(starts[firsts].tolist(), (starts[lasts] + length).tolist()))


def _find_anchors(rows: DataFrame, length: int, core: int) -> DataFrame:
    """row, core (hash), around (hash of the neighbourhood), start and size of it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in chunks(batch["text"]):
                text, place = anchors(chunk, length, core)
                start = np.maximum(place - (length - core), chunk.bounds[text])
                end = np.minimum(place + length, chunk.bounds[text + 1])
                around = chunk.hashes(start, end) ^ (place - start).astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].slice(at, len(chunk)).take(pa.array(text)),
                        pa.array(chunk.hashes(place, place + core).view(np.int64)),
                        pa.array(around.view(np.int64)),
                        pa.array(start - chunk.bounds[text]),
                        pa.array((end - start).astype(np.int32)),
                    ],
                    ["row", "core", "around", "start", "size"],
                )
                at += len(chunk)

    return rows.mapInArrow(find, "row long, core long, around long, start long, size int")


def _sort_blocks(texts: DataFrame, length: int) -> DataFrame:
    """row, start and end of repeated stretches, from neighbourhoods that are
    partitioned and sorted by core."""

    def search(held: list[dict]) -> pa.RecordBatch:
        places = np.array([(x["number"] << 32) + x["start"] for x in held])
        found = repeats_in_block([x["piece"] for x in held], places, length)
        out = [(x["row"], x["start"] + a, x["start"] + b) for x, own in zip(held, found) for a, b in runs(own, length)]
        columns = zip(*out) if out else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "start", "end"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, numbers = [], 0, {}
        for batch in batches:
            for x in batch.to_pylist():
                if size >= BLOCK_BYTES and x["core"] != held[-1]["core"]:
                    yield search(held)
                    held, size, numbers = [], 0, {}
                held.append(x | {"number": numbers.setdefault(x["row"], len(numbers))})
                size += len(x["piece"])
        if held:
            yield search(held)

    return texts.mapInArrow(find, "row long, start long, end long")


def _hashed_strings(texts: DataFrame, length: int) -> DataFrame:
    """core, string (hash), row and start of all strings of `length` bytes in
    the given neighbourhoods."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, CHUNK_BYTES // (2 * length))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                pieces = batch["piece"].to_pylist()
                sizes = np.array([len(piece) for piece in pieces])
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                chunk = Chunk(np.frombuffer(b"".join(pieces), np.uint8), bounds, lower=False)
                n = np.maximum(sizes - length + 1, 0)
                of = np.repeat(np.arange(len(n)), n)
                within = np.arange(len(of)) - (np.cumsum(n) - n)[of]
                places = bounds[of] + within
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["core"].take(pa.array(of)),
                        pa.array(chunk.hashes(places, places + length).view(np.int64)),
                        batch["row"].take(pa.array(of)),
                        pa.array(batch["start"].to_numpy()[of] + within),
                    ],
                    ["core", "string", "row", "start"],
                )

    return texts.select("core", "row", "start", "piece").mapInArrow(find, "core long, string long, row long, start long")


def _compare_strings(texts: DataFrame, length: int) -> DataFrame:
    """The same as `_sort_blocks`, for neighbourhoods in any order and number.

    Equal strings are neighbours in the order of hashes, wherever that order is
    cut into tasks. `edge` marks the first and last string of a task, which are
    compared with those of other tasks afterwards.
    """
    columns = ["core", "string", "row", "start"]

    def result(rows: np.ndarray, again: np.ndarray, edge: np.ndarray) -> pa.RecordBatch:
        kept = again | edge
        return pa.RecordBatch.from_arrays([*map(pa.array, (*rows[:, kept], again[kept], edge[kept]))], [*columns, "again", "edge"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, met, first = np.zeros((len(columns), 0), np.int64), np.zeros(0, bool), True
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch[c].to_numpy() for c in columns])], axis=1)
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]]
            if not rows.shape[1]:
                continue
            same = (rows[:2, 1:] == rows[:2, :-1]).all(0)
            again = np.append(False, same) | np.append(same, False)
            again[: len(met)] |= met
            edge = np.zeros(len(again), bool)
            edge[0] = first
            yield result(rows[:, :-1], again[:-1], edge[:-1])
            held, met, first = rows[:, -1:], again[-1:], first and len(again) == 1
        yield result(held, met, np.ones(len(met), bool))

    strings = _hashed_strings(texts, length).repartitionByRange(*columns).sortWithinPartitions(*columns)
    schema = "core long, string long, row long, start long, again boolean, edge boolean"
    found = written(strings.mapInArrow(neighbours, schema), "strings")
    place = F.struct("row", "start")
    edges = found.where("edge").groupBy("core", "string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    met = found.where("edge").join(edges.where("first < last"), ["core", "string"], "left_semi")
    places = found.where("again").select("row", "start").union(met.select("row", "start"))
    # Strings that start less than `length` bytes apart leave no gap.
    near = places.groupBy("row", F.floor(F.col("start") / length).alias("part"))
    return near.agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("part")


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, core: int = CORE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept, the
    bytes that stay, one row per document. Ids tell documents apart, so each
    must have its own."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("row"), text.alias("text"))
    found = written(_find_anchors(rows, length, core), "anchors")
    repeated = found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    found = written(found.join(written(repeated, "repeated-anchors"), "core"), "repeated-neighbourhoods")

    kinds = found.groupBy("core", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "size")).alias("one")
    )
    kinds = written(kinds, "neighbourhoods")
    whole = found.where(F.col("size") >= length).join(kinds.where("n > 1").select("core", "around"), ["core", "around"])
    whole = whole.select("row", "start", (F.col("start") + F.col("size")).alias("end"))
    mixed = kinds.groupBy("core").agg(
        F.count("*").alias("kinds"), F.min("n").alias("least"), (F.sum("one.size") > BLOCK_BYTES).alias("large")
    )
    mixed = mixed.where("kinds > 1 AND least = 1").select("core", "large")
    wanted = kinds.join(mixed, "core").select("core", "large", "one.*")

    spots = wanted.groupBy("row").agg(F.collect_list(F.struct("core", "large", "start", "size")).alias("spots"))
    pieces = rows.join(spots, "row").select("row", F.encode("text", "utf-8").alias("data"), F.explode("spots").alias("s"))
    piece = F.substring("data", (F.col("s.start") + 1).cast("int"), F.col("s.size"))
    pieces = written(pieces.select("row", "s.core", "s.large", "s.start", piece.alias("piece")), "texts")
    blocks = pieces.where("NOT large").drop("large").repartition("core").sortWithinPartitions("core")
    spans = whole.union(_sort_blocks(blocks, length)).union(_compare_strings(pieces.where("large"), length)).distinct()
    spans = written(spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data = text.as_py().encode()
            at, kept, removed = 0, [], []
            for start, end in sorted((s["start"], s["end"]) for s in own.as_py() or ()):
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(end, removed[-1][1])
                else:
                    removed.append([start, end])
            for start, end in removed:
                kept.append(data[at:start])
                at = end
            kept = b"".join([*kept, data[at:]])
            out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(removed), "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    done = F.arrow_udf(cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")("text", "spans")
    return rows.join(spans, "row", "left").select(F.col("row").alias("doc_id"), done.alias("d")).select("doc_id", "d.*")
