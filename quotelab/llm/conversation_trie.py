"""The tree of beginnings that conversations share.

Each distinct sequence of first turns (role and text) is a node. Its members are
the conversations that begin with it, so texts of a shared beginning need to be
stored or computed only once.

A turn is reduced to a hash, and a beginning to a hash of its turns, so texts
are read once and never moved. Every task inserts its conversations in batches
into a z-fast trie of its own: a dictionary that holds edges, not nodes, each
under the hash of one beginning along it, at the depth that is divisible by the
highest power of two (the two-fattest). A binary search over such depths finds
the edge where a conversation leaves the trie. Expanded into nodes again, the
tries of all tasks are added up by a plain aggregation. So a beginning that very
many conversations share counts as one row from each task.

Turns are ordered by number, null first. Turns with one number are ordered by a
hash of role and text, so their order doesn't depend on the table's. Null roles
and texts count as empty. Rows without conversation id are left out. Repeated
rows are turns of their own. An empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelab.llm.storage import written

#: Turns that a task's trie takes in before it is emptied: some 200 MB.
MOST_TURNS = 1_000_000
#: Copies of each node among which its children look for their parent.
COPIES = 16
#: Members of a node with so many consecutive ids are joined to one text at a time.
ID_BITS = 12

_NODES = "high long, low long, depth int, conv_id long, n_convs long, n_ends long"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Edge:
    """The nodes at depths (top, bottom] of one path, between two branches."""

    __slots__ = ("top", "bottom", "path", "parent", "least", "ends", "members")

    def __init__(self, top: int, bottom: int, path: list[bytes], parent: Edge | None):
        self.top, self.bottom, self.path, self.parent = top, bottom, path, parent
        self.least: int | None = None  # smallest member
        self.ends = self.members = 0  # conversations that end at the bottom, and all


class ZFastTrie:
    """A compacted trie of paths. A path lists the hashes of a conversation's
    beginnings by depth, from the root's at depth 0."""

    def __init__(self) -> None:
        self.root: Edge | None = None
        self.handles: dict[bytes, Edge] = {}  # by the beginning at the edge's two-fattest depth
        self.starts: dict[bytes, Edge] = {}  # by the first beginning of the edge

    def _hang(self, edge: Edge) -> Edge:
        self.handles[edge.path[two_fattest(edge.top, edge.bottom)]] = edge
        self.starts[edge.path[edge.top + 1]] = edge
        return edge

    def exit_edge(self, path: list[bytes]) -> Edge:
        """The deepest edge that has a node on the path."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            edge = self.handles.get(path[depth])
            if edge is None:
                high = depth - 1
            elif edge.bottom < len(path) and edge.path[edge.bottom] == path[edge.bottom]:
                found, low = edge, edge.bottom
            else:
                return edge
        return self.starts.get(path[low + 1], found) if low + 1 < len(path) else found

    def insert(self, path: list[bytes], conv_id: int) -> None:
        end = len(path) - 1
        if self.root is None:
            self.root = Edge(-1, 0, path[:1], None)
        edge = self.exit_edge(path)
        # Beginnings agree up to the depth where the paths part, and never again.
        depths = range(edge.top + 1, min(edge.bottom, end) + 1)
        shared = edge.top + bisect_right(depths, 0, key=lambda d: edge.path[d] != path[d])
        if shared < edge.bottom:
            del self.handles[edge.path[two_fattest(edge.top, edge.bottom)]]
            upper = self._hang(Edge(edge.top, shared, edge.path, edge.parent))
            edge.top, edge.parent = shared, upper
            self._hang(edge)
            edge = upper
        if shared < end:
            edge = self._hang(Edge(shared, end, path, edge))
        edge.ends += 1
        edge.least = conv_id if edge.least is None else min(edge.least, conv_id)

    def nodes(self) -> Iterator[tuple[bytes, int, int, int, int]]:
        """Beginning, depth, smallest member, members and ends of every node."""
        edges = sorted(self.starts.values(), key=lambda e: -e.bottom) + ([self.root] if self.root else [])
        for edge in edges:
            edge.members = edge.ends
        for edge in edges:
            if edge.parent is not None:
                above = edge.parent
                above.members += edge.members
                above.least = edge.least if above.least is None else min(above.least, edge.least)
            for depth in range(edge.top + 1, edge.bottom + 1):
                ends = edge.ends if depth == edge.bottom else 0
                yield edge.path[depth], depth, edge.least, edge.members, ends


def _rows(trie: ZFastTrie) -> pa.RecordBatch:
    nodes = list(trie.nodes())
    hashes, depths, ids, members, ends = zip(*nodes) if nodes else ([],) * 5
    halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
    arrays = [halves[:, 0], halves[:, 1], np.array(depths, np.int32)]
    arrays += [np.array(x, np.int64) for x in (ids, members, ends)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), [f.split(" ")[0] for f in _NODES.split(", ")])


def _task_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the conversations of one task, whose rows come in order."""
    trie, taken = ZFastTrie(), 0
    path: list[bytes] = []
    own = None
    for batch in batches:
        ids, depths, high, low = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        hashes = np.stack([high, low], 1).tobytes()
        starts = np.flatnonzero(depths == 0).tolist()
        rows = [hashes[i : i + 16] for i in range(0, len(hashes), 16)]
        path += rows[: starts[0] if starts else len(rows)]
        for start, stop in zip(starts, starts[1:] + [len(rows)]):
            if path:
                trie.insert(path, own)
            path, own = rows[start:stop], int(ids[start])
        taken += len(rows)
        if taken > MOST_TURNS:
            yield _rows(trie)
            trie, taken = ZFastTrie(), 0
    if path:
        trie.insert(path, own)
    yield _rows(trie)


def beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each beginning of each conversation: conv_id, depth, its hash
    (`high`, `low`), words in its last text and whether it `is_end`, the whole
    conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.lit(1).alias("part"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    ids = hashed.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = ids.distinct().select("conv_id", F.lit(0), F.lit(None), zero, zero, zero)
    order = Window.partitionBy("conv_id").orderBy("part", F.asc_nulls_first("turn"), "a", "b")
    placed = hashed.union(roots).withColumn("depth", F.row_number().over(order) - 1)
    placed = placed.select("*", F.lead("part").over(order).isNull().alias("is_end"))
    # Turns are hashed with their depth, so a beginning is the sum (exclusive or)
    # of its turns and needs no longer state, however long it is.
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hash_of = lambda c: F.bit_xor(F.xxhash64("depth", c)).over(so_far)
    return placed.select("conv_id", "depth", hash_of("a").alias("high"), hash_of("b").alias("low"), "words", "is_end")


@dataclass(frozen=True)
class ConversationTree:
    """`nodes`, one row for each, and `ends`, one row for each conversation:
    its conv_id and the node where it ends. A node is named by `high` and `low`."""

    nodes: DataFrame
    ends: DataFrame


def _counted(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add up children, leaves and saved words of every node.

    Each node belongs to its smallest member, which also owns the nodes below it
    on its path. So every leaf and every saved word is counted along the path of
    one conversation, and passed to the nodes by an aggregation.
    """
    owned = nodes.select("conv_id", "depth", "n_convs", (F.col("n_ends") == F.col("n_convs")).alias("is_leaf"))
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = up.rowsBetween(Window.unboundedPreceding, 0)
    is_own = F.col("n_convs").isNotNull()
    saved = F.coalesce((F.col("n_convs") - 1) * F.col("words"), F.lit(0))
    paths = rows.join(owned, ["conv_id", "depth"], "left").select(
        "*",
        F.first("n_convs").over(below).isNotNull().alias("owns"),
        F.first("is_leaf").over(below).cast("long").alias("leaves"),
        F.sum(saved).over(below).alias("saved"),
        F.coalesce(F.lag(is_own).over(up), F.lit(False)).cast("long").alias("children"),
        *(F.lead(c).over(up).alias(f"above_{c}") for c in ("n_convs", "high", "low")),
    )
    of_owner = lambda c: F.max(F.when(is_own, F.col(c))).alias(c)
    return (
        paths.where("owns")
        .groupBy("high", "low")
        .agg(
            F.min("conv_id").alias("conv_id"),
            of_owner("depth"),
            of_owner("n_convs"),
            F.sum("children").alias("n_children"),
            F.sum("leaves").alias("n_leaves"),
            F.sum("saved").alias("saved_tokens"),
            *map(of_owner, ("above_n_convs", "above_high", "above_low")),
        )
    )


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> ConversationTree:
    """Build the tree from rows (conv_id, turn, role, text).

    `conversations` may name more conversations by conv_id, which have no turns.
    Nodes have the columns high, low, conv_id (smallest member), depth,
    parent_conv_id (that of the parent; null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in the subtree) and saved_tokens: the
    words of the subtree that are stored once instead of once for each member.
    """
    rows = written(beginnings(turns, conversations), "beginnings")
    in_order = rows.select("conv_id", "depth", "high", "low").repartition("conv_id")
    found = in_order.sortWithinPartitions("conv_id", "depth").mapInArrow(_task_nodes, _NODES)
    nodes = found.groupBy("high", "low", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")
    )
    nodes = written(nodes, "conversation-nodes")
    counted = written(_counted(rows, nodes), "conversation-tree")
    # Most nodes have the parent's smallest member as their own. The others look
    # it up in one of several copies of the parent, which may have many children.
    columns = ["high", "low", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    same = (F.col("depth") == 0) | F.col("above_n_convs").isNotNull()
    inherited = counted.where(same).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    parents = nodes.where("n_convs > 1").select(
        F.col("high").alias("above_high"),
        F.col("low").alias("above_low"),
        F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy"),
    )
    branched = counted.where(~same).withColumn("copy", F.pmod(F.xxhash64("conv_id"), F.lit(COPIES)).cast("int"))
    branched = branched.join(parents, ["above_high", "above_low", "copy"])
    return ConversationTree(
        nodes=inherited.select(columns).union(branched.select(columns)),
        ends=rows.where("is_end").select("conv_id", "high", "low"),
    )


def _digest_rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*done) if done else ([], [], [])
    kinds = (pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["high", "low", "ends_sha256"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, joined by commas as they come."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, part in zip(*(column.to_pylist() for column in batch.columns)):
            if (high, low) != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield _digest_rows(done)
    yield _digest_rows([] if node is None else [(*node, digest.hexdigest())])


def ends_digests(ends: DataFrame) -> DataFrame:
    """high, low and the SHA-256 digest of the ids that end at each node, in
    ascending order, joined by commas.

    Ids are joined in ranges first. Then a task reads the ranges of a node in
    order and holds one at a time, however many conversations end there.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.groupBy("high", "low", F.shiftright("conv_id", ID_BITS).alias("range"))
    ranges = ranges.agg(F.array_join(ids, ",").alias("ids"))
    in_order = ranges.repartition("high", "low").sortWithinPartitions("high", "low", "range")
    return in_order.select("high", "low", "ids").mapInArrow(_digests, "high long, low long, ends_sha256 string")
