"""A trie of conversations: which openings they share, and what sharing saves.

Every turn gets a fixed-width id, so a conversation is a byte string and
conversations that begin alike share a prefix. Equal conversations become one
path first. The distinct paths are dealt by ranges and sorted, and radix trees of
bounded size are built over neighbouring paths. Only prefixes that reach across
the border of two trees are parts of the same node; each tree knows from its
neighbours' next path how far that goes, and these few parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import sized_broadcast
from ledgerlens.session import shared_dir

# Bytes of a turn's id, a big-endian digest of its role and text.
TURN_BYTES = 16
# Distinct conversations in one radix tree.
TREE_PATHS = 20_000
# Ids of equal conversations that are joined into one piece of text.
ID_BLOCK = 512


class Node:
    """A node of an adaptive radix tree: a compressed prefix, a value and branches.

    Up to 16 branches are a short list of bytes, up to 48 an index of 256 entries
    into a list, and more are 256 places.
    """

    __slots__ = ("prefix", "value", "index", "branches")

    def __init__(self, prefix: bytes, value=None):
        self.prefix, self.value = prefix, value
        self.index: bytearray | None = bytearray()
        self.branches: list = []

    def get(self, byte: int) -> Node | None:
        if self.index is None:
            return self.branches[byte]
        if len(self.index) < 256:
            place = self.index.find(byte)
            return self.branches[place] if place >= 0 else None
        place = self.index[byte]
        return self.branches[place - 1] if place else None

    def add(self, byte: int, child: Node) -> None:
        if self.index is None:
            self.branches[byte] = child
        elif len(self.index) < 16:
            self.index.append(byte)
            self.branches.append(child)
        elif len(self.index) < 256:
            wide = bytearray(256)
            for place, known in enumerate(self.index, 1):
                wide[known] = place
            self.index = wide
            self.add(byte, child)
        elif len(self.branches) < 48:
            self.branches.append(child)
            self.index[byte] = len(self.branches)
        else:
            self.branches = [self.branches[place - 1] if place else None for place in self.index]
            self.index = None
            self.branches[byte] = child

    def ordered(self) -> list[Node]:
        """The branches by byte."""
        if self.index is None:
            return [child for child in self.branches if child]
        if len(self.index) < 256:
            return [self.branches[place] for place in sorted(range(len(self.index)), key=self.index.__getitem__)]
        return [self.branches[place - 1] for place in self.index if place]


def shared_bytes(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    width = min(len(a), len(b))
    if a[:width] == b[:width]:
        return width
    mixed = int.from_bytes(a[:width]) ^ int.from_bytes(b[:width])
    return width - (mixed.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value) -> None:
    """Put ``key`` into the tree, splitting a compressed prefix where it differs."""
    node, at = root, 0
    while True:
        common = shared_bytes(node.prefix, key[at : at + len(node.prefix)])
        if common < len(node.prefix):
            lower = Node(node.prefix[common + 1 :], node.value)
            lower.index, lower.branches = node.index, node.branches
            branch = node.prefix[common]
            node.prefix, node.value, node.index, node.branches = node.prefix[:common], None, bytearray(), []
            node.add(branch, lower)
        at += common
        if at == len(key):
            node.value = value
            return
        child = node.get(key[at])
        if child is None:
            node.add(key[at], Node(key[at + 1 :], value))
            return
        node, at = child, at + 1


def paths_in_order(root: Node) -> Iterator[tuple[int, object]]:
    """Per key in byte order, its value and the bytes it shares with the key before."""
    waiting = [(root, 0, 0)]
    while waiting:
        node, above, shared = waiting.pop()
        depth = above + len(node.prefix)
        if node.value is not None:
            yield shared, node.value
            shared = depth
        below = node.ordered()
        waiting += [(child, depth + 1, depth) for child in reversed(below[1:])]
        waiting += [(child, depth + 1, shared) for child in below[:1]]


_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node_key binary, parent_key binary"
)


def _tree_nodes(paths: list[dict], left: int, right: int) -> pa.RecordBatch:
    """The trie nodes of one tree over sorted paths.

    The first path shares ``left`` turns with the path before the tree and the last
    one ``right`` turns with the path after it (-1: there is none). Nodes up to
    there are parts and carry a key. What occurs once a node, such as the words of
    its text, is counted by the leftmost tree that holds it.
    """
    root = Node(b"")
    for path in paths:
        insert(root, path["path"], path)
    first, depths, parents, ends, keys = [], [], [], [], []
    n_convs, n_children, n_leaves, saved = [], [], [], []
    trail: list[int] = []
    weights: list[int] = []
    begun_before: set[int] = set()
    branching: set[int] = set()

    def close(down_to: int, border: int) -> None:
        while len(trail) > down_to:
            node, weight = trail.pop(), weights.pop()
            mine = node not in begun_before
            saved[node] += (n_convs[node] - mine) * weight
            if node not in branching and depths[node] > border:
                n_leaves[node] += 1
            if trail:
                above = trail[-1]
                branching.add(above)
                first[above] = min(first[above], first[node])
                n_convs[above] += n_convs[node]
                n_children[above] += mine
                n_leaves[above] += n_leaves[node]
                saved[above] += saved[node]

    for number, (shared, path) in enumerate(paths_in_order(root)):
        turns = len(path["words"])
        close(shared // TURN_BYTES + 1 if number else 0, -1)
        for depth in range(len(trail), turns + 1):
            parents.append(trail[-1] if trail else -1)
            trail.append(len(depths))
            weights.append(path["words"][depth - 1] if depth else 0)
            depths.append(depth)
            part = number == 0 and depth <= left
            if part:
                begun_before.add(trail[-1])
            keys.append(hashlib.md5(path["path"][: depth * TURN_BYTES]).digest() if part else None)
            first.append(path["first"])
            ends.append(None)
            for column in (n_convs, n_children, n_leaves, saved):
                column.append(0)
        node = trail[-1]
        n_convs[node] += path["n"]
        ends[node] = path["ends"]
        first[node] = min(first[node], path["first"])
        last = path
    for depth in range(min(right + 1, len(trail))):
        keys[trail[depth]] = hashlib.md5(last["path"][: depth * TURN_BYTES]).digest()
    close(0, right)
    parent_ids = [None if p < 0 or keys[p] else first[p] for p in parents]
    parent_keys = [None if p < 0 else keys[p] for p in parents]
    columns = [first, depths, parent_ids, n_convs, n_children, n_leaves, saved]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns), pa.array(ends, pa.string()), pa.array(keys, pa.binary()), pa.array(parent_keys, pa.binary())],
        names=[field.split()[0] for field in _NODE_SCHEMA.split(", ")],
    )


def _equal_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct paths with the digest of their conversations' ids, from sorted pieces of id lists."""
    current, digest = None, None
    names = ["path", "words", "n", "first", "ends"]
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if current is None or row["leaf"] != current["leaf"]:
                if current:
                    done.append({**current, "ends": digest.hexdigest()})
                current, digest = row, hashlib.sha256(row["ids"].encode())
            else:
                current["n"] += row["n"]
                digest.update(b"," + row["ids"].encode())
        yield pa.RecordBatch.from_pylist([{name: row[name] for name in names} for row in done], _PATHS)
    if current:
        yield pa.RecordBatch.from_pylist([{name: {**current, "ends": digest.hexdigest()}[name] for name in names}], _PATHS)


_PATHS = pa.schema(
    [("path", pa.binary()), ("words", pa.list_(pa.int64())), ("n", pa.int64()), ("first", pa.int64()), ("ends", pa.string())]
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Distinct conversations as ``path`` (the ids of their turns), with the ``words``
    of each turn, their number ``n``, the ``first`` of their ids and a digest of all ids.

    Ids of equal conversations are joined in blocks before they meet, so a
    conversation that a third of all ids share is a few long rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        F.md5(F.concat_ws(":", F.length(role), role, text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = said.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = whole.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("path"), F.col("said.words").alias("words"))
    pieces = paths.groupBy(F.md5("path").alias("leaf"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.first("path").alias("path"), F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    pieces = pieces.select("leaf", "block", "path", "words", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("first"), F.array_join("ids", ",").alias("ids"))
    return pieces.repartition("leaf").sortWithinPartitions("leaf", "block").mapInArrow(
        _equal_conversations, "path binary, words array<long>, n long, first long, ends string"
    )


_BORDERS = pa.schema([("before", pa.int32()), ("after", pa.int32()), ("shared", pa.int64())])


def _outer_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of a partition."""
    first = last = part = None
    for batch in batches:
        if batch.num_rows:
            part, last = batch.column("part")[0], batch.column("path")[batch.num_rows - 1]
            first = first or batch.column("path")[0]
    if part:
        yield pa.RecordBatch.from_arrays([pa.array([x.as_py()], x.type) for x in (part, first, last)], names=["part", "first", "last"])


def _shared_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns the neighbouring paths of consecutive partitions share."""
    before = None
    for batch in batches:
        for row in batch.to_pylist():
            if before:
                shared = shared_bytes(before["last"], row["first"]) // TURN_BYTES
                yield pa.RecordBatch.from_pylist([{"before": before["part"], "after": row["part"], "shared": shared}], _BORDERS)
            before = row


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations as a node.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, null
    first, and equal positions by a digest of what is said. Null roles and texts are
    empty. ``conversations`` may name further ids (``conv_id``), which have no turns.
    Rows without a ``conv_id`` are left out, other columns are ignored, and without
    conversations there are no nodes.

    A node stands for the first ``depth`` turns of its members; the root has depth
    0. ``conv_id`` is its least member, ``parent_conv_id`` its parent's. ``n_convs``
    counts members, ``n_children`` children, and ``n_leaves`` childless nodes of the
    subtree. ``saved_tokens`` adds up, over the subtree, the words of a node's last
    text for every member but one. ``ends_sha256`` digests the ids of the members
    that end there. A task holds ``TREE_PATHS`` distinct conversations; a single
    one must fit in memory with 60 bytes a turn.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    sorted_paths = conversation_paths(turns, conversations).repartitionByRange("path").sortWithinPartitions("path")
    sorted_paths = sorted_paths.withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each partition; what comes to the driver is one number for each.
    outer = sorted_paths.select("part", "path").mapInArrow(_outer_paths, "part int, first binary, last binary")
    borders = outer.repartition(1).sortWithinPartitions("part").mapInArrow(_shared_turns, "before int, after int, shared long").collect()
    left, right = {b["after"]: b["shared"] for b in borders}, {b["before"]: b["shared"] for b in borders}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, begun = [], None, None
        for batch in batches:
            held += batch.to_pylist()
            if part is None and held:
                part = held[0]["part"]
                begun = left.get(part, -1)
            while len(held) > TREE_PATHS:
                shared = shared_bytes(held[TREE_PATHS - 1]["path"], held[TREE_PATHS]["path"]) // TURN_BYTES
                yield _tree_nodes(held[:TREE_PATHS], begun, shared)
                held, begun = held[TREE_PATHS:], shared
        if held:
            yield _tree_nodes(held, begun, right.get(part, -1))

    nodes = sorted_paths.mapInArrow(build, _NODE_SCHEMA).checkpoint()
    total = lambda name: F.sum(name).alias(name)
    parts = nodes.where(F.col("node_key").isNotNull()).groupBy("node_key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"),
        F.first("parent_key").alias("parent_key"),
        F.min("parent_conv_id").alias("parent_conv_id"),
    ).checkpoint()
    whole = nodes.where(F.col("node_key").isNull()).unionByName(parts)
    parents = parts.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")
    inner = whole.where(F.col("parent_key").isNull()).select(*columns, ends)
    outer = whole.where(F.col("parent_key").isNotNull()).join(sized_broadcast(parents), "parent_key")
    return inner.unionByName(outer.withColumn("parent_conv_id", F.col("_parent")).select(*columns, ends))
