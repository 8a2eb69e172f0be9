"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles. Documents are linked
when the Jaccard similarity of their sets reaches a threshold, and documents
that links connect form one component, named by its smallest ``doc_id``.

How links are found:

1. Documents with equal sets form a class and its smallest ``doc_id`` stands
   for it, so a group of exact copies costs one aggregate row.
2. Each of ``TREES`` independent trees branches the documents by chosen
   minwise tokens: documents stay together while their least shingle under
   the level's hash agrees, ``DEPTH`` levels deep.
3. Nodes are compared on sketches, which only gather documents that may be linked
   into candidate clusters; the bar is four standard errors below the threshold.
4. Clusters are compared on full shingle sets. Tasks emit one row for each
   document that confirmed links connect with a smaller one, never all pairs.

Nodes and clusters of any size lose no pair and no task holds an unbounded one:
they are dealt into blocks. Neighbouring blocks are compared first, which joins a
family of near copies at two rows a document. Then only documents that are still
outside the largest piece are compared with all others. So work grows with the
square of a group only where most of its documents are alike but not linked.

A pair at similarity ``s`` meets in one tree with probability ``s ** 3``, so
16 trees miss a pair at 0.85 about twice in ten million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.groups import whole_groups
from ledgerlens.llm.words import mix64, shingles, text_slices, words
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import sized_broadcast
from ledgerlens.session import shared_dir

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
TREES = 16
DEPTH = 3
TREE_TOKENS = 8
NODE_LIMIT = 2000
BLOCK = 256

_TOKENS = TREES * TREE_TOKENS
_MULTIPLIERS = mix64(np.arange(1, _TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)

FEATURES = "doc_id long, n_shingles long, set_sum long, set_mix long, sketch binary, paths array<long>"


def _minwise(items: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the set."""
    least = np.full(_TOKENS, _NONE)
    for at in range(0, len(items), 1024):
        np.minimum(least, (items[at : at + 1024, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for row, data, bounds in text_slices(batch.column(1)):
            _, hashes, first = words(data, bounds)
            n = len(bounds) - 1
            sizes, sums = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            least = np.full((n, _TOKENS), _NONE)
            for i in range(n):
                items = np.unique(shingles(hashes[first[i] : first[i + 1]], SHINGLE_WORDS))
                if len(items):
                    sizes[i] = len(items)
                    sums[i] = items.sum(dtype=np.uint64), mix64(items).sum(dtype=np.uint64)
                    least[i] = _minwise(items)
            tokens = mix64(least).reshape(n, TREES, TREE_TOKENS)
            branch = (tokens[:, :, :DEPTH] * _MULTIPLIERS[:DEPTH]).sum(axis=2, dtype=np.uint64)
            paths = mix64(branch + _MULTIPLIERS[:TREES]).view(np.int64)
            every = pa.array(np.arange(0, n * TREES + 1, TREES, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(row, n),
                    pa.array(sizes),
                    pa.array(sums[:, 0].copy().view(np.int64)),
                    pa.array(sums[:, 1].copy().view(np.int64)),
                    pa.array([x.tobytes() for x in tokens.reshape(n, -1).astype(np.uint8)], pa.binary()),
                    pa.ListArray.from_arrays(every, pa.array(paths.reshape(-1))),
                ],
                names=["doc_id", "n_shingles", "set_sum", "set_mix", "sketch", "paths"],
            )


def shingle_features(docs: DataFrame) -> DataFrame:
    """Set size, set fingerprint, sketch and tree paths of each document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_features, FEATURES)


def spanning_forest(n: int, linked) -> list[tuple[int, np.ndarray]]:
    """Breadth-first forest over ``range(n)``: (member, members first reached from it).

    ``linked(i, others)`` tells which of ``others`` are linked to ``i``. Only
    members not yet reached are compared, so a tight group costs one pass.
    """
    left, waiting, found = np.arange(n), [], []
    while len(left):
        if waiting:
            at = waiting.pop()
        else:
            at, left = int(left[0]), left[1:]
            if not len(left):
                break
        near = linked(at, left)
        if near.any():
            found.append((at, left[near]))
            waiting.extend(left[near].tolist())
            left = left[~near]
    return found


def _edges(ids: np.ndarray, forest: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The least id of each tree with each of the others, so that labels spread in one step."""
    root = np.arange(len(ids))
    for at, reached in forest:
        root[reached] = root[at]
    least = ids.copy()
    np.minimum.at(least, root, ids)
    others = least[root] != ids
    return least[root][others], ids[others]


def _edge_batch(edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    src, dst = (np.concatenate([e[k] for e in edges]) if edges else np.zeros(0, np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


def _node_links(similarity: float):
    need = _TOKENS * (similarity - 4 * (similarity * (1 - similarity) / _TOKENS) ** 0.5)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            ids = table.column("doc_id").to_numpy()
            joined = b"".join(table.column("sketch").to_pylist())
            sketches = np.frombuffer(joined, np.uint8).reshape(len(ids), _TOKENS)
            edges = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a > 1:
                    own = sketches[a:b]
                    forest = spanning_forest(b - a, lambda i, rest: (own[rest] == own[i]).sum(axis=1) >= need)
                    edges.append(_edges(ids[a:b], forest))
            yield _edge_batch(edges)

    return compare


def _cells(members: DataFrame, others: str) -> DataFrame:
    """``doc_id, cell``: one row for each of the ``others``, the blocks that a member's block meets."""
    pairs = members.withColumn("other", F.explode(F.expr(others)))
    return pairs.select("doc_id", F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))


def _pieces(members: DataFrame, size: int, links: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, component``: documents that links between members of one group connect.

    ``members`` has ``doc_id, group``; ``links`` compares the documents of each cell
    (``doc_id, cell``). A group is dealt into blocks of ``size``, and each block meets
    its two neighbours, which joins a family of any size at two rows a document.
    Where a group has blocks that did not meet, only links between different pieces
    can be missing. So the documents outside its largest piece then meet all others,
    and those inside don't meet each other again.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = members.join(sizes.select("group", F.ceil(F.col("n") / size).alias("blocks")), "group")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "group"), F.col("blocks"))).checkpoint()
    ring = "array_distinct(array(pmod(block + 1, blocks), pmod(block - 1, blocks)))"
    near = links(_cells(dealt, ring)).checkpoint()
    pieces = connected_components(near)
    wide = dealt.where("blocks > 3")
    if wide.isEmpty():
        return pieces
    piece = F.coalesce("component", "doc_id").alias("piece")
    wide = wide.join(pieces, wide["doc_id"] == pieces["node"], "left").select("doc_id", "group", piece).checkpoint()
    held = wide.groupBy("group", "piece").agg(F.count(F.lit(1)).alias("n"))
    held = held.groupBy("group").agg(F.max(F.struct("n", "piece")).alias("main"), F.sum("n").alias("n"))
    outside = held.where("n > main.n").select(
        "group", "main.piece", F.ceil((F.col("n") - F.col("main.n")) / size).alias("rest"), F.ceil(F.col("main.n") / size).alias("blocks")
    ).checkpoint()
    if outside.isEmpty():
        return pieces
    left = wide.withColumnRenamed("piece", "own").join(outside, "group")
    at = F.xxhash64("doc_id", "group")
    block = F.when(F.col("own") == F.col("piece"), F.col("rest") + F.pmod(at, F.col("blocks"))).otherwise(F.pmod(at, F.col("rest")))
    met = "if(block < rest, filter(sequence(0L, rest + blocks - 1), b -> b != block), sequence(0L, rest - 1))"
    far = links(_cells(left.withColumn("block", block), met))
    return connected_components(near.unionByName(far).checkpoint())


def _candidate_clusters(classes: DataFrame, similarity: float) -> DataFrame:
    """Clusters of possibly linked documents (``node, component``)."""

    def links(cells: DataFrame) -> DataFrame:
        nodes = cells.join(classes.select("doc_id", "sketch"), "doc_id").repartition("cell").sortWithinPartitions("cell")
        return nodes.mapInArrow(_node_links(similarity), "src long, dst long").distinct()

    return _pieces(classes.select("doc_id", F.explode("paths").alias("group")), NODE_LIMIT // 2, links)


def _confirmed(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            ids = table.column("doc_id").to_numpy()
            texts = table.column("text").combine_chunks()
            edges = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                sets = []
                for _, data, cuts in text_slices(texts.slice(a, b - a)):
                    _, hashes, first = words(data, cuts)
                    sets += [np.unique(shingles(hashes[i:j], SHINGLE_WORDS)) for i, j in zip(first[:-1], first[1:])]
                link = _exact_links(sets, percent)
                edges.append(_edges(ids[a:b], spanning_forest(b - a, lambda i, rest: link[i, rest])))
            yield _edge_batch(edges)

    return compare


def _exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have ``100 * |intersection| >= percent * |union|``."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, item, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = held[item] > 1
    renumber = np.cumsum(held > 1) - 1
    owner, item = owner[common], renumber[item[common]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    both = np.zeros((n, n))
    width = 4096
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        a, b = np.searchsorted(item, [low, low + width])
        held_by = np.zeros((n, width), np.float32)
        held_by[owner[a:b], item[a:b] - low] = 1
        both += held_by @ held_by.T
    either = sizes[:, None] + sizes[None, :] - both
    return 100 * both >= percent * either


def _linked_components(clusters: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Components of the confirmed links inside clusters (``node, component``)."""
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    # Only clustered documents are moved: a semi join drops the others in the scan
    # where the cluster table is proven small.
    wanted = sized_broadcast(members.select("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def links(cells: DataFrame) -> DataFrame:
        held = cells.join(texts, "doc_id").repartition("cell").sortWithinPartitions("cell")
        return held.mapInArrow(_confirmed(percent), "src long, dst long").distinct()

    return _pieces(members, BLOCK, links)


def near_duplicate_components(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per document: its shingle count, component and whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Two
    documents are linked when ``100 * |intersection| >= percent * |union|``.
    The result has ``doc_id, n_shingles, component_id, kept``; ``kept`` marks
    the one document of each component whose id is the component's. A null
    text counts as empty; empty texts have no shingles and stand alone. Rows
    that repeat a ``doc_id`` each give a row and share its component. A row
    without a ``doc_id`` takes the component of documents with an equal set and
    is kept, with a null component, where there is none.
    """
    shared_dir(docs.sparkSession)
    features = shingle_features(docs).checkpoint()
    sets = features.select("doc_id", "n_shingles", "set_sum", "set_mix")
    fingerprint = ["n_shingles", "set_sum", "set_mix"]
    named = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    first = sets.where(named).groupBy(*fingerprint).agg(F.min("doc_id").alias("first_id"))
    standing = first.select(F.col("first_id").alias("doc_id"), *fingerprint)
    classes = features.join(standing, ["doc_id", *fingerprint], "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    components = _linked_components(_candidate_clusters(classes, percent / 100), docs, percent)
    component = first.join(components, first["first_id"] == components["node"], "left").select(
        *fingerprint, F.coalesce("component", "first_id").alias("component_id")
    )
    found = sets.join(component, fingerprint, "left")
    component_id = F.coalesce("component_id", "doc_id")
    kept = F.coalesce(F.col("doc_id") == component_id, component_id.isNull())
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), kept.alias("kept"))


def run_near_duplicates(spark, root: str) -> DataFrame:
    """Near-duplicate components of the document table at 0.85 similarity."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"), percent=85)
