"""Exact top-k search by inner product over sharded KD-trees.

Vectors are integers: each component ``x`` becomes ``floor(SCALE * x)``. The
vectors are dealt into shards of bounded size and every shard builds one tree by
median splits on the widest dimension, with a tight bounding box per node. The
best score inside a box is ``sum(max(q * low, q * high))``, so a query visits
nodes from the best bound down and stops where the bound can't beat its kth
score. A task searches its shards one after another and carries each query's kth
score from one to the next.

Queries are dealt into groups of bounded size, and each group meets every shard
once, so neither side is ever broadcast or gathered whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
K = 5
LEAF = 32
SHARD_VECTORS = 4096
QUERY_GROUP = 4096


def integer_vector(column: str) -> Column:
    """``floor(SCALE * x)`` of every component, null for vectors that can't be searched.

    These are null vectors and those that hold a null, an infinity or a NaN.
    """
    numbers = F.col(column).cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * SCALE).cast("double")))


class Tree:
    """A KD-tree over the rows of one shard; node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        nodes = {0: (0, len(ids))}
        self.low, self.high, self.first_id, self.rows = {}, {}, {}, {}
        waiting = [0]
        while waiting:
            node = waiting.pop()
            a, b = nodes[node]
            own = vectors[order[a:b]]
            self.low[node], self.high[node] = own.min(axis=0), own.max(axis=0)
            self.first_id[node] = int(ids[order[a:b]].min())
            spread = self.high[node] - self.low[node]
            if b - a > LEAF and spread.any():
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(own[:, int(spread.argmax())], middle)]
                nodes[2 * node + 1], nodes[2 * node + 2] = (a, a + middle), (a + middle, b)
                waiting += [2 * node + 1, 2 * node + 2]
            else:
                self.rows[node] = a, b
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes = list(nodes)
        self.at = {node: k for k, node in enumerate(self.nodes)}
        self.low = np.stack([self.low[n] for n in self.nodes])
        self.high = np.stack([self.high[n] for n in self.nodes])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The best score that each query could reach in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, own: int, bounds: list[float], best: list[tuple[float, int]], k: int) -> None:
        """Best-first traversal that updates ``best``, a heap of ``(score, -id)`` with the kth on top."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(best) == k and (-bound, -self.first_id[node]) < best[0]:
                if -bound < best[0][0]:
                    return
                continue
            if node not in self.rows:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-bounds[self.at[child]], child))
                continue
            a, b = self.rows[node]
            scores = self.vectors[a:b] @ query
            rows = np.flatnonzero(scores >= best[0][0]) if len(best) == k else np.arange(b - a)
            if len(rows) > 4 * k:
                rows = rows[np.lexsort((self.ids[a + rows], -scores[rows]))[: k + 1]]
            for i in rows.tolist():
                found = float(scores[i]), -int(self.ids[a + i])
                if found[1] == -own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _rows(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return frame["vec_id"].to_numpy(np.int64), np.stack(frame["vector"].to_numpy())


def _search(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            query_ids, wanted = _rows(queries)
            best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
            for _, shard in vectors.groupby("shard"):
                tree = Tree(*_rows(shard))
                for low in range(0, len(query_ids), 256):
                    bounds = tree.bounds(wanted[low : low + 256]).tolist()
                    for i, bound in enumerate(bounds, low):
                        tree.search(wanted[i], int(query_ids[i]), bound, best[i], k)
            found = [(int(q), -i, int(s)) for q, heap in zip(query_ids, best) for s, i in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every query row.

    ``vectors`` needs ``vec_id`` and ``embedding``; queries are its rows where
    ``is_query`` holds, and all other rows are their candidates. Returns
    ``query_id, rank, vec_id, score`` with ranks from 1 and ties to the smaller
    ``vec_id``. Rows without an id and vectors that are null, of no components,
    or hold a null or non-finite component take no part; of rows that repeat an
    id one takes part. All vectors must have the same length.
    """
    spark = vectors.sparkSession
    usable = (
        vectors.select("vec_id", is_query.alias("asked"), integer_vector("embedding").alias("vector"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
        .dropDuplicates(["vec_id"])
    )
    total, asked = usable.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    shards, groups = max(1, -(-total // SHARD_VECTORS)), max(1, -(-asked // QUERY_GROUP))
    # A task takes several shards, so that kth scores carry over, but never more than eight.
    tasks = max(-(-shards // 8), min(shards, 2 * spark.sparkContext.defaultParallelism))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    dealt = usable.select("vec_id", "vector", shard.alias("shard")).withColumn("task", F.col("shard") % tasks)
    dealt = dealt.withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    queries = usable.where("asked").select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int").alias("query_group")
    )
    queries = queries.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))))
    found = (
        dealt.groupBy("task", "query_group")
        .cogroup(queries.groupBy("task", "query_group"))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_exact_top_k(spark, root: str) -> DataFrame:
    """Nearest neighbours of every fiftieth vector of the embedding table."""
    return exact_top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
