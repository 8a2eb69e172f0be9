"""Communities of a weighted graph: groups with more weight inside than chance gives.

The measure is modularity. Nodes move to the neighbouring community that raises it
most; then communities become the nodes of a smaller graph, and so on until
nothing improves. A second pass moves single nodes between the communities found.
All nodes choose at once, so only a random half of them moves in each round: if
all did, neighbours would keep swapping places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import HUB_EDGES, SpreadEdges, connected_components, numbered
from ledgerlens.session import WorkFolder

# Rounds of moves on one graph, ended early after two that gain less than GAIN.
ROUNDS = 12
GAIN = 2e-3
PASSES = 2


def _moved(edges: DataFrame, labels: DataFrame, weight: float, hub_edges: int, work: WorkFolder) -> tuple[DataFrame, float]:
    """Better ``node, label`` for a graph and their modularity.

    ``edges`` has ``a, b, w`` once for each pair; ``a = b`` holds the weight inside a node.
    """
    apart = edges.where(F.col("a") != F.col("b"))
    both = apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    near = SpreadEdges(both, "a", "b", hub_edges)
    ends = edges.select(F.explode(F.array("a", "b")).alias("node"), "w", F.when(F.col("a") == F.col("b"), F.col("w") / 2).otherwise(0.0).alias("inside"))
    nodes = ends.groupBy("node").agg(F.sum("w").alias("degree"), F.sum("inside").alias("inside"))
    state = work.keep(nodes.join(labels, "node"))
    best, best_value, last, still = labels, -1.0, -1.0, 0
    for turn in range(ROUNDS + 1):
        totals = work.keep(state.groupBy("label").agg(F.sum("degree").alias("total")))
        state = work.keep(state.join(totals, "label"))
        offers = near.with_state(state.select(F.col("node").alias("a"), "label", "total")).groupBy(F.col("b").alias("node"), F.col("label").alias("offer")).agg(
            F.sum("w").alias("shared"), F.first("total").alias("offer_total")
        )
        own = F.col("offer") == F.col("label")
        others = F.col("offer_total") - F.when(own, F.col("degree")).otherwise(0.0)
        offers = state.join(offers, "node", "left").withColumn("gain", F.col("shared") - F.col("degree") * others / (2 * weight))
        chosen = work.keep(offers.groupBy("node", "label", "degree", "inside", "total").agg(
            F.max(F.struct("gain", "offer")).alias("offer"),
            F.coalesce(F.sum(F.when(own, F.col("shared"))), F.lit(0.0)).alias("shared"),
        ))
        sums = chosen.agg(F.sum(F.col("shared") / 2 + F.col("inside")), F.sum(F.col("degree") * F.col("total"))).first()
        value = (sums[0] or 0.0) / weight - (sums[1] or 0.0) / (4 * weight * weight)
        still = 0 if value > last + GAIN else still + 1
        last = max(last, value)
        if value > best_value:
            best, best_value = state.select("node", "label"), value
        if still == 2 or turn == ROUNDS:
            break
        stay = F.col("shared") - F.col("degree") * (F.col("total") - F.col("degree")) / (2 * weight)
        moves = (F.col("offer.gain") > stay + 1e-9) & (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0)
        state = chosen.select("node", "degree", "inside", F.when(moves, F.col("offer.offer")).otherwise(F.col("label")).alias("label"))
    near.unpersist()
    return best, best_value


def _joined(edges: DataFrame, labels: DataFrame, work: WorkFolder) -> DataFrame:
    """The graph whose nodes are the labels."""
    for end in ("a", "b"):
        edges = edges.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"_{end}")), end)
    pair = [F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")]
    return work.keep(edges.groupBy(*pair).agg(F.sum("w").alias("w")))


def communities(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``node, community`` for every node with an edge to another one.

    Edges are undirected, and repeated ones add up; each counts its ``weight`` (by
    default 1). Every community is connected and named by its least node.
    """
    work = WorkFolder(edges.sparkSession)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    pairs = edges.where(F.col(src) != F.col(dst)).groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
    graph, names = numbered(work.keep(pairs.agg(F.sum(w).alias("w"))), work, "a", "b")
    # Numbers are ordered otherwise than names; each pair stays listed once.
    graph = work.keep(graph.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "w"))
    total = graph.agg(F.sum("w")).first()[0]
    nodes = graph.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    placed = work.keep(nodes.withColumn("label", F.col("node")))
    if not total:
        found = names.select(F.col("name").alias("node"), F.col("name").alias("community")).checkpoint()
        work.clear()
        return found
    reached = -1.0
    for _ in range(PASSES):
        placed, value = _moved(graph, placed, total, hub_edges, work)
        while True:
            smaller = _joined(graph, placed, work)
            groups = smaller.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
            groups, better = _moved(smaller, groups, total, hub_edges, work)
            if better <= value + 1e-4:
                break
            value = better
            step = groups.select(F.col("node").alias("label"), F.col("label").alias("_next"))
            placed = work.keep(placed.join(step, "label").select("node", F.col("_next").alias("label")))
        if value < reached + 1e-3:
            break
        reached = value
    inner = graph
    for end in ("a", "b"):
        inner = inner.join(placed.select(F.col("node").alias(end), F.col("label").alias(f"_{end}")), end)
    # What a community's own edges don't connect is better off apart.
    parts = connected_components(inner.where(F.col("_a") == F.col("_b")), "a", "b", hub_edges=hub_edges)
    found = work.keep(names.join(parts, "node", "left").select("name", F.coalesce("component", "node").alias("part")))
    least = work.keep(found.groupBy("part").agg(F.min("name").alias("community")))
    found = found.join(least, "part").select(F.col("name").alias("node"), "community").checkpoint()
    work.clear()
    return found
