"""Iterative graph algorithms over DataFrame edge lists.

Each iteration is a join of edges with per-node state and a per-node
aggregate. A hub (one contract can receive a tenth of all transfers) has its
edges dealt to several partitions, and only its one row of state is copied to
each of them; joins on labels read both sides straight from storage, so that
adaptive execution can split the label of a giant component. Per-node state is
stored in the shared folder: a lost executor costs at most one iteration, and the
logical plan stays one iteration deep (each iteration reads the previous state
twice, so an uncut plan would double in size every iteration and planning would
soon dominate). Where an iteration joins the state with itself, it is stored as a
table and not as a checkpoint: a checkpoint keeps the planner's size estimate, and
that number's length would double with every join until it filled the driver's
memory. The driver only receives one or two numbers per iteration (a change count
or a residual) to decide convergence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import sized_broadcast
from ledgerlens.session import WorkFolder, shared_dir


# Edges of one node that stay together in a partition; a node with more is a hub.
HUB_EDGES = 100_000


class SpreadEdges:
    """An edge list cached by source, the edges of each hub in several parts.

    Every iteration joins the edges on their source. A cached relation keeps
    its partitioning, so only the per-node state is shuffled each iteration,
    never the (much larger) edge list; a lost cached partition is rebuilt
    from the checkpoint. Call ``unpersist()`` when the iterations end.
    """

    def __init__(self, edges: DataFrame, src: str, dst: str, hub_edges: int = HUB_EDGES):
        self.src = src
        edges = edges.checkpoint()
        parts = F.ceil(F.col("_degree") / hub_edges).alias("_parts")
        degrees = edges.groupBy(src).agg(F.count(F.lit(1)).alias("_degree"))
        self.hubs = sized_broadcast(degrees.where(F.col("_degree") > hub_edges).select(src, parts).checkpoint())
        part = F.pmod(F.xxhash64(dst), F.coalesce("_parts", F.lit(1))).alias("_part")
        n = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.edges = edges.join(self.hubs, src, "left").select(*edges.columns, part).repartition(n, src, "_part").cache()
        self.edges.count()

    def with_state(self, state: DataFrame) -> DataFrame:
        """Each edge with the row that ``state`` has for its source, if any."""
        last_part = F.coalesce("_parts", F.lit(1)) - 1
        copies = state.join(self.hubs, self.src, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), last_part)))
        return self.edges.join(copies.drop("_parts"), [self.src, "_part"])

    def unpersist(self) -> None:
        self.edges.unpersist()


def numbered(edges: DataFrame, work: WorkFolder, src: str, dst: str) -> tuple[DataFrame, DataFrame]:
    """``edges`` with a number in place of each end's name, and ``name, node`` of all ends.

    Loops move the ends in every round, and a number is a fifth of an address. It is
    the name's hash, under the first seed that gives no two names the same one.
    """
    names = edges.select(F.explode(F.array(src, dst)).alias("name")).where(F.col("name").isNotNull()).distinct()
    names, seed = work.keep(names), 0
    number = lambda name: F.when(F.col(name).isNotNull(), F.xxhash64(name, F.lit(seed)))
    while not names.groupBy(number("name")).count().where("count > 1").isEmpty():
        seed += 1
    return edges.withColumns({src: number(src), dst: number(dst)}), names.withColumn("node", number("name"))


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", max_iter: int = 1000, hub_edges: int = HUB_EDGES
) -> DataFrame:
    """Label every node with the least node id of its undirected component.

    Min-label propagation with pointer jumping: each round a node takes the
    least label among itself and its neighbours, then the label of its label.
    Labels are node ids of the same component and never increase, so the
    fixed point is reached in a number of rounds logarithmic in the component
    diameter for typical graphs. Returns ``node, component``; raises rather
    than return unfinished labels if ``max_iter`` rounds do not suffice.
    """
    work = WorkFolder(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    # Both directions, and each node with itself: a node's own label arrives with its neighbours'.
    sides = F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ("ab", "ba", "aa", "bb")))
    adj = SpreadEdges(e.select(F.inline(sides)).distinct(), "a", "b", hub_edges)
    # In the first round every label is the node itself, so the edges alone give it.
    best = work.keep(adj.edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("_old", F.col("node")))
    for _ in range(max_iter):
        if best.where(F.col("label") != F.col("_old")).isEmpty():
            adj.unpersist()
            found = best.select("node", F.col("label").alias("component")).checkpoint()
            work.clear()
            return found
        parent = best.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        labels = work.keep(best.join(parent, "label").select(F.col("node").alias("a"), F.col("_next").alias("label")))
        own = F.when(F.col("a") == F.col("b"), F.col("label"))
        best = work.keep(adj.with_state(labels).groupBy(F.col("b").alias("node")).agg(F.min("label").alias("label"), F.min(own).alias("_old")))
    adj.unpersist()
    work.clear()
    raise RuntimeError(f"components did not converge in {max_iter} rounds")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    hub_edges: int = HUB_EDGES,
) -> DataFrame:
    """PageRank of every node with an edge, by power iteration.

    ``rank(v) = (1 - d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N)``
    where D is the total rank of nodes without out-edges; ranks sum to 1.
    ``edges`` should hold distinct (src, dst) pairs. Iterates until the L1
    change of the rank vector drops below ``tol``. Returns ``node, rank``.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    outdeg = e.groupBy("u").agg(F.count(F.lit(1)).alias("deg")).checkpoint()
    weights = e.join(outdeg, "u").select("u", "v", (F.lit(1.0) / F.col("deg")).alias("w"))
    weighted = SpreadEdges(weights, "u", "v", hub_edges)
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    nodes = nodes.join(outdeg, nodes["node"] == outdeg["u"], "left").select(
        "node", F.col("deg").isNull().alias("dangling")
    ).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = weighted.with_state(ranks.select(F.col("node").alias("u"), "rank")).groupBy("v").agg(
            F.sum(F.col("rank") * F.col("w")).alias("s")
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = ranks.join(contrib, ranks["node"] == contrib["v"], "left").select(
            "node",
            "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("s"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        new = new.checkpoint()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
        ).first()
        ranks = new.drop("_old")
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            weighted.unpersist()
            return ranks.select("node", "rank")
    weighted.unpersist()
    raise RuntimeError(f"PageRank did not reach tolerance {tol} in {max_iter} iterations")


def reach_within(
    edges: DataFrame, seeds: DataFrame, max_hops: int, src: str = "src", dst: str = "dst", hub_edges: int = HUB_EDGES
) -> DataFrame:
    """Breadth-first reach from ``seeds`` (column ``node``) along directed edges.

    Returns ``node, hops, nearest_seed`` for every seed (hops 0) and every node
    first reached in 1..``max_hops`` steps; ``nearest_seed`` is the least seed
    from which the node is reached in ``hops`` steps. Each level joins the
    frontier with the edge list, keeps the least seed per reached node and
    drops nodes already visited.
    """
    shared_dir(edges.sparkSession)
    e = SpreadEdges(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct(), "u", "v", hub_edges)
    frontier = seeds.select("node", F.lit(0).alias("hops"), F.col("node").alias("nearest_seed")).distinct().checkpoint()
    visited = frontier
    for h in range(1, max_hops + 1):
        leaving = e.with_state(frontier.select(F.col("node").alias("u"), "nearest_seed"))
        reached = leaving.groupBy(F.col("v").alias("node")).agg(F.min("nearest_seed").alias("nearest_seed"))
        new = reached.join(visited.select("node"), "node", "left_anti").select(
            "node", F.lit(h).alias("hops"), "nearest_seed"
        ).checkpoint()
        visited = visited.unionByName(new)
        frontier = new
    e.unpersist()
    return visited


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst", hub_edges: int = HUB_EDGES) -> DataFrame:
    """``node, degree, core`` of every node with an undirected edge.

    A node's core number is the greatest k for which it belongs to a set of nodes
    that all have k neighbours within the set. Starting from the degree, each round
    lowers a node's number to the greatest k that k of its neighbours still reach;
    the numbers that no longer change are exact. Neighbours are counted by number
    first, so a hub is a few rows. Repeated edges and loops add nothing.
    """
    work = WorkFolder(edges.sparkSession)
    e = edges.where(F.col(src) != F.col(dst)).select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()
    e, names = numbered(work.keep(e), work, "a", "b")
    pairs = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    adj = SpreadEdges(pairs, "a", "b", hub_edges)
    degrees = adj.edges.groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("degree")).checkpoint()
    cores = degrees.withColumnRenamed("degree", "core")
    total = None
    reached = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("core")))
    while (left := cores.agg(F.sum("core")).first()[0]) != total:
        total = left
        seen = adj.with_state(cores.withColumnRenamed("node", "a")).groupBy(F.col("b").alias("node"), "core").agg(F.count(F.lit(1)).alias("n"))
        cores = seen.withColumn("reached", reached).groupBy("node").agg(F.max(F.least("core", "reached")).alias("core")).checkpoint()
    adj.unpersist()
    found = names.join(degrees.join(cores, "node"), "node").select(F.col("name").alias("node"), "degree", "core").checkpoint()
    work.clear()
    return found


def short_cycles(edges: DataFrame, fits: Callable[[list[Column]], Column]) -> DataFrame:
    """Directed cycles of three and four nodes in each part of a graph.

    ``edges`` has one row for each ``part, src, dst``, with a column ``span``. ``fits``
    gets the spans along a cycle and tells whether to keep it. Returns ``part, nodes``,
    each cycle once, its nodes in order from any of them. Nodes are ranked by their
    degree. Paths are only laid through the lower node of an edge, so a hub is an end
    of paths but never joins all its neighbours with each other.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("part", "src", "dst", "span").where(F.col("src") != F.col("dst")).checkpoint()
    # Only nodes with edges both in and out lie on cycles.
    ends = edges.select("part", F.inline(F.array(*(F.struct(F.col(side).alias("node"), F.lit(out).alias("out")) for side, out in (("src", 1), ("dst", 0))))))
    degrees = ends.groupBy("part", "node").agg(F.count(F.lit(1)).alias("degree"), F.sum("out").alias("out"))
    degrees = degrees.where((F.col("out") > 0) & (F.col("out") < F.col("degree"))).drop("out").checkpoint()
    ranked = edges
    for side in ("src", "dst"):
        ranked = ranked.join(degrees.select("part", F.col("node").alias(side), F.col("degree").alias(f"{side}_degree")), ["part", side])
    ranked = ranked.checkpoint()

    rank = lambda node: F.struct(f"{node}_degree", node)
    into = ranked.select("part", *(F.col(x).alias(y) for x, y in [("dst", "mid"), ("dst_degree", "mid_degree"), ("src", "before"), ("src_degree", "before_degree"), ("span", "span_in")]))
    out = ranked.select("part", *(F.col(x).alias(y) for x, y in [("src", "mid"), ("dst", "after"), ("dst_degree", "after_degree"), ("span", "span_out")]))
    paths = into.join(out, ["part", "mid"]).where(F.col("after") != F.col("before"))
    # Paths before -> mid -> after whose highest node is an end; in a cycle of three, the middle one is the lowest.
    down = paths.where((rank("before") > rank("mid")) & (rank("before") > rank("after")))
    up = paths.where((rank("after") > rank("mid")) & (rank("after") > rank("before")))
    closing = edges.select("part", F.col("src").alias("after"), F.col("dst").alias("before"), F.col("span").alias("span_back"))
    three = paths.where((rank("before") > rank("mid")) & (rank("after") > rank("mid"))).join(closing, ["part", "after", "before"])
    three = three.where(fits([F.col("span_in"), F.col("span_out"), F.col("span_back")]))
    spans = [F.col(f"span{n}") for n in (1, 2, 3, 4)]
    first = down.select("part", *(F.col(x).alias(y) for x, y in [("before", "top"), ("mid", "one"), ("after", "far"), ("span_in", "span1"), ("span_out", "span2")]))
    second = up.select("part", *(F.col(x).alias(y) for x, y in [("after", "top"), ("mid", "two"), ("before", "far"), ("span_in", "span3"), ("span_out", "span4")]))
    four = first.join(second, ["part", "top", "far"]).where((F.col("one") != F.col("two")) & fits(spans))
    return three.select("part", F.array("before", "mid", "after").alias("nodes")).unionByName(
        four.select("part", F.array("top", "one", "far", "two").alias("nodes"))
    )
