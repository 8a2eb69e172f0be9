"""Graph queries against brute-force computations in plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.graph import SpreadEdges, connected_components, core_numbers, numbered, pagerank, reach_within
from ledgerlens.plans import graphs as G
from ledgerlens.session import WorkFolder, shared_dir
from tests.conftest import assert_same, data_dir, duck


def _edges(root):
    return duck(root).execute(G._EDGES_SQL).fetchall()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_pagerank_matches_power_iteration(spark, which):
    root = data_dir(which)
    edges = [(s, d) for s, d in _edges(root) if s != d]
    nodes = sorted({x for e in edges for x in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.zeros(n)
        for s, d in edges:
            contrib[idx[d]] += r[idx[s]] / out[idx[s]]
        dm = r[out == 0].sum()
        new = 0.15 / n + 0.85 * (contrib + dm / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row.address: row.rank for row in G.run_transfer_graph_pagerank(spark, root).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in idx.items():
        assert abs(got[a] - r[i]) <= 1e-9 + 1e-7 * r[i]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_components_match_union_find(spark, which):
    root = data_dir(which)
    rows = duck(root).execute(
        "SELECT from_address, CASE WHEN to_address <> '' THEN to_address END FROM transactions"
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        parent.setdefault(a, a)
        if b is not None:
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.address: (r.component, r.size) for r in G.run_wallet_components(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scam_fund_reach_matches_sql(spark, which):
    root = data_dir(which)
    assert_same(G.run_scam_fund_reach(spark, root), root, G.SCAM_FUND_REACH_SQL)


def test_a_hub_is_spread_over_partitions_with_equal_results(spark):
    """Half of all edges leave one node; no partition may hold them all."""
    shared_dir(spark)
    star = [(0, i) for i in range(1, 201)]
    chain = [(i, i + 1) for i in range(1000, 1200)]
    edges = spark.createDataFrame(star + chain + [(200, 5000)], "src long, dst long")

    spread = SpreadEdges(edges, "src", "dst", hub_edges=20)
    held = spread.edges.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
    spread.unpersist()
    assert len(held) > 1 and sum(r["count"] for r in held) == 200

    found = {r.node: r.component for r in connected_components(edges, hub_edges=20).collect()}
    assert found == {**{i: 0 for i in [*range(201), 5000]}, **{i: 1000 for i in range(1000, 1201)}}

    plain = {r.node: r.rank for r in pagerank(edges).collect()}
    for node, rank in ((r.node, r.rank) for r in pagerank(edges, hub_edges=20).collect()):
        assert rank == pytest.approx(plain[node], rel=1e-9)

    seeds = spark.createDataFrame([(0,)], "node long")
    reached = {r.node: r.hops for r in reach_within(edges, seeds, 2, hub_edges=20).collect()}
    assert reached == {0: 0, **{i: 1 for i in range(1, 201)}, 5000: 2}


def peel(edges):
    """Partners and core number of each node, by taking off the node with the fewest partners, one at a time."""
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    degree, core, k = {n: len(m) for n, m in near.items()}, {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        core[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return {n: (degree[n], core[n]) for n in core}


def test_core_numbers(spark):
    draw = random.Random(4)
    edges = {tuple(draw.sample(range(40), 2)) for _ in range(150)} | {(100 + i, 101 + i) for i in range(12)} | {(0, 200 + i) for i in range(30)}
    rows = spark.createDataFrame([*edges, (1, 1), (None, 2)], "src long, dst long")
    assert {r.node: (r.degree, r.core) for r in core_numbers(rows, hub_edges=10).collect()} == peel(edges)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_core_numbers_of_transfers(spark, which):
    edges = duck(data_dir(which)).execute(f"{G._EDGES_SQL} AND to_address <> from_address AND block_timestamp IS NOT NULL").fetchall()
    assert {r.address: (r.n_partners, r.core) for r in G.run_transfer_core_numbers(spark, data_dir(which)).collect()} == peel(edges)


def test_component_search_keeps_the_planners_size_estimate_small(spark):
    path = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    found = connected_components(path)
    assert {r.component for r in found.collect()} == {0}
    # Its length used to double in every round.
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40


def test_numbered_edges_are_the_same_graph_without_names(spark):
    named = [("0xa", "0xb"), ("0xb", "0xc"), ("0xa", "0xc"), ("0xc", None)]
    work = WorkFolder(spark)
    edges, names = numbered(spark.createDataFrame(named, "src string, dst string"), work, "src", "dst")
    assert dict(edges.dtypes) == {"src": "bigint", "dst": "bigint"}
    name = {r.node: r.name for r in names.collect()} | {None: None}
    assert len(name) == 4
    assert sorted((name[r.src], name[r.dst] or "") for r in edges.collect()) == sorted((a, b or "") for a, b in named)
    work.clear()


def test_components_of_pairs_take_two_rounds(spark, monkeypatch):
    keep, stored = WorkFolder.keep, []
    monkeypatch.setattr(WorkFolder, "keep", lambda self, df: stored.append(1) or keep(self, df))
    edges = spark.createDataFrame([(2, 1), (4, 3), (5, 5)], "src long, dst long")
    got = sorted(map(tuple, connected_components(edges).collect()))
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5)]
    # Labels after the first round, the jump, and labels after the second.
    assert len(stored) == 3
