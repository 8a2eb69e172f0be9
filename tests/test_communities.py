"""Communities against moving one node at a time, and against planted groups."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerlens.functions import sql_amount
from ledgerlens.operators.communities import communities
from ledgerlens.plans import graphs
from tests.conftest import data_dir, duck


def modularity(edges, label):
    total, inside, degree = sum(edges.values()), Counter(), Counter()
    for (a, b), w in edges.items():
        degree[label[a]] += w
        degree[label[b]] += w
        inside[label[a]] += w * (label[a] == label[b])
    return sum(inside[c] / total - (degree[c] / 2 / total) ** 2 for c in degree)


def one_by_one(edges, seed):
    """Modularity of communities grown by moving single nodes, then whole communities."""
    total, label, graph = sum(edges.values()), {v: v for e in edges for v in e}, edges
    while True:
        near, degree = defaultdict(Counter), Counter()
        for (a, b), w in graph.items():
            degree[a] += w
            degree[b] += w
            if a != b:
                near[a][b] += w
                near[b][a] += w
        place, sums, moved = {v: v for v in degree}, Counter(degree), True
        order = sorted(degree)
        random.Random(seed).shuffle(order)
        while moved:
            moved = False
            for v in order:
                offers = Counter({place[v]: 0})
                for u, w in near[v].items():
                    offers[place[u]] += w
                sums[place[v]] -= degree[v]
                gain = {c: w - degree[v] * sums[c] / 2 / total for c, w in offers.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[place[v]] + 1e-9:
                    place[v], moved = best, True
                sums[place[v]] += degree[v]
        if all(v == c for v, c in place.items()):
            return modularity(edges, label)
        label = {v: place[c] for v, c in label.items()}
        smaller = Counter()
        for (a, b), w in graph.items():
            smaller[tuple(sorted((place[a], place[b])))] += w
        graph = smaller


def check(found, edges, least_share):
    label = {r[0]: r[1] for r in found}
    assert label.keys() == {v for e in edges for v in e} and len(label) == len(found)
    root = {v: v for v in label}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        if label[a] == label[b]:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    assert {v: find(v) for v in label} == label, "connected, and named by the least node"
    best = max(one_by_one(edges, seed) for seed in range(3))
    assert modularity(edges, label) >= least_share * best


def test_planted_groups(spark):
    draw = random.Random(2)
    edges = Counter()
    for _ in range(900):
        group = draw.randrange(6)
        a, b = (draw.randrange(12) + 12 * (group if draw.random() < 0.9 else draw.randrange(6)) for _ in range(2))
        if a != b:
            edges[min(a, b), max(a, b)] += 1
    rows = [(b, a, w) for (a, b), w in edges.items()] + [(5, 5, 9), (None, 1, 1)]
    found = communities(spark.createDataFrame(rows, "src long, dst long, w long"), weight="w", hub_edges=20).collect()
    check(found, edges, 0.97)
    assert communities(spark.createDataFrame([], "src long, dst long")).count() == 0


@pytest.mark.parametrize("which", ["odd"])
def test_transfers(spark, which):
    found = graphs.run_transfer_communities(spark, data_dir(which)).collect()
    rows = duck(data_dir(which)).execute(f"""SELECT least(f, r), greatest(f, r), count(*) FROM (
        SELECT DISTINCT hash, block_hash, from_address AS f, to_address AS r FROM transactions
        WHERE to_address <> '' AND to_address <> from_address AND block_timestamp IS NOT NULL AND {sql_amount('value')} > 0) GROUP BY 1, 2""").fetchall()
    check(found, {(a, b): n for a, b, n in rows}, 0.95)
    sizes = Counter(r.community for r in found)
    assert all(r.size == sizes[r.community] for r in found)
