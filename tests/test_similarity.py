"""Similar sets and contract codes against comparing every pair."""

import random

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.similarity import similar_groups
from ledgerlens.plans import contracts
from tests.conftest import data_dir


def brute_groups(sets, percent):
    """Least member of each set's component, from all pairs."""
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    linked = set()
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[a]:
                linked |= {a, b}
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {i: root(i) for i in linked}


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_groups(spark, percent):
    draw = random.Random(percent)
    sets = {i: set(draw.sample(range(60), draw.randint(0, 12))) for i in range(80)}
    family = set(range(100, 130))
    for i in range(100, 180):
        sets[i] = family - set(draw.sample(range(100, 130), draw.randint(0, 4))) | {1000 + i}
    chain = list(range(2000, 2100))
    sets |= {200 + i: set(chain[3 * i : 3 * i + 30]) for i in range(20)}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()] + [(999, None)], "id long, items array<long>")
    assert dict(map(tuple, similar_groups(rows, percent).select("id", "component").collect())) == brute_groups(sets, percent)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_contract_codes(spark, which):
    latest = {}
    for r in pq.read_table(f"{data_dir(which)}/contracts.parquet", columns=["address", "bytecode", "block_number"]).to_pylist():
        latest[r["address"]] = max(latest.get(r["address"], (-1, "")), (r["block_number"], r["bytecode"].lower()))
    code = {a: c for a, (_, c) in latest.items()}
    pieces = {c: {c[i : i + 16] for i in range(max(1, len(c) - 15))} for c in code.values()}
    group = brute_groups(pieces, 80)
    members = {}
    for a, c in code.items():
        members.setdefault(group.get(c, c), []).append(a)
    want = [(a, min(m), len(m), len({code[x] for x in m})) for m in members.values() if len(m) > 1 for a in m]
    assert sorted(map(tuple, contracts.run_contract_code_similarity(spark, data_dir(which)).collect())) == sorted(want)
