"""Near-duplicate components against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from ledgerlens.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, source string"


def shingle_set(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows, percent):
    sets = [(i, shingle_set(t)) for i, t, _ in rows]
    parent = {i: i for i, _ in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: (len(a), top(i), top(i) == i) for i, a in sets}


def made_up_documents(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows = []

    def add(text):
        rows.append((len(rows), text, "s"))

    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 40, 150, 900]))
        add(" ".join(base))
        for _ in range(rng.choice([0, 2, 25])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            add(("  " if rng.random() < 0.3 else " ").join(copy).upper())
        add(passage + " " + " ".join(rng.choices(vocabulary, k=60)))
    for odd in (None, "", " \n\t", "one", "One", "a b c d", "été  x", "Été  x"):
        add(odd)
    return rows


@pytest.mark.parametrize("percent", [80, 85])
def test_matches_brute_force(spark, percent):
    rows = made_up_documents(percent)
    got = {r[0]: tuple(r[1:]) for r in nd.near_duplicate_components(spark.createDataFrame(rows, SCHEMA), percent).collect()}
    assert got == brute_force(rows, percent)


def test_large_nodes_branch_and_blocks_keep_every_component(spark, monkeypatch):
    monkeypatch.setattr(nd, "NODE_LIMIT", 8)
    monkeypatch.setattr(nd, "BLOCK", 7)
    rows = made_up_documents(3)
    got = {r[0]: tuple(r[1:]) for r in nd.near_duplicate_components(spark.createDataFrame(rows, SCHEMA), 85).collect()}
    assert got == brute_force(rows, 85)


def test_sparse_links_inside_a_large_node(spark, monkeypatch):
    monkeypatch.setattr(nd, "NODE_LIMIT", 8)
    rng = random.Random(5)
    template = [f"t{i}" for i in range(100)]
    texts = []
    for i in range(120):
        own = [f"d{i}x{k}" for k in range(25)]
        texts += [template + own, template + own[:-3] + [f"e{i}"]]
    rng.shuffle(texts)
    rows = [(i, " ".join(text), "s") for i, text in enumerate(texts)]
    want = brute_force(rows, 85)
    assert len({component for _, component, _ in want.values()}) == 120
    got = {r[0]: tuple(r[1:]) for r in nd.near_duplicate_components(spark.createDataFrame(rows, SCHEMA), 85).collect()}
    assert got == want


def test_empty_table_repeated_ids_and_missing_ids(spark):
    assert nd.near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(4, "a b c", "s"), (4, "a b c", "s"), (None, "a b c", None), (9, "A  b c", "s")]
    got = nd.near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in got) == [(-1, 4, False), (4, 4, True), (4, 4, True), (9, 4, False)]


def test_large_family_moves_each_document_a_few_times(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 10)
    cells, moved = nd._cells, []

    def counted(members, others):
        found = cells(members, others).checkpoint()
        moved.append(found.count())
        return found

    monkeypatch.setattr(nd, "_cells", counted)
    base = [f"t{i}" for i in range(200)]
    texts = [base[:i] + [f"e{i}"] + base[i + 1 :] for i in range(200)]
    # Linked with a few members of the family only.
    texts += [texts[7][:-14] + [f"x{k}" for k in range(14)], texts[9][14:]]
    rows = [(i, " ".join(text), "s") for i, text in enumerate(texts)]
    cluster = spark.createDataFrame([(i, 0) for i in range(len(rows))], "node long, component long")
    got = dict(nd._linked_components(cluster, spark.createDataFrame(rows, SCHEMA), 85).collect())
    assert {i: got.get(i, i) for i in range(len(rows))} == {i: component for i, (_, component, _) in brute_force(rows, 85).items()}
    # Two rows a document, and some for the few documents outside the family.
    assert sum(moved) < 4 * len(rows)


def test_linked_documents_name_the_least_of_their_group():
    ids = np.array([50, 30, 90, 10, 70])
    # A chain 0-2-3 and a pair 1-4.
    links = {(0, 2), (2, 3), (1, 4)}
    forest = nd.spanning_forest(5, lambda i, rest: np.array([(i, j) in links or (j, i) in links for j in rest]))
    src, dst = nd._edges(ids, forest)
    assert sorted(zip(src.tolist(), dst.tolist())) == [(10, 50), (10, 90), (30, 70)]
