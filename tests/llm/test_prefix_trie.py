"""The trie of conversations against plain counting of openings. All chat turns are made up for the test."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import prefix_trie as trie


def brute_trie(conversations):
    """Rows of every node, from ``{conv_id: [(role, text), ...]}``."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        saved[node] = own + sum(saved[b] for b in below)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), leaves[n], saved[n], digest(ends.get(n, [])))
        for n, m in members.items()
    )


def found(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@settings(max_examples=200, deadline=None)
@given(st.sets(st.binary(max_size=5) | st.binary(min_size=1, max_size=1), max_size=300))
def test_tree_keeps_keys_in_order(keys):
    root = trie.Node(b"")
    for key in keys:
        trie.insert(root, key, key)
    walked = list(trie.paths_in_order(root))
    assert [key for _, key in walked] == sorted(keys)
    for (_, before), (shared, key) in zip(walked, walked[1:]):
        assert shared == trie.shared_bytes(before, key)
        assert before[:shared] == key[:shared] and before[shared : shared + 1] != key[shared : shared + 1]


@pytest.mark.parametrize("tree_paths", [1, 2, 7, 20_000])
def test_trie(spark, monkeypatch, tree_paths):
    monkeypatch.setattr(trie, "TREE_PATHS", tree_paths)
    monkeypatch.setattr(trie, "ID_BLOCK", 8)
    draw = random.Random(3)
    said = [("user", "hi there"), ("user", ""), ("", "user"), ("assistant", "a b  c d\n"), ("user", "bye")]
    conversations = {c: [draw.choice(said) for _ in range(draw.choice([0, 1, 2, 3, 3, 5]))] for c in range(-5, 120)}
    conversations |= {c: said[:4] for c in range(200, 260)}
    conversations[300] = [said[4]] * 60
    conversations[301] = [said[4]] * 61
    rows = [(c, i, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "lost", "x"))
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for joined in ("false", "true"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", joined)
        assert found(trie.prefix_trie(turns, ids)) == brute_trie(conversations)


def test_order_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 2, "a", "y"), (1, None, "a", "x"), (2, 0, "a", "x")], "conv_id long, turn long, role string, text string")
    assert found(trie.prefix_trie(turns)) == brute_trie({1: [("a", "x"), ("a", "y")], 2: [("a", "x")]})
    assert trie.prefix_trie(turns.limit(0)).count() == 0
