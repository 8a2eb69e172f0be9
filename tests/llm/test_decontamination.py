"""Benchmark copies are found, exact or edited; other texts are left alone."""

import random

import numpy as np

from ledgerlens.llm.decontamination import align, contaminated_passages


def brute_force_score(a, b):
    best = 0
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            step = table[i - 1][j - 1] + (2 if a[i - 1] == b[j - 1] else -1)
            table[i][j] = max(0, step, table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best


def test_alignment():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        assert align(np.array(a, np.uint64), np.array(b, np.uint64))[0] == brute_force_score(a, b)


def test_exact_and_edited_copies(spark):
    rng = random.Random(6)
    vocabulary = ["the", "of", "to"] * 60 + [f"w{i}" for i in range(3000)]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [text(rng.randint(20, 60)) for _ in range(30)]
    docs, want = [], set()
    for i in range(200):
        words = text(rng.choice([5, 100, 3000]))
        if i % 3 == 0:
            k = rng.randrange(len(items))
            copy = list(items[k])
            for _ in range(i % 4):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], ["edited"], ["edited", copy[at]]])
            words[2:2] = [w.upper() for w in copy]
            want.add((i, k))
        docs.append((i, " ".join(words), i))
    docs += [(900, None, 0), (901, "", 0), (None, " ".join(items[0]), 0), (0, docs[0][1], 0)]
    benchmark = [(k, " ".join(w), "x") for k, w in enumerate(items)] + [(None, "a b c d e", "x"), (77, None, "x"), (78, "", "x"), (0, " ".join(items[0]), "y")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string, seed string")
    got = contaminated_passages(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert contaminated_passages(docs.limit(0), benchmark).count() == 0
    assert contaminated_passages(docs, benchmark.limit(0)).count() == 0
