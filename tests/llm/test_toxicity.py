"""Segment search against brute force, and accuracy on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.toxicity import fit_toxicity, held_out, maximal_segments, score_documents, toxicity_scores


def brute_force(scores):
    """Repeatedly take the best segment, then search left and right of it."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    left, right = brute_force(scores[:a]), brute_force(scores[b:])
    return [*left, (a, b, total), *[(x + b, y + b, s) for x, y, s in right]]


def test_maximal_segments():
    rng = random.Random(2)
    for _ in range(400):
        scores = [rng.choice([-7, -5, -3, -2, -1, 1, 2, 4, 6]) + rng.random() / 64 for _ in range(rng.randrange(14))]
        got = maximal_segments(scores)
        want = brute_force(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_held_out_documents(spark):
    # Invented words; "vile..." stands for abuse.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
    docs, labels = [], []
    for i in range(1500):
        words = [word() for _ in range(rng.randint(5, 120))]
        toxic = int(i % 8 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "vile" + word())
        docs.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame(docs + [(9000, None), (9001, ""), (9002, "x " * 20000)], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert len(got) == 1503 and all(0 <= r.score <= 1 for r in got.values())
    assert not any(got[i].predicted for i in (9000, 9001, 9002))
    kept = [r for r in got.values() if r.held_out and r.doc_id < 1500]
    assert sum(r.predicted == (r.doc_id % 8 == 0) for r in kept) / len(kept) > 0.97


def test_without_labels_and_with_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, score string").withColumn("_toxic", F.lit("x"))
    labels = spark.createDataFrame([(1, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    scored = score_documents(docs, fit_toxicity(docs, labels))
    assert scored.count() == 3 and scored.schema["score"].dataType.simpleString() == "double"
    assert score_documents(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
    assert docs.where(held_out("doc_id")).count() in (0, 2)
