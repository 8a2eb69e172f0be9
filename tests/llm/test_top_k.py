"""Exact top-k against a full comparison, with ties, copies and odd vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, vector string"


def brute_force(rows, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q, a in usable.items():
        if q % 7 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable.items() if i != q)[:k]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return want


@pytest.mark.parametrize("limits", [(4096, 4096), (40, 9)])
def test_matches_full_comparison(spark, monkeypatch, limits):
    monkeypatch.setattr(top_k, "SHARD_VECTORS", limits[0])
    monkeypatch.setattr(top_k, "QUERY_GROUP", limits[1])
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    # Quarters are exact in single precision, so both sides see the same numbers.
    rows = [(i, [round(4 * (x + rng.gauss(0, 0.5))) / 4 for x in rng.choice(centres)], "x") for i in range(300)]
    rows += [(1000 + i, rows[3][1], "x") for i in range(120)]
    rows += [(2002, None, ""), (2009, [], ""), (2016, [None] * 6, ""), (2023, [float("nan")] * 6, ""), (2030, [float("inf")] * 6, "")]
    rows += [(None, rows[0][1], "")]
    got = top_k.exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 7 == 0, 5)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 5)


def test_few_rows_and_no_rows(spark):
    rows = [(0, [1.0, 0.5], "x"), (0, [1.0, 0.5], "x"), (1, [1.0, -0.5], "x"), (2, [0.0, 1.0], None)]
    got = top_k.exact_top_k(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 256 * 256 - 128 * 128), (0, 2, 2, 128 * 256)]
    assert top_k.exact_top_k(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
