"""Sender, session and data-quality queries."""

import pytest
from ledgerlens.plans import senders as S
from ledgerlens.operators.sessions import sessionize
from tests.conftest import data_dir, sql_rows


def test_approx_distinct_senders_within_bound(spark):
    root = data_dir("sf0.01")
    est = {r.month: r.n_senders_estimate for r in S.run_approx_monthly_active_senders(spark, root).collect()}
    exact = {r.month: r.n_senders for r in S.run_monthly_active_senders(spark, root).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_sessions_cross_chunk_borders(spark):
    # Made-up event times: sessions span midnight and a 31-minute gap splits one.
    day = 86400
    pts = spark.createDataFrame(
        [("a", day - 600), ("a", day + 600), ("a", day + 600), ("a", day + 600 + 1861), ("b", 5), ("b", 5 + 1800)],
        "k string, t long",
    )
    got = sorted(map(tuple, sessionize(pts, "k", "t", 1800).collect()))
    assert got == [("a", day - 600, day + 600, 3), ("a", day + 2461, day + 2461, 1), ("b", 5, 1805, 2)]


def test_gas_quantiles_rank_bound(spark):
    from ledgerlens.plans.activity import run_approx_gas_price_quantiles
    from ledgerlens.functions import sql_amount, sql_utc_month
    import math

    root = data_dir("sf0.01")
    got = {r.month: r for r in run_approx_gas_price_quantiles(spark, root).collect()}
    rows = sql_rows(
        root,
        f"SELECT {sql_utc_month('block_timestamp')} AS m, CAST({sql_amount('gas_price')} AS DOUBLE) AS gp "
        f"FROM transactions WHERE {sql_amount('gas_price')} IS NOT NULL AND block_timestamp IS NOT NULL",
    )
    by_month = {}
    for m, gp in rows:
        by_month.setdefault(m, []).append(gp)
    for m, vals in by_month.items():
        vals.sort()
        n = len(vals)
        r = got[m]
        assert r.n_transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - tol <= target <= hi + tol


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_match_brute_force_with_tiny_chunks(spark, seed):
    import random

    rnd = random.Random(seed)
    rows = []
    for k in ("a", "b", "c"):
        t = 0
        for _ in range(rnd.randint(1, 60)):
            t += rnd.choice([0, 1, 5, 40, 99, 100, 101, 250])
            rows.append((k, t))
    want = []
    for k in ("a", "b", "c"):
        ts = sorted(t for kk, t in rows if kk == k)
        start, last, n = ts[0], ts[0], 0
        for t in ts:
            if t - last > 100:
                want.append((k, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((k, start, last, n))
    pts = spark.createDataFrame(rows, "k string, t long")
    got = sorted(map(tuple, sessionize(pts, "k", "t", 100, chunk=37).collect()))
    assert got == sorted(want)
