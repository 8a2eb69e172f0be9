"""Scam money against a ledger that is played transfer by transfer."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import taint
from ledgerlens.plans.quality import CANONICAL_TRANSACTIONS_SQL
from tests.conftest import data_dir, duck


def play(transfers, scams):
    """Monthly ``received, sent, held`` from ``(month, from, to, value)`` in time order."""
    held, rows = defaultdict(int), {}
    for month, sender, recipient, value in transfers:
        moved = min(value, held[sender])
        got = value if recipient in scams else moved
        for address, income, paid in ((sender, 0, moved), (recipient, got, 0)):
            held[address] += income - paid
            if income or paid:
                received, sent, _ = rows.get((address, month), (0, 0, 0))
                rows[address, month] = (received + income, sent + paid, held[address])
    return rows


def found(df):
    return {(r.address, r.month): (int(r.received), int(r.sent), int(r.held)) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_ledger(spark, seed):
    """Addresses that pay each other back and forth over several months."""
    draw = random.Random(seed)
    rows, ledger = [], []
    for n in range(150):
        sender, recipient = draw.sample("abcdefgh", 2)
        time, value = 1_440_000_000 + n * 100_000, draw.choice([1, 5, 20, 10**20])
        rows.append((f"h{n:03}", "b", sender, recipient, str(value), time, n, 0))
        ledger.append((time, sender, recipient, value))
    tx = spark.createDataFrame(
        rows + rows[:9],
        "hash string, block_hash string, from_address string, to_address string, value string, block_timestamp long, block_number long, transaction_index long",
    )
    months = {r.t: r.m for r in tx.select(F.col("block_timestamp").alias("t"), taint.utc_month("block_timestamp").alias("m")).collect()}
    blocks = spark.createDataFrame([], "number long, hash string, parent_hash string")
    scams = spark.createDataFrame([("a",), ("a",), ("h",), (None,)], "address string")
    want = play([(months[t], *rest) for t, *rest in ledger], {"a", "h"})
    assert found(taint.tainted_value_flow(tx, blocks, scams)) == want


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tables(spark, which):
    con = duck(data_dir(which))
    transfers = con.execute(f"""
        SELECT {taint_month()}, from_address, to_address, CAST(trim(value) AS HUGEINT) FROM ({CANONICAL_TRANSACTIONS_SQL})
        WHERE regexp_full_match(trim(value), '[+-]?[0-9]{{1,38}}') AND CAST(trim(value) AS HUGEINT) > 0 AND block_timestamp IS NOT NULL
          AND to_address <> '' AND to_address <> from_address
        ORDER BY block_timestamp, block_number, transaction_index, hash, block_hash""").fetchall()
    scams = {r[0] for r in con.execute("SELECT address FROM scams").fetchall()}
    assert found(taint.run_tainted_value_flow(spark, data_dir(which))) == play(transfers, scams)


def taint_month():
    return "CAST(date_trunc('month', make_timestamp(block_timestamp * 1000000)) AS DATE)"
