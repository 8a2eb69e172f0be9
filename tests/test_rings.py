"""Circles of transfers against joining every chain of transfers."""

import random

import pytest

from ledgerlens.plans import rings
from tests.conftest import assert_same, data_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tables(spark, which):
    assert_same(rings.run_transfer_rings(spark, data_dir(which)), data_dir(which), rings.TRANSFER_RINGS_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_transfers(spark, tmp_path, seed):
    """Few addresses, one of them in most transfers, with blocks that share a second."""
    draw = random.Random(seed)
    rows = []
    for n in range(220):
        sender, recipient = draw.sample("abcdefghij", 2)
        if draw.random() < 0.4:
            sender, recipient = draw.choice([("a", recipient), (sender, "a")])
        time = draw.choice([0, 604_800, 700_000]) + draw.randint(0, 40) * 20_000
        rows.append((f"h{n}", f"b{time}-{draw.randint(0, 1)}", sender, recipient, "5", time, draw.randint(0, 3)))
    names = "hash string, block_hash string, from_address string, to_address string, value string, block_timestamp long, transaction_index long"
    tx = spark.createDataFrame(rows + rows[:5], names)
    tx.toPandas().to_parquet(tmp_path / "transactions.parquet")
    got = rings.transfer_rings(tx)
    assert got.count() > 50
    assert_same(got, str(tmp_path), rings.TRANSFER_RINGS_SQL)


def test_circles_that_time_rules_out_are_dropped_before_their_transfers_are_read(spark, monkeypatch):
    search, found = rings.short_cycles, []

    def counted(*args):
        cycles = search(*args).checkpoint()
        found.append(cycles.count())
        return cycles

    monkeypatch.setattr(rings, "short_cycles", counted)
    moves = [("a", "b", 1), ("b", "c", 2), ("c", "a", 3), ("d", "e", 3), ("e", "f", 2), ("f", "d", 1)]
    rows = [(f"h{n}", f"b{n}", sender, recipient, "5", 604_800 + time, 0) for n, (sender, recipient, time) in enumerate(moves)]
    names = "hash string, block_hash string, from_address string, to_address string, value string, block_timestamp long, transaction_index long"
    got = rings.transfer_rings(spark.createDataFrame(rows, names)).collect()
    assert [tuple(row) for row in got] == [("a", "b", "c", None, 604_801, 2)]
    assert found == [1]
