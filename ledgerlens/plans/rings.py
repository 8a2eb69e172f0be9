"""Value that a few addresses pass round in a circle."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import sql_amount
from ledgerlens.operators.graph import numbered, short_cycles
from ledgerlens.plans.transfers import value_transfers
from ledgerlens.session import WorkFolder
from ledgerlens.sources import tables

# Seconds within which value has to come back.
ROUND_SECONDS = 604_800


def rounds(sides: list[list[tuple[int, int, int]]]) -> list[tuple[int, int]]:
    """``(start, end)`` times of the quickest round from every first transfer.

    ``sides`` lists the transfers between each address and the next as sorted
    ``(time, block, position)``. A later transfer has a greater time, or the same
    block and a greater position.
    """
    # From the last side back: each transfer with the earliest end it leads to.
    ahead = [(*transfer, transfer[0]) for transfer in sides[-1]]
    for side in reversed(sides[:-1]):
        times = [transfer[0] for transfer in ahead]
        soonest = [0] * len(ahead)
        for i in range(len(ahead) - 1, -1, -1):
            soonest[i] = min(ahead[i][3], soonest[i + 1]) if i + 1 < len(ahead) else ahead[i][3]
        leading = []
        for time, block, position in side:
            after = bisect_right(times, time)
            ends = [end for _, b, p, end in ahead[bisect_left(times, time) : after] if b == block and p > position]
            ends += soonest[after : after + 1]
            if ends:
                leading.append((time, block, position, min(ends)))
        ahead = leading
    return [(transfer[0], transfer[3]) for transfer in ahead]


_FOUND = "nodes array<long>, first_start long, fastest long"


def _timed_rings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Circles with at least one round that starts in their own week."""
    schema = pa.schema([("nodes", pa.list_(pa.int64())), ("first_start", pa.int64()), ("fastest", pa.int64())])
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            nodes = row["nodes"]
            sides = [[(m["time"], m["block"], m["position"]) for m in side["moves"]] for side in sorted(row["sides"], key=lambda s: s["place"])]
            turned = (rounds(sides[k:] + sides[:k]) for k in range(len(sides)))
            good = [(a, b - a) for found_rounds in turned for a, b in found_rounds if b - a <= ROUND_SECONDS and a // ROUND_SECONDS == row["part"]]
            if good:
                least = nodes.index(min(nodes))
                found.append({"nodes": nodes[least:] + nodes[:least], "first_start": min(a for a, _ in good), "fastest": min(seconds for _, seconds in good)})
        yield pa.RecordBatch.from_pylist(found, schema)


def may_pass_round(spans: list[Column]) -> Column:
    """Whether first and last times allow a round that starts in the first week of a fortnight.

    ``spans`` has the ``first`` and ``last`` transfer of each side, in seconds of the
    fortnight. No side may end before an earlier one begins, and all must begin within
    a week of the start.
    """
    starts = []
    for k in range(len(spans)):
        turned = spans[k:] + spans[:k]
        fits = turned[0]["first"] < ROUND_SECONDS
        for n, side in enumerate(turned[1:], 1):
            fits &= side["first"] - turned[0]["last"] <= ROUND_SECONDS
            for earlier in turned[:n]:
                fits &= earlier["first"] <= side["last"]
        starts.append(fits)
    return reduce(or_, starts)


def transfer_rings(tx: DataFrame) -> DataFrame:
    """Circles of three or four addresses that pass value round within a week.

    The search runs in overlapping fortnights, each holding the rounds that start in
    its first week. Circles are first found among the pairs that traded at all, by
    number instead of address, and dropped where the pairs' first and last transfers
    rule a round out; only the others' transfers are then compared in time. The
    transfers of one pair in a fortnight must fit in a task.
    """
    work = WorkFolder(tx.sparkSession)
    move = F.struct(F.col("block_timestamp").alias("time"), F.xxhash64("block_hash").alias("block"), F.col("transaction_index").alias("position"))
    transfers = work.keep(value_transfers(tx).select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"), move.alias("move")))
    transfers, names = numbered(transfers, work, "src", "dst")
    week = F.floor(F.col("move.time") / ROUND_SECONDS)
    listed = transfers.select("src", "dst", "move", F.explode(F.array(week, week - 1)).alias("part"))
    second = (F.col("move.time") - F.col("part") * ROUND_SECONDS).cast("int")
    pairs = listed.groupBy("part", "src", "dst").agg(F.min(second).alias("first"), F.max(second).alias("last"))
    cycles = short_cycles(pairs.select("part", "src", "dst", F.struct("first", "last").alias("span")), may_pass_round)
    sides = cycles.select("part", "nodes", F.posexplode("nodes").alias("place", "src"))
    sides = sides.withColumn("dst", F.get("nodes", (F.col("place") + 1) % F.size("nodes"))).checkpoint()
    wanted = listed.join(sides.select("part", "src", "dst").distinct(), ["part", "src", "dst"], "left_semi")
    moves = wanted.groupBy("part", "src", "dst").agg(F.sort_array(F.collect_list("move")).alias("moves"))
    timed = sides.join(moves, ["part", "src", "dst"]).groupBy("part", "nodes").agg(F.collect_list(F.struct("place", "moves")).alias("sides"))
    rings = timed.mapInArrow(_timed_rings, _FOUND).groupBy("nodes").agg(F.min("first_start").alias("first_start"), F.min("fastest").alias("fastest"))
    named = rings.select("*", F.posexplode("nodes").alias("place", "node")).join(names, "node")
    named = named.groupBy("nodes", "first_start", "fastest").agg(F.sort_array(F.collect_list(F.struct("place", "name")))["name"].alias("ring"))
    least = F.array_position("ring", F.array_min("ring")).cast("int")
    named = named.withColumn("ring", F.concat(F.slice("ring", least, F.size("ring")), F.slice("ring", F.lit(1), least - 1)))
    found = named.select(*(F.get("ring", F.lit(n)).alias(f"address{n + 1}") for n in range(4)), "first_start", "fastest").checkpoint()
    work.clear()
    return found


def _later(b: str, a: str) -> str:
    return f"({b}.ts > {a}.ts OR ({b}.bh = {a}.bh AND {b}.i > {a}.i)) AND {b}.f = {a}.r"


TRANSFER_RINGS_SQL = f"""
WITH t AS (
  SELECT DISTINCT hash, block_hash AS bh, from_address AS f, to_address AS r, block_timestamp AS ts, transaction_index AS i
  FROM transactions WHERE {sql_amount("value")} > 0 AND block_timestamp IS NOT NULL AND to_address <> '' AND to_address <> from_address),
two AS (SELECT a.f AS f1, b.f AS f2, b.r AS r, a.ts AS start, b.ts, b.bh, b.i FROM t a JOIN t b ON {_later("b", "a")} AND b.ts - a.ts <= {ROUND_SECONDS} WHERE b.r <> a.f),
three AS (SELECT f1, f2, c.f AS f3, c.r, start, c.ts, c.bh, c.i FROM two JOIN t c ON {_later("c", "two")} AND c.ts - start <= {ROUND_SECONDS} WHERE c.r <> f2),
found AS (
  SELECT [f1, f2, f3] AS ring, start, ts - start AS took FROM three WHERE r = f1
  UNION ALL
  SELECT [f1, f2, f3, d.f], start, d.ts - start FROM three JOIN t d ON {_later("d", "three")} AND d.ts - start <= {ROUND_SECONDS}
  WHERE three.r <> f1 AND d.r = f1),
placed AS (SELECT *, len(ring) AS n, list_position(ring, list_min(ring)) AS p FROM found)
SELECT ring[p] AS address1, ring[p % n + 1] AS address2, ring[(p + 1) % n + 1] AS address3,
       CASE WHEN n = 4 THEN ring[(p + 2) % n + 1] END AS address4, min(start) AS first_start, min(took) AS fastest
FROM placed GROUP BY 1, 2, 3, 4
"""


def run_transfer_rings(spark: SparkSession, root: str) -> DataFrame:
    return transfer_rings(tables.transactions(spark, root))
