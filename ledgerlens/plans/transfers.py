"""Transfers seen from the addresses they touch: monthly account statements and
transfers that are soon sent back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import AMOUNT_TYPE, has_calendar_time, is_amount, sql_amount, sql_utc_month, utc_month, valid_amount
from ledgerlens.functions.calendar import SECONDS_PER_DAY
from ledgerlens.plans.prepared import has_recipient
from ledgerlens.plans.quality import CANONICAL_TRANSACTIONS_SQL, canonical_transactions
from ledgerlens.sources import tables

_V = sql_amount("value")


def monthly_address_statements(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Opening balance, value received and sent, and closing balance per address
    and month with a transfer, over the canonical transactions; fees are left out.

    A hot address shrinks to one row per task and month before the shuffle, so
    the running balance only orders an address's calendar months.
    """
    needed = tx.select("hash", "block_hash", "from_address", "to_address", "value", "block_timestamp")
    rows = canonical_transactions(needed, blocks).where(is_amount("value") & has_calendar_time("block_timestamp"))
    rows = rows.withColumn("v", valid_amount("value")).withColumn("month", utc_month("block_timestamp"))
    zero = F.lit(0).cast(AMOUNT_TYPE)
    to_self = F.coalesce(F.col("to_address") == F.col("from_address"), F.lit(False))
    paid_out = F.struct(
        F.col("from_address").alias("address"), F.when(to_self, F.col("v")).otherwise(zero).alias("received"), F.col("v").alias("sent")
    )
    paid_in = F.struct(F.col("to_address").alias("address"), F.col("v").alias("received"), zero.alias("sent"))
    sides = F.when(has_recipient() & ~to_self, F.array(paid_out, paid_in)).otherwise(F.array(paid_out))
    monthly = (
        rows.select("month", F.explode(sides).alias("side"))
        .groupBy("side.address", "month")
        .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("side.received").alias("received"), F.sum("side.sent").alias("sent"))
    )
    earlier = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("received") - F.col("sent")).over(earlier), zero).cast(AMOUNT_TYPE)
    closing = (F.col("opening") + F.col("received") - F.col("sent")).cast(AMOUNT_TYPE)
    return monthly.withColumn("opening", opening).select(
        "address", "month", "n_transactions", "opening", "received", "sent", closing.alias("closing")
    )


MONTHLY_ADDRESS_STATEMENTS_SQL = f"""
WITH t AS (
  SELECT from_address AS f, to_address AS r, {_V} AS v, {sql_utc_month("block_timestamp")} AS month
  FROM ({CANONICAL_TRANSACTIONS_SQL}) WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL),
s AS (
  SELECT f AS address, month, CASE WHEN f = r THEN v ELSE 0 END AS received, v AS sent FROM t
  UNION ALL
  SELECT r, month, v, 0 FROM t WHERE r <> '' AND r <> f),
m AS (SELECT address, month, count(*) AS n, sum(received) AS received, sum(sent) AS sent FROM s GROUP BY 1, 2),
b AS (SELECT *, sum(received - sent) OVER (PARTITION BY address ORDER BY month) AS closing FROM m)
SELECT address, month, n AS n_transactions, closing - received + sent AS opening, received, sent, closing FROM b
"""


def run_monthly_address_statements(spark: SparkSession, root: str) -> DataFrame:
    return monthly_address_statements(tables.transactions(spark, root), tables.blocks(spark, root))


def value_movements(tx: DataFrame, *extra: str) -> DataFrame:
    """Transactions that move value from one address to another, repeats included."""
    return (
        tx.where(is_amount("value") & has_recipient() & has_calendar_time("block_timestamp"))
        .where(F.col("to_address") != F.col("from_address"))
        .select("hash", "block_hash", "from_address", "to_address", "block_timestamp", "transaction_index", valid_amount("value").alias("value"), *extra)
        .where(F.col("value") > 0)
    )


def value_transfers(tx: DataFrame, *extra: str) -> DataFrame:
    """Transactions that move value from one address to another, each once."""
    return value_movements(tx, *extra).distinct()


def returned_transfers(tx: DataFrame) -> DataFrame:
    """Transfers whose recipient pays the sender within a day, with the first
    such return: a later time, or a later position in the same block.

    The transfers of two addresses are compared by running minima over their
    time order, never pair by pair. Each is also listed under the day before its own,
    where it can only be a return, so two busy addresses are split by day.
    """
    rows = value_transfers(tx)
    day = F.floor(F.col("block_timestamp") / SECONDS_PER_DAY)
    listed = rows.select(
        "*",
        F.least("from_address", "to_address").alias("_low"),
        F.greatest("from_address", "to_address").alias("_high"),
        (F.col("from_address") < F.col("to_address")).alias("_upward"),
        day.alias("_own_day"),
        F.explode(F.array(day, day - 1)).alias("_day"),
    )
    transfer = F.struct("block_timestamp", "transaction_index", "hash", "block_hash", "value")
    pair = ["_low", "_high", "_day"]
    later_time = Window.partitionBy(*pair).orderBy(F.desc("block_timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    later_in_block = (
        Window.partitionBy(*pair, "block_hash").orderBy(F.desc("transaction_index")).rangeBetween(Window.unboundedPreceding, -1)
    )

    def first_return(later):
        up, down = (F.min(F.when(F.col("_upward") == way, transfer)).over(later) for way in (True, False))
        return F.when(F.col("_upward"), down).otherwise(up)

    found = listed.withColumn("_return", F.coalesce(first_return(later_in_block), first_return(later_time)))
    seconds = F.col("_return.block_timestamp") - F.col("block_timestamp")
    return found.where((F.col("_day") == F.col("_own_day")) & (seconds <= SECONDS_PER_DAY)).select(
        "hash",
        "block_hash",
        "from_address",
        "to_address",
        "value",
        F.col("_return.hash").alias("return_hash"),
        F.col("_return.value").alias("return_value"),
        seconds.alias("seconds"),
    )


RETURNED_TRANSFERS_SQL = f"""
WITH t AS (
  SELECT DISTINCT hash, block_hash, from_address AS f, to_address AS r, {_V} AS v, block_timestamp AS ts, transaction_index AS i
  FROM transactions WHERE {_V} > 0 AND block_timestamp IS NOT NULL AND to_address <> '' AND to_address <> from_address)
SELECT a.hash, a.block_hash, a.f AS from_address, a.r AS to_address, a.v AS value,
       b.hash AS return_hash, b.v AS return_value, b.ts - a.ts AS seconds
FROM t a JOIN t b ON b.f = a.r AND b.r = a.f AND b.ts - a.ts <= 86400
  AND (b.ts > a.ts OR (b.block_hash = a.block_hash AND b.i > a.i))
QUALIFY row_number() OVER (PARTITION BY a.hash, a.block_hash ORDER BY b.ts, b.i, b.hash, b.block_hash) = 1
"""


def run_returned_transfers(spark: SparkSession, root: str) -> DataFrame:
    return returned_transfers(tables.transactions(spark, root))
