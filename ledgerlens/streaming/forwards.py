"""What scam addresses pass on after each payment, from a stream of transactions.

Transactions arrive up to 90 days late and in any order, so no row may be dropped
and no watermark can close a day. The stream therefore only picks the transfers
that touch a scam address, each once, and appends them to a small table; payments
are matched with what followed them when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import AMOUNT_TYPE, sql_amount
from ledgerlens.functions.calendar import SECONDS_PER_DAY
from ledgerlens.operators.joins import sized_broadcast
from ledgerlens.plans.transfers import value_movements
from ledgerlens.schemas import TRANSACTIONS_SCHEMA
from ledgerlens.sources import tables
from ledgerlens.streaming.queries import stream_state
from ledgerlens.streaming.sinks import append_to_table, appended_table, stream_table

TOUCHING_SCHEMA = (
    "hash string, block_hash string, from_address string, to_address string, block_timestamp bigint, "
    f"transaction_index bigint, value {AMOUNT_TYPE}, is_payment boolean, is_forward boolean"
)


def scam_transfers_stream(tx_stream: DataFrame, scams: DataFrame) -> DataFrame:
    """Transfers to or from a listed scam address, each (hash, block_hash) once."""
    listed = scams.select("address").where(F.col("address").isNotNull()).distinct()
    paid = sized_broadcast(listed.select(F.col("address").alias("to_address"), F.lit(True).alias("is_payment")))
    sent = sized_broadcast(listed.select(F.col("address").alias("from_address"), F.lit(True).alias("is_forward")))
    rows = value_movements(tx_stream).join(paid, "to_address", "left").join(sent, "from_address", "left")
    touching = rows.where(F.col("is_payment") | F.col("is_forward")).select(*[c.split()[0] for c in TOUCHING_SCHEMA.split(", ")])
    return touching.dropDuplicates(["hash", "block_hash"])


def start_forwarded_scam_funds(tx_stream: DataFrame, scams: DataFrame, state_path: str, available_now: bool = True) -> StreamingQuery:
    return append_to_table(scam_transfers_stream(tx_stream, scams), state_path, available_now)


def forwarded_scam_funds(transfers: DataFrame) -> DataFrame:
    """Each payment to a scam address with the transfers that address sent within a day.

    A payment asks two questions: what was sent later on its own day, and what by the
    same time of the next. Running sums over one address and day answer them, so
    a busy address is split by day and no payment is paired with its forwards.
    """
    zero = F.lit(0).cast(AMOUNT_TYPE)
    time, index = F.col("block_timestamp"), F.col("transaction_index")
    payment = F.struct("hash", "block_hash", "to_address", "value")
    forwards = transfers.where("is_forward").select(
        F.col("from_address").alias("address"), time.alias("time"), "block_hash", index.alias("position"), "value", F.lit(1).alias("n")
    )
    payments = transfers.where("is_payment").select(F.col("to_address").alias("address"), "block_hash", index.alias("position"), payment.alias("payment"), time.alias("time"))

    ask = F.explode(F.array(F.struct(time.alias("time"), F.lit(False).alias("until")), F.struct((time + SECONDS_PER_DAY).alias("time"), F.lit(True).alias("until"))))
    asked = transfers.where("is_payment").select(F.col("to_address").alias("address"), payment.alias("payment"), ask.alias("ask"))
    line = forwards.select("address", "time", "value", "n").unionByName(asked.select("address", "payment", "ask.*"), allowMissingColumns=True)
    line = line.withColumn("day", F.floor(F.col("time") / SECONDS_PER_DAY))
    day = Window.partitionBy("address", "day")
    so_far = day.orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    answer = lambda c: F.when(F.col("until"), F.coalesce(F.sum(c).over(so_far), F.lit(0))).otherwise(
        F.coalesce(F.sum(c).over(day), F.lit(0)) - F.coalesce(F.sum(c).over(so_far), F.lit(0))
    )
    by_time = line.select("payment", answer("n").alias("n"), answer("value").alias("value")).where(F.col("payment").isNotNull())

    # Times within a block are equal, so what follows there is counted by position.
    block = forwards.unionByName(payments, allowMissingColumns=True)
    after = Window.partitionBy("address", "block_hash").orderBy(F.desc("position")).rangeBetween(Window.unboundedPreceding, -1)
    in_block = block.select("payment", F.sum("n").over(after).alias("n"), F.sum("value").over(after).alias("value")).where(F.col("payment").isNotNull())

    total = by_time.unionByName(in_block).groupBy("payment").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_forwards"), F.coalesce(F.sum("value"), zero).cast(AMOUNT_TYPE).alias("forwarded")
    )
    return total.select("payment.*", "n_forwards", "forwarded")


def forwarded_scam_funds_result(spark: SparkSession, state_path: str) -> DataFrame:
    return forwarded_scam_funds(appended_table(spark, state_path, TOUCHING_SCHEMA))


FORWARDED_SCAM_FUNDS_SQL = f"""
WITH t AS (
  SELECT DISTINCT hash, block_hash, from_address AS f, to_address AS r, {sql_amount("value")} AS v, block_timestamp AS ts, transaction_index AS i
  FROM transactions WHERE {sql_amount("value")} > 0 AND block_timestamp IS NOT NULL AND to_address <> '' AND to_address <> from_address)
SELECT p.hash, p.block_hash, p.r AS to_address, p.v AS value, count(o.hash) AS n_forwards, coalesce(sum(o.v), 0) AS forwarded
FROM t p LEFT JOIN t o ON o.f = p.r AND o.ts - p.ts <= {SECONDS_PER_DAY} AND (o.ts > p.ts OR (o.block_hash = p.block_hash AND o.i > p.i))
WHERE p.r IN (SELECT address FROM scams) GROUP BY ALL
"""


def run_stream_forwarded_scam_funds(spark: SparkSession, root: str) -> DataFrame:
    state = stream_state(spark, "forwarded_scam_funds", root)
    tx = stream_table(spark, root, TRANSACTIONS_SCHEMA, "transactions*.parquet")
    start_forwarded_scam_funds(tx, tables.scams(spark, root), state)
    return forwarded_scam_funds_result(spark, state)
