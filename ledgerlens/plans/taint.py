"""Scam money followed from transfer to transfer.

What an address can pass on depends on what it held before, which depends on
earlier transfers of others. Addresses are worked through in rounds: a round takes
the addresses whose tainted income has changed, plays their transfers in time
order, and hands what they pass on to their recipients. Amounts only grow, and
after n rounds everything within n transfers of a scam is final.

An account that can't fall below zero is its running balance less the lowest point
of that balance, so a window plays it without a loop. A busy address is played
month by month, each month starting from what the months before it leave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import AMOUNT_TYPE, utc_month
from ledgerlens.operators.joins import sized_broadcast
from ledgerlens.plans.quality import canonical_transactions
from ledgerlens.plans.transfers import value_transfers
from ledgerlens.session import shared_dir
from ledgerlens.sources import tables

_ORDER = ["block_timestamp", "block_number", "transaction_index", "hash", "block_hash"]


def passed_on(income: DataFrame, payments: DataFrame) -> DataFrame:
    """``payments`` with ``moved``: how much of each came out of tainted holdings.

    ``income`` has ``address, at, amount`` and ``payments`` has ``from_address, at,
    value`` and any further columns; ``at`` orders the events of an address and begins
    with the time. Payments that move nothing are left out.
    """
    zero = F.lit(0).cast(AMOUNT_TYPE)
    # An address can't pass on more than it ever gets; this keeps sums of junk amounts in range.
    most = income.groupBy("address").agg(F.sum("amount").cast(AMOUNT_TYPE).alias("most"))
    spent = payments.join(most, payments["from_address"] == most["address"])
    events = income.select("address", "at", F.col("amount").alias("change")).unionByName(
        spent.select("address", "at", (-F.least("value", "most")).alias("change"), F.struct(*payments.columns).alias("payment")),
        allowMissingColumns=True,
    )
    events = events.withColumn("month", utc_month("at.block_timestamp"))
    so_far = Window.partitionBy("address", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("sum", F.sum("change").over(so_far).cast(AMOUNT_TYPE)).withColumn("low", F.least(zero, F.min("sum").over(so_far)))
    events = events.checkpoint()

    months = events.groupBy("address", "month").agg(F.max_by("sum", "at").alias("total"), F.min("low").alias("low"))
    earlier = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("opening", F.coalesce(F.sum("total").over(earlier), zero).cast(AMOUNT_TYPE))
    lowest = F.least(zero, F.min((F.col("opening") + F.col("low")).cast(AMOUNT_TYPE)).over(earlier))
    months = months.select("address", "month", (F.col("opening") - lowest).cast(AMOUNT_TYPE).alias("brought"))

    # Before a payment of c the balance was sum + c, whose lowest point so far is the row before's.
    before = Window.partitionBy("address", "month").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("low", F.coalesce(F.min("low").over(before), zero))
    balance = F.col("sum") - F.col("change")
    held = F.greatest(F.col("brought") + balance, balance - F.col("low")).cast(AMOUNT_TYPE)
    played = events.join(months, ["address", "month"]).where(F.col("payment").isNotNull())
    return played.select("payment.*", F.least("payment.value", held).alias("moved")).where(F.col("moved") > 0)


def tainted_transfers(transfers: DataFrame, scam_addresses: DataFrame) -> DataFrame:
    """Transfers that move tainted value, with ``moved`` and what the recipient ``got``.

    A listed recipient (``address``) gets the whole value as tainted.
    """
    shared_dir(transfers.sparkSession)
    listed = scam_addresses.select(F.col("address").alias("_listed")).where(F.col("_listed").isNotNull()).distinct()
    marked = transfers.join(sized_broadcast(listed), transfers["to_address"] == F.col("_listed"), "left")
    marked = marked.select(*transfers.columns, F.col("_listed").isNotNull().alias("is_scam")).checkpoint()
    key = ["hash", "block_hash"]
    fixed = marked.where("is_scam").select(F.col("to_address").alias("address"), "at", F.col("value").alias("amount")).checkpoint()
    moved = marked.withColumn("moved", F.col("value")).limit(0)
    changed = fixed.select("address").distinct().checkpoint()
    while not changed.isEmpty():
        touched = sized_broadcast(changed.withColumnRenamed("address", "_changed"))
        sent_by = F.col("from_address") == F.col("_changed")
        income = fixed.unionByName(
            moved.where(~F.col("is_scam")).select(F.col("to_address").alias("address"), "at", F.col("moved").alias("amount"))
        )
        income = income.join(touched, F.col("address") == F.col("_changed"), "left_semi")
        now = passed_on(income, marked.join(touched, sent_by, "left_semi")).checkpoint()
        known = moved.select(*key, F.col("moved").alias("_known"))
        more = now.join(known, key, "left").where(~F.col("moved").eqNullSafe(F.col("_known")) & ~F.col("is_scam"))
        next_changed = more.select(F.col("to_address").alias("address")).distinct().checkpoint()
        moved = moved.join(touched, sent_by, "left_anti").unionByName(now).checkpoint()
        changed = next_changed
    sent = moved.select(*key, "moved")
    got = F.when(F.col("is_scam"), F.col("value")).otherwise(F.col("moved"))
    quiet = marked.where("is_scam").join(sent, key, "left_anti").withColumn("moved", F.lit(0).cast(AMOUNT_TYPE))
    return moved.unionByName(quiet).withColumn("got", got)


def tainted_value_flow(tx: DataFrame, blocks: DataFrame, scams: DataFrame) -> DataFrame:
    """Tainted value that each address received, sent and held, per month with a change."""
    needed = tx.select("hash", "block_hash", "from_address", "to_address", "value", "block_timestamp", "block_number", "transaction_index")
    transfers = value_transfers(canonical_transactions(needed, blocks), "block_number").select(
        "hash", "block_hash", "from_address", "to_address", "value", F.struct(*_ORDER).alias("at")
    )
    found = tainted_transfers(transfers, scams)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    got = F.struct(F.col("to_address").alias("address"), F.col("got").alias("received"), zero.alias("sent"))
    lost = F.struct(F.col("from_address").alias("address"), zero.alias("received"), F.col("moved").alias("sent"))
    sides = found.select(utc_month("at.block_timestamp").alias("month"), F.explode(F.array(got, lost)).alias("side"))
    sides = sides.where((F.col("side.received") > 0) | (F.col("side.sent") > 0))
    monthly = sides.groupBy("side.address", "month").agg(
        F.sum("side.received").cast(AMOUNT_TYPE).alias("received"), F.sum("side.sent").cast(AMOUNT_TYPE).alias("sent")
    )
    so_far = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    held = F.sum(F.col("received") - F.col("sent")).over(so_far).cast(AMOUNT_TYPE)
    return monthly.select("address", "month", "received", "sent", held.alias("held"))


def run_tainted_value_flow(spark: SparkSession, root: str) -> DataFrame:
    return tainted_value_flow(tables.transactions(spark, root), tables.blocks(spark, root), tables.scams(spark, root))
