"""Block and miner queries: summed block size, monthly shares, concentration,
gas utilisation, orphaned blocks and transaction-count reconciliation.

Block-level statistics count each block hash once: rows equal in hash are
copies, so ``distinct`` over (hash, needed columns) yields one row per block
with one shuffle of narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    AMOUNT_TYPE,
    has_calendar_time,
    is_amount,
    sql_amount,
    sql_utc_day,
    sql_utc_month,
    utc_day,
    utc_month,
    valid_amount,
)
from ledgerlens.operators.aggregates import share_within, top_k
from ledgerlens.operators.relational import sum_double_by, sum_exact_by
from ledgerlens.plans.prepared import distinct_blocks, parsed_amount
from ledgerlens.sources import tables

_S = sql_amount("size")
_BM = sql_utc_month("timestamp")


def top_miners_by_size(blocks: DataFrame, k: int = 10, amounts: str = "exact") -> DataFrame:
    """The ``k`` miners whose valid block sizes add up to the most; every row
    counts, repeats and orphaned blocks included. "Active" means summed size,
    not block count. Ties by miner ascending. ``amounts="double"`` sums
    floating-point sizes, also counting fractional and exponent values."""
    rows, s = parsed_amount(blocks, "size", "s", amounts)
    total = sum_double_by if amounts == "double" else sum_exact_by
    per = total(rows.select("miner", s), ["miner"], "s", "total_size")
    return top_k(per, k, [F.desc("total_size"), F.asc("miner")])


TOP_MINERS_BY_SIZE_SQL = f"""
SELECT miner, sum({_S}) AS total_size FROM blocks WHERE {_S} IS NOT NULL
GROUP BY 1 ORDER BY total_size DESC, miner LIMIT 10
"""


def run_top_miners_by_size(spark: SparkSession, root: str) -> DataFrame:
    return top_miners_by_size(tables.blocks(spark, root))


def _monthly_miner_blocks(blocks: DataFrame) -> DataFrame:
    one = distinct_blocks(blocks, "miner", "timestamp").select("miner", utc_month("timestamp").alias("month"))
    return one.where(F.col("month").isNotNull()).groupBy("month", "miner").agg(F.count(F.lit(1)).alias("n_blocks"))


def monthly_miner_share(blocks: DataFrame) -> DataFrame:
    """Each miner's share of the distinct blocks mined in each month."""
    return share_within(_monthly_miner_blocks(blocks), "n_blocks", ["month"])


_MONTHLY_MINER_BLOCKS_SQL = f"""
SELECT {_BM} AS month, miner, count(*) AS n_blocks
FROM (SELECT DISTINCT hash, miner, timestamp FROM blocks) WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_MINER_SHARE_SQL = f"""
WITH c AS ({_MONTHLY_MINER_BLOCKS_SQL})
SELECT month, miner, n_blocks, CAST(n_blocks AS DOUBLE) / sum(n_blocks) OVER (PARTITION BY month) AS share FROM c
"""


def run_monthly_miner_share(spark: SparkSession, root: str) -> DataFrame:
    return monthly_miner_share(tables.blocks(spark, root))


def monthly_miner_concentration(blocks: DataFrame) -> DataFrame:
    """Per month: blocks, miners, the leading miner (most blocks, ties by
    miner) and the Herfindahl index, all from one aggregate over the
    (month, miner) counts."""
    per = _monthly_miner_blocks(blocks)
    agg = per.groupBy("month").agg(
        F.sum("n_blocks").alias("n_blocks"),
        F.count(F.lit(1)).alias("n_miners"),
        F.min(F.struct((-F.col("n_blocks")).alias("neg"), F.col("miner"))).alias("_top"),
        F.sum(F.col("n_blocks") * F.col("n_blocks")).alias("_sq"),
    )
    return agg.select(
        "month",
        "n_blocks",
        "n_miners",
        F.col("_top.miner").alias("top_miner"),
        (F.col("_sq").cast("double") / (F.col("n_blocks").cast("double") ** 2)).alias("hhi"),
    )


MONTHLY_MINER_CONCENTRATION_SQL = f"""
WITH c AS ({_MONTHLY_MINER_BLOCKS_SQL})
SELECT month, sum(n_blocks)::BIGINT AS n_blocks, count(*) AS n_miners,
       arg_min(miner, (-n_blocks, miner)) AS top_miner,
       sum(n_blocks * n_blocks) / (sum(n_blocks) * sum(n_blocks))::DOUBLE AS hhi
FROM c GROUP BY 1
"""


def run_monthly_miner_concentration(spark: SparkSession, root: str) -> DataFrame:
    return monthly_miner_concentration(tables.blocks(spark, root))


def gas_utilisation_by_month(blocks: DataFrame) -> DataFrame:
    """Share of the block gas limit actually used, per month, over distinct
    blocks that report both gas_used and gas_limit."""
    one = distinct_blocks(blocks, "gas_used", "gas_limit", "timestamp").where(
        F.col("gas_used").isNotNull() & F.col("gas_limit").isNotNull()
    )
    agg = (
        one.select(utc_month("timestamp").alias("month"), "gas_used", "gas_limit")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum(F.col("gas_used").cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("total_gas_used"),
            F.sum(F.col("gas_limit").cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("total_gas_limit"),
        )
    )
    return agg.withColumn(
        "utilisation",
        F.when(F.col("total_gas_limit") != 0, F.col("total_gas_used").cast("double") / F.col("total_gas_limit").cast("double")),
    )


GAS_UTILISATION_BY_MONTH_SQL = f"""
SELECT {_BM} AS month, CAST(sum(gas_used) AS DECIMAL(38,0)) AS total_gas_used,
       CAST(sum(gas_limit) AS DECIMAL(38,0)) AS total_gas_limit,
       CASE WHEN sum(gas_limit) <> 0 THEN CAST(sum(gas_used) AS DOUBLE) / CAST(sum(gas_limit) AS DOUBLE) END AS utilisation
FROM (SELECT DISTINCT hash, gas_used, gas_limit, timestamp FROM blocks)
WHERE gas_used IS NOT NULL AND gas_limit IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1
"""


def run_gas_utilisation_by_month(spark: SparkSession, root: str) -> DataFrame:
    return gas_utilisation_by_month(tables.blocks(spark, root))


# --- chain structure ------------------------------------------------------------------

def _hashes_with_parent_flag(blocks: DataFrame) -> DataFrame:
    """Distinct (number, hash) with ``is_parent``: some block names it as parent."""
    nh = blocks.select("number", "hash").distinct()
    parents = blocks.select(F.col("parent_hash").alias("_p")).where(F.col("_p").isNotNull()).distinct()
    return nh.join(parents, nh["hash"] == parents["_p"], "left").select(
        "number", "hash", F.col("_p").isNotNull().alias("is_parent")
    )


def orphaned_block_report(blocks: DataFrame) -> DataFrame:
    """Block numbers exported with two or more hashes; the canonical hash is
    the only one the chain continues from (the parent of some block), else
    null. A number has only a handful of hashes, so the per-number hash list
    is small."""
    flagged = _hashes_with_parent_flag(blocks)
    agg = flagged.groupBy("number").agg(
        F.count(F.lit(1)).alias("n_hashes"),
        F.sort_array(F.collect_list("hash")).alias("hashes"),
        F.count_if("is_parent").alias("_np"),
        F.max(F.when(F.col("is_parent"), F.col("hash"))).alias("_ph"),
    )
    return agg.where(F.col("n_hashes") >= 2).select(
        "number", "n_hashes", "hashes", F.when(F.col("_np") == 1, F.col("_ph")).alias("canonical_hash")
    )


ORPHANED_BLOCK_REPORT_SQL = """
WITH nh AS (SELECT DISTINCT number, hash FROM blocks),
f AS (SELECT number, hash, hash IN (SELECT parent_hash FROM blocks WHERE parent_hash IS NOT NULL) AS is_parent FROM nh)
SELECT number, count(*) AS n_hashes, list_sort(list(hash)) AS hashes,
       CASE WHEN count(*) FILTER (WHERE is_parent) = 1 THEN max(hash) FILTER (WHERE is_parent) END AS canonical_hash
FROM f GROUP BY 1 HAVING count(*) >= 2
"""


def run_orphaned_block_report(spark: SparkSession, root: str) -> DataFrame:
    return orphaned_block_report(tables.blocks(spark, root))


def orphaned_hashes(blocks: DataFrame) -> DataFrame:
    """Hashes of orphaned blocks: another hash of the same number is the
    parent of some block, and this one is the parent of none."""
    flagged = _hashes_with_parent_flag(blocks)
    parents_at_number = F.sum(F.col("is_parent").cast("int")).over(Window.partitionBy("number"))
    return (
        flagged.withColumn("_np", parents_at_number)
        .where(~F.col("is_parent") & (F.col("_np") >= 1))
        .select(F.col("hash").alias("orphan_hash"))
    )


def block_count_reconciliation(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks whose reported transaction count is null or differs from the
    number of distinct transaction hashes found for them."""
    one = distinct_blocks(blocks, "number", "transaction_count")
    found = tx.select("block_hash", "hash").groupBy("block_hash").agg(F.countDistinct("hash").alias("found"))
    joined = one.join(found, one["hash"] == found["block_hash"], "left")
    out = joined.select(
        F.col("hash").alias("block_hash"),
        "number",
        F.col("transaction_count").alias("reported"),
        F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("found"),
    )
    return out.where(F.col("reported").isNull() | (F.col("reported") != F.col("found")))


BLOCK_COUNT_RECONCILIATION_SQL = """
WITH b AS (SELECT DISTINCT hash, number, transaction_count FROM blocks),
f AS (SELECT block_hash, count(DISTINCT hash) AS found FROM transactions GROUP BY 1)
SELECT b.hash AS block_hash, number, transaction_count AS reported, coalesce(found, 0) AS found
FROM b LEFT JOIN f ON b.hash = f.block_hash
WHERE transaction_count IS NULL OR transaction_count <> coalesce(found, 0)
"""


def run_block_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return block_count_reconciliation(tables.blocks(spark, root), tables.transactions(spark, root))


def daily_fee_burn(blocks: DataFrame) -> DataFrame:
    """Base fees burned per UTC day: gas used times base fee, block by block.

    Repeated and orphaned blocks don't count, nor do blocks without a base fee,
    as all were before the fee market began.
    """
    rows = distinct_blocks(blocks, "timestamp", "gas_used", "base_fee_per_gas")
    rows = rows.where(is_amount("base_fee_per_gas") & F.col("gas_used").isNotNull() & has_calendar_time("timestamp"))
    orphans = orphaned_hashes(blocks)
    burned = (F.col("gas_used").cast(AMOUNT_TYPE) * valid_amount("base_fee_per_gas")).cast(AMOUNT_TYPE)
    return (
        rows.join(orphans, rows["hash"] == orphans["orphan_hash"], "left_anti")
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_blocks"),
            F.sum(F.col("gas_used").cast(AMOUNT_TYPE)).alias("gas_used"),
            F.sum(burned).alias("burned_wei"),
        )
    )


DAILY_FEE_BURN_SQL = f"""
WITH nh AS (SELECT DISTINCT number, hash FROM blocks),
f AS (SELECT number, hash, hash IN (SELECT parent_hash FROM blocks WHERE parent_hash IS NOT NULL) AS is_parent FROM nh),
o AS (SELECT hash FROM f WHERE NOT is_parent AND number IN (SELECT number FROM f WHERE is_parent)),
b AS (SELECT DISTINCT hash, timestamp, gas_used, {sql_amount("base_fee_per_gas")} AS fee FROM blocks
      WHERE hash NOT IN (SELECT hash FROM o))
SELECT {sql_utc_day("timestamp")} AS day, count(*) AS n_blocks, sum(gas_used) AS gas_used,
       sum(CAST(gas_used AS HUGEINT) * CAST(fee AS HUGEINT)) AS burned_wei
FROM b WHERE fee IS NOT NULL AND gas_used IS NOT NULL GROUP BY 1
"""


def run_daily_fee_burn(spark: SparkSession, root: str) -> DataFrame:
    return daily_fee_burn(tables.blocks(spark, root))
