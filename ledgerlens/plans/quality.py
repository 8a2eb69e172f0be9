"""Data-quality views of the transaction table: repeats, orphaned copies and
the canonical (de-duplicated) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.miners import orphaned_hashes
from ledgerlens.sources import tables


def duplicate_transaction_report(tx: DataFrame) -> DataFrame:
    """Hashes found in two or more rows: rows, distinct blocks, and how many
    rows are exact repeats of a (hash, block_hash) already counted."""
    per = tx.groupBy("hash").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("block_hash").alias("n_blocks"))
    return per.where(F.col("n_rows") >= 2).select(
        "hash", "n_rows", "n_blocks", (F.col("n_rows") - F.col("n_blocks")).alias("n_exact_repeats")
    )


DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT hash, count(*) AS n_rows, count(DISTINCT block_hash) AS n_blocks,
       count(*) - count(DISTINCT (hash, block_hash)) AS n_exact_repeats
FROM transactions GROUP BY 1 HAVING count(*) >= 2
"""


def run_duplicate_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_transaction_report(tables.transactions(spark, root))


def canonical_transactions(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Transactions with exact repeats collapsed and copies in orphaned blocks
    removed; rows whose block is not exported stay.

    The orphan set is a small derived key table; the anti join and the
    de-duplication both key on the transaction's block hash, so adaptive
    execution can broadcast the orphan set. Repeats are rare, so rows are dealt by
    key first and sorted once, instead of before and after the shuffle.
    """
    orphans = orphaned_hashes(blocks)
    kept = tx.join(orphans, tx["block_hash"] == orphans["orphan_hash"], "left_anti")
    return kept.repartition("hash", "block_hash").dropDuplicates(["hash", "block_hash"])


CANONICAL_TRANSACTIONS_SQL = """
WITH nh AS (SELECT DISTINCT number, hash FROM blocks),
f AS (SELECT number, hash, hash IN (SELECT parent_hash FROM blocks WHERE parent_hash IS NOT NULL) AS is_parent FROM nh),
o AS (SELECT hash FROM f WHERE NOT is_parent
      AND number IN (SELECT number FROM f WHERE is_parent))
SELECT DISTINCT * FROM transactions WHERE block_hash NOT IN (SELECT hash FROM o)
"""


def run_canonical_transactions(spark: SparkSession, root: str) -> DataFrame:
    return canonical_transactions(tables.transactions(spark, root), tables.blocks(spark, root))
