"""What transactions offered for gas: against the base fee, and in quantiles."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import amount, has_calendar_time, is_amount, sql_amount, utc_day, valid_amount
from ledgerlens.operators.asof import latest_before
from ledgerlens.session import results_root
from ledgerlens.sources import tables


def base_fee_as_of(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each transaction with the base fee last known before its block's time.

    Transactions of a second share their answer, so fees are looked up once for
    each second and joined back; no second holds more than a few blocks.
    """
    fees = blocks.where(is_amount("base_fee_per_gas")).select(
        F.col("timestamp").alias("block_timestamp"), "number", "hash", valid_amount("base_fee_per_gas").alias("base_fee")
    )
    known = latest_before(tx, fees, "block_timestamp")
    offered = tx.where(F.col("block_timestamp").isNotNull()).select(
        "hash", "block_hash", "block_timestamp", amount("gas_price").alias("gas_price")
    )
    return offered.join(known, "block_timestamp").distinct().select(
        "hash",
        "block_hash",
        "gas_price",
        F.col("latest.base_fee").alias("base_fee"),
        F.col("latest.hash").alias("base_fee_block"),
        (F.col("block_timestamp") - F.col("latest.block_timestamp")).alias("age"),
    )


BASE_FEE_AS_OF_SQL = f"""
WITH f AS (SELECT timestamp AS ts, max_by(hash, (number, hash)) AS h, max_by({sql_amount("base_fee_per_gas")}, (number, hash)) AS fee
           FROM blocks WHERE {sql_amount("base_fee_per_gas")} IS NOT NULL GROUP BY 1),
t AS (SELECT DISTINCT hash, block_hash, {sql_amount("gas_price")} AS gp, block_timestamp AS ts FROM transactions WHERE block_timestamp IS NOT NULL)
SELECT hash, block_hash, gp AS gas_price, fee AS base_fee, h AS base_fee_block, t.ts - f.ts AS age
FROM t ASOF LEFT JOIN f ON t.ts > f.ts
"""


def run_base_fee_as_of(spark: SparkSession, root: str) -> DataFrame:
    return base_fee_as_of(tables.transactions(spark, root), tables.blocks(spark, root))


# --- quantiles of any span of days ---------------------------------------------------

# Size of a day's sketch: ranks are off by about 0.2% of the rows, and days with
# fewer rows than this are exact.
SKETCH_SIZE = 2000
SPANS = (1, 7, 30, 365)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_gas_price_summaries(tx: DataFrame) -> DataFrame:
    """One row per UTC day: the number of valid gas prices and a sketch of them."""
    rows = tx.where(is_amount("gas_price") & has_calendar_time("block_timestamp"))
    price = valid_amount("gas_price").cast("double")
    return rows.groupBy(utc_day("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(price, SKETCH_SIZE).alias("sketch")
    )


def gas_price_quantiles(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Gas price quantiles of the ``spans`` (in days) that end with each stored day.

    Summaries are first merged into blocks of 2, 4, 8... days. A span is put
    together from a few blocks, so a year costs no more than 17 merges instead of 365.
    """
    levels = range(max(spans).bit_length())
    number = F.unix_date("day")
    numbered = summaries.select("n", "sketch", number.alias("number"))
    block = F.explode(F.array(*[F.struct(F.lit(j).alias("level"), F.floor(F.col("number") / 2**j).alias("block")) for j in levels]))
    blocks = numbered.select("n", "sketch", block.alias("at")).groupBy("at.level", "at.block").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    asked = summaries.select("day", F.explode(F.array(*map(F.lit, spans))).alias("days"))
    parts = []
    for j in levels:
        first, end = F.ceil((number - F.col("days") + 1) / 2**j), F.floor((number + 1) / 2**j)
        for edge, at in ((first, first), (end, end - 1)):
            parts.append(F.when((F.abs(edge) % 2 == 1) & (first < end), F.struct(F.lit(j).alias("level"), at.alias("block"))))
    pieces = asked.select("day", "days", F.explode(F.array_compact(F.array(*parts))).alias("at"))
    merged = pieces.select("day", "days", "at.*").join(blocks, ["level", "block"]).groupBy("day", "days").agg(
        F.sum("n").alias("n_transactions"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("day", "days", "n_transactions", *found)


def run_gas_price_quantile_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily summaries and answer all spans from the stored ones."""
    path = f"{results_root(spark)}/gas-price-summaries/run-{uuid.uuid4().hex[:12]}"
    daily_gas_price_summaries(tables.transactions(spark, root)).write.parquet(path)
    return gas_price_quantiles(spark.read.parquet(path))
