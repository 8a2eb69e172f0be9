"""Structured Streaming versions of the monthly, hourly, miner, alert and
delivery jobs.

Every job keeps its progress and operator state in a checkpoint folder, so a
stopped query restarts where it left off without losing or recounting rows:
source offsets and state are committed per micro-batch, and a batch that is
replayed isn't stored twice.

No watermark is set on the aggregations: transactions arrive up to 90 days
late and late rows must still count. The aggregation state is bounded by the
calendar (one entry per month, hour or day and miner); the de-duplication
states hold one key per block or per alerting transaction.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import has_calendar_time, is_amount, utc_day, utc_hour_start, utc_month, valid_amount
from ledgerlens.operators.aggregates import exact_mean
from ledgerlens.operators.joins import sized_broadcast
from ledgerlens.session import results_root
from ledgerlens.sources import tables
from ledgerlens.streaming.sinks import BatchLog, append_to_table, appended_table, stream_table


def _start(df: DataFrame, log: BatchLog, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(log.write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _run(q: StreamingQuery, available_now: bool) -> None:
    if available_now:
        q.awaitTermination()


# --- monthly counts ----------------------------------------------------------------------

MONTHLY_COUNTS_STATE = "month date, n_transactions bigint, sum_value decimal(38,0)"


def monthly_counts_stream(tx_stream: DataFrame) -> DataFrame:
    """Running monthly count and exact value sum of valid-value rows."""
    rows = tx_stream.where(is_amount("value") & has_calendar_time("block_timestamp")).select(
        valid_amount("value").alias("v"), utc_month("block_timestamp").alias("month")
    )
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("v").alias("sum_value"))


def start_monthly_counts(tx_stream: DataFrame, state_path: str, available_now: bool = True) -> StreamingQuery:
    """Publish updated months to ``state_path/out`` after each batch."""
    q = _start(monthly_counts_stream(tx_stream), BatchLog(f"{state_path}/out"), f"{state_path}/checkpoint", "update", available_now)
    _run(q, available_now)
    return q


def monthly_counts_result(spark: SparkSession, state_path: str) -> DataFrame:
    latest = BatchLog(f"{state_path}/out").latest(spark, MONTHLY_COUNTS_STATE, ["month"])
    return latest.select("month", "n_transactions", exact_mean(F.col("sum_value"), F.col("n_transactions")).alias("avg_value"))


# --- hourly gas price ---------------------------------------------------------------------

HOURLY_GAS_STATE = "hour_start timestamp, n_transactions bigint, sum_gas_price decimal(38,0), max_gas_price decimal(38,0)"


def hourly_gas_price_stream(tx_stream: DataFrame) -> DataFrame:
    """Per UTC hour: count, exact sum and maximum of valid gas prices (rows
    with valid gas and gas_price and a timestamp)."""
    ok = is_amount("gas") & is_amount("gas_price") & has_calendar_time("block_timestamp")
    rows = tx_stream.where(ok).select(
        valid_amount("gas_price").alias("gp"), utc_hour_start("block_timestamp").alias("hour_start")
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("gp").alias("sum_gas_price"), F.max("gp").alias("max_gas_price")
    )


def start_hourly_gas_price(tx_stream: DataFrame, state_path: str, available_now: bool = True) -> StreamingQuery:
    q = _start(hourly_gas_price_stream(tx_stream), BatchLog(f"{state_path}/out"), f"{state_path}/checkpoint", "update", available_now)
    _run(q, available_now)
    return q


def hourly_gas_price_result(spark: SparkSession, state_path: str) -> DataFrame:
    latest = BatchLog(f"{state_path}/out").latest(spark, HOURLY_GAS_STATE, ["hour_start"])
    return latest.select(
        "hour_start",
        "n_transactions",
        exact_mean(F.col("sum_gas_price"), F.col("n_transactions")).alias("avg_gas_price"),
        "max_gas_price",
    )


# --- daily miner blocks -------------------------------------------------------------------

DAILY_MINER_STATE = "day date, miner string, n_blocks bigint, total_gas_used decimal(38,0)"


def daily_miner_blocks_stream(block_stream: DataFrame) -> DataFrame:
    """Blocks per (UTC day, miner), each block hash counted once across the
    whole stream (seen hashes are kept in checkpointed state)."""
    one = block_stream.select("hash", "miner", "timestamp", "gas_used").dropDuplicates(["hash"])
    rows = one.select(utc_day("timestamp").alias("day"), "miner", F.col("gas_used").cast("decimal(38,0)").alias("gu"))
    return rows.where(F.col("day").isNotNull()).groupBy("day", "miner").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.coalesce(F.sum("gu"), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_gas_used"),
    )


def start_daily_miner_blocks(block_stream: DataFrame, state_path: str, available_now: bool = True) -> StreamingQuery:
    q = _start(daily_miner_blocks_stream(block_stream), BatchLog(f"{state_path}/out"), f"{state_path}/checkpoint", "update", available_now)
    _run(q, available_now)
    return q


def daily_miner_blocks_result(spark: SparkSession, state_path: str) -> DataFrame:
    return BatchLog(f"{state_path}/out").latest(spark, DAILY_MINER_STATE, ["day", "miner"])


# --- scam alerts ----------------------------------------------------------------------------

ALERT_SCHEMA = (
    "hash string, block_hash string, from_address string, to_address string, "
    "block_timestamp bigint, value string, scam_ids array<string>"
)


def scam_alerts_stream(tx_stream: DataFrame, scams: DataFrame) -> DataFrame:
    """An alert per distinct (hash, block_hash) paying a listed scam address,
    with the sorted ids listing it. The scam list is a static, size-checked
    broadcast; only alerting rows enter the de-duplication state."""
    ids = scams.where(F.col("address").isNotNull()).groupBy("address").agg(F.sort_array(F.collect_set("id")).alias("scam_ids"))
    ids = sized_broadcast(ids)
    hits = tx_stream.join(ids, tx_stream["to_address"] == ids["address"], "inner")
    return hits.select("hash", "block_hash", "from_address", "to_address", "block_timestamp", "value", "scam_ids").dropDuplicates(
        ["hash", "block_hash"]
    )


def start_scam_alerts(tx_stream: DataFrame, scams: DataFrame, state_path: str, available_now: bool = True) -> StreamingQuery:
    return append_to_table(scam_alerts_stream(tx_stream, scams), state_path, available_now)


def scam_alerts_result(spark: SparkSession, state_path: str) -> DataFrame:
    return appended_table(spark, state_path, ALERT_SCHEMA)


# --- delivery ingest -------------------------------------------------------------------------
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def delivery_ingest_quarantine(spark: SparkSession, state_path: str) -> DataFrame:
    """Every delivered line the ingest rejected so far, with its reason."""
    return BatchLog(f"{state_path}/quarantine").read(spark, QUARANTINE_SCHEMA).drop("batch_id")


# --- runners over a table folder -------------------------------------------------------------

def stream_state(spark: SparkSession, name: str, root: str) -> str:
    """Where the stream ``name`` over ``root`` keeps its progress and results. The
    next run continues there and reads only files that have arrived since."""
    return f"{results_root(spark)}/streams/{name}-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


# --- SQL statements of the final results, for cross-checks -----------------------------------

def _sql(template: str) -> str:
    from ledgerlens.functions import sql_amount

    return template.format(v=sql_amount("value"), g=sql_amount("gas"), gp=sql_amount("gas_price"))


STREAM_HOURLY_GAS_PRICE_SQL = _sql(
    """
SELECT make_timestamp((block_timestamp // 3600) * 3600 * 1000000) AS hour_start, count(*) AS n_transactions,
       CAST(sum({gp}) AS DOUBLE) / count(*) AS avg_gas_price, max({gp}) AS max_gas_price
FROM transactions WHERE {g} IS NOT NULL AND {gp} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""
)

STREAM_DAILY_MINER_BLOCKS_SQL = """
SELECT CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day, miner, count(*) AS n_blocks,
       CAST(coalesce(sum(gas_used), 0) AS DECIMAL(38,0)) AS total_gas_used
FROM (SELECT DISTINCT ON (hash) hash, miner, timestamp, gas_used FROM blocks) WHERE timestamp IS NOT NULL
GROUP BY 1, 2
"""

STREAM_SCAM_ALERTS_SQL = """
WITH ids AS (SELECT address, list_sort(list(DISTINCT id)) AS scam_ids FROM scams WHERE address IS NOT NULL GROUP BY 1)
SELECT DISTINCT ON (hash, block_hash) hash, block_hash, from_address, to_address, block_timestamp, value, scam_ids
FROM transactions t JOIN ids ON t.to_address = ids.address
"""
