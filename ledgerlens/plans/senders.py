"""Address-level queries: senders, recipients, pairs, cohorts and sessions.

Distinct counts are planned by Spark as two aggregation stages keyed first by
(bucket, address), so a busy month or a hot address spreads over many tasks.
Per-address histories are reduced to one row per (address, month) before any
per-address step, which bounds them by the calendar, not by activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import (
    AMOUNT_TYPE,
    amount,
    months_between_firsts,
    sql_amount,
    sql_utc_month,
    utc_timestamp,
)
from ledgerlens.operators.aggregates import top_k
from ledgerlens.operators.sessions import sessionize
from ledgerlens.plans.prepared import has_recipient, timed, valued
from ledgerlens.sources import tables

_V = sql_amount("value")
_M = sql_utc_month("block_timestamp")

SESSION_GAP_SECONDS = 1800


def top_senders_by_value(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders of the most value (valid amounts, any timestamp)."""
    per = valued(tx, "from_address", need_time=False).groupBy("from_address").agg(
        F.sum("v").alias("total_value"), F.count(F.lit(1)).alias("n_transactions")
    )
    return top_k(per, k, [F.desc("total_value"), F.asc("from_address")])


TOP_SENDERS_BY_VALUE_SQL = f"""
SELECT from_address, sum({_V}) AS total_value, count(*) AS n_transactions
FROM transactions WHERE {_V} IS NOT NULL
GROUP BY 1 ORDER BY total_value DESC, from_address LIMIT 10
"""


def run_top_senders_by_value(spark: SparkSession, root: str) -> DataFrame:
    return top_senders_by_value(tables.transactions(spark, root))


def top_sender_recipient_pairs(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (sender, recipient) pairs with most transactions, with the
    exact total of their valid values (0 when none is valid)."""
    rows = tx.where(has_recipient()).select("from_address", "to_address", amount("value").alias("v"))
    per = rows.groupBy("from_address", "to_address").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(F.sum("v"), F.lit(0).cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE).alias("total_value"),
    )
    return top_k(per, k, [F.desc("n_transactions"), F.asc("from_address"), F.asc("to_address")])


TOP_SENDER_RECIPIENT_PAIRS_SQL = f"""
SELECT from_address, to_address, count(*) AS n_transactions,
       CAST(coalesce(sum({_V}), 0) AS DECIMAL(38,0)) AS total_value
FROM transactions WHERE to_address IS NOT NULL AND to_address <> ''
GROUP BY 1, 2 ORDER BY n_transactions DESC, from_address, to_address LIMIT 10
"""


def run_top_sender_recipient_pairs(spark: SparkSession, root: str) -> DataFrame:
    return top_sender_recipient_pairs(tables.transactions(spark, root))


def address_net_flow(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the largest net inflow (received minus sent).

    Each row is exploded into its inflow and outflow side in one pass over the
    table and aggregated once, instead of joining or unioning two scans.
    """
    rows = valued(tx, "from_address", "to_address", need_time=False)
    zero = F.lit(0).cast(AMOUNT_TYPE)
    sides = F.array(
        F.struct(
            F.when(has_recipient(), F.col("to_address")).alias("address"), F.col("v").alias("received"), zero.alias("sent")
        ),
        F.struct(F.col("from_address").alias("address"), zero.alias("received"), F.col("v").alias("sent")),
    )
    flows = rows.select(F.explode(sides).alias("f")).select("f.*").where(F.col("address").isNotNull())
    per = (
        flows.groupBy("address")
        .agg(F.sum("received").cast(AMOUNT_TYPE).alias("received"), F.sum("sent").cast(AMOUNT_TYPE).alias("sent"))
        .withColumn("net", (F.col("received") - F.col("sent")).cast(AMOUNT_TYPE))
    )
    return top_k(per, k, [F.desc("net"), F.asc("address")])


ADDRESS_NET_FLOW_SQL = f"""
WITH r AS (SELECT to_address AS address, {_V} AS received, 0 AS sent FROM transactions
           WHERE {_V} IS NOT NULL AND to_address IS NOT NULL AND to_address <> ''
           UNION ALL
           SELECT from_address, 0, {_V} FROM transactions WHERE {_V} IS NOT NULL)
SELECT address, CAST(sum(received) AS DECIMAL(38,0)) AS received, CAST(sum(sent) AS DECIMAL(38,0)) AS sent,
       CAST(sum(received) - sum(sent) AS DECIMAL(38,0)) AS net
FROM r GROUP BY 1 ORDER BY net DESC, address LIMIT 10
"""


def run_address_net_flow(spark: SparkSession, root: str) -> DataFrame:
    return address_net_flow(tables.transactions(spark, root))


def monthly_active_senders(tx: DataFrame) -> DataFrame:
    """Distinct senders and distinct non-empty recipients per month."""
    rows = timed(tx, "from_address", "to_address")
    return rows.groupBy("month").agg(
        F.countDistinct("from_address").alias("n_senders"),
        F.countDistinct(F.when(has_recipient(), F.col("to_address"))).alias("n_recipients"),
    )


MONTHLY_ACTIVE_SENDERS_SQL = f"""
SELECT {_M} AS month, count(DISTINCT from_address) AS n_senders,
       count(DISTINCT CASE WHEN to_address <> '' THEN to_address END) AS n_recipients
FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
"""


def run_monthly_active_senders(spark: SparkSession, root: str) -> DataFrame:
    return monthly_active_senders(tables.transactions(spark, root))


def approx_monthly_active_senders(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per month with HyperLogLog++ sketches.

    Each partition builds a fixed-size sketch per month and only sketches are
    shuffled. ``rsd=0.01`` puts the 5% error bound at five standard errors.
    """
    return timed(tx, "from_address").groupBy("month").agg(
        F.approx_count_distinct("from_address", rsd).alias("n_senders_estimate")
    )


def run_approx_monthly_active_senders(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_active_senders(tables.transactions(spark, root))


def _sender_months(tx: DataFrame) -> DataFrame:
    """Per sender, the set of months it sent in (bounded by the calendar)."""
    return timed(tx, "from_address").groupBy("from_address").agg(F.collect_set("month").alias("months"))


def new_senders_per_month(tx: DataFrame) -> DataFrame:
    """Addresses sending their first transaction in each month."""
    first = timed(tx, "from_address").groupBy("from_address").agg(F.min("month").alias("month"))
    return first.groupBy("month").agg(F.count(F.lit(1)).alias("n_new_senders"))


NEW_SENDERS_PER_MONTH_SQL = f"""
SELECT month, count(*) AS n_new_senders FROM (
  SELECT from_address, min({_M}) AS month FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1)
GROUP BY 1
"""


def run_new_senders_per_month(spark: SparkSession, root: str) -> DataFrame:
    return new_senders_per_month(tables.transactions(spark, root))


def sender_cohort_retention(tx: DataFrame) -> DataFrame:
    """Senders grouped by first month (cohort), counted in every month they send.

    One shuffle gathers each sender's distinct months (partial ``collect_set``
    per partition, so a hot sender contributes a few dozen months, not its
    transactions); the cohort is the least month and each month explodes into
    one (cohort, active) row.
    """
    per = _sender_months(tx)
    rows = per.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("active_month"))
    return rows.groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("n_senders")).select(
        "cohort_month",
        "active_month",
        months_between_firsts("active_month", "cohort_month").alias("months_since"),
        "n_senders",
    )


SENDER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT from_address, {_M} AS month FROM transactions WHERE block_timestamp IS NOT NULL),
c AS (SELECT from_address, min(month) AS cohort_month FROM a GROUP BY 1)
SELECT cohort_month, month AS active_month,
       CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
       count(*) AS n_senders
FROM a JOIN c USING (from_address) GROUP BY 1, 2, 3
"""


def run_sender_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return sender_cohort_retention(tables.transactions(spark, root))


def approx_heavy_recipients(tx: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Recipients of at least ``threshold`` of all transactions.

    Counts per recipient are exact (a partial aggregate, so the hottest
    recipient costs one row per partition); the total is a scalar subquery
    over the same counts, so the plan stays lazy. Exact counts satisfy any
    approximation bound.
    """
    per = tx.where(has_recipient()).groupBy("to_address").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per.agg(F.sum("est_rows")).scalar()
    return per.where(F.col("est_rows") >= F.lit(threshold) * total)


APPROX_HEAVY_RECIPIENTS_SQL = """
WITH p AS (SELECT to_address, count(*) AS est_rows FROM transactions
           WHERE to_address IS NOT NULL AND to_address <> '' GROUP BY 1)
SELECT to_address, est_rows FROM p WHERE est_rows >= 0.01 * (SELECT sum(est_rows) FROM p)
"""


def run_approx_heavy_recipients(spark: SparkSession, root: str) -> DataFrame:
    return approx_heavy_recipients(tables.transactions(spark, root))


def sender_sessions(tx: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of activity per sender: runs of distinct transactions whose
    consecutive gaps are at most ``gap`` seconds (30 minutes by default)."""
    distinct_tx = tx.where(F.col("block_timestamp").isNotNull()).select(
        "hash", "block_hash", "from_address", "block_timestamp"
    ).dropDuplicates(["hash", "block_hash"])
    s = sessionize(distinct_tx, "from_address", "block_timestamp", gap)
    return s.select(
        "from_address",
        utc_timestamp("session_start").alias("session_start"),
        utc_timestamp("session_end").alias("session_end"),
        F.col("n_events").alias("n_transactions"),
    )


SENDER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (hash, block_hash) from_address, block_timestamp FROM transactions
           WHERE block_timestamp IS NOT NULL),
g AS (SELECT *, CASE WHEN block_timestamp - lag(block_timestamp) OVER w > 1800
                       OR lag(block_timestamp) OVER w IS NULL THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY from_address ORDER BY block_timestamp)),
k AS (SELECT *, sum(s) OVER (PARTITION BY from_address ORDER BY block_timestamp
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT from_address, make_timestamp(min(block_timestamp) * 1000000) AS session_start,
       make_timestamp(max(block_timestamp) * 1000000) AS session_end, count(*) AS n_transactions
FROM k GROUP BY from_address, sid
"""


def run_sender_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sender_sessions(tables.transactions(spark, root))
