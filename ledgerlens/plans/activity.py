"""Transaction activity over time: monthly and daily counts, means and totals.

These are single-scan aggregations of the transaction table. Every one is a
partial (map-side) aggregate, one shuffle of at most one row per bucket and
partition, and a final aggregate, so hot addresses and late rows cost nothing
extra. UTC buckets come from epoch arithmetic, never from the session zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    AMOUNT_TYPE,
    has_calendar_time,
    is_amount,
    month_index,
    sql_amount,
    sql_utc_day,
    sql_utc_month,
    utc_month,
    valid_amount,
)
from ledgerlens.operators.aggregates import exact_mean, share_within
from ledgerlens.plans.prepared import gassed, timed, valued
from ledgerlens.sources import tables

_V = sql_amount("value")
_G = sql_amount("gas")
_GP = sql_amount("gas_price")
_M = sql_utc_month("block_timestamp")
_D = sql_utc_day("block_timestamp")


# --- monthly transaction count and mean value -------------------------------

def monthly_transaction_count(tx: DataFrame) -> DataFrame:
    """Transactions per UTC month; a row counts when its value is a valid
    amount and it has a timestamp. Repeats and orphaned copies count."""
    return valued(tx).groupBy("month").agg(F.count(F.lit(1)).alias("n_transactions"))


MONTHLY_TRANSACTION_COUNT_SQL = f"""
SELECT {_M} AS month, count(*) AS n_transactions
FROM transactions
WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""


def run_monthly_transaction_count(spark: SparkSession, root: str) -> DataFrame:
    return monthly_transaction_count(tables.transactions(spark, root))


def monthly_average_value(tx: DataFrame) -> DataFrame:
    """Mean transferred value per UTC month, zero values included: the exact
    sum of valid values divided by their count, as a double."""
    return valued(tx).groupBy("month").agg(exact_mean(F.sum("v"), F.count(F.lit(1))).alias("avg_value"))


MONTHLY_AVERAGE_VALUE_SQL = f"""
SELECT {_M} AS month, CAST(sum({_V}) AS DOUBLE) / count(*) AS avg_value
FROM transactions
WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""


def run_monthly_average_value(spark: SparkSession, root: str) -> DataFrame:
    return monthly_average_value(tables.transactions(spark, root))


def monthly_count_and_mean(tx: DataFrame) -> DataFrame:
    """Count and mean value per month in one aggregate (one scan, one shuffle)."""
    return valued(tx).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        exact_mean(F.sum("v"), F.count(F.lit(1))).alias("avg_value"),
    )


MONTHLY_COUNT_AND_MEAN_SQL = f"""
SELECT {_M} AS month, count(*) AS n_transactions, CAST(sum({_V}) AS DOUBLE) / count(*) AS avg_value
FROM transactions
WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""


# --- gas price ---------------------------------------------------------------

def monthly_average_gas_price(tx: DataFrame) -> DataFrame:
    """Unweighted mean gas price per month over rows whose gas and gas_price
    are valid amounts and that have a timestamp."""
    return gassed(tx).groupBy("month").agg(exact_mean(F.sum("gp"), F.count(F.lit(1))).alias("avg_gas_price"))


MONTHLY_AVERAGE_GAS_PRICE_SQL = f"""
SELECT {_M} AS month, CAST(sum({_GP}) AS DOUBLE) / count(*) AS avg_gas_price
FROM transactions
WHERE {_G} IS NOT NULL AND {_GP} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""


def run_monthly_average_gas_price(spark: SparkSession, root: str) -> DataFrame:
    return monthly_average_gas_price(tables.transactions(spark, root))


def monthly_fee_totals(tx: DataFrame) -> DataFrame:
    """Gas fees committed per month: sum of gas allowance times gas price.

    The product of two 38-digit amounts can exceed ``decimal(38,0)``; such a
    row would raise under ANSI arithmetic rather than silently wrap.
    """
    fee = (F.col("g") * F.col("gp")).cast(AMOUNT_TYPE)
    return gassed(tx).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum(fee).cast(AMOUNT_TYPE).alias("fee_wei")
    )


MONTHLY_FEE_TOTALS_SQL = f"""
SELECT {_M} AS month, count(*) AS n_transactions, CAST(sum({_G} * {_GP}) AS DECIMAL(38,0)) AS fee_wei
FROM transactions
WHERE {_G} IS NOT NULL AND {_GP} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""


def run_monthly_fee_totals(spark: SparkSession, root: str) -> DataFrame:
    return monthly_fee_totals(tables.transactions(spark, root))


def approx_gas_price_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gas price per month.

    ``percentile_approx`` keeps a mergeable quantile summary per partition and
    month, so memory is bounded by ``accuracy`` regardless of month size; its
    rank error is at most ``n / accuracy``.
    """
    rows = tx.where(is_amount("gas_price") & has_calendar_time("block_timestamp")).select(
        valid_amount("gas_price").alias("gp"), utc_month("block_timestamp").alias("month")
    )
    q = F.percentile_approx(F.col("gp").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_transactions"), q.alias("q"))
        .select("month", "n_transactions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def run_approx_gas_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_gas_price_quantiles(tables.transactions(spark, root))


# --- daily -------------------------------------------------------------------

def daily_transaction_stats(tx: DataFrame) -> DataFrame:
    """Per UTC day: transaction count, exact total value, distinct senders."""
    return valued(tx, "from_address").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum("v").alias("total_value"),
        F.countDistinct("from_address").alias("n_senders"),
    )


DAILY_TRANSACTION_STATS_SQL = f"""
SELECT {_D} AS day, count(*) AS n_transactions, sum({_V}) AS total_value,
       count(DISTINCT from_address) AS n_senders
FROM transactions
WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""


def run_daily_transaction_stats(spark: SparkSession, root: str) -> DataFrame:
    return daily_transaction_stats(tables.transactions(spark, root))


def rolling_30_day_value(tx: DataFrame) -> DataFrame:
    """For each day with rows: its value, and value and row count over the 30
    calendar days ending that day.

    The window runs over the daily aggregate (one row per calendar day, a few
    thousand rows for the whole chain's history), so the unpartitioned window
    never sees raw transactions.
    """
    daily = valued(tx).groupBy("day").agg(F.sum("v").alias("day_value"), F.count(F.lit(1)).alias("n_day"))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    return daily.select(
        "day",
        "day_value",
        F.sum("day_value").over(w).cast(AMOUNT_TYPE).alias("value_30d"),
        F.sum("n_day").over(w).alias("n_30d"),
    )


ROLLING_30_DAY_VALUE_SQL = f"""
WITH d AS (
  SELECT {_D} AS day, sum({_V}) AS day_value, count(*) AS n_day
  FROM transactions WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1)
SELECT a.day, a.day_value, CAST(sum(b.day_value) AS DECIMAL(38,0)) AS value_30d, sum(b.n_day)::BIGINT AS n_30d
FROM d a JOIN d b ON b.day BETWEEN a.day - 29 AND a.day
GROUP BY a.day, a.day_value
"""


def run_rolling_30_day_value(spark: SparkSession, root: str) -> DataFrame:
    return rolling_30_day_value(tables.transactions(spark, root))


# --- growth, bands, whales, fee market ---------------------------------------

def month_over_month_growth(tx: DataFrame) -> DataFrame:
    """Monthly count beside the preceding calendar month's count and the
    growth rate. A month without rows has no count, so its successor gets a
    null ``prev_n`` rather than the count of an earlier month. The window
    runs over the monthly counts (one row per month), so the table is
    scanned once."""
    counts = monthly_transaction_count(tx)
    w = Window.orderBy("month")
    follows = F.lag("month").over(w) == F.add_months("month", -1)
    with_prev = counts.withColumn("prev_n", F.when(follows, F.lag("n_transactions").over(w)))
    return with_prev.select(
        "month",
        "n_transactions",
        "prev_n",
        (F.col("n_transactions").cast("double") / F.col("prev_n").cast("double") - 1.0).alias("growth"),
    )


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH c AS ({MONTHLY_TRANSACTION_COUNT_SQL})
SELECT a.month, a.n_transactions, b.n_transactions AS prev_n,
       CAST(a.n_transactions AS DOUBLE) / b.n_transactions - 1 AS growth
FROM c a LEFT JOIN c b ON b.month = a.month - INTERVAL 1 MONTH
"""


def run_month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    return month_over_month_growth(tables.transactions(spark, root))


def value_digit_bands(tx: DataFrame) -> DataFrame:
    """Transfers by order of magnitude: band is the digit count of the absolute
    value without leading zeros (0 for zero)."""
    digits = F.regexp_replace(F.regexp_replace(F.trim("value"), r"^[+-]", ""), r"^0+", "")
    rows = tx.where(is_amount("value")).select(valid_amount("value").alias("v"), F.length(digits).cast("int").alias("band"))
    return rows.groupBy("band").agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("v").alias("total_value"))


VALUE_DIGIT_BANDS_SQL = f"""
SELECT CAST(length(ltrim(ltrim(trim(value), '+-'), '0')) AS INTEGER) AS band,
       count(*) AS n_transactions, sum({_V}) AS total_value
FROM transactions WHERE {_V} IS NOT NULL
GROUP BY 1
"""


def run_value_digit_bands(spark: SparkSession, root: str) -> DataFrame:
    return value_digit_bands(tables.transactions(spark, root))


WEI_PER_ETHER = 10**18
WHALE_MIN_WEI = 10**21  # 1,000 ether


def whale_transfers(tx: DataFrame, min_wei: int = WHALE_MIN_WEI) -> DataFrame:
    """Every transfer of at least ``min_wei`` (default 1,000 ether), one row per
    (hash, block_hash); exact repeats collapse.

    The value filter runs before the de-duplication, so only the rare large
    transfers reach the shuffle.
    """
    rows = tx.where(is_amount("value")).select(
        "hash", "block_hash", "from_address", "to_address", "block_timestamp", valid_amount("value").alias("value")
    ).where(F.col("value") >= F.lit(str(min_wei)).cast(AMOUNT_TYPE))
    return rows.dropDuplicates(["hash", "block_hash"]).withColumn(
        "ether", F.col("value").cast("double") / float(WEI_PER_ETHER)
    )


WHALE_TRANSFERS_SQL = f"""
SELECT DISTINCT hash, block_hash, from_address, to_address, block_timestamp, {_V} AS value,
       CAST({_V} AS DOUBLE) / 1e18 AS ether
FROM transactions WHERE {_V} >= 1000000000000000000000
"""


def run_whale_transfers(spark: SparkSession, root: str) -> DataFrame:
    return whale_transfers(tables.transactions(spark, root))


def fee_market_adoption(tx: DataFrame) -> DataFrame:
    """Monthly count and share of transactions per transaction type (a null
    type is its own group). The share window runs over the monthly aggregate."""
    counts = timed(tx, "transaction_type").groupBy("month", "transaction_type").agg(
        F.count(F.lit(1)).alias("n_transactions")
    )
    return share_within(counts, "n_transactions", ["month"])


FEE_MARKET_ADOPTION_SQL = f"""
WITH c AS (SELECT {_M} AS month, transaction_type, count(*) AS n_transactions
           FROM transactions WHERE block_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT month, transaction_type, n_transactions,
       CAST(n_transactions AS DOUBLE) / sum(n_transactions) OVER (PARTITION BY month) AS share
FROM c
"""


def run_fee_market_adoption(spark: SparkSession, root: str) -> DataFrame:
    return fee_market_adoption(tables.transactions(spark, root))


# --- trend and forecast ------------------------------------------------------

TREND_ORIGIN = "2015-08-01"  # month 0 of the trend: the chain's first month


def monthly_gas_price_trend(tx: DataFrame) -> DataFrame:
    """Least-squares exponential trend of the monthly mean gas price:
    ``ln(mean) = intercept + slope * months_since_2015_08``.

    The regression is a second aggregate over the monthly means, computed
    with Spark's ``regr_*`` functions; nothing is collected.
    """
    pts = monthly_average_gas_price(tx).where(F.col("avg_gas_price") > 0).select(
        month_index("month", TREND_ORIGIN).cast("double").alias("x"), F.log("avg_gas_price").alias("y")
    )
    return pts.agg(
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"),
        F.count(F.lit(1)).alias("n_months"),
    )


MONTHLY_GAS_PRICE_TREND_SQL = f"""
WITH m AS ({MONTHLY_AVERAGE_GAS_PRICE_SQL}),
p AS (SELECT CAST((year(month) - 2015) * 12 + month(month) - 8 AS DOUBLE) AS x, ln(avg_gas_price) AS y
      FROM m WHERE avg_gas_price > 0)
SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, regr_r2(y, x) AS r2, count(*) AS n_months
FROM p
"""


def run_monthly_gas_price_trend(spark: SparkSession, root: str) -> DataFrame:
    return monthly_gas_price_trend(tables.transactions(spark, root))


def gas_price_forecast(tx: DataFrame) -> DataFrame:
    """Forecast next month's mean gas price from the monthly history.

    Fits the exponential trend to every month that has a positive mean and
    extrapolates one month past the latest of them. The fit uses the same
    ``regr_*`` aggregates as the trend report.
    """
    means = monthly_average_gas_price(tx).where(F.col("avg_gas_price") > 0).select(
        "month", "avg_gas_price", month_index("month", TREND_ORIGIN).alias("x")
    )
    fit = means.agg(
        F.regr_intercept(F.log("avg_gas_price"), F.col("x").cast("double")).alias("a"),
        F.regr_slope(F.log("avg_gas_price"), F.col("x").cast("double")).alias("b"),
        F.max("month").alias("last_month"),
        F.max_by("avg_gas_price", "month").alias("last_avg_gas_price"),
        F.max("x").alias("last_x"),
        F.count(F.lit(1)).alias("n_months"),
    )
    slope = F.coalesce(F.col("b"), F.lit(0.0))
    intercept = F.coalesce(F.col("a"), F.log("last_avg_gas_price"))
    return fit.where(F.col("n_months") > 0).select(
        F.add_months("last_month", 1).alias("forecast_month"),
        F.exp(intercept + slope * (F.col("last_x") + 1)).alias("forecast_avg_gas_price"),
        "last_month",
        "last_avg_gas_price",
        F.exp(slope).alias("monthly_growth_factor"),
        "n_months",
    )


def run_gas_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    return gas_price_forecast(tables.transactions(spark, root))


# --- sampling and validation -------------------------------------------------

def sampled_transactions(tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the transactions, chosen by a seeded hash of their
    keys; rows are copied unchanged. The same seed and rows give the same sample
    however the table is split into files. One pass, no shuffle."""
    part = F.pmod(F.xxhash64("hash", "block_hash", F.lit(seed)), F.lit(1_000_000))
    return tx.where(part < int(fraction * 1_000_000))


def run_sampled_transactions(spark: SparkSession, root: str) -> DataFrame:
    return sampled_transactions(tables.transactions(spark, root))


def validation_summary(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Passing and failing row counts of each validity rule the jobs apply.

    One aggregate per table (a single scan each) evaluates all its rules.
    """
    t = tx.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_amount("value")).alias("value"),
        F.count_if(is_amount("gas") & is_amount("gas_price")).alias("gas"),
        F.count_if(F.col("block_timestamp").isNotNull()).alias("timestamp"),
    )
    b = blocks.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_amount("size")).alias("size"))

    def rules(df: DataFrame, names: list[str]) -> DataFrame:
        per_rule = F.array(
            *[
                F.struct(
                    F.lit(n).alias("rule"), F.col(n).alias("n_valid"), (F.col("n") - F.col(n)).alias("n_invalid")
                )
                for n in names
            ]
        )
        return df.select(F.explode(per_rule).alias("r")).select("r.*")

    return rules(t, ["value", "gas", "timestamp"]).unionByName(rules(b, ["size"]))


VALIDATION_SUMMARY_SQL = f"""
SELECT 'value' AS rule, count(*) FILTER (WHERE {_V} IS NOT NULL) AS n_valid,
       count(*) FILTER (WHERE {_V} IS NULL) AS n_invalid FROM transactions
UNION ALL
SELECT 'gas', count(*) FILTER (WHERE {_G} IS NOT NULL AND {_GP} IS NOT NULL),
       count(*) FILTER (WHERE {_G} IS NULL OR {_GP} IS NULL) FROM transactions
UNION ALL
SELECT 'timestamp', count(*) FILTER (WHERE block_timestamp IS NOT NULL),
       count(*) FILTER (WHERE block_timestamp IS NULL) FROM transactions
UNION ALL
SELECT 'size', count(*) FILTER (WHERE {sql_amount('size')} IS NOT NULL),
       count(*) FILTER (WHERE {sql_amount('size')} IS NULL) FROM blocks
"""


def run_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return validation_summary(tables.transactions(spark, root), tables.blocks(spark, root))


GAS_PRICE_FORECAST_SQL = f"""
WITH m AS ({MONTHLY_AVERAGE_GAS_PRICE_SQL}),
p AS (SELECT month, avg_gas_price, CAST((year(month) - 2015) * 12 + month(month) - 8 AS DOUBLE) AS x
      FROM m WHERE avg_gas_price > 0),
f AS (SELECT regr_intercept(ln(avg_gas_price), x) AS a, regr_slope(ln(avg_gas_price), x) AS b,
             max(month) AS last_month, arg_max(avg_gas_price, month) AS last_avg_gas_price,
             max(x) AS last_x, count(*) AS n_months FROM p)
SELECT CAST(last_month + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       exp(coalesce(a, ln(last_avg_gas_price)) + coalesce(b, 0) * (last_x + 1)) AS forecast_avg_gas_price,
       last_month, last_avg_gas_price, exp(coalesce(b, 0)) AS monthly_growth_factor, n_months
FROM f WHERE n_months > 0
"""
