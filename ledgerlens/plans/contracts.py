"""Contract queries: value received, calls, gas, first transactions, tokens.

The transaction side is always aggregated per recipient (and month where
needed) *before* it meets the contract list. A contract receiving a tenth of
all transactions is then one row in the join, and both join inputs arrive
hash-partitioned on the address. Membership tests use the distinct contract
addresses, so listing a contract twice changes nothing; only the weighted
contract-gas mean uses the raw multiplicity, and it multiplies aggregates
instead of replicating transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import has_calendar_time, is_amount, sql_amount, sql_float_amount, sql_utc_month, utc_month, valid_amount
from ledgerlens.operators.aggregates import exact_mean, first_row_by, top_k
from ledgerlens.operators.joins import restrict_to
from ledgerlens.operators.relational import filter_members, join_with_repeats, sum_double_by, sum_exact_by
from ledgerlens.operators.similarity import similar_groups
from ledgerlens.plans.prepared import gassed, parsed_amount, timed, valued
from ledgerlens.session import shared_dir
from ledgerlens.sources import tables

_V = sql_amount("value")
_G = sql_amount("gas")
_GP = sql_amount("gas_price")
_M = sql_utc_month("block_timestamp")
_QUALIFYING = f"{_V} IS NOT NULL AND {_G} IS NOT NULL AND {_GP} IS NOT NULL AND block_timestamp IS NOT NULL"


def _by_value_then(col: str):
    return [F.desc("total_value"), F.asc(col)]


# --- value received ------------------------------------------------------------

def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10, amounts: str = "exact") -> DataFrame:
    """The ``k`` listed contracts that received the largest exact total value.

    "Popular" means value received. Valid value required; the timestamp may be
    null. Ties break by address ascending. ``amounts="double"`` ranks by
    floating-point totals that also count fractional and exponent values.
    """
    rows, v = parsed_amount(tx, "value", "v", amounts)
    total = sum_double_by if amounts == "double" else sum_exact_by
    per_address = total(rows.select("to_address", v), ["to_address"], "v", "total_value")
    listed = restrict_to(per_address, "to_address", contracts, "address")
    return top_k(listed.select(F.col("to_address").alias("address"), "total_value"), k, _by_value_then("address"))


TOP_CONTRACTS_BY_VALUE_SQL = f"""
SELECT to_address AS address, sum({_V}) AS total_value
FROM transactions
WHERE {_V} IS NOT NULL AND to_address IN (SELECT address FROM contracts)
GROUP BY 1 ORDER BY total_value DESC, address LIMIT 10
"""


def run_top_contracts_by_value(spark: SparkSession, root: str) -> DataFrame:
    return top_contracts_by_value(tables.transactions(spark, root), tables.contracts(spark, root))


TOP_CONTRACTS_BY_FLOAT_VALUE_SQL = f"""
SELECT to_address AS address, sum({sql_float_amount("value")}) AS total_value
FROM transactions
WHERE {sql_float_amount("value")} IS NOT NULL AND to_address IN (SELECT address FROM contracts)
GROUP BY 1 ORDER BY total_value DESC, address LIMIT 10
"""


def run_top_contracts_by_float_value(spark: SparkSession, root: str) -> DataFrame:
    """The ranking by floating-point totals, in which fractions and exponents count."""
    return top_contracts_by_value(tables.transactions(spark, root), tables.contracts(spark, root), amounts="double")


def monthly_top3_contracts(tx: DataFrame, contracts: DataFrame, n: int = 3) -> DataFrame:
    """Per month, the ``n`` listed contracts that received the most value, ranked.

    The rank filter over a ``row_number`` window is planned with a group
    limit, so each partition keeps only ``n`` rows per month before the
    window's shuffle.
    """
    per = valued(tx, "to_address").groupBy("month", "to_address").agg(F.sum("v").alias("total_value"))
    listed = restrict_to(per, "to_address", contracts, "address")
    w = Window.partitionBy("month").orderBy(F.desc("total_value"), F.asc("to_address"))
    return (
        listed.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("month", "rank", F.col("to_address").alias("address"), "total_value")
    )


MONTHLY_TOP3_CONTRACTS_SQL = f"""
WITH p AS (
  SELECT {_M} AS month, to_address AS address, sum({_V}) AS total_value
  FROM transactions
  WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM contracts)
  GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, address, total_value FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_value DESC, address) AS rank FROM p)
WHERE rank <= 3
"""


def run_monthly_top3_contracts(spark: SparkSession, root: str) -> DataFrame:
    return monthly_top3_contracts(tables.transactions(spark, root), tables.contracts(spark, root))


def contract_call_counts(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Calls and distinct callers per listed contract, whatever the amounts.

    Distinct callers are counted from (recipient, sender) pairs, so the first
    shuffle is keyed by both columns and a hot contract's rows spread across
    partitions; the second shuffle carries partial counts only.
    """
    per = tx.where(F.col("to_address").isNotNull()).groupBy("to_address").agg(
        F.count(F.lit(1)).alias("n_calls"), F.countDistinct("from_address").alias("n_senders")
    )
    listed = restrict_to(per, "to_address", contracts, "address")
    return listed.select(F.col("to_address").alias("address"), "n_calls", "n_senders")


CONTRACT_CALL_COUNTS_SQL = """
SELECT to_address AS address, count(*) AS n_calls, count(DISTINCT from_address) AS n_senders
FROM transactions WHERE to_address IN (SELECT address FROM contracts)
GROUP BY 1
"""


def run_contract_call_counts(spark: SparkSession, root: str) -> DataFrame:
    return contract_call_counts(tables.transactions(spark, root), tables.contracts(spark, root))


# --- gas -------------------------------------------------------------------------

def monthly_contract_gas(tx: DataFrame, contracts: DataFrame, distinct_contracts: bool = False) -> DataFrame:
    """Mean gas per month of transactions sent to listed contracts.

    By default a contract listed n times weighs its transactions n times (the
    pairs of a transaction and a contract row). The join multiplies per
    (address, month) sums by the listing count rather than replicating rows.
    With ``distinct_contracts`` each contract counts once.
    """
    per = gassed(tx, "to_address").groupBy("to_address", "month").agg(
        F.sum("g").alias("sum_gas"), F.count(F.lit(1)).alias("n")
    )
    if distinct_contracts:
        joined = filter_members(per, contracts, "to_address", "address").withColumn("_multiplicity", F.lit(1))
    else:
        joined = join_with_repeats(per, contracts, "to_address", "address")
    return joined.groupBy("month").agg(
        exact_mean(F.sum(F.col("sum_gas") * F.col("_multiplicity")), F.sum(F.col("n") * F.col("_multiplicity"))).alias(
            "avg_gas"
        )
    )


MONTHLY_CONTRACT_GAS_SQL = f"""
SELECT {_M} AS month, CAST(sum({_G}) AS DOUBLE) / count(*) AS avg_gas
FROM transactions t JOIN contracts c ON t.to_address = c.address
WHERE {_G} IS NOT NULL AND {_GP} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
"""

MONTHLY_CONTRACT_GAS_DISTINCT_SQL = f"""
SELECT {_M} AS month, CAST(sum({_G}) AS DOUBLE) / count(*) AS avg_gas
FROM transactions
WHERE {_G} IS NOT NULL AND {_GP} IS NOT NULL AND block_timestamp IS NOT NULL
  AND to_address IN (SELECT address FROM contracts)
GROUP BY 1
"""


def run_monthly_contract_gas(spark: SparkSession, root: str) -> DataFrame:
    return monthly_contract_gas(tables.transactions(spark, root), tables.contracts(spark, root))


def run_monthly_contract_gas_distinct(spark: SparkSession, root: str) -> DataFrame:
    return monthly_contract_gas(tables.transactions(spark, root), tables.contracts(spark, root), distinct_contracts=True)


def _qualifying(tx: DataFrame, *extra: str) -> DataFrame:
    """Rows whose value, gas and gas_price are valid amounts, with a timestamp."""
    ok = is_amount("value") & is_amount("gas") & is_amount("gas_price") & has_calendar_time("block_timestamp")
    return tx.where(ok).select(
        "to_address",
        *extra,
        F.col("block_timestamp"),
        valid_amount("value").alias("value"),
        valid_amount("gas").alias("gas"),
        utc_month("block_timestamp").alias("month"),
    )


def first_transaction_per_contract(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """For every listed contract, its earliest qualifying transaction: least by
    (block_timestamp, value, gas), then least hash."""
    q = _qualifying(tx, "hash").where(F.col("to_address").isNotNull())
    first = first_row_by(q, ["to_address"], ["block_timestamp", "value", "gas", "hash"], ["month"], contracts.select("address"))
    return first.select(F.col("to_address").alias("address"), "hash", "block_timestamp", "value", "gas", "month")


FIRST_TRANSACTION_PER_CONTRACT_SQL = f"""
SELECT address, hash, block_timestamp, value, gas, month FROM (
  SELECT to_address AS address, hash, block_timestamp, {_V} AS value, {_G} AS gas, {_M} AS month,
         row_number() OVER (PARTITION BY to_address ORDER BY block_timestamp, {_V}, {_G}, hash) AS rn
  FROM transactions
  WHERE {_QUALIFYING} AND to_address IN (SELECT address FROM contracts))
WHERE rn = 1
"""


def run_first_transaction_per_contract(spark: SparkSession, root: str) -> DataFrame:
    return first_transaction_per_contract(tables.transactions(spark, root), tables.contracts(spark, root))


def top_contracts_first_transaction(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Each listed contract represented by its earliest qualifying transaction
    (least by block_timestamp, value, gas), top ``k`` by that transaction's
    value, ties by address. This is what the gas job's top-contracts file
    holds."""
    q = _qualifying(tx).where(F.col("to_address").isNotNull())
    first = first_row_by(q, ["to_address"], ["block_timestamp", "value", "gas"], ["month"], contracts.select("address"))
    first = first.select(F.col("to_address").alias("address"), "value", "gas", "month")
    return top_k(first, k, [F.desc("value"), F.asc("address")])


TOP_CONTRACTS_FIRST_TRANSACTION_SQL = f"""
SELECT address, value, gas, month FROM (
  SELECT to_address AS address, {_V} AS value, {_G} AS gas, {_M} AS month,
         row_number() OVER (PARTITION BY to_address ORDER BY block_timestamp, {_V}, {_G}) AS rn
  FROM transactions
  WHERE {_QUALIFYING} AND to_address IN (SELECT address FROM contracts))
WHERE rn = 1 ORDER BY value DESC, address LIMIT 10
"""


def run_top_contracts_first_transaction(spark: SparkSession, root: str) -> DataFrame:
    return top_contracts_first_transaction(tables.transactions(spark, root), tables.contracts(spark, root))


def top_contracts_gas(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Total value and total gas of the ``k`` listed contracts that received
    most value (over qualifying transactions), with their first month."""
    per = _qualifying(tx).groupBy("to_address").agg(
        F.sum("value").alias("total_value"), F.sum("gas").alias("total_gas"), F.min("month").alias("first_month")
    )
    listed = restrict_to(per, "to_address", contracts, "address").select(
        F.col("to_address").alias("address"), "total_value", "total_gas", "first_month"
    )
    return top_k(listed, k, _by_value_then("address"))


TOP_CONTRACTS_GAS_SQL = f"""
SELECT to_address AS address, sum({_V}) AS total_value, sum({_G}) AS total_gas, min({_M}) AS first_month
FROM transactions
WHERE {_QUALIFYING} AND to_address IN (SELECT address FROM contracts)
GROUP BY 1 ORDER BY total_value DESC, address LIMIT 10
"""


def run_top_contracts_gas(spark: SparkSession, root: str) -> DataFrame:
    return top_contracts_gas(tables.transactions(spark, root), tables.contracts(spark, root))


# --- tokens and deployments ---------------------------------------------------------

def erc20_monthly_activity(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly transactions sent to ERC-20 token contracts: count, distinct
    senders and distinct tokens. Rows are first reduced to distinct
    (month, token, sender) with counts, so the token join sees aggregates."""
    tokens = contracts.where(F.col("is_erc20") == F.lit(True))
    per = timed(tx, "to_address", "from_address").where(F.col("to_address").isNotNull()).groupBy(
        "month", "to_address", "from_address"
    ).agg(F.count(F.lit(1)).alias("n"))
    listed = restrict_to(per, "to_address", tokens, "address")
    return listed.groupBy("month").agg(
        F.sum("n").alias("n_transactions"),
        F.countDistinct("from_address").alias("n_senders"),
        F.countDistinct("to_address").alias("n_tokens"),
    )


ERC20_MONTHLY_ACTIVITY_SQL = f"""
SELECT {_M} AS month, count(*) AS n_transactions, count(DISTINCT from_address) AS n_senders,
       count(DISTINCT to_address) AS n_tokens
FROM transactions
WHERE block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM contracts WHERE is_erc20)
GROUP BY 1
"""


def run_erc20_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return erc20_monthly_activity(tables.transactions(spark, root), tables.contracts(spark, root))


def contract_deployments_per_month(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts deployed per month, dated by their deployment block's time
    (the least timestamp among blocks rows of that number)."""
    deployments = contracts.groupBy("address", "block_number").agg(
        F.max(F.coalesce(F.col("is_erc20"), F.lit(False)).cast("int")).alias("erc20"),
        F.max(F.coalesce(F.col("is_erc721"), F.lit(False)).cast("int")).alias("erc721"),
    )
    block_time = blocks.groupBy("number").agg(F.min("timestamp").alias("ts"))
    dated = deployments.join(block_time, deployments["block_number"] == block_time["number"], "inner")
    return (
        dated.select(utc_month("ts").alias("month"), "erc20", "erc721")
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_deployments"),
            F.sum("erc20").cast("bigint").alias("n_erc20"),
            F.sum("erc721").cast("bigint").alias("n_erc721"),
        )
    )


CONTRACT_DEPLOYMENTS_PER_MONTH_SQL = f"""
WITH d AS (SELECT address, block_number, bool_or(coalesce(is_erc20, false)) AS e20,
                  bool_or(coalesce(is_erc721, false)) AS e721
           FROM contracts GROUP BY 1, 2),
b AS (SELECT number, min(timestamp) AS ts FROM blocks GROUP BY 1)
SELECT {sql_utc_month('ts')} AS month, count(*) AS n_deployments,
       count(*) FILTER (WHERE e20) AS n_erc20, count(*) FILTER (WHERE e721) AS n_erc721
FROM d JOIN b ON d.block_number = b.number
WHERE ts IS NOT NULL
GROUP BY 1
"""


def run_contract_deployments_per_month(spark: SparkSession, root: str) -> DataFrame:
    return contract_deployments_per_month(tables.contracts(spark, root), tables.blocks(spark, root))


def contract_redeployments(contracts: DataFrame) -> DataFrame:
    """Addresses deployed at two or more distinct blocks, with first and last
    block and the number of distinct bytecodes."""
    return (
        contracts.groupBy("address")
        .agg(
            F.countDistinct("block_number").alias("n_deployments"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.countDistinct("bytecode").alias("n_codes"),
        )
        .where(F.col("n_deployments") >= 2)
    )


CONTRACT_REDEPLOYMENTS_SQL = """
SELECT address, count(DISTINCT block_number) AS n_deployments, min(block_number) AS first_block,
       max(block_number) AS last_block, count(DISTINCT bytecode) AS n_codes
FROM contracts GROUP BY 1 HAVING count(DISTINCT block_number) >= 2
"""


def run_contract_redeployments(spark: SparkSession, root: str) -> DataFrame:
    return contract_redeployments(tables.contracts(spark, root))


# --- families of identical code ----------------------------------------------------

def contract_code_families(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Two or more contracts with identical latest code, named by their least
    address, with the transactions and valid value they received.

    Code is compared by its SHA-256, so no task moves or sorts bytecode, and calls
    are added up per address before they meet the contracts.
    """
    code = F.max_by(F.sha2("bytecode", 256), "block_number").alias("code")
    latest = contracts.groupBy("address").agg(code)
    value = F.when(is_amount("value"), valid_amount("value"))
    calls = tx.groupBy("to_address").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("v"))
    families = latest.join(calls, latest["address"] == calls["to_address"], "left").groupBy("code").agg(
        F.min("address").alias("family"),
        F.count(F.lit(1)).alias("n_contracts"),
        F.count("n").alias("n_called"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_transactions"),
        F.coalesce(F.sum("v"), F.lit(0).cast("decimal(38,0)")).alias("total_value"),
    )
    return families.where((F.col("n_contracts") >= 2) & F.col("code").isNotNull()).drop("code")


CONTRACT_CODE_FAMILIES_SQL = f"""
WITH l AS (SELECT address, arg_max(bytecode, block_number) AS code FROM contracts GROUP BY 1),
c AS (SELECT to_address, count(*) AS n, sum({_V}) AS v FROM transactions GROUP BY 1)
SELECT min(address) AS family, count(*) AS n_contracts, count(n) AS n_called,
       coalesce(sum(n), 0) AS n_transactions, coalesce(sum(v), 0) AS total_value
FROM l LEFT JOIN c ON address = to_address GROUP BY code HAVING count(*) >= 2
"""


def run_contract_code_families(spark: SparkSession, root: str) -> DataFrame:
    return contract_code_families(tables.transactions(spark, root), tables.contracts(spark, root))


# --- nearly identical code ----------------------------------------------------------

# Characters of a piece of code, and the share of pieces that similar codes have in common.
PIECE_LENGTH = 16
SIMILAR_PERCENT = 80

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def contract_code_similarity(contracts: DataFrame) -> DataFrame:
    """Addresses whose latest code is equal or nearly equal to another's, grouped.

    Codes are compared by their overlapping pieces of ``PIECE_LENGTH`` characters,
    whatever their case. Each distinct code is compared once, however many
    addresses share it. Pieces are compared by 64-bit hashes.
    """
    code = F.translate(F.max_by("bytecode", "block_number"), _UPPER, _LOWER)
    latest = contracts.groupBy("address").agg(code.alias("code")).where(F.col("code").isNotNull())
    latest = latest.select("address", F.sha2("code", 256).alias("id"), "code").checkpoint()
    pieces = F.regexp_extract_all("code", F.lit(f"(?s)(?=(.{{{PIECE_LENGTH}}}))"), F.lit(1))
    pieces = F.when(F.length("code") < PIECE_LENGTH, F.array("code")).otherwise(pieces)
    hashed = F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))
    codes = latest.groupBy("id").agg(F.first("code").alias("code")).select("id", hashed.alias("items")).checkpoint()
    placed = latest.select("address", "id").join(similar_groups(codes, SIMILAR_PERCENT), "id", "left")
    placed = placed.select("address", "id", F.coalesce("component", "id").alias("component")).checkpoint()
    groups = placed.groupBy("component").agg(
        F.min("address").alias("code_group"), F.count(F.lit(1)).alias("n_contracts"), F.countDistinct("id").alias("n_codes")
    )
    groups = groups.where(F.col("n_contracts") > 1).checkpoint()
    return placed.join(groups, "component").select("address", "code_group", "n_contracts", "n_codes")


def run_contract_code_similarity(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return contract_code_similarity(tables.contracts(spark, root))
