"""Scam income queries over the community scam list.

The scam list is a fixed-size dimension (a few thousand rows), while scam
payments are about 1.5% of transactions. Each query first keeps only
transactions paying a listed address -- a map-side filter against the
broadcast set of scam addresses when that set is proven small -- then
aggregates per address (and month), and only then joins the listing rows. The
listing join therefore sees one row per paid address, and a scam address
that is paid by a third of all transactions is no heavier than any other.

Matching is exact (case-sensitive, untrimmed) unless a query says it folds
spelling variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions import (
    has_calendar_time,
    is_amount,
    valid_amount,
    normal_address,
    normal_category,
    sql_amount,
    sql_utc_month,
    utc_month,
    utc_timestamp,
)
from ledgerlens.operators.aggregates import share_within, top_k
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import fits_broadcast, sized_broadcast
from ledgerlens.operators.relational import attach_labels, pivot_by, sort_by_month
from ledgerlens.plans.prepared import parsed_amount
from ledgerlens.session import shared_dir
from ledgerlens.sources import tables

_V = sql_amount("value")
_M = sql_utc_month("block_timestamp")


def paying(
    tx: DataFrame, addresses: DataFrame, key: str = "to_address", address_col: str = "address", small: bool | None = None
) -> DataFrame:
    """Transactions whose ``key`` is one of ``addresses[address_col]``.

    A left-semi join against the distinct addresses; broadcast when that set
    is proven small, so the filter runs inside the scan with no shuffle.
    """
    keys = addresses.select(F.col(address_col).alias("_scam_address")).where(F.col("_scam_address").isNotNull()).distinct()
    keys = sized_broadcast(keys, small=small)
    return tx.join(keys, tx[key] == keys["_scam_address"], "left_semi")


def _valued_payments(
    tx: DataFrame, scams: DataFrame, need_time: bool, *extra: str, small: bool | None = None, amounts: str = "exact"
) -> DataFrame:
    rows, v = parsed_amount(paying(tx, scams, small=small), "value", "v", amounts)
    cols = ["to_address", *extra, v]
    if need_time:
        rows = rows.where(has_calendar_time("block_timestamp"))
        cols.append(utc_month("block_timestamp").alias("month"))
    return rows.select(*cols)


# --- the scam job's two results ------------------------------------------------------

def top_scams_by_value(tx: DataFrame, scams: DataFrame, k: int = 10, amounts: str = "exact") -> DataFrame:
    """The ``k`` (id, category) scams that received most value over all their
    listed addresses. Every listing row is credited in full (rows are not
    de-duplicated). Ties by scam_id then category, as text.
    ``amounts="double"`` ranks by floating-point totals."""
    small = fits_broadcast(scams)
    per = _valued_payments(tx, scams, False, small=small, amounts=amounts).groupBy("to_address").agg(F.sum("v").alias("tv"))
    pairs = attach_labels(per, scams.select("address", "id", "category"), "to_address", "address", small)
    totals = pairs.groupBy(F.col("id").alias("scam_id"), "category").agg(F.sum("tv").alias("total_value"))
    return top_k(totals, k, [F.desc("total_value"), F.asc("scam_id"), F.asc("category")])


TOP_SCAMS_BY_VALUE_SQL = f"""
SELECT s.id AS scam_id, s.category, sum({_V}) AS total_value
FROM transactions t JOIN scams s ON t.to_address = s.address
WHERE {_V} IS NOT NULL
GROUP BY 1, 2 ORDER BY total_value DESC, scam_id, category LIMIT 10
"""


def run_top_scams_by_value(spark: SparkSession, root: str) -> DataFrame:
    return top_scams_by_value(tables.transactions(spark, root), tables.scams(spark, root))


def monthly_scam_value(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Exact scam income per month and category as written; every listing of
    the paid address is credited in full. No row cap."""
    small = fits_broadcast(scams)
    per = _valued_payments(tx, scams, True, small=small).groupBy("to_address", "month").agg(F.sum("v").alias("tv"))
    pairs = attach_labels(per, scams.select("address", "category"), "to_address", "address", small)
    return pairs.groupBy("month", "category").agg(F.sum("tv").alias("total_value"))


MONTHLY_SCAM_VALUE_SQL = f"""
SELECT {_M} AS month, s.category, sum({_V}) AS total_value
FROM transactions t JOIN scams s ON t.to_address = s.address
WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def run_monthly_scam_value(spark: SparkSession, root: str) -> DataFrame:
    return monthly_scam_value(tables.transactions(spark, root), tables.scams(spark, root))


def scam_category_share_monthly(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Each category's share of its month's scam income (null when the month's
    income sums to 0)."""
    return share_within(monthly_scam_value(tx, scams), "total_value", ["month"])


SCAM_CATEGORY_SHARE_MONTHLY_SQL = f"""
WITH m AS ({MONTHLY_SCAM_VALUE_SQL})
SELECT month, category, total_value,
       CASE WHEN sum(total_value) OVER (PARTITION BY month) <> 0
            THEN CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM m
"""


def run_scam_category_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    return scam_category_share_monthly(tables.transactions(spark, root), tables.scams(spark, root))


def scam_income_running_total(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Cumulative scam income per category, month by month. The window runs
    over the (month, category) aggregate, a few rows per category."""
    m = monthly_scam_value(tx, scams)
    w = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.withColumn("running_total", F.sum("total_value").over(w).cast("decimal(38,0)"))


SCAM_INCOME_RUNNING_TOTAL_SQL = f"""
WITH m AS ({MONTHLY_SCAM_VALUE_SQL})
SELECT month, category, total_value,
       CAST(sum(total_value) OVER (PARTITION BY category ORDER BY month) AS DECIMAL(38,0)) AS running_total
FROM m
"""


def run_scam_income_running_total(spark: SparkSession, root: str) -> DataFrame:
    return scam_income_running_total(tables.transactions(spark, root), tables.scams(spark, root))


def scam_category_matrix(monthly: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Monthly scam income as a month-by-category table in calendar order:
    one column per category, null where a month has no income of that
    category.

    Passing ``categories`` avoids the extra job Spark runs to discover the
    pivot values.
    """
    return sort_by_month(pivot_by(monthly, "month", "category", "total_value", categories))


def run_scam_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    return scam_category_matrix(monthly_scam_value(tables.transactions(spark, root), tables.scams(spark, root)))


# --- per-scam profiles --------------------------------------------------------------

def _id_addresses(scams: DataFrame, small: bool) -> DataFrame:
    return sized_broadcast(scams.select("id", "address").distinct(), small=small)


def scam_first_last_seen(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per scam id: first and last paying transaction time, count and exact
    total, each transaction counted once per id."""
    small = fits_broadcast(scams)
    ok = is_amount("value") & has_calendar_time("block_timestamp")
    rows = paying(tx, scams, small=small).where(ok).select("to_address", "block_timestamp", valid_amount("value").alias("v"))
    per = rows.groupBy("to_address").agg(
        F.min("block_timestamp").alias("t0"),
        F.max("block_timestamp").alias("t1"),
        F.count(F.lit(1)).alias("n"),
        F.sum("v").alias("tv"),
    )
    ids = _id_addresses(scams, small)
    agg = per.join(ids, per["to_address"] == ids["address"], "inner").groupBy("id").agg(
        F.min("t0").alias("t0"), F.max("t1").alias("t1"), F.sum("n").alias("n_transactions"), F.sum("tv").alias("total_value")
    )
    category = scams.groupBy("id").agg(F.min("category").alias("category"))
    return agg.join(category, "id").select(
        "id",
        "category",
        utc_timestamp("t0").alias("first_seen"),
        utc_timestamp("t1").alias("last_seen"),
        "n_transactions",
        "total_value",
    )


SCAM_FIRST_LAST_SEEN_SQL = f"""
WITH ia AS (SELECT DISTINCT id, address FROM scams),
c AS (SELECT id, min(category) AS category FROM scams GROUP BY 1)
SELECT ia.id, c.category, make_timestamp(min(block_timestamp) * 1000000) AS first_seen,
       make_timestamp(max(block_timestamp) * 1000000) AS last_seen, count(*) AS n_transactions, sum({_V}) AS total_value
FROM transactions t JOIN ia ON t.to_address = ia.address JOIN c ON c.id = ia.id
WHERE {_V} IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY ia.id, c.category
"""


def run_scam_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return scam_first_last_seen(tables.transactions(spark, root), tables.scams(spark, root))


def scam_victim_counts(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per scam id: distinct paying senders, payments, exact total and largest
    single payment; each transaction counted once per id. Payments are first
    reduced to (recipient, sender) aggregates."""
    small = fits_broadcast(scams)
    per = _valued_payments(tx, scams, False, "from_address", small=small).groupBy("to_address", "from_address").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("tv"), F.max("v").alias("mv")
    )
    ids = _id_addresses(scams, small)
    return (
        per.join(ids, per["to_address"] == ids["address"], "inner")
        .groupBy("id")
        .agg(
            F.countDistinct("from_address").alias("n_victims"),
            F.sum("n").alias("n_transactions"),
            F.sum("tv").alias("total_value"),
            F.max("mv").alias("max_value"),
        )
    )


SCAM_VICTIM_COUNTS_SQL = f"""
WITH ia AS (SELECT DISTINCT id, address FROM scams)
SELECT ia.id, count(DISTINCT from_address) AS n_victims, count(*) AS n_transactions,
       sum({_V}) AS total_value, max({_V}) AS max_value
FROM transactions t JOIN ia ON t.to_address = ia.address
WHERE {_V} IS NOT NULL
GROUP BY 1
"""


def run_scam_victim_counts(spark: SparkSession, root: str) -> DataFrame:
    return scam_victim_counts(tables.transactions(spark, root), tables.scams(spark, root))


def scam_status_income(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Scam income per listed status (null status is its own group): each
    transaction counts once per distinct status listing its recipient;
    ``n_scams`` counts distinct ids among the matching listings."""
    small = fits_broadcast(scams)
    per = _valued_payments(tx, scams, False, small=small).groupBy("to_address").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("tv")
    )
    statuses = sized_broadcast(scams.select("address", "status", "id"), small=small)
    joined = per.join(statuses, per["to_address"] == statuses["address"], "inner")
    per_status_address = joined.groupBy("status", "to_address").agg(
        F.max("n").alias("n"), F.max("tv").alias("tv"), F.collect_set("id").alias("ids")
    )
    # An address's income stays with the first scam that lists it, so ids can be counted apart.
    listings = per_status_address.select("status", "n", "tv", F.posexplode_outer("ids").alias("at", "id"))
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    return listings.groupBy("status").agg(
        F.sum(F.when(first, F.col("n"))).alias("n_transactions"),
        F.sum(F.when(first, F.col("tv"))).alias("total_value"),
        F.countDistinct("id").alias("n_scams"),
    )


SCAM_STATUS_INCOME_SQL = f"""
WITH paid AS (SELECT to_address, count(*) AS n, sum({_V}) AS tv FROM transactions
              WHERE {_V} IS NOT NULL GROUP BY 1),
st AS (SELECT DISTINCT address, status FROM scams),
inc AS (SELECT status, sum(n)::BIGINT AS n_transactions, sum(tv) AS total_value
        FROM paid JOIN st ON paid.to_address = st.address GROUP BY 1),
ns AS (SELECT status, count(DISTINCT id) AS n_scams FROM scams
       WHERE address IN (SELECT to_address FROM paid) GROUP BY 1)
SELECT inc.status, n_transactions, total_value, n_scams
FROM inc JOIN ns ON inc.status IS NOT DISTINCT FROM ns.status
"""


def run_scam_status_income(spark: SparkSession, root: str) -> DataFrame:
    return scam_status_income(tables.transactions(spark, root), tables.scams(spark, root))


# --- spelling variants -----------------------------------------------------------------

def normalised_scam_category_income(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Scam income by normalised category, with case, surrounding white space
    and colon/space runs folded in categories, and case and white space folded
    in addresses. A transaction counts once per normalised category listing
    its normalised recipient; ``n_scams`` counts the ids carrying that
    category."""
    norm = scams.select(
        "id", normal_category("category").alias("category"), normal_address("address").alias("address")
    )
    small = fits_broadcast(scams)
    listing = sized_broadcast(norm.select("address", "category").distinct(), small=small)
    rows = tx.where(is_amount("value")).select(
        normal_address("to_address").alias("to_address"), valid_amount("value").alias("v")
    )
    rows = paying(rows, listing, small=small)
    per = rows.groupBy("to_address").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("tv"))
    income = (
        per.join(listing, per["to_address"] == listing["address"], "inner")
        .groupBy("category")
        .agg(F.sum("n").alias("n_transactions"), F.sum("tv").alias("total_value"))
    )
    n_scams = norm.groupBy("category").agg(F.countDistinct("id").alias("n_scams"))
    return income.join(n_scams, "category").select("category", "n_scams", "n_transactions", "total_value")


_NORM_ADDR = "lower(trim(address, ' \t\n\r\f\v'))"
_NORM_CAT = "regexp_replace(lower(trim(category, ' \t\n\r\f\v')), '[: ]+', ' ', 'g')"

NORMALISED_SCAM_CATEGORY_INCOME_SQL = f"""
WITH n AS (SELECT id, {_NORM_CAT} AS category, {_NORM_ADDR} AS address FROM scams),
l AS (SELECT DISTINCT address, category FROM n),
t AS (SELECT lower(trim(to_address, ' \t\n\r\f\v')) AS to_address, {_V} AS v FROM transactions WHERE {_V} IS NOT NULL),
inc AS (SELECT category, count(*) AS n_transactions, sum(v) AS total_value
        FROM t JOIN l ON t.to_address = l.address GROUP BY 1),
ns AS (SELECT category, count(DISTINCT id) AS n_scams FROM n GROUP BY 1)
SELECT inc.category, n_scams, n_transactions, total_value FROM inc JOIN ns USING (category)
"""


def run_normalised_scam_category_income(spark: SparkSession, root: str) -> DataFrame:
    return normalised_scam_category_income(tables.transactions(spark, root), tables.scams(spark, root))


def shared_scam_addresses(scams: DataFrame) -> DataFrame:
    """Normalised addresses listed under two or more distinct scam ids, with
    the sorted ids and the sorted distinct categories as written."""
    norm = scams.select("id", "category", normal_address("address").alias("address"))
    return (
        norm.groupBy("address")
        .agg(
            F.countDistinct("id").alias("n_scams"),
            F.sort_array(F.collect_set("id")).alias("ids"),
            F.sort_array(F.collect_set("category")).alias("categories"),
        )
        .where(F.col("n_scams") >= 2)
    )


SHARED_SCAM_ADDRESSES_SQL = f"""
SELECT {_NORM_ADDR} AS address, count(DISTINCT id) AS n_scams, list_sort(list(DISTINCT id)) AS ids,
       list_sort(list(DISTINCT category)) AS categories
FROM scams GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


def run_shared_scam_addresses(spark: SparkSession, root: str) -> DataFrame:
    return shared_scam_addresses(tables.scams(spark, root))


def scam_case_mismatch_report(scams: DataFrame, tx: DataFrame) -> DataFrame:
    """Listings whose address matches transactions only after trimming and
    lower-casing: no recipient equals the address as written, and some equal
    its normal form. Only recipients that are one of those forms are
    counted, after a broadcast semi-filter, in one pass over the table."""
    cand = (
        scams.select("id", "address")
        .distinct()
        .withColumn("normal_address", normal_address("address"))
        .where(F.col("address") != F.col("normal_address"))
    )
    both = F.array(
        F.struct(F.lit("exact").alias("form"), F.col("address").alias("key")),
        F.struct(F.lit("normal").alias("form"), F.col("normal_address").alias("key")),
    )
    forms = cand.select("id", "address", "normal_address", F.explode(both).alias("f")).select(
        "id", "address", "normal_address", "f.*"
    )
    small = fits_broadcast(scams)
    counts = paying(tx.select("to_address"), forms, address_col="key", small=small).groupBy("to_address").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = forms.join(sized_broadcast(counts, small=small), forms["key"] == counts["to_address"], "left")
    per = joined.groupBy("id", "address", "normal_address").agg(
        F.max(F.when(F.col("form") == "exact", F.col("n"))).alias("_n_exact"),
        F.max(F.when(F.col("form") == "normal", F.col("n"))).alias("n_transactions"),
    )
    return per.where(F.col("_n_exact").isNull() & F.col("n_transactions").isNotNull()).select(
        "id", "address", "normal_address", "n_transactions"
    )


SCAM_CASE_MISMATCH_REPORT_SQL = f"""
WITH c AS (SELECT DISTINCT id, address, lower(trim(address, ' \t\n\r\f\v')) AS normal_address FROM scams),
t AS (SELECT to_address, count(*) AS n FROM transactions GROUP BY 1)
SELECT c.id, c.address, c.normal_address, t.n AS n_transactions
FROM c JOIN t ON t.to_address = c.normal_address
WHERE c.address <> c.normal_address AND c.address NOT IN (SELECT to_address FROM t WHERE to_address IS NOT NULL)
"""


def run_scam_case_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return scam_case_mismatch_report(tables.scams(spark, root), tables.transactions(spark, root))


# --- campaigns -----------------------------------------------------------------------

def scam_campaigns(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Scams that share an address or a site name, directly or through others,
    with their joint income and victims.

    A campaign is a connected component of scam ids, addresses and names, named
    by its least id. Addresses and names are compared trimmed and in lower case.
    """
    shared_dir(scams.sparkSession)
    # The leading digit keeps the three kinds apart and an id least in its component.
    scam = F.concat(F.lit("0"), "id")
    traits = [F.concat(F.lit(kind), F.nullif(normal_address(c), F.lit(""))) for kind, c in (("1", "address"), ("2", "name"))]
    edges = scams.select(scam.alias("src"), F.explode(F.array(scam, *traits)).alias("dst")).distinct()
    found = connected_components(edges).select(
        F.substring("node", 1, 1).alias("kind"), F.expr("substring(node, 2)").alias("key"), F.expr("substring(component, 2)").alias("campaign")
    ).checkpoint()
    members = found.groupBy("campaign").agg(
        F.count_if(F.col("kind") == "0").alias("n_scams"), F.count_if(F.col("kind") == "1").alias("n_addresses")
    )
    addresses = sized_broadcast(found.where("kind = '1'").select("key", F.col("campaign").alias("_paid")))
    payments = tx.where(is_amount("value")).select(
        normal_address("to_address").alias("key"), "from_address", valid_amount("value").alias("v")
    )
    income = (
        payments.join(addresses, "key")
        .groupBy("_paid", "from_address")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"))
        .groupBy("_paid")
        .agg(F.sum("n").alias("n_transactions"), F.count("from_address").alias("n_victims"), F.sum("v").alias("total_value"))
    )
    return members.join(income, members["campaign"] == income["_paid"], "left").drop("_paid").fillna(
        0, ["n_transactions", "n_victims"]
    ).withColumn("total_value", F.coalesce("total_value", F.lit(0).cast("decimal(38,0)")))


def _sql_folded(column: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"nullif(translate(trim({column}, ' \t\n\r\f\v'), '{upper}', '{upper.lower()}'), '')"


SCAM_CAMPAIGNS_SQL = f"""
WITH RECURSIVE s AS (SELECT DISTINCT id, {_sql_folded("address")} AS a, {_sql_folded("name")} AS n FROM scams),
e AS (SELECT DISTINCT x.id AS p, y.id AS q FROM s x JOIN s y ON x.a = y.a
      UNION SELECT DISTINCT x.id, y.id FROM s x JOIN s y ON x.n = y.n
      UNION SELECT id, id FROM s),
r(id, other) AS (SELECT p, q FROM e UNION SELECT r.id, e.q FROM r JOIN e ON e.p = r.other),
k AS (SELECT id, min(other) AS campaign FROM r GROUP BY 1),
a AS (SELECT DISTINCT campaign, a FROM s JOIN k USING (id) WHERE a IS NOT NULL),
i AS (SELECT campaign, count(*) AS n, count(DISTINCT from_address) AS victims, sum({_V}) AS v
      FROM transactions JOIN a ON {_sql_folded("to_address")} = a.a WHERE {_V} IS NOT NULL GROUP BY 1)
SELECT campaign, count(*) AS n_scams, (SELECT count(*) FROM a WHERE a.campaign = k.campaign) AS n_addresses,
       coalesce(any_value(i.n), 0) AS n_transactions, coalesce(any_value(victims), 0) AS n_victims,
       coalesce(any_value(i.v), 0) AS total_value
FROM k LEFT JOIN i USING (campaign) GROUP BY campaign
"""


def run_scam_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return scam_campaigns(tables.transactions(spark, root), tables.scams(spark, root))
