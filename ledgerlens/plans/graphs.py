"""Graph views of value transfers: PageRank, wallet components and how far
scam proceeds travel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import is_amount, valid_amount
from ledgerlens.operators.communities import communities
from ledgerlens.operators.graph import connected_components, core_numbers, pagerank, reach_within
from ledgerlens.plans.prepared import has_recipient
from ledgerlens.plans.transfers import value_transfers
from ledgerlens.session import shared_dir
from ledgerlens.sources import tables

REACH_HOPS = 3


def transfer_edges(tx: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs of positive valid-value transfers to
    a non-empty recipient."""
    return (
        tx.where(has_recipient() & is_amount("value"))
        .select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"), valid_amount("value").alias("v"))
        .where(F.col("v") > 0)
        .select("src", "dst")
        .distinct()
    )


def transfer_graph_pagerank(tx: DataFrame) -> DataFrame:
    """PageRank of every address in the value-transfer graph (no self loops;
    repeated transfers add nothing)."""
    edges = transfer_edges(tx).where(F.col("src") != F.col("dst"))
    return pagerank(edges).select(F.col("node").alias("address"), "rank")


def run_transfer_graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return transfer_graph_pagerank(tables.transactions(spark, root))


def transfer_core_numbers(tx: DataFrame) -> DataFrame:
    """How deep each address sits in the network of value transfers: its number of
    partners and its core number."""
    found = core_numbers(value_transfers(tx), "from_address", "to_address")
    return found.select(F.col("node").alias("address"), F.col("degree").alias("n_partners"), F.col("core").cast("int").alias("core"))


def run_transfer_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    return transfer_core_numbers(tables.transactions(spark, root))


def transfer_communities(tx: DataFrame) -> DataFrame:
    """Groups of addresses that mostly pay each other: each address with its
    community's least address and size. Every transfer between two addresses counts."""
    found = communities(value_transfers(tx), "from_address", "to_address").checkpoint()
    sizes = found.groupBy("community").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return found.join(sizes, "community").select(F.col("node").alias("address"), "community", "size")


def run_transfer_communities(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return transfer_communities(tables.transactions(spark, root))


def wallet_components(tx: DataFrame) -> DataFrame:
    """Addresses connected, directly or indirectly, by any transaction: each
    address with its component's least address and the component's size."""
    rows = tx.select(F.col("from_address").alias("src"), F.when(has_recipient(), F.col("to_address")).alias("dst"))
    edges = rows.where(F.col("dst").isNotNull()).distinct()
    loners = rows.where(F.col("dst").isNull()).select("src", F.col("src").alias("dst"))
    labels = connected_components(edges.unionByName(loners).distinct(), "src", "dst")
    # Stored sizes let adaptive execution split the giant component in the join.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "component").select(F.col("node").alias("address"), "component", "size")


def run_wallet_components(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return wallet_components(tables.transactions(spark, root))


def scam_fund_reach(tx: DataFrame, scams: DataFrame, max_hops: int = REACH_HOPS) -> DataFrame:
    """Addresses reached by value flowing out of listed scam addresses within
    ``max_hops`` transfers, with the hop count and the least nearest seed."""
    seeds = scams.select(F.col("address").alias("node")).where(F.col("node").isNotNull()).distinct()
    reached = reach_within(transfer_edges(tx), seeds, max_hops)
    return reached.select(F.col("node").alias("address"), F.col("hops").cast("int").alias("hops"), "nearest_seed")


def run_scam_fund_reach(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return scam_fund_reach(tables.transactions(spark, root), tables.scams(spark, root))


_EDGES_SQL = """
SELECT DISTINCT from_address AS src, to_address AS dst FROM transactions
WHERE to_address IS NOT NULL AND to_address <> ''
  AND regexp_full_match(trim(value), '[+-]?[0-9]{1,38}') AND CAST(trim(value) AS DECIMAL(38,0)) > 0
"""

SCAM_FUND_REACH_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
s AS (SELECT DISTINCT address AS node FROM scams WHERE address IS NOT NULL),
walk(node, hops, seed) AS (
  SELECT node, 0, node FROM s
  UNION
  SELECT e.dst, w.hops + 1, w.seed FROM walk w JOIN e ON e.src = w.node WHERE w.hops < 3),
best AS (SELECT node, min(hops) AS hops FROM walk GROUP BY 1)
SELECT b.node AS address, CAST(b.hops AS INTEGER) AS hops, min(w.seed) AS nearest_seed
FROM best b JOIN walk w ON w.node = b.node AND w.hops = b.hops
GROUP BY 1, 2
"""
