"""Groups of similar sets, found exactly.

Two sets that share most of their items also share one of their rarest, so only
sets with a common item among those are compared. A family of near copies shares
all its items and would still give every pair; it is first joined by comparing
each set with one leader for each rare item. Afterwards only sets of different
groups are compared. A tight family thus costs little; sets that share rare items
with a large family but are similar to few of its members are still compared with
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.graph import connected_components
from ledgerlens.session import shared_dir


def _rare_items(sets: DataFrame, percent: int) -> DataFrame:
    """``id, size, item`` for the items by which a set can be found.

    Ordered by how many sets hold them, the first ``size - needed + 1`` items of two
    similar sets overlap, where ``needed`` items must be shared. Items that no
    other set holds come first and lead nowhere.
    """
    items = sets.select("id", F.size("items").alias("size"), F.explode("items").alias("item"))
    # Stored, so that adaptive execution can split an item that very many sets hold.
    shared = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).checkpoint()
    held = items.join(shared, "item").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "item"))).alias("held"))
    needed = F.ceil(F.col("size") * percent / 100)
    length = F.size("held") - needed + 1
    rare = held.where(length > 0).withColumn("held", F.slice("held", F.lit(1), length.cast("int")))
    return rare.select("id", "size", F.explode("held.item").alias("item"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("_a"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - common
    return pairs.distinct().join(left, "a").join(right, "b").where(100 * common >= percent * union).select("a", "b")


def similar_groups(sets: DataFrame, percent: int = 80) -> DataFrame:
    """``id, component`` for every set that is similar to another one.

    ``sets`` has unique ids (``id``) and arrays of distinct items (``items``). Two sets
    are similar when the items in both number at least ``percent`` percent of those
    in either. Sets that are similar, directly or through others, form a component,
    named by its least id. Null and empty sets are similar to nothing.
    """
    shared_dir(sets.sparkSession)
    sets = sets.select("id", "items").where(F.size("items") > 0)
    rare = _rare_items(sets, percent).checkpoint()
    # A random leader for each item: a set that is unlike one of its leaders is like another.
    leaders = rare.groupBy("item").agg(F.min_by(F.struct("id", "size"), F.xxhash64("id", "item")).alias("leader")).checkpoint()
    fits = lambda a, b: (100 * F.least(a, b) >= percent * F.greatest(a, b))
    led = rare.join(leaders, "item").where((F.col("id") != F.col("leader.id")) & fits(F.col("size"), F.col("leader.size")))
    pairs = led.select(F.least("leader.id", "id").alias("a"), F.greatest("leader.id", "id").alias("b"))
    links = _confirmed(pairs, sets, percent).checkpoint()
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")

    placed = rare.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component").checkpoint()
    meeting = placed.select("item", "group").distinct()
    pairs = meeting.join(meeting.withColumnRenamed("group", "other"), "item").where(F.col("group") < F.col("other"))
    first = placed.select("item", "group", F.col("id").alias("a"), F.col("size").alias("size_a"))
    second = placed.select("item", F.col("group").alias("other"), F.col("id").alias("b"), F.col("size").alias("size_b"))
    across = pairs.join(first, ["item", "group"]).join(second, ["item", "other"]).where(fits(F.col("size_a"), F.col("size_b")))
    more = _confirmed(across.select("a", "b"), sets, percent).checkpoint()
    if more.isEmpty():
        return groups
    return connected_components(links.unionByName(more), "a", "b").withColumnRenamed("node", "id")
