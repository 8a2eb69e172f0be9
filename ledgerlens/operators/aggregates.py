"""Aggregation, ranking and top-k operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import restrict_to, sized_broadcast
from ledgerlens.session import shared_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Planned as ``TakeOrderedAndProject``: each partition keeps a bounded heap
    of ``k`` rows and only those are merged, so no global sort happens. Give
    ``order`` a unique tie-break so the result is deterministic.
    """
    return df.orderBy(*order).limit(k)


def first_row_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str] = (), listed: DataFrame | None = None
) -> DataFrame:
    """One row per ``keys``: the least by ``order`` (then by ``payload``).

    Two passes, so no task sorts its rows. The first finds the least value of the
    leading order column per key, which a hash aggregate does in fixed-width
    buffers; it is stored, one row a key. The second compares whole rows, but
    only those that tie on that value. ``listed`` restricts the keys that count
    (its one column is matched with the first key). Rows whose leading column is
    null are left out.
    """
    shared_dir(df.sparkSession)
    lead = order[0]
    least = df.groupBy(*keys).agg(F.min(lead).alias("_least"))
    if listed is not None:
        least = restrict_to(least, keys[0], listed, listed.columns[0])
    least = least.select(*[F.col(k).alias(f"_{k}") for k in keys], "_least").checkpoint()
    same = F.col("_least") == F.col(lead)
    for k in keys:
        same = same & (F.col(f"_{k}") == F.col(k))
    fields = [*order, *payload]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    ties = df.join(sized_broadcast(least), same)
    return ties.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in fields])


def share_within(df: DataFrame, part: str, group: Sequence[str], alias: str = "share") -> DataFrame:
    """Add ``part / sum(part)`` within ``group`` as a double.

    Meant for already-aggregated tables (one row per group and member), where
    a group is small: a month's categories or a month's miners.
    """
    total = F.sum(F.col(part)).over(Window.partitionBy(*group))
    return df.withColumn(alias, F.when(total != 0, F.col(part).cast("double") / total.cast("double")))


def exact_mean(total: Column, count: Column) -> Column:
    """An exact decimal sum divided by a count, as a double."""
    return total.cast("double") / count.cast("double")
