"""Named relational steps of the ledger jobs, as reusable DataFrame operators.

Each is a plain DataFrame expression, so Catalyst plans it like any other:
aggregates are partial + final hash aggregates, membership is a join to
distinct keys, and labels are joined with a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import AMOUNT_TYPE
from ledgerlens.operators.aggregates import exact_mean
from ledgerlens.operators.joins import key_multiplicity, restrict_to, sized_broadcast


# --- filters and projections --------------------------------------------------------------

def filter_field_count(df: DataFrame, fields: str, n: int) -> DataFrame:
    """Rows whose split-line array ``fields`` has exactly ``n`` fields."""
    return df.where(F.size(fields) == n)


def filter_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose parsed numeric ``cols`` are all non-null (parse with
    :func:`ledgerlens.functions.amount` first)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def project_fields(df: DataFrame, fields: str, layout: dict[str, int]) -> DataFrame:
    """Named columns picked by position from a split-line array."""
    return df.select(*[F.get(F.col(fields), i).alias(name) for name, i in layout.items()])


# --- aggregates --------------------------------------------------------------------------

def count_by(df: DataFrame, keys: Sequence[str], alias: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sum_exact_by(df: DataFrame, keys: Sequence[str], col: str, alias: str = "total") -> DataFrame:
    """Exact ``decimal(38,0)`` sum per key."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast(AMOUNT_TYPE)).alias(alias))


def sum_double_by(df: DataFrame, keys: Sequence[str], col: str, alias: str = "total") -> DataFrame:
    """Floating-point sum per key (low digits depend on merge order)."""
    return df.groupBy(*keys).agg(F.sum(F.col(col).cast("double")).alias(alias))


def mean_by(df: DataFrame, keys: Sequence[str], col: str, alias: str = "mean") -> DataFrame:
    """Exact sum divided by the row count, as a double, in one aggregate."""
    return df.groupBy(*keys).agg(exact_mean(F.sum(col), F.count(F.lit(1))).alias(alias))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key."""
    return df.select(*keys).distinct()


def pivot_by(df: DataFrame, index: str, column: str, value: str, categories: Sequence[str] | None = None) -> DataFrame:
    """Long to wide: one column per category, summing repeated cells; absent
    cells are null. Pass ``categories`` to skip the discovery job.

    Column names are resolved without regard to case, so categories that
    differ only in case (``Phishing``, ``phishing``) would give ambiguous
    columns; every later one of them gets a `` (2)``, `` (3)``... suffix.
    """
    wide = df.groupBy(index).pivot(column, list(categories) if categories is not None else None).agg(F.sum(value))
    seen: dict[str, int] = {}
    names = []
    for name in wide.columns:
        n = seen.get(name.lower(), 0) + 1
        seen[name.lower()] = n
        names.append(name if n == 1 else f"{name} ({n})")
    return wide.toDF(*names)


# --- joins ---------------------------------------------------------------------------------

def join_aggregates(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One-to-one inner join of two per-key aggregates."""
    return left.join(right, key, "inner")


def filter_members(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Facts whose key is listed in ``dim``; listing a key twice changes nothing."""
    return restrict_to(facts, fact_key, dim, dim_key)


def join_with_repeats(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Facts weighted by how often ``dim`` lists their key: adds ``_multiplicity``.

    Equivalent to joining the raw list (an address listed n times yields each
    fact n times) but carries the count instead of replicating rows, so
    additive aggregates multiply by ``_multiplicity``.
    """
    mult = key_multiplicity(dim, dim_key)
    return facts.join(mult.withColumnRenamed(dim_key, "_mk"), facts[fact_key] == F.col("_mk"), "inner").drop("_mk")


def attach_labels(
    facts: DataFrame, labels: DataFrame, fact_key: str, label_key: str, small: bool | None = None
) -> DataFrame:
    """Many-to-many join tagging each fact with every label row of its key.

    The label table is broadcast when a bounded count proves it small.
    """
    lab = sized_broadcast(labels, small=small)
    return facts.join(lab, facts[fact_key] == lab[label_key], "inner")


# --- ordering ------------------------------------------------------------------------------

def sort_descending(df: DataFrame, by: str, ties: Sequence[str] = ()) -> DataFrame:
    """A global descending sort with ascending tie-breaks (a range shuffle;
    prefer :func:`ledgerlens.operators.aggregates.top_k` for the first k)."""
    return df.orderBy(F.desc(by), *[F.asc(t) for t in ties])


def limit_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-n, deterministic)."""
    return df.orderBy(*order).limit(n)


def sort_by_month(df: DataFrame, month: str = "month", *then: str) -> DataFrame:
    """Calendar order (on a date column, not on its ``MM-yy`` label)."""
    return df.orderBy(F.asc(month), *[F.asc(t) for t in then])
