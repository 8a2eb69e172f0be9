"""Join operators with explicit size checks.

Dimension tables (contracts, scam lists) are joined to the transaction fact
table, whose recipient column is heavily skewed: one contract can receive a
tenth or more of all rows. The operators here keep that skew out of the join:
callers aggregate the facts per key first, then join one row per key.
Broadcasts happen only behind a measured row bound; beyond it the plan falls
back to a shuffled join, which adaptive execution may still convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a narrow key table is broadcast explicitly. At a few
# hundred bytes per row this stays well inside executor memory.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the table turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged.

    ``small`` passes in a check already made on a table that bounds ``df``
    (a raw dimension table bounds every projection and distinct of it), so a
    query checks its dimension once rather than once per derived table.
    """
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df


def listed_keys(dim: DataFrame, key: str, alias: str = "_listed_key") -> DataFrame:
    """Distinct non-null values of ``dim[key]`` as a one-column table.

    Listing a key several times must not change membership tests, so repeats
    collapse here (a map-side partial aggregate, then one shuffle of keys).
    """
    return dim.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def restrict_to(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows of ``facts`` whose ``fact_key`` equals some ``dim[dim_key]`` exactly.

    Written as an inner join to the distinct keys rather than a semi join, so
    the optimizer keeps it *above* any per-key aggregate of the facts: the
    join then sees one row per key and no skew, and both sides arrive
    hash-partitioned on the key.
    """
    keys = listed_keys(dim, dim_key)
    return facts.join(keys, facts[fact_key] == keys["_listed_key"], "inner").drop("_listed_key")


def key_multiplicity(dim: DataFrame, key: str, alias: str = "_multiplicity") -> DataFrame:
    """How often each key is listed: ``(key, multiplicity)``."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
