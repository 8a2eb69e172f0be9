"""Typed projections of the raw transaction and block tables.

Each query selects only the columns it needs, parses amounts with the
valid-amount rule and derives UTC buckets. Because these are plain column
expressions, Catalyst prunes the Parquet scan to the referenced columns and
pushes the null checks into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import float_amount, has_calendar_time, is_amount, utc_day, utc_month, valid_amount


def valued(tx: DataFrame, *extra: str, need_time: bool = True) -> DataFrame:
    """Transactions whose value is a valid amount, with ``v`` the parsed value.

    ``need_time`` also requires a timestamp and adds ``month`` and ``day``.
    """
    cols = [*extra, valid_amount("value").alias("v")]
    rows = tx.where(is_amount("value"))
    if need_time:
        cols += [utc_month("block_timestamp").alias("month"), utc_day("block_timestamp").alias("day")]
        rows = rows.where(has_calendar_time("block_timestamp"))
    return rows.select(*cols)


def parsed_amount(df: DataFrame, col: str, alias: str, amounts: str = "exact"):
    """``(rows, column)``: the rows whose ``col`` parses and the parsed value.

    ``"exact"`` applies the valid-amount rule and yields ``decimal(38,0)``;
    ``"double"`` also accepts fractions and exponents and yields a double,
    for rankings where approximate totals are acceptable.
    """
    if amounts == "exact":
        return df.where(is_amount(col)), valid_amount(col).alias(alias)
    if amounts == "double":
        return df.where(float_amount(col).isNotNull()), float_amount(col).alias(alias)
    raise ValueError(f"amounts must be 'exact' or 'double', not {amounts!r}")


def gassed(tx: DataFrame, *extra: str) -> DataFrame:
    """Transactions whose gas and gas_price are valid amounts and that have a
    timestamp; ``g`` and ``gp`` are the parsed amounts, ``month`` the UTC month."""
    ok = is_amount("gas") & is_amount("gas_price") & has_calendar_time("block_timestamp")
    return tx.where(ok).select(
        *extra,
        valid_amount("gas").alias("g"),
        valid_amount("gas_price").alias("gp"),
        utc_month("block_timestamp").alias("month"),
    )


def timed(tx: DataFrame, *extra: str) -> DataFrame:
    """Transactions with a timestamp (amounts unchecked), with ``month``."""
    return tx.where(has_calendar_time("block_timestamp")).select(*extra, utc_month("block_timestamp").alias("month"))


def has_recipient(col: str = "to_address"):
    """``to_address`` neither null nor empty."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def distinct_blocks(blocks: DataFrame, *cols: str) -> DataFrame:
    """One row per block hash with ``cols``.

    Rows equal in hash are copies of one block, so distinct (hash, cols) has
    exactly one row per hash.
    """
    return blocks.select("hash", *cols).distinct()
