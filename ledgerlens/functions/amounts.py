"""Amount parsing.

Ledger amounts (value, gas, gas_price, block size, ...) arrive as raw text in
wei and can exceed 64 bits. A *valid amount* is text that, once the spaces
around it are trimmed, is an optional sign followed by 1 to 38 decimal digits.
Everything else -- empty text, fractions, exponents, ``NaN``, ``1_000``, hex,
units, 39+ digits -- is invalid and parses to NULL.

Valid amounts are typed ``decimal(38,0)`` so sums stay exact; a double would
lose the low digits of any wei amount above 2**53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_column

AMOUNT_TYPE = "decimal(38,0)"

# Optional sign and 1 to 38 decimal digits, matched against the trimmed text.
# \z is the very end; $ would also match before a final line break.
AMOUNT_PATTERN = r"^[+-]?[0-9]{1,38}\z"

# The same rule in DuckDB dialect, used by the SQL cross-checks of the queries.
SQL_AMOUNT_PATTERN = "[+-]?[0-9]{1,38}"


def is_amount(text) -> Column:
    """True when ``text`` is a valid amount, false otherwise (never NULL)."""
    trimmed = F.trim(as_column(text))
    return F.coalesce(trimmed.rlike(AMOUNT_PATTERN), F.lit(False))


def amount(text) -> Column:
    """Parse a valid amount to ``decimal(38,0)``; NULL for anything else.

    The regular expression guards the cast, because a plain cast would round
    ``1.5`` to 2 and accept forms the ledger rules reject.
    """
    trimmed = F.trim(as_column(text))
    return F.when(trimmed.rlike(AMOUNT_PATTERN), trimmed.try_cast(AMOUNT_TYPE))


# A finite decimal number with optional fraction and exponent, as the
# floating-point ranking paths of the original jobs accept it.
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def float_amount(text) -> Column:
    """Parse an amount as a double, accepting fractions and exponents.

    For rankings where approximate totals are acceptable; NaN, infinities,
    underscores and other text give NULL. Exact queries use :func:`amount`.
    """
    trimmed = F.trim(as_column(text))
    return F.when(trimmed.rlike(FLOAT_PATTERN), trimmed.try_cast("double"))


def parse_number(text, amounts: str = "exact") -> Column:
    """Parse amount text: ``"exact"`` gives ``decimal(38,0)`` by the
    valid-amount rule, ``"double"`` accepts fractions and exponents."""
    if amounts == "exact":
        return amount(text)
    if amounts == "double":
        return float_amount(text)
    raise ValueError(f"amounts must be 'exact' or 'double', not {amounts!r}")


def valid_amount(text) -> Column:
    """Parse text already known to be a valid amount (filter on
    :func:`is_amount` first). Skipping the second pattern match matters on a
    fact table: the filter and the projection would otherwise both run it."""
    return F.trim(as_column(text)).try_cast(AMOUNT_TYPE)


def sql_amount(column: str) -> str:
    """DuckDB expression parsing ``column`` by the valid-amount rule."""
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '{SQL_AMOUNT_PATTERN}') "
        f"THEN CAST(trim({column}) AS DECIMAL(38,0)) END"
    )


def sql_float_amount(column: str) -> str:
    """DuckDB expression parsing ``column`` as :func:`float_amount` does."""
    pattern = FLOAT_PATTERN.removeprefix("^").removesuffix(r"\z")
    return f"CASE WHEN regexp_full_match(trim({column}), '{pattern}') THEN TRY_CAST(trim({column}) AS DOUBLE) END"


def strict_integer(text) -> Column:
    """Parse an export-line integer: optional minus sign and 1 to 18 digits.

    Returns ``bigint`` or NULL. Used for the integer fields of delivered CSV
    lines, where 18 digits always fit in 64 bits.
    """
    c = as_column(text)
    return F.when(c.rlike(r"^-?[0-9]{1,18}\z"), c.try_cast("bigint"))


def is_strict_integer(text) -> Column:
    c = as_column(text)
    return F.coalesce(c.rlike(r"^-?[0-9]{1,18}\z"), F.lit(False))
