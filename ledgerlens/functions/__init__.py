"""Column functions: amount parsing, UTC calendar buckets, text normalisation."""

from ledgerlens.functions.amounts import (
    AMOUNT_TYPE,
    amount,
    float_amount,
    is_amount,
    is_strict_integer,
    sql_amount,
    sql_float_amount,
    parse_number,
    strict_integer,
    valid_amount,
)
from ledgerlens.functions.calendar import (
    month_index,
    month_label,
    months_between_firsts,
    parse_month_label,
    sql_utc_day,
    sql_utc_month,
    has_calendar_time,
    utc_day,
    utc_hour_start,
    utc_month,
    utc_timestamp,
)

__all__ = [
    "AMOUNT_TYPE",
    "amount",
    "float_amount",
    "is_amount",
    "is_strict_integer",
    "month_index",
    "month_label",
    "months_between_firsts",
    "parse_month_label",
    "parse_number",
    "sql_amount",
    "sql_float_amount",
    "sql_utc_day",
    "sql_utc_month",
    "strict_integer",
    "utc_day",
    "utc_hour_start",
    "utc_month",
    "utc_timestamp",
    "valid_amount",
    "has_calendar_time",
]
