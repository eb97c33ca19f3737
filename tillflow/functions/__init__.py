"""Column expressions shared by the operators: dates, money, text and JSON."""

from tillflow.functions.dates import (
    format_iso_timestamp,
    lookback_cutoff,
    parse_iso_date,
    parse_iso_timestamp,
    parse_iso_timestamp_strict,
    timestamp_to_text,
)
from tillflow.functions.money import (
    coerce_double,
    decimal_to_double,
    money_overflow,
    round_amount,
    to_money,
)
from tillflow.functions.text import (
    capitalize,
    city_key,
    collapse_spaces,
    customer_key,
    cut,
    product_key,
    too_long,
)

__all__ = [
    "capitalize",
    "city_key",
    "coerce_double",
    "collapse_spaces",
    "customer_key",
    "cut",
    "decimal_to_double",
    "format_iso_timestamp",
    "lookback_cutoff",
    "money_overflow",
    "parse_iso_date",
    "parse_iso_timestamp",
    "parse_iso_timestamp_strict",
    "product_key",
    "round_amount",
    "timestamp_to_text",
    "to_money",
    "too_long",
]
