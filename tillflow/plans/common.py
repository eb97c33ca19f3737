"""Parameters and table access shared by the query plans.

The sell-out history these plans were written for covers calendar 2025,
with fetches running into January 2026, so reports default to an as-of day
of 2025-12-15 and the loader's 30-day lookback.  Every plan takes the as-of
day as an argument; pass ``None`` for the session's current date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.tables import read_table

AS_OF = "2025-12-15"
LOOKBACK_DAYS = 30

FEED = "sellout_feed"
TARGET = "sellout_loaded"
RESPONSES = "sellout_responses"
PRODUCTS = "products"
STOCK = "stock_levels"
TICKETS = "product_sales"
REGISTRY = "client_registry"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def target(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TARGET)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESPONSES)


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def stock(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOCK)


def tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TICKETS)


def registry(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REGISTRY)


# Builders of DuckDB expressions for the equivalent SQL kept beside each
# plan: the strict sale-time parse, the ISO parse allowing a fraction,
# rounding half away from zero on the shortest decimal text, money that fits
# decimal(10,2), and the name normal forms.


def sql_strict_ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%S') END)"
    )


def sql_fraction_ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
        f"THEN try_cast(replace({x}, 'T', ' ') AS TIMESTAMP) END)"
    )


def sql_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({x} AS DATE) END)"


def sql_cents(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE)"


def sql_money(x: str) -> str:
    r = f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,10)), 2)"
    return f"(CASE WHEN abs({r}) < 100000000 THEN CAST({r} AS DECIMAL(10,2)) END)"


def sql_collapse(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"


def sql_city(x: str) -> str:
    return f"lower({sql_collapse(x)})"


def sql_capital(x: str) -> str:
    c = sql_collapse(x)
    return f"(upper(substring({c}, 1, 1)) || lower(substring({c}, 2)))"


def sql_too_long(x: str) -> str:
    return f"coalesce(length(rtrim({x}, ' ')) > 100, false)"
