"""Data-quality plans: contract checks, conformed shapes and date diagnostics.

Each plan is a function of ``(spark, folder)``; ``*_SQL`` constants state the
same result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import format_iso_timestamp, parse_iso_timestamp, timestamp_to_text
from tillflow.operators import conform as conform_ops
from tillflow.operators import contracts
from tillflow.operators.numbering import dense_global_number
from tillflow.plans import common as C
from tillflow.plans.common import sql_fraction_ts, sql_money, sql_strict_ts, sql_too_long


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with a name or store longer than 100 characters (trailing spaces ignored)."""
    return contracts.check_length(C.feed(spark, folder))


CHECK_LENGTH_SQL = f"""
SELECT id, fetch_id, v AS violations FROM (
  SELECT id, fetch_id, list_filter([
    CASE WHEN {sql_too_long('product_name')} THEN 'product_name' END,
    CASE WHEN {sql_too_long('customer_name')} THEN 'customer_name' END,
    CASE WHEN {sql_too_long('store_location')} THEN 'store_location' END], lambda x: x IS NOT NULL) AS v
  FROM sellout_feed) WHERE len(v) > 0
"""


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Product-keyed tickets that leave sale_id, product_id or quantity_sold NULL."""
    return contracts.check_not_null(C.tickets(spark, folder))


CHECK_NOT_NULL_SQL = """
SELECT * FROM (
  SELECT sale_id, product_id, quantity_sold, sale_date, list_filter([
    CASE WHEN sale_id IS NULL THEN 'sale_id' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN quantity_sold IS NULL THEN 'quantity_sold' END], lambda x: x IS NOT NULL) AS violations
  FROM product_sales) WHERE len(violations) > 0
"""


def fit_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Feed amounts as decimal(10,2), flagging those too large to store."""
    return contracts.fit_decimal(C.feed(spark, folder))


FIT_DECIMAL_SQL = f"""
SELECT id, fetch_id, sale_amount, {sql_money('sale_amount')} AS amount,
       {sql_money('sale_amount')} IS NULL AS violation
FROM sellout_feed WHERE sale_amount IS NOT NULL
"""


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed records whose id is missing, repeated with other values, or already loaded."""
    return contracts.check_primary_key(C.feed(spark, folder), C.target(spark, folder))


CHECK_PRIMARY_KEY_SQL = """
WITH r AS (
  SELECT DISTINCT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location
  FROM sellout_feed
), rep AS (SELECT id FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
t AS (SELECT DISTINCT id FROM sellout_loaded)
SELECT id, sale_date, v AS violations FROM (
  SELECT r.id, r.sale_date, list_filter([
    CASE WHEN r.id IS NULL THEN 'null_id' END,
    CASE WHEN r.id IN (SELECT id FROM rep) THEN 'repeated_id' END,
    CASE WHEN r.id IN (SELECT id FROM t) THEN 'in_target' END], lambda x: x IS NOT NULL) AS v
  FROM r) WHERE len(v) > 0
"""


def split_quarantine(checked: DataFrame, root: str) -> tuple[str, str]:
    """Write checked rows once, partitioned by ``valid``: the clean table is
    ``<root>/valid=true`` and the quarantine with reasons ``<root>/valid=false``.

    Returns the two table paths.
    """
    checked.write.mode("errorifexists").partitionBy("valid").parquet(root)
    return f"{root}/valid=true", f"{root}/valid=false"


def sale_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every feed row and split the feed into a clean table and a quarantine with reasons.

    Returns every row's id, fetch_id, validity and reasons, read back from the two tables.
    """
    from tillflow.session import work_dir

    root = work_dir(spark, "sale-quarantine")
    split_quarantine(contracts.sale_quarantine(C.feed(spark, folder)), root)
    return spark.read.parquet(root).select("id", "fetch_id", F.col("valid").cast("boolean").alias("valid"), "reasons")


SALE_QUARANTINE_SQL = f"""
WITH rep AS (
  SELECT id FROM (SELECT DISTINCT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location
                  FROM sellout_feed WHERE id IS NOT NULL) GROUP BY id HAVING count(*) > 1
), r AS (
  SELECT id, fetch_id, list_filter([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN id IN (SELECT id FROM rep) THEN 'repeated_id' END,
    CASE WHEN sale_date IS NOT NULL AND {sql_strict_ts('sale_date')} IS NULL THEN 'sale_date' END,
    CASE WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity' END,
    CASE WHEN sale_amount IS NOT NULL AND {sql_money('sale_amount')} IS NULL THEN 'sale_amount' END,
    CASE WHEN {sql_too_long('product_name')} OR {sql_too_long('customer_name')}
              OR {sql_too_long('store_location')} THEN 'length' END], lambda x: x IS NOT NULL) AS reasons
  FROM sellout_feed
)
SELECT id, fetch_id, len(reasons) = 0 AS valid, reasons FROM r
"""


def conform_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product master in the short form, flagging missing name or price."""
    return conform_ops.conform_products(C.products(spark, folder))


CONFORM_PRODUCTS_SQL = """
SELECT printf('P%06d', product_id) AS product_id, product_name, category,
       CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price,
       list_filter([CASE WHEN product_name IS NULL THEN 'product_name' END,
                    CASE WHEN price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS violations
FROM products
"""


def conform_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows with product codes, flagging unknown products and unusable quantities."""
    return conform_ops.conform_stock(C.stock(spark, folder), C.products(spark, folder))


CONFORM_STOCK_SQL = """
SELECT printf('P%06d', s.product_id) AS product_id, s.store_location, s.stock_quantity, s.last_restock_date,
       list_filter([CASE WHEN s.product_id NOT IN (SELECT product_id FROM products) THEN 'product_id' END,
                    CASE WHEN s.stock_quantity IS NULL OR s.stock_quantity < 0 THEN 'stock_quantity' END],
                   lambda x: x IS NOT NULL) AS violations
FROM stock_levels s
"""


def conform_keyed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets in the timestamped keyed-sale shape, flagging NULL required fields."""
    return conform_ops.conform_keyed_sales(C.tickets(spark, folder))


CONFORM_KEYED_SALES_SQL = """
WITH t AS (
  SELECT sale_id, product_id,
         CAST(CASE WHEN regexp_full_match(sale_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(sale_date AS DATE) END
              AS TIMESTAMP) AS sale_date,
         CAST(quantity_sold AS DOUBLE) AS quantity
  FROM product_sales
)
SELECT *, list_filter([CASE WHEN sale_id IS NULL THEN 'sale_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
                       CASE WHEN sale_date IS NULL THEN 'sale_date' END, CASE WHEN quantity IS NULL THEN 'quantity' END],
                      lambda x: x IS NOT NULL) AS violations
FROM t
"""


def parse_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct feed sale-date text with its strict and fraction-allowing parses."""
    g = C.feed(spark, folder).groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"))
    return g.select(
        "sale_date",
        parse_iso_timestamp("sale_date").alias("strict"),
        parse_iso_timestamp("sale_date", allow_fraction=True).alias("with_fraction"),
        "rows",
    )


PARSE_SALE_DATES_SQL = f"""
SELECT sale_date, {sql_strict_ts('sale_date')} AS strict, {sql_fraction_ts('sale_date')} AS with_fraction,
       count(*) AS rows
FROM sellout_feed GROUP BY sale_date
"""


def format_sale_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each target sale time as spaced text and as ISO text with T."""
    t = C.target(spark, folder)
    return t.select("id", timestamp_to_text("sale_date").alias("spaced"), format_iso_timestamp("sale_date").alias("iso"))


FORMAT_SALE_DATES_SQL = """
SELECT id,
  CASE WHEN microsecond(sale_date) % 1000000 = 0 THEN strftime(sale_date, '%Y-%m-%d %H:%M:%S')
       ELSE rtrim(strftime(sale_date, '%Y-%m-%d %H:%M:%S.%f'), '0') END AS spaced,
  CASE WHEN microsecond(sale_date) % 1000000 = 0 THEN strftime(sale_date, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(sale_date, '%Y-%m-%dT%H:%M:%S.%f') END AS iso
FROM sellout_loaded
"""


def assign_serial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New serial ids, above the target's highest, for feed records that arrived without one.

    Records are the distinct id-less feed rows, numbered in sale order
    (parsed time, then the text and the other columns, NULLs last) without
    gaps.  Numbering is distributed (see :mod:`tillflow.operators.numbering`).
    """
    f = C.feed(spark, folder).where(F.col("id").isNull())
    cols = ["product_name", "customer_name", "sale_date", "quantity", "sale_amount", "store_location"]
    records = f.select(*cols).distinct().withColumn("_parsed", parse_iso_timestamp("sale_date"))
    order = [
        F.col("_parsed").asc_nulls_last(),
        F.col("sale_date").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
        F.col("quantity").asc_nulls_last(),
        F.col("sale_amount").asc_nulls_last(),
        F.col("store_location").asc_nulls_last(),
    ]
    start = F.coalesce(C.target(spark, folder).select(F.max("id")).scalar(), F.lit(0)) + 1
    numbered = dense_global_number(records, order, start=start, name="new_id")
    return numbered.select("new_id", *cols)


ASSIGN_SERIAL_IDS_SQL = f"""
WITH r AS (
  SELECT DISTINCT product_name, customer_name, sale_date, quantity, sale_amount, store_location
  FROM sellout_feed WHERE id IS NULL
)
SELECT (SELECT coalesce(max(id), 0) FROM sellout_loaded)
       + row_number() OVER (ORDER BY {sql_strict_ts('sale_date')} NULLS LAST, sale_date NULLS LAST,
                            product_name NULLS LAST, customer_name NULLS LAST,
                            quantity NULLS LAST, sale_amount NULLS LAST, store_location NULLS LAST)
         AS new_id,
       product_name, customer_name, sale_date, quantity, sale_amount, store_location
FROM r
"""
