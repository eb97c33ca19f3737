"""Product-keyed tables: the product master, stock and sale tickets, published and joined."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_iso_date
from tillflow.operators import conform, incremental as inc
from tillflow.plans import common as C
from tillflow.plans.common import sql_city, sql_date, sql_money
from tillflow.plans.stock import stock_pairs
from tillflow.schemas import KEYED_SALE_SCHEMA
from tillflow.session import work_dir
from tillflow.sinks.target import ParquetTarget

TICKET = inc.Entity(
    tuple(KEYED_SALE_SCHEMA.fieldNames()), "sale_id", "sale_date", inc.required("product_id", "sale_date", "quantity")
)


def publish_product_tables(spark: SparkSession, folder: str, path: str) -> None:
    """Write ``products``, ``stock`` and ``tickets`` under ``path`` in their published forms.

    Stock is one quantity per product: the sum over its stores, each in its
    latest count.  Tickets whose id stands for different rows are left out.
    """
    conform.full_products(C.products(spark, folder)).write.parquet(f"{path}/products")
    conform.product_stock(stock_pairs(C.stock(spark, folder))).write.parquet(f"{path}/stock")
    conform.text_dated_tickets(C.tickets(spark, folder)).write.parquet(f"{path}/tickets")


def product_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per product its master data, total stock and ticket sales, joined from the published tables."""
    path = work_dir(spark, "products")
    publish_product_tables(spark, folder, path)
    sold = spark.read.parquet(f"{path}/tickets").groupBy(F.col("product_id").alias("code")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("quantity_sold").alias("units"),
        F.max(parse_iso_date("sale_date")).alias("last_sale"),
    )
    stock = spark.read.parquet(f"{path}/stock").select(F.col("product_id").alias("code"), F.col("quantity").alias("stock"))
    products = spark.read.parquet(f"{path}/products").withColumn("code", conform.product_code("product_id"))
    return products.join(stock, "code", "left").join(sold, "code", "left").select(
        "product_id",
        "product_name",
        "category",
        "price",
        "supplier_id",
        "description",
        "stock",
        F.coalesce("tickets", F.lit(0)).alias("tickets"),
        F.coalesce("units", F.lit(0)).alias("units"),
        "last_sale",
    )


PRODUCT_OVERVIEW_SQL = f"""
WITH pairs AS (
  SELECT product_id, stock_quantity,
         row_number() OVER (PARTITION BY product_id, {sql_city('store_location')}
                            ORDER BY last_restock_date DESC NULLS LAST, stock_quantity DESC NULLS LAST) AS rn
  FROM stock_levels WHERE store_location IS NOT NULL
), st AS (SELECT product_id, CAST(sum(stock_quantity) AS BIGINT) AS stock FROM pairs WHERE rn = 1 GROUP BY 1),
d AS (SELECT DISTINCT * FROM product_sales),
t AS (
  SELECT upper(trim(product_id)) AS code, count(*) AS tickets, CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS units,
         max({sql_date('sale_date')}) AS last_sale
  FROM d WHERE sale_id IN (SELECT sale_id FROM d GROUP BY 1 HAVING count(*) = 1) GROUP BY 1
)
SELECT p.product_id, product_name, category, {sql_money('price')} AS price, supplier_id, description, stock,
       coalesce(tickets, 0) AS tickets, coalesce(units, 0) AS units, last_sale
FROM products p LEFT JOIN st USING (product_id)
LEFT JOIN t ON t.code = printf('P%06d', p.product_id)
"""


def load_tickets(spark: SparkSession, tickets: DataFrame, target, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS,
                 quarantine_root: str | None = None):
    """Append the tickets newer than the target's mark; those with a NULL field or a key in doubt are rejected."""
    loader = inc.IncrementalLoader(spark, target, as_of, lookback_days, quarantine_root, TICKET)
    return loader.load(conform.conform_keyed_sales(tickets).select(*TICKET.columns), date_parsed=True)


FIRST_RUN_UNTIL = _dt.date(2025, 12, 1)


def ticket_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets appended to an empty target by two runs: all before December, then whatever is newer."""
    target = ParquetTarget(spark, work_dir(spark, "tickets"), KEYED_SALE_SCHEMA)
    tickets = C.tickets(spark, folder)
    offers = [tickets.where(parse_iso_date("sale_date") < F.lit(FIRST_RUN_UNTIL)), tickets]
    runs = [load_tickets(spark, offer, target, quarantine_root=f"{target.root}_quarantine") for offer in offers]
    first, second = (target.read_batch(r.batch).withColumn("run", F.lit(n)) for n, r in enumerate(runs, 1))
    return first.unionByName(second)


def _accepted(run: int) -> str:
    return f"""SELECT *, {run} AS run FROM d{run}
  WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL
    AND sale_id IN (SELECT sale_id FROM d{run} GROUP BY 1 HAVING count(*) = 1)"""


TICKET_INCREMENTAL_LOAD_SQL = f"""
WITH t AS (
  SELECT DISTINCT sale_id, product_id, CAST({sql_date('sale_date')} AS TIMESTAMP) AS sale_date,
         CAST(quantity_sold AS DOUBLE) AS quantity FROM product_sales
), d1 AS (SELECT * FROM t WHERE sale_date < TIMESTAMP '{FIRST_RUN_UNTIL}'),
a1 AS ({_accepted(1)}),
mark AS (SELECT max(sale_date) AS m FROM a1 WHERE sale_date >= TIMESTAMP '{C.AS_OF}' - INTERVAL {C.LOOKBACK_DAYS} DAY),
d2 AS (SELECT t.* FROM t, mark WHERE m IS NULL OR sale_date > m)
SELECT * FROM a1 UNION ALL {_accepted(2)} AND sale_id NOT IN (SELECT sale_id FROM a1)
"""
