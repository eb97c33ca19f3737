"""Reports that leave the sales team: per supplier, per cohort of customers and per closed month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.functions.text import city_key, customer_key, product_key
from tillflow.operators.records import PARSED_DATE, delivery_order, with_parsed_date
from tillflow.plans import common as C
from tillflow.plans.common import sql_capital, sql_city, sql_strict_ts
from tillflow.plans.reports import CURRENT_SALES_CTE, _current, unique_products
from tillflow.plans.stock import PAIRS_SQL, stock_pairs
from tillflow.session import work_dir

SUPPLIER_REPORT = (
    "product_id bigint, store string, sales bigint, units bigint, amount double, last_sale timestamp_ntz, "
    "stock_quantity int, last_restock_date date, supplier_id bigint"
)


def supplier_rows(sales: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per product that has a supplier and store, with what was sold there and what is in stock.

    Sales are summed by product name and store before they meet the product
    master, and returns count as given.  Names that stand for several
    products, or none, and sales without a store are left out.
    """
    sold = sales.where(F.col("store_location").isNotNull()).groupBy(product_key("product_name").alias("product"), city_key("store_location").alias("store")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount"), F.max("sale_date").alias("last_sale")
    )
    sold = sold.join(unique_products(products).select("product", "product_id"), "product").drop("product")
    both = sold.join(stock_pairs(stock), ["product_id", "store"], "full")
    supplied = products.where(F.col("supplier_id").isNotNull()).select("supplier_id", "product_id")
    return both.join(supplied, "product_id").withColumn("sales", F.coalesce("sales", F.lit(0)))


def write_supplier_reports(rows: DataFrame, path: str) -> DataFrame:
    """Write each supplier's rows to its own folder ``supplier_id=<id>`` of ``path``; return all read back."""
    rows.hint("rebalance", "supplier_id").write.mode("errorifexists").partitionBy("supplier_id").parquet(path)
    return rows.sparkSession.read.schema(SUPPLIER_REPORT).parquet(path)


def supplier_sellout_reports(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """What every store sold of each supplier's products and has left, a folder per supplier."""
    rows = supplier_rows(_current(spark, folder, current), C.products(spark, folder), C.stock(spark, folder))
    return write_supplier_reports(rows, work_dir(spark, "suppliers")).select(
        "supplier_id", "product_id", "store", "sales", "units", "amount", "last_sale", "stock_quantity", "last_restock_date"
    )


SUPPLIER_SELLOUT_REPORTS_SQL = f"""
WITH {CURRENT_SALES_CTE}, {PAIRS_SQL}, s AS (
  SELECT up.product_id, {sql_city('cur.store_location')} AS store, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
         sum(sale_amount) AS amount, max(sale_date) AS last_sale
  FROM cur JOIN up ON up.product = {sql_capital('cur.product_name')} WHERE store_location IS NOT NULL GROUP BY 1, 2
)
SELECT p.supplier_id, product_id, store, coalesce(sales, 0) AS sales, units, amount, last_sale, stock_quantity, last_restock_date
FROM (SELECT * FROM s FULL JOIN pairs USING (product_id, store)) JOIN products p USING (product_id)
WHERE p.supplier_id IS NOT NULL
"""


def customer_retention(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """Per month in which customers first bought, how many of them buy in each later month.

    Sales are reduced to one row per customer and month before any window,
    so a customer has at most as many rows as there are months.
    """
    month = F.trunc(F.to_date("sale_date"), "month")
    sales = _current(spark, folder, current).where(F.col("customer_name").isNotNull())
    active = sales.select(customer_key("customer_name").alias("customer"), month.alias("month")).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer")))
    counted = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    # All customers of a cohort are active in its own month, the first.
    customers = F.first("active").over(Window.partitionBy("cohort").orderBy("month"))
    return counted.select("cohort", "month", customers.alias("customers"), "active", (F.col("active") / customers).alias("share"))


CUSTOMER_RETENTION_SQL = f"""
WITH {CURRENT_SALES_CTE}, a AS (
  SELECT DISTINCT {sql_city('customer_name')} AS customer, CAST(date_trunc('month', sale_date) AS DATE) AS month
  FROM cur WHERE customer_name IS NOT NULL
), c AS (SELECT customer, min(month) AS cohort FROM a GROUP BY 1),
n AS (SELECT cohort, count(*) AS customers FROM c GROUP BY 1)
SELECT cohort, month, customers, count(*) AS active, count(*) / customers AS share
FROM a JOIN c USING (customer) JOIN n USING (cohort) GROUP BY 1, 2, 3
"""


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per store as known when the month closed, and as known now.

    A version that is the last one delivered in some month is what every
    close saw from then until the month of the sale's next delivery.  So one
    row per sale and month of delivery tells both views, without a pass per
    close.
    """
    feed = with_parsed_date(C.feed(spark, folder).where(F.col("id").isNotNull()))
    told = feed.groupBy("id", F.trunc(F.to_date("fetched_at"), "month").alias("told")).agg(F.max(delivery_order()).alias("v"))
    versions = told.select(
        "id",
        "told",
        F.lead("told").over(Window.partitionBy("id").orderBy("told")).alias("next"),
        city_key("v.store_location").alias("store"),
        F.trunc(F.to_date(f"v.{PARSED_DATE}"), "month").alias("month"),
        F.struct("v.quantity", "v.sale_amount").alias("values"),
    ).where(F.col("month").isNotNull())
    final = F.col("next").isNull()
    closed = (F.col("told") <= F.col("month")) & (final | (F.col("month") < F.col("next")))
    views = versions.groupBy("id", "store", "month").agg(F.max(F.when(closed, F.col("values"))).alias("closed"), F.max(F.when(final, F.col("values"))).alias("final"))
    was, now = F.col("closed").isNotNull(), F.col("final").isNotNull()

    def total(view: str):
        return F.coalesce(F.sum(f"{view}.sale_amount"), F.lit(0.0)).alias(f"{view}_amount")

    return views.where(was | now).groupBy("store", "month").agg(
        F.count_if(was).alias("closed_sales"),
        total("closed"),
        F.count_if(now).alias("final_sales"),
        total("final"),
        F.count_if(now & ~was).alias("added"),
        F.count_if(was & ~now).alias("removed"),
        F.count_if(was & now & ~F.col("closed").eqNullSafe(F.col("final"))).alias("corrected"),
    )


_LAST_DELIVERED = f"""fetched_at DESC, fetch_id DESC, {sql_strict_ts('sale_date')} DESC NULLS LAST, sale_date DESC NULLS LAST,
  quantity DESC NULLS LAST, sale_amount DESC NULLS LAST, product_name DESC NULLS LAST, customer_name DESC NULLS LAST,
  store_location DESC NULLS LAST"""
MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH f AS (
  SELECT *, {sql_strict_ts('sale_date')} AS at, CAST(date_trunc('month', {sql_strict_ts('sale_date')}) AS DATE) AS month,
         {sql_city('store_location')} AS store FROM sellout_feed WHERE id IS NOT NULL
), m AS (SELECT DISTINCT month AS closing FROM f WHERE month IS NOT NULL),
c AS (
  SELECT id, store, month, quantity, sale_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY closing, id ORDER BY {_LAST_DELIVERED}) AS rn
    FROM f JOIN m ON fetched_at < closing + INTERVAL 1 MONTH) WHERE rn = 1 AND month = closing
), n AS (
  SELECT id, store, month, quantity, sale_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LAST_DELIVERED}) AS rn FROM f) WHERE rn = 1 AND month IS NOT NULL
)
SELECT coalesce(c.store, n.store) AS store, coalesce(c.month, n.month) AS month, count(c.id) AS closed_sales,
       coalesce(sum(c.sale_amount), 0) AS closed_amount, count(n.id) AS final_sales, coalesce(sum(n.sale_amount), 0) AS final_amount,
       count(*) FILTER (c.id IS NULL) AS added, count(*) FILTER (n.id IS NULL) AS removed,
       count(*) FILTER (c.id IS NOT NULL AND n.id IS NOT NULL AND (c.quantity IS DISTINCT FROM n.quantity
         OR c.sale_amount IS DISTINCT FROM n.sale_amount)) AS corrected
FROM c FULL JOIN n ON c.id = n.id AND c.month = n.month AND c.store IS NOT DISTINCT FROM n.store GROUP BY 1, 2
"""
