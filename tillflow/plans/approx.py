"""Approximate and sampled summaries of current sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import city_key, customer_key, product_key
from tillflow.operators import sketches
from tillflow.operators.records import current_sales
from tillflow.plans import common as C
from tillflow.plans.common import sql_capital, sql_city
from tillflow.plans.reports import CURRENT_SALES_CTE

AUDIT_SEED = 20251215


def _stores(spark, folder, current: DataFrame | None = None) -> DataFrame:
    cur = current if current is not None else current_sales(C.feed(spark, folder))
    s = cur.withColumn("store", city_key("store_location"))
    return s.where(F.col("store").isNotNull())


def approx_distinct_customers(
    spark: SparkSession, folder: str, rsd: float = 0.01, current: DataFrame | None = None
) -> DataFrame:
    """Estimated distinct customers per store and month (HyperLogLog++, relative error ``rsd``)."""
    s = _stores(spark, folder, current)
    return s.groupBy("store", F.trunc(F.to_date("sale_date"), "month").alias("month")).agg(
        F.approx_count_distinct(customer_key("customer_name"), rsd).cast("double").alias("customers")
    )


def approx_amount_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 10_000, current: DataFrame | None = None
) -> DataFrame:
    """Per store: number of amounts and estimated median and 95th percentile."""
    s = _stores(spark, folder, current).where(F.col("sale_amount").isNotNull())
    q = F.percentile_approx("sale_amount", [0.5, 0.95], accuracy)
    return s.groupBy("store").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "store", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_top_products(
    spark: SparkSession, folder: str, share: float = 0.01, current: DataFrame | None = None
) -> DataFrame:
    """Products making up at least ``share`` of current sales, with their sales count."""
    s = current if current is not None else current_sales(C.feed(spark, folder))
    hh = sketches.heavy_hitters(s, product_key("product_name"), share)
    return hh.select(F.col("item").alias("product"), F.col("n").cast("double").alias("est_sales"))


def audit_sample(
    spark: SparkSession, folder: str, k: int = 20, seed: int = AUDIT_SEED, current: DataFrame | None = None
) -> DataFrame:
    """A repeatable random sample of ``k`` current sales per store for manual audit."""
    s = _stores(spark, folder, current).select("store", "id", "sale_date")
    return sketches.sample_per_group(s, "store", "id", k, seed)


def amount_outliers(
    spark: SparkSession, folder: str, threshold: float = 5.0, current: DataFrame | None = None
) -> DataFrame:
    """Sales whose amount is more than ``threshold`` median absolute deviations from the store median."""
    s = _stores(spark, folder, current).select("id", "store", "sale_amount").where(F.col("sale_amount").isNotNull())
    # Three narrow columns of current sales feed the counts and the final join;
    # checkpointing them keeps the feed shuffle to one pass.
    s = s.checkpoint(eager=True)
    amounts = s.groupBy("store", "sale_amount").agg(F.count(F.lit(1)).alias("times"))
    deviation = F.abs(F.col("sale_amount") - F.col("median"))
    medians = sketches.exact_median(amounts, "store", "sale_amount", "median", weight="times").select("store", "median")
    deviations = amounts.join(medians, "store").withColumn("dev", deviation)
    mads = sketches.exact_median(deviations, "store", "dev", "mad", weight="times").select("store", "mad")
    # One row per store meets the sales; adaptive execution broadcasts it if its measured size allows.
    j = s.join(medians.join(mads, "store").checkpoint(eager=True), "store").withColumn("dev", deviation)
    out = j.where((F.col("mad") > 0) & (F.col("dev") > F.lit(threshold) * F.col("mad")))
    return out.select("id", "store", "sale_amount", "median", "mad")


AMOUNT_OUTLIERS_SQL = f"""
WITH {CURRENT_SALES_CTE}, s AS (
  SELECT id, {sql_city('store_location')} AS store, sale_amount FROM cur
  WHERE store_location IS NOT NULL AND sale_amount IS NOT NULL
), m AS (SELECT store, median(sale_amount) AS median FROM s GROUP BY store),
d AS (SELECT s.*, m.median, abs(s.sale_amount - m.median) AS dev FROM s JOIN m USING (store)),
md AS (SELECT store, median(dev) AS mad FROM d GROUP BY store)
SELECT d.id, d.store, d.sale_amount, d.median, md.mad
FROM d JOIN md USING (store) WHERE md.mad > 0 AND d.dev > 5 * md.mad
"""


APPROX_TOP_PRODUCTS_SQL = f"""
WITH {CURRENT_SALES_CTE}, p AS (
  SELECT {sql_capital('product_name')} AS product FROM cur WHERE product_name IS NOT NULL
)
SELECT product, CAST(count(*) AS DOUBLE) AS est_sales FROM p GROUP BY product
HAVING count(*) >= 0.01 * (SELECT count(*) FROM p)
"""
