"""Stock plans: recorded stock against what the feed says was sold.

Stock pairs are (product, store city) rows of the stock table; when a pair
is recorded twice the row with the latest restock (then the larger count)
wins.  Sales are reduced to one row per product, store and day before they
meet the pairs, so the join sees aggregated rows only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import city_key, product_key
from tillflow.operators.records import current_sales
from tillflow.plans import common as C
from tillflow.plans.common import sql_capital, sql_city
from tillflow.plans.reports import CURRENT_SALES_CTE, unique_products


def stock_pairs(stock: DataFrame) -> DataFrame:
    """One row per (product_id, store): latest restock wins, then the larger count."""
    s = stock.where(F.col("store_location").isNotNull()).withColumn("store", city_key("store_location"))
    best = F.max(F.struct("last_restock_date", "stock_quantity")).alias("b")
    return s.groupBy("product_id", "store").agg(best).select(
        "product_id",
        "store",
        F.col("b.stock_quantity").alias("stock_quantity"),
        F.col("b.last_restock_date").alias("last_restock_date"),
    )


def daily_product_sales(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Current sales summed per product, store and day, for names that match a unique product."""
    keys = [product_key("product_name").alias("product"), city_key("store_location").alias("store")]
    daily = current_sales(feed).groupBy(*keys, F.to_date("sale_date").alias("day")).agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("sales")
    )
    return daily.join(unique_products(products).select("product", "product_id"), "product").drop("product")


PAIRS_SQL = f"""
pairs AS (
  SELECT product_id, store, stock_quantity, last_restock_date FROM (
    SELECT product_id, {sql_city('store_location')} AS store, stock_quantity, last_restock_date,
           row_number() OVER (PARTITION BY product_id, {sql_city('store_location')}
                              ORDER BY last_restock_date DESC NULLS LAST, stock_quantity DESC NULLS LAST) AS rn
    FROM stock_levels WHERE store_location IS NOT NULL) WHERE rn = 1
), up AS (
  SELECT {sql_capital('product_name')} AS product, min(product_id) AS product_id
  FROM products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), ds AS (
  SELECT up.product_id, {sql_city('cur.store_location')} AS store, CAST(cur.sale_date AS DATE) AS day,
         sum(quantity) AS units, count(*) AS sales
  FROM cur JOIN up ON up.product = {sql_capital('cur.product_name')} GROUP BY 1, 2, 3
)"""


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's recorded stock, the units sold there since its last restock, and the rest."""
    pairs = stock_pairs(C.stock(spark, folder))
    sold = daily_product_sales(C.feed(spark, folder), C.products(spark, folder))
    j = pairs.alias("p").join(
        sold.alias("s"),
        (F.col("p.product_id") == F.col("s.product_id"))
        & (F.col("p.store") == F.col("s.store"))
        & (F.col("p.last_restock_date").isNull() | (F.col("s.day") >= F.col("p.last_restock_date"))),
        "left",
    )
    g = j.groupBy("p.product_id", "p.store", "p.stock_quantity", "p.last_restock_date").agg(
        F.coalesce(F.sum("s.units"), F.lit(0)).cast("bigint").alias("sold")
    )
    return g.select(
        "product_id",
        "store",
        "stock_quantity",
        "last_restock_date",
        "sold",
        (F.col("stock_quantity") - F.col("sold")).alias("remaining"),
    )


STOCK_RECONCILIATION_SQL = f"""
WITH {CURRENT_SALES_CTE}, {PAIRS_SQL}
SELECT p.product_id, p.store, p.stock_quantity, p.last_restock_date,
       CAST(coalesce(sum(ds.units), 0) AS BIGINT) AS sold,
       p.stock_quantity - CAST(coalesce(sum(ds.units), 0) AS BIGINT) AS remaining
FROM pairs p LEFT JOIN ds ON ds.product_id = p.product_id AND ds.store = p.store
     AND (p.last_restock_date IS NULL OR ds.day >= p.last_restock_date)
GROUP BY 1, 2, 3, 4
"""


def _day(as_of, delta_days: int) -> _dt.date:
    return _dt.date.fromisoformat(str(as_of)) + _dt.timedelta(days=delta_days)


def restock_overdue(spark: SparkSession, folder: str, as_of=C.AS_OF, stale_days: int = 60, window_days: int = 30):
    """Pairs still selling in the last ``window_days`` whose last restock is over ``stale_days`` old."""
    pairs = stock_pairs(C.stock(spark, folder))
    sold = daily_product_sales(C.feed(spark, folder), C.products(spark, folder))
    as_of_day = _dt.date.fromisoformat(str(as_of))
    recent = sold.where(F.col("day").between(F.lit(_day(as_of, -window_days)), F.lit(_day(as_of, -1))))
    recent = recent.groupBy("product_id", "store").agg(F.sum("units").alias("recent_units"))
    stale = pairs.where(
        F.col("last_restock_date").isNull() | (F.col("last_restock_date") < F.lit(_day(as_of, -stale_days)))
    )
    j = stale.join(recent, ["product_id", "store"])
    return j.select(
        "product_id",
        "store",
        "last_restock_date",
        F.datediff(F.lit(as_of_day), F.col("last_restock_date")).alias("days_since"),
        "recent_units",
    )


RESTOCK_OVERDUE_SQL = f"""
WITH {CURRENT_SALES_CTE}, {PAIRS_SQL}, r AS (
  SELECT product_id, store, sum(units) AS recent_units FROM ds
  WHERE day BETWEEN DATE '{C.AS_OF}' - 30 AND DATE '{C.AS_OF}' - 1 GROUP BY 1, 2
)
SELECT p.product_id, p.store, p.last_restock_date,
       CAST(DATE '{C.AS_OF}' - p.last_restock_date AS INTEGER) AS days_since, r.recent_units
FROM pairs p JOIN r USING (product_id, store)
WHERE p.last_restock_date IS NULL OR p.last_restock_date < DATE '{C.AS_OF}' - 60
"""


def stock_cover_days(spark: SparkSession, folder: str, as_of=C.AS_OF, rate_days: int = 28) -> DataFrame:
    """Days of stock cover per pair at the selling rate of the last ``rate_days`` days."""
    pairs = stock_pairs(C.stock(spark, folder))
    sold = daily_product_sales(C.feed(spark, folder), C.products(spark, folder))
    recent = sold.where(F.col("day").between(F.lit(_day(as_of, -rate_days)), F.lit(_day(as_of, -1))))
    recent = recent.groupBy("product_id", "store").agg(F.sum("units").alias("units"))
    j = pairs.join(recent, ["product_id", "store"], "left")
    rate = F.coalesce(F.col("units"), F.lit(0)).cast("double") / F.lit(float(rate_days))
    j = j.withColumn("rate", rate)
    cover = F.when((F.col("rate") > 0) & F.col("stock_quantity").isNotNull(), F.col("stock_quantity") / F.col("rate"))
    return j.select("product_id", "store", "stock_quantity", "rate", cover.alias("cover_days"))


STOCK_COVER_DAYS_SQL = f"""
WITH {CURRENT_SALES_CTE}, {PAIRS_SQL}, r AS (
  SELECT product_id, store, sum(units) AS units FROM ds
  WHERE day BETWEEN DATE '{C.AS_OF}' - 28 AND DATE '{C.AS_OF}' - 1 GROUP BY 1, 2
)
SELECT p.product_id, p.store, p.stock_quantity, coalesce(r.units, 0) / 28.0 AS rate,
       CASE WHEN coalesce(r.units, 0) > 0 AND p.stock_quantity IS NOT NULL
            THEN p.stock_quantity / (coalesce(r.units, 0) / 28.0) END AS cover_days
FROM pairs p LEFT JOIN r USING (product_id, store)
"""
