"""Open-ended analyses of the sell-out history: buyer name clusters and demand forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import city_key, collapse_spaces, product_key
from tillflow.operators.forecast import fit_trend, forecast, weekly_units
from tillflow.operators.records import current_sales
from tillflow.plans import common as C
from tillflow.plans.common import sql_capital, sql_city, sql_collapse
from tillflow.plans.reports import CURRENT_SALES_CTE

# Accented letters of the feed's Portuguese-like text and their base letters,
# position by position, for folding spellings with and without accents.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def name_key(c) -> Column:
    """Spelling-insensitive key of a person's name: accents folded, punctuation
    dropped, white space collapsed, lower case."""
    folded = F.translate(F.col(c) if isinstance(c, str) else c, ACCENTED, UNACCENTED)
    letters = F.regexp_replace(folded, r"[^\p{L}\p{N}\s]", "")
    # A name of punctuation alone is its own key, or all such names would be one buyer.
    return F.coalesce(F.nullif(F.lower(collapse_spaces(letters)), F.lit("")), F.col(c) if isinstance(c, str) else c)


def customer_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of customer names grouped into buyers, with each buyer's footprint.

    One row per distinct non-NULL spelling in the feed: its ``cluster`` key,
    how many spellings and feed rows the cluster has, and the cluster's
    stores and first and last sale.  Spellings meet only through their key,
    an equi-join; no pairs of names are ever compared.
    """
    f = C.feed(spark, folder).where(F.col("customer_name").isNotNull())
    spellings = f.groupBy("customer_name").agg(F.count(F.lit(1)).alias("rows"))
    spellings = spellings.withColumn("cluster", name_key("customer_name"))
    cur = current_sales(C.feed(spark, folder)).where(F.col("customer_name").isNotNull())
    cur = cur.withColumn("cluster", name_key("customer_name"))
    footprint = cur.groupBy("cluster").agg(
        F.count_distinct(city_key("store_location")).alias("stores"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("sales"),
    )
    sizes = spellings.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("cluster_rows")
    )
    out = spellings.join(sizes, "cluster").join(footprint, "cluster", "left")
    return out.select(
        "customer_name",
        "cluster",
        "spellings",
        "rows",
        "cluster_rows",
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("stores", F.lit(0)).alias("stores"),
        "first_sale",
        "last_sale",
    )


def demand_history(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales as demand observations: normalised product and store, date, units.

    Returns (negative quantities) and empty sales are no demand and are left
    out; a return does not lower what was asked for in its week.
    """
    cur = current_sales(C.feed(spark, folder)).select(
        product_key("product_name").alias("product"), city_key("store_location").alias("store"), "sale_date", "quantity"
    )
    return cur.where(F.col("product").isNotNull() & F.col("store").isNotNull() & (F.col("quantity") > 0))


def demand_forecast(
    spark: SparkSession, folder: str, as_of=C.AS_OF, history_weeks: int = 26, horizon: int = 4, with_trend=False
) -> DataFrame:
    """Weekly units per product and store for the ``horizon`` weeks from ``as_of``.

    Series are current sales keyed by normalised product name and store
    city; the fit uses the ``history_weeks`` full weeks before ``as_of``.
    """
    keys = ["product", "store"]
    weekly = weekly_units(demand_history(spark, folder), keys)
    fitted = fit_trend(weekly, keys, as_of, history_weeks, with_trend=with_trend)
    return forecast(fitted, keys, as_of, horizon)


def _sql_name_key(x: str) -> str:
    folded = f"translate({x}, '{ACCENTED}', '{UNACCENTED}')"
    letters = f"regexp_replace({folded}, '[^\\p{{L}}\\p{{N}}\\s]', '', 'g')"
    return f"coalesce(nullif(lower({sql_collapse(letters)}), ''), {x})"


CUSTOMER_NAME_CLUSTERS_SQL = f"""
WITH {CURRENT_SALES_CTE},
s AS (SELECT customer_name, count(*) AS rows, {_sql_name_key('customer_name')} AS cluster
      FROM sellout_feed WHERE customer_name IS NOT NULL GROUP BY customer_name),
z AS (SELECT cluster, count(*) AS spellings, sum(rows) AS cluster_rows FROM s GROUP BY cluster),
f AS (SELECT {_sql_name_key('customer_name')} AS cluster, count(DISTINCT {sql_city('store_location')}) AS stores,
             min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS sales
      FROM cur WHERE customer_name IS NOT NULL GROUP BY 1)
SELECT s.customer_name, s.cluster, z.spellings, s.rows, z.cluster_rows, coalesce(f.sales, 0) AS sales,
       coalesce(f.stores, 0) AS stores, f.first_sale, f.last_sale
FROM s JOIN z USING (cluster) LEFT JOIN f USING (cluster)
"""

DEMAND_FORECAST_SQL = f"""
WITH {CURRENT_SALES_CTE},
d AS (SELECT {sql_capital('product_name')} AS product, {sql_city('store_location')} AS store,
             CAST(date_trunc('week', sale_date) AS DATE) AS week, quantity
      FROM cur WHERE product_name IS NOT NULL AND store_location IS NOT NULL AND quantity > 0),
w AS (SELECT product, store, week, sum(quantity) AS units FROM d
      WHERE week >= DATE '{C.AS_OF}' - INTERVAL 182 DAY AND week < DATE '{C.AS_OF}' GROUP BY 1, 2, 3),
f AS (SELECT product, store,
             sum(pow(0.5, datediff('day', week, DATE '{C.AS_OF}') / 7.0 / 4.0) * units)
               / (SELECT sum(pow(0.5, k / 4.0)) FROM range(1, 27) t(k)) AS level,
             count(*) AS weeks_with_sales
      FROM w GROUP BY 1, 2)
SELECT product, store, CAST(DATE '{C.AS_OF}' + INTERVAL (7 * step) DAY AS DATE) AS week,
       greatest(0.0, level) AS forecast_units, level, 0.0 AS trend, weeks_with_sales
FROM f, range(0, 4) s(step)
"""
