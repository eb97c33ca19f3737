"""Sales reports over current sales: each sale once, in its latest delivered version.

Reports group by normalised names (store city, customer, product), so case
and spacing variants never split a group.  Every aggregate is a
``groupBy`` with map-side partial aggregation, so a store holding a large
share of the rows costs one partial row per task before the shuffle.
Windows run only over already aggregated rows (products of a store, hours
of a store), never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.functions.text import city_key, customer_key, product_key
from tillflow.operators.records import current_sales, feed_dedup as _feed_dedup
from tillflow.operators.sketches import top_k_per_group
from tillflow.operators.records import latest_sale_version as _latest_sale_version
from tillflow.plans import common as C
from tillflow.plans.common import sql_capital, sql_city, sql_strict_ts


def _current(spark, folder, current: DataFrame | None = None) -> DataFrame:
    return current if current is not None else current_sales(C.feed(spark, folder))


def write_current_sales(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Materialise current sales once, partitioned by sale month, and return the table.

    Every sales report accepts this table as ``current=``: the feed is then
    shuffled by id once per refresh instead of once per report, and reports
    that filter on a period read only that period's month folders.
    """
    from tillflow.sinks.files import write_by_month

    write_by_month(current_sales(C.feed(spark, folder)), path)
    return read_current_sales(spark, path)


def read_current_sales(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_current_sales`, with the current-sales columns."""
    cols = ["id", "product_name", "customer_name", "sale_date", "quantity", "sale_amount", "store_location", "fetch_id"]
    return spark.read.parquet(path).select(*cols)


# Equivalent DuckDB SQL for the current version of each sale, shared by the report SQL.
CURRENT_SALES_CTE = f"""
cur AS (
  SELECT * FROM (
    SELECT id, product_name, customer_name, {sql_strict_ts('sale_date')} AS sale_date, quantity, sale_amount,
           store_location, fetch_id,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC,
             {sql_strict_ts('sale_date')} DESC NULLS LAST, sale_date DESC NULLS LAST,
             quantity DESC NULLS LAST, sale_amount DESC NULLS LAST, product_name DESC NULLS LAST,
             customer_name DESC NULLS LAST, store_location DESC NULLS LAST) AS rn
    FROM sellout_feed WHERE id IS NOT NULL
  ) WHERE rn = 1 AND sale_date IS NOT NULL
)"""


def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct sale record with its first delivery time and delivery count."""
    return _feed_dedup(C.feed(spark, folder))


FEED_DEDUP_SQL = """
SELECT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location,
       min(fetched_at) AS first_fetched_at, count(*) AS deliveries
FROM sellout_feed
GROUP BY id, product_name, customer_name, sale_date, quantity, sale_amount, store_location
"""


def latest_sale_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale id's last delivered version and its number of distinct versions."""
    return _latest_sale_version(C.feed(spark, folder))


LATEST_SALE_VERSION_SQL = f"""
WITH v AS (
  SELECT id, count(*) AS versions FROM (
    SELECT DISTINCT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location
    FROM sellout_feed WHERE id IS NOT NULL) GROUP BY id
), l AS (
  SELECT * FROM (
    SELECT id, product_name, customer_name, {sql_strict_ts('sale_date')} AS sale_date, quantity, sale_amount,
           store_location, fetch_id,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC,
             {sql_strict_ts('sale_date')} DESC NULLS LAST, sale_date DESC NULLS LAST,
             quantity DESC NULLS LAST, sale_amount DESC NULLS LAST, product_name DESC NULLS LAST,
             customer_name DESC NULLS LAST, store_location DESC NULLS LAST) AS rn
    FROM sellout_feed WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT l.id, product_name, customer_name, sale_date, quantity, sale_amount, store_location, fetch_id, versions
FROM l JOIN v USING (id)
"""


def daily_store_sales(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """Per store and day: sales, units and amount of current sales."""
    s = _current(spark, folder, current)
    return s.groupBy(city_key("store_location").alias("store"), F.to_date("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount")
    )


DAILY_STORE_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT {sql_city('store_location')} AS store, CAST(sale_date AS DATE) AS day, count(*) AS sales,
       sum(quantity) AS units, sum(sale_amount) AS amount
FROM cur GROUP BY 1, 2
"""


def monthly_store_rollup(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """Monthly sales per store with a subtotal per month and a grand total (a ``ROLLUP``)."""
    s = _current(spark, folder, current).select(
        F.trunc(F.to_date("sale_date"), "month").alias("month"),
        city_key("store_location").alias("store"),
        "quantity",
        "sale_amount",
    )
    r = s.rollup("month", "store").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("sales"),
        F.sum("quantity").alias("units"),
        F.sum("sale_amount").alias("amount"),
    )
    level = F.when(F.col("gid") == 0, "store").when(F.col("gid") == 1, "month").otherwise("total")
    return r.select(level.alias("level"), "store", "month", "sales", "units", "amount")


MONTHLY_STORE_ROLLUP_SQL = f"""
WITH {CURRENT_SALES_CTE}, s AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, {sql_city('store_location')} AS store,
         quantity, sale_amount FROM cur
)
SELECT 'store' AS level, store, month, count(*) AS sales, sum(quantity) AS units, sum(sale_amount) AS amount
FROM s GROUP BY store, month
UNION ALL
SELECT 'month', NULL, month, count(*), sum(quantity), sum(sale_amount) FROM s GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(quantity), sum(sale_amount) FROM s
"""


def unique_products(products: DataFrame) -> DataFrame:
    """Products keyed by normal name, keeping only names that identify one product.

    Aggregates the product master by normal name, so it never multiplies
    the sales it is joined to.
    """
    return (
        products.where(F.col("product_name").isNotNull())
        .groupBy(product_key("product_name").alias("product"))
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.min("product_id").alias("product_id"),
            F.min("category").alias("category"),
        )
        .where(F.col("matches") == 1)
        .drop("matches")
    )


def category_sales_monthly(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """Monthly sales per product category, matching feed names to the product master."""
    s = _current(spark, folder, current).withColumn("product", product_key("product_name"))
    p = unique_products(C.products(spark, folder)).select(
        "product", F.lit(True).alias("matched"), product_key("category").alias("category")
    )
    # Sums per product and month meet the product master, not single sales.
    monthly = s.groupBy("product", F.trunc(F.to_date("sale_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount")
    )
    j = monthly.join(p, "product", "left")
    return j.groupBy("month", F.coalesce(F.col("matched"), F.lit(False)).alias("matched"), "category").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("amount").alias("amount")
    )


CATEGORY_SALES_MONTHLY_SQL = f"""
WITH {CURRENT_SALES_CTE}, p AS (
  SELECT {sql_capital('product_name')} AS product, min({sql_capital('category')}) AS category
  FROM products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) = 1
)
SELECT CAST(date_trunc('month', cur.sale_date) AS DATE) AS month, p.product IS NOT NULL AS matched, p.category,
       count(*) AS sales, sum(quantity) AS units, sum(sale_amount) AS amount
FROM cur LEFT JOIN p ON p.product = {sql_capital('cur.product_name')}
GROUP BY 1, 2, 3
"""


def top_products_per_store(spark: SparkSession, folder: str, k: int = 5, current: DataFrame | None = None) -> DataFrame:
    """The ``k`` best-selling products of each store by units (then amount, then name)."""
    s = _current(spark, folder, current).select(
        city_key("store_location").alias("store"), product_key("product_name").alias("product"), "quantity", "sale_amount"
    )
    s = s.where(F.col("store").isNotNull() & F.col("product").isNotNull())
    g = s.groupBy("store", "product").agg(F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount"))
    order = [F.col("units").desc_nulls_last(), F.col("amount").desc_nulls_last(), F.col("product").asc()]
    ranked = top_k_per_group(g, "store", order, k, key="product")
    return ranked.select("store", F.col("rank").cast("int").alias("rank"), "product", "units", "amount")


TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {CURRENT_SALES_CTE}, g AS (
  SELECT {sql_city('store_location')} AS store, {sql_capital('product_name')} AS product,
         sum(quantity) AS units, sum(sale_amount) AS amount
  FROM cur WHERE store_location IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2
)
SELECT store, rank, product, units, amount FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store ORDER BY units DESC NULLS LAST, amount DESC NULLS LAST,
                                    product) AS INT) AS rank FROM g
) WHERE rank <= 5
"""


def customer_sales_summary(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """Per customer: purchases, spend, first and last purchase and stores visited."""
    s = _current(spark, folder, current).select(
        customer_key("customer_name").alias("customer"),
        city_key("store_location").alias("store"),
        "sale_amount",
        "sale_date",
    )
    return (
        s.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("sale_amount").alias("amount"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.count_distinct("store").alias("stores"),
        )
    )


CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT {sql_city('customer_name')} AS customer, count(*) AS sales, sum(sale_amount) AS amount,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       count(DISTINCT {sql_city('store_location')}) AS stores
FROM cur WHERE customer_name IS NOT NULL GROUP BY 1
"""


def hourly_sales_profile(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """Per store and hour of day: sales, amount and the hour's share of the store's sales."""
    s = _current(spark, folder, current)
    g = s.groupBy(city_key("store_location").alias("store"), F.hour("sale_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("sale_amount").alias("amount")
    )
    share = F.col("sales") / F.sum("sales").over(Window.partitionBy("store"))
    return g.select("store", F.col("hour").cast("int").alias("hour"), "sales", "amount", share.alias("share"))


HOURLY_SALES_PROFILE_SQL = f"""
WITH {CURRENT_SALES_CTE}, g AS (
  SELECT {sql_city('store_location')} AS store, CAST(hour(sale_date) AS INT) AS hour, count(*) AS sales,
         sum(sale_amount) AS amount
  FROM cur GROUP BY 1, 2
)
SELECT store, hour, sales, amount, sales / sum(sales) OVER (PARTITION BY store) AS share FROM g
"""


def product_name_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct feed product name with its normal form and the product it matches."""
    names = (
        C.feed(spark, folder)
        .where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normal", product_key("product_name"))
    )
    p = (
        C.products(spark, folder)
        .where(F.col("product_name").isNotNull())
        .groupBy(product_key("product_name").alias("normal"))
        .agg(F.count(F.lit(1)).alias("matches"), F.min("product_id").alias("pid"))
    )
    j = names.join(p, "normal", "left")
    return j.select(
        "product_name",
        "normal",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.when(F.col("matches") == 1, F.col("pid")).alias("product_id"),
        "rows",
    )


PRODUCT_NAME_MATCH_SQL = f"""
WITH n AS (SELECT product_name, {sql_capital('product_name')} AS normal, count(*) AS rows
           FROM sellout_feed WHERE product_name IS NOT NULL GROUP BY 1),
p AS (SELECT {sql_capital('product_name')} AS normal, count(*) AS matches, min(product_id) AS pid
      FROM products WHERE product_name IS NOT NULL GROUP BY 1)
SELECT n.product_name, n.normal, coalesce(p.matches, 0) AS matches,
       CASE WHEN p.matches = 1 THEN p.pid END AS product_id, n.rows
FROM n LEFT JOIN p USING (normal)
"""


def orphan_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket product codes that match no product, with their tickets and units."""
    t = C.tickets(spark, folder).where(F.col("product_id").isNotNull())
    codes = C.products(spark, folder).select(F.format_string("P%06d", "product_id").alias("code")).distinct()
    t = t.withColumn("code", F.upper(F.trim("product_id")))
    orphans = t.join(codes, "code", "left_anti")
    return orphans.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("quantity_sold").alias("units")
    )


ORPHAN_PRODUCT_SALES_SQL = """
SELECT product_id, count(*) AS tickets, sum(quantity_sold) AS units
FROM product_sales
WHERE product_id IS NOT NULL
  AND upper(trim(product_id)) NOT IN (SELECT printf('P%06d', product_id) FROM products)
GROUP BY product_id
"""


def ticket_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Units per product code and day from tickets, counting resent tickets once.

    A ticket id whose rows disagree is a conflict: it is counted apart and
    left out of tickets and units.
    """
    from tillflow.functions.dates import parse_iso_date

    t = C.tickets(spark, folder).withColumn("day", parse_iso_date("sale_date"))
    t = t.where(F.col("day").isNotNull() & F.col("product_id").isNotNull()).distinct()
    conflicts = t.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "sale_id", F.lit(True).alias("conflict")
    )
    j = t.join(conflicts, "sale_id", "left").withColumn("conflict", F.coalesce("conflict", F.lit(False)))
    j = j.withColumn("code", F.upper(F.trim("product_id")))
    return j.groupBy(F.col("code").alias("product_id"), "day").agg(
        F.count_distinct(F.when(~F.col("conflict"), F.col("sale_id"))).alias("tickets"),
        F.sum(F.when(~F.col("conflict"), F.col("quantity_sold"))).alias("units"),
        F.count_distinct(F.when(F.col("conflict"), F.col("sale_id"))).alias("conflicts"),
    )


TICKET_SALES_DAILY_SQL = """
WITH t AS (
  SELECT DISTINCT sale_id, product_id, quantity_sold, sale_date,
         CASE WHEN regexp_full_match(sale_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_cast(sale_date AS DATE) END AS day
  FROM product_sales
), v AS (SELECT * FROM t WHERE day IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT sale_id FROM v GROUP BY sale_id HAVING count(*) > 1)
SELECT upper(trim(product_id)) AS product_id, day,
       count(DISTINCT CASE WHEN sale_id NOT IN (SELECT sale_id FROM c) THEN sale_id END) AS tickets,
       sum(CASE WHEN sale_id NOT IN (SELECT sale_id FROM c) THEN quantity_sold END) AS units,
       count(DISTINCT CASE WHEN sale_id IN (SELECT sale_id FROM c) THEN sale_id END) AS conflicts
FROM v GROUP BY 1, 2
"""


def registry_store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Selling cities of the feed with the registered stores and clients in each."""
    f = (
        C.feed(spark, folder)
        .where(F.col("store_location").isNotNull())
        .groupBy(city_key("store_location").alias("city"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    stores = C.registry(spark, folder).select("cliente_id", F.explode("lojas").alias("l"))
    s = stores.groupBy(city_key("l.cidade").alias("city")).agg(
        F.count(F.lit(1)).alias("stores"), F.count_distinct("cliente_id").alias("clients")
    )
    j = f.join(s, "city", "left")
    return j.select(
        "city", "rows", F.coalesce("stores", F.lit(0)).alias("stores"), F.coalesce("clients", F.lit(0)).alias("clients")
    )


REGISTRY_STORE_COVERAGE_SQL = f"""
WITH f AS (SELECT {sql_city('store_location')} AS city, count(*) AS rows FROM sellout_feed
           WHERE store_location IS NOT NULL GROUP BY 1),
s AS (SELECT {sql_city('l.cidade')} AS city, count(*) AS stores, count(DISTINCT cliente_id) AS clients
      FROM (SELECT cliente_id, unnest(lojas) AS l FROM client_registry) GROUP BY 1)
SELECT f.city, f.rows, coalesce(s.stores, 0) AS stores, coalesce(s.clients, 0) AS clients
FROM f LEFT JOIN s USING (city)
"""


def client_city_sales(spark: SparkSession, folder: str, current: DataFrame | None = None) -> DataFrame:
    """Monthly sales in the cities where each client has stores.

    Sales are first reduced to one row per city and month; only that small
    table meets the client-city pairs, so a sale is never copied per client
    before aggregation.
    """
    s = _current(spark, folder, current).groupBy(
        city_key("store_location").alias("city"), F.trunc(F.to_date("sale_date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount"))
    pairs = (
        C.registry(spark, folder)
        .select("cliente_id", F.explode("lojas").alias("l"))
        .select("cliente_id", city_key("l.cidade").alias("city"))
        .where(F.col("city").isNotNull())
        .distinct()
    )
    j = s.where(F.col("city").isNotNull()).join(pairs, "city")
    return j.groupBy("cliente_id", "month").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("amount").alias("amount")
    )


CLIENT_CITY_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE}, p AS (
  SELECT DISTINCT cliente_id, {sql_city('l.cidade')} AS city
  FROM (SELECT cliente_id, unnest(lojas) AS l FROM client_registry)
)
SELECT p.cliente_id, CAST(date_trunc('month', cur.sale_date) AS DATE) AS month, count(*) AS sales,
       sum(quantity) AS units, sum(sale_amount) AS amount
FROM cur JOIN p ON p.city = {sql_city('cur.store_location')}
GROUP BY 1, 2
"""


def store_sales_anomalies(
    spark: SparkSession, folder: str, threshold: float = 3.0, min_weeks: int = 8, current: DataFrame | None = None
) -> DataFrame:
    """Store days whose number of current sales is far from the store's usual for that weekday.

    Every day between a store's first and last sale counts, days without
    sales as zero, so a lost fetch shows as a hole.  A day is flagged when
    its count is more than ``threshold`` sample standard deviations (at least
    one sale each) from the mean of the store's other days of the same
    weekday, given at least ``min_weeks`` such days with it.  The tested day
    is left out of its own baseline, which it would widen.  Windows run over the daily counts of one store
    and weekday (one row per week), never over sales.
    """
    daily = (
        _current(spark, folder, current)
        .groupBy(city_key("store_location").alias("store"), F.to_date("sale_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"))
        .where(F.col("store").isNotNull())
    )
    spans = daily.groupBy("store").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("store", F.explode(F.sequence("first", "last")).alias("day"))
    full = calendar.join(daily, ["store", "day"], "left").fillna(0, ["sales"])
    w = Window.partitionBy("store", F.dayofweek("day"))
    own = F.col("sales")
    sums = full.select(
        "store",
        "day",
        "sales",
        (F.sum("sales").over(w) - own).alias("others"),
        (F.sum(own * own).over(w) - own * own).alias("squares"),
        (F.count(F.lit(1)).over(w) - 1).alias("n"),
    ).where(F.col("n") >= max(min_weeks - 1, 2))
    variance = (F.col("n") * F.col("squares") - F.col("others") * F.col("others")) / (F.col("n") * (F.col("n") - 1))
    stats = sums.select(
        "store", "day", "sales", (F.col("others") / F.col("n")).alias("baseline_mean"), F.sqrt(variance).alias("baseline_sd")
    )
    z = (own - F.col("baseline_mean")) / F.greatest("baseline_sd", F.lit(1.0))
    flagged = stats.where(F.abs(z) > threshold)
    return flagged.select("store", "day", "sales", "baseline_mean", "baseline_sd", z.alias("z"))


STORE_SALES_ANOMALIES_SQL = f"""
WITH {CURRENT_SALES_CTE},
d AS (SELECT {sql_city('store_location')} AS store, CAST(sale_date AS DATE) AS day, count(*) AS sales
      FROM cur WHERE store_location IS NOT NULL GROUP BY 1, 2),
sp AS (SELECT store, min(day) AS f, max(day) AS l FROM d GROUP BY store),
cal AS (SELECT store, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM sp),
full_days AS (SELECT cal.store, cal.day, coalesce(d.sales, 0) AS sales FROM cal LEFT JOIN d USING (store, day)),
s AS (SELECT store, day, sales, sum(sales) OVER w - sales AS others, sum(sales * sales) OVER w - sales * sales AS squares,
             count(*) OVER w - 1 AS n
      FROM full_days WINDOW w AS (PARTITION BY store, dayofweek(day))),
b AS (SELECT store, day, sales, others / n AS baseline_mean,
             sqrt((n * squares - others * others) / (n * (n - 1))) AS baseline_sd
      FROM s WHERE n >= 7)
SELECT store, day, sales, baseline_mean, baseline_sd, (sales - baseline_mean) / greatest(baseline_sd, 1.0) AS z
FROM b WHERE abs((sales - baseline_mean) / greatest(baseline_sd, 1.0)) > 3
"""


def shared_trips(bought: DataFrame, trip: list[str], block: int = 500) -> DataFrame:
    """``product, other, trips`` with ``product < other``: how many trips have both.

    The products of a trip are dealt over blocks of about ``block``, and each
    product meets one block at a time, so the pairs of a trip with very many
    products are made by many tasks.  Each counts its own before the shuffle.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*trip)) / block).cast("int")
    dealt = bought.withColumn("blocks", blocks)
    left = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    right = dealt.select(*trip, F.col("product").alias("other"), F.pmod(F.hash("product"), "blocks").alias("block"))
    pairs = left.join(right, [*trip, "block"]).where("product < other")
    return pairs.groupBy("product", "other").agg(F.count(F.lit(1)).alias("trips"))


def bought_together(spark: SparkSession, folder: str, k: int = 5, current: DataFrame | None = None) -> DataFrame:
    """For each product the ``k`` others that most shopping trips share with it.

    A trip is what one customer buys in one store on one day.  Each product
    counts once per trip, and each pair is counted once, then read both ways.
    """
    s = _current(spark, folder, current)
    bought = s.select(
        customer_key("customer_name").alias("customer"),
        city_key("store_location").alias("store"),
        F.to_date("sale_date").alias("day"),
        product_key("product_name").alias("product"),
    ).dropna().distinct().checkpoint(eager=True)
    counts = shared_trips(bought, ["customer", "store", "day"]).checkpoint(eager=True)
    both = counts.unionByName(counts.select(F.col("other").alias("product"), F.col("product").alias("other"), "trips"))
    top = top_k_per_group(both, "product", [F.desc("trips"), F.asc("other")], k, "other")
    totals = bought.groupBy("product").agg(F.count(F.lit(1)).alias("all_trips"))
    return top.join(totals, "product").select("product", "rank", "other", "trips", (F.col("trips") / F.col("all_trips")).alias("share"))


BOUGHT_TOGETHER_SQL = f"""
WITH {CURRENT_SALES_CTE}, b AS (
  SELECT DISTINCT {sql_city('customer_name')} AS customer, {sql_city('store_location')} AS store,
         CAST(sale_date AS DATE) AS day, {sql_capital('product_name')} AS product
  FROM cur WHERE customer_name IS NOT NULL AND store_location IS NOT NULL AND product_name IS NOT NULL
), n AS (SELECT product, count(*) AS all_trips FROM b GROUP BY 1),
p AS (
  SELECT b.product, o.product AS other, count(*) AS trips FROM b JOIN b o USING (customer, store, day)
  WHERE b.product <> o.product GROUP BY 1, 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY trips DESC, other) AS INTEGER) AS rank FROM p)
SELECT product, rank, other, trips, trips / all_trips AS share FROM r JOIN n USING (product) WHERE rank <= 5
"""
