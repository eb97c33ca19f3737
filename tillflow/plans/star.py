"""Reporting schema: one fact per current sale, with product, store and client tables around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import product_key
from tillflow.operators.records import current_sales
from tillflow.plans import common as C
from tillflow.plans.common import sql_capital
from tillflow.plans.io import NORMALIZE_SALE_RECORDS_SQL
from tillflow.plans.reports import CURRENT_SALES_CTE, unique_products
from tillflow.session import work_dir
from tillflow.sources import responses as R
from tillflow.sources.tables import read_table

MEASURES = ["sale_date", "quantity", "sale_amount"]


def store_key(c: str) -> Column:
    return F.lower(F.trim(c))


def captured_sales(responses: DataFrame) -> DataFrame:
    """Each captured sale once, as the latest capture has it, if that is dated."""
    elements = R.capture_elements(responses, deduplicate=False, keep=("fetched_at",))
    records = R.normalize_sale_records(elements, keep=("fetched_at",)).where("id IS NOT NULL")
    last = F.max(F.struct("fetched_at", "fetch_id", "position", "product_name", *MEASURES)).alias("last")
    return records.groupBy("id").agg(last).select("id", "last.product_name", *[f"last.{m}" for m in MEASURES]).where("sale_date IS NOT NULL")


def registered_stores(registry: DataFrame) -> DataFrame:
    """Each registered store once, with its client if only one client has it."""
    stores = registry.select("cliente_id", F.explode("lojas").alias("s")).select(
        store_key("s.loja_id").alias("loja_id"), "cliente_id", "s.nome_loja", "s.cidade", "s.estado"
    )
    place = F.min(F.struct("nome_loja", "cidade", "estado")).alias("place")
    found = stores.where("loja_id IS NOT NULL").groupBy("loja_id").agg(
        F.min("cliente_id").alias("low"), F.max("cliente_id").alias("high"), place
    )
    return found.select("loja_id", F.when(F.col("low") == F.col("high"), F.col("low")).alias("cliente_id"), "place.*")


def write_star_schema(spark: SparkSession, folder: str, path: str) -> None:
    """Write ``products``, ``stores``, ``clients`` and ``sales`` under ``path``.

    Each key stands once in its table.  A sale whose product or store can't be
    told for certain keeps a NULL key, so none is lost or doubled.
    """
    products, registry = C.products(spark, folder), C.registry(spark, folder)
    columns = [c for c in products.columns if c != "product_id"]
    once = products.groupBy("product_id").agg(F.min(F.struct(*columns)).alias("p"))
    once.select("product_id", "p.*").write.parquet(f"{path}/products")
    contact = ["nome", "contato", "email", "telefone"]
    clients = registry.groupBy("cliente_id").agg(F.min(F.struct(*contact)).alias("c")).select("cliente_id", "c.*")
    clients.write.parquet(f"{path}/clients")
    registered_stores(registry).write.parquet(f"{path}/stores")

    # The store of a sale is looked up by the sale's id, which no store or client makes frequent.
    named = read_table(spark, folder, "sale_stores").groupBy("id").agg(
        F.min(store_key("loja_id")).alias("loja_id"), F.max(store_key("loja_id")).alias("other")
    )
    owned = spark.read.parquet(f"{path}/stores").where("cliente_id IS NOT NULL").select("loja_id", "cliente_id")
    stores = named.where("loja_id = other").join(owned, "loja_id").select("id", "loja_id", "cliente_id")
    columns = ["id", "product_name", *MEASURES]
    feed = current_sales(C.feed(spark, folder)).select(F.lit("feed").alias("source"), *columns)
    sales = feed.unionByName(captured_sales(C.responses(spark, folder)).select(F.lit("api").alias("source"), *columns))
    names = unique_products(products).select("product", "product_id")
    facts = sales.withColumn("product", product_key("product_name")).join(names, "product", "left").join(stores, "id", "left")
    facts.select("source", "id", "sale_date", "product_id", "loja_id", "cliente_id", "quantity", "sale_amount").write.parquet(f"{path}/sales")


def sales_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of :func:`write_star_schema`, written with its other tables and read back."""
    path = work_dir(spark, "star")
    write_star_schema(spark, folder, path)
    return spark.read.parquet(f"{path}/sales")


SALES_STAR_SCHEMA_SQL = f"""
WITH {CURRENT_SALES_CTE}, captured AS (
  SELECT n.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC, position DESC) AS rn
  FROM ({NORMALIZE_SALE_RECORDS_SQL}) n
  JOIN (SELECT fetch_id, max(fetched_at) AS fetched_at FROM sellout_responses GROUP BY 1) USING (fetch_id)
  WHERE id IS NOT NULL
), s AS (
  SELECT 'feed' AS source, id, product_name, sale_date, quantity, sale_amount FROM cur
  UNION ALL SELECT 'api', id, product_name, sale_date, quantity, sale_amount FROM captured WHERE rn = 1 AND sale_date IS NOT NULL
), p AS (
  SELECT {sql_capital('product_name')} AS product, min(product_id) AS product_id
  FROM products WHERE product_name IS NOT NULL GROUP BY 1 HAVING count(*) = 1
), o AS (
  SELECT lower(trim(l.loja_id)) AS loja_id, min(cliente_id) AS cliente_id
  FROM (SELECT cliente_id, unnest(lojas) AS l FROM client_registry) GROUP BY 1 HAVING count(DISTINCT cliente_id) = 1
), st AS (
  SELECT id, min(lower(trim(loja_id))) AS loja_id FROM sale_stores GROUP BY 1 HAVING count(DISTINCT lower(trim(loja_id))) = 1
)
SELECT source, s.id, sale_date, p.product_id, o.loja_id, o.cliente_id, quantity, sale_amount
FROM s LEFT JOIN p ON p.product = {sql_capital('s.product_name')} LEFT JOIN st ON st.id = s.id LEFT JOIN o ON o.loja_id = st.loja_id
"""
