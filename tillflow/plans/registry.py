"""Client-registry plans: flat views, endpoints, masking and checks of the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import json as J
from tillflow.plans import common as C
from tillflow.schemas import CLIENT_DOCUMENT_SCHEMA
from tillflow.session import work_dir
from tillflow.sinks import files
from tillflow.sources import responses as R
from tillflow.sources.tables import read_table


# DuckDB unnests each level; a store without methods keeps one row with NULL
# method fields, a method without entries one row with NULL key and value.
_FLAT_SQL = """
WITH s AS (
  SELECT cliente_id, nome, unnest(lojas) AS l FROM client_registry
), m AS (
  SELECT cliente_id, nome, l,
         unnest(CASE WHEN len(coalesce(l.metodos, [])) = 0 THEN [NULL] ELSE l.metodos END) AS m,
         unnest(CASE WHEN len(coalesce(l.metodos, [])) = 0 THEN [NULL]
                     ELSE range(len(l.metodos)) END) AS position
  FROM s
), e AS (
  SELECT *, unnest(CASE WHEN len(coalesce(map_entries(m.configuracao), [])) = 0 THEN [NULL]
                        ELSE map_entries(m.configuracao) END) AS kv
  FROM m
)
"""

FLATTEN_CLIENT_REGISTRY_SQL = (
    _FLAT_SQL
    + """
SELECT cliente_id, nome, l.loja_id AS loja_id, l.cidade AS cidade, l.estado AS estado,
       CAST(position AS INTEGER) AS position, m.tipo_metodo AS tipo_metodo,
       kv.key AS config_key, kv.value AS config_value
FROM e
"""
)


STORE_INTAKE_ENDPOINTS_SQL = """
WITH s AS (SELECT cliente_id, unnest(lojas) AS l FROM client_registry),
m AS (SELECT cliente_id, l.loja_id AS loja_id, unnest(l.metodos) AS m, unnest(range(len(l.metodos))) AS position
      FROM s WHERE len(l.metodos) > 0)
SELECT cliente_id, loja_id, CAST(position AS INTEGER) AS position, lower(trim(m.tipo_metodo)) AS method,
       CASE WHEN lower(trim(m.tipo_metodo)) IN ('ftp', 'sftp') THEN m.configuracao['host']
            WHEN lower(trim(m.tipo_metodo)) = 'api' THEN m.configuracao['url'] END AS endpoint,
       try_cast(m.configuracao['port'] AS INTEGER) AS port,
       coalesce(m.configuracao['password'] IS NOT NULL OR m.configuracao['token'] IS NOT NULL, false) AS has_secret
FROM m
"""


INVALID_INTAKE_METHODS_SQL = """
WITH s AS (SELECT cliente_id, unnest(lojas) AS l FROM client_registry),
m AS (SELECT cliente_id, l.loja_id AS loja_id, unnest(l.metodos) AS m, unnest(range(len(l.metodos))) AS position
      FROM s WHERE len(l.metodos) > 0),
p AS (
  SELECT cliente_id, loja_id, CAST(position AS INTEGER) AS position, m.tipo_metodo AS tipo_metodo,
    list_filter([
      CASE WHEN coalesce(m.tipo_metodo NOT IN ('ftp', 'api'), true) THEN 'type' END,
      CASE WHEN lower(trim(m.tipo_metodo)) = 'ftp' AND m.configuracao['host'] IS NULL THEN 'host' END,
      CASE WHEN lower(trim(m.tipo_metodo)) = 'ftp' AND m.configuracao['user'] IS NULL THEN 'user' END,
      CASE WHEN lower(trim(m.tipo_metodo)) = 'ftp' AND m.configuracao['password'] IS NULL THEN 'password' END,
      CASE WHEN lower(trim(m.tipo_metodo)) = 'api' AND m.configuracao['url'] IS NULL THEN 'url' END,
      CASE WHEN lower(trim(m.tipo_metodo)) = 'api' AND m.configuracao['token'] IS NULL THEN 'token' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM m
)
SELECT * FROM p WHERE len(problems) > 0
"""


ERP_USAGE_SQL = """
WITH s AS (SELECT cliente_id, unnest(lojas) AS l FROM client_registry),
e AS (SELECT cliente_id, l.loja_id AS loja_id, unnest(l.erps) AS erp FROM s)
SELECT erp, count(DISTINCT loja_id) AS stores, count(DISTINCT cliente_id) AS clients
FROM e WHERE erp IS NOT NULL GROUP BY erp
"""


def store_delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """How each registered store's sales arrive, and for how many days it has been silent.

    A store that stopped delivering points to a broken intake.  Deliveries are
    feed rows and the records of successful captures; their ids name the store
    through ``sale_stores``.  They are reduced to one row per sale id before
    any join, so repeated deliveries count once and cost little.
    """

    def plain(c: Column) -> Column:
        return F.lower(F.trim(c))

    feed, responses = C.feed(spark, folder), C.responses(spark, folder)
    record_id = J.field("record", "id")
    captured = R.capture_elements(responses, deduplicate=False, keep=("fetched_at",)).select(
        F.when(J.is_whole_number(record_id), J.as_type(record_id, "bigint")).alias("id"), "fetched_at"
    )
    deliveries = feed.select("id", "fetched_at").unionByName(captured).where(F.col("id").isNotNull())
    sales = deliveries.groupBy("id").agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    stores = read_table(spark, folder, "sale_stores").select("id", plain(F.col("loja_id")).alias("loja_id"))
    delivered = sales.join(stores.where(F.col("loja_id").isNotNull()), "id").groupBy("loja_id").agg(
        F.count(F.lit(1)).alias("sales"), F.min("first").alias("first_delivery"), F.max("last").alias("last_delivery")
    )
    registered = C.registry(spark, folder).select("cliente_id", F.explode("lojas").alias("s")).select(
        "cliente_id",
        plain(F.col("s.loja_id")).alias("loja_id"),
        F.transform("s.metodos", lambda m: plain(m["tipo_metodo"])).alias("methods"),
    )
    registered = registered.where(F.col("loja_id").isNotNull()).groupBy("cliente_id", "loja_id").agg(
        F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.collect_list("methods"))))).alias("methods")
    )
    fetched = feed.select("fetched_at").unionByName(responses.select("fetched_at"))
    latest = fetched.select(F.max("fetched_at")).scalar()
    return registered.join(delivered, "loja_id", "left").select(
        "cliente_id",
        "loja_id",
        "methods",
        F.coalesce("sales", F.lit(0)).alias("sales"),
        "first_delivery",
        "last_delivery",
        F.datediff(F.to_date(latest), F.to_date("last_delivery")).alias("silent_days"),
    )
