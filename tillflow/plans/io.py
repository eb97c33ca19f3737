"""Source and sink plans: captured responses, JSON export, file layouts.

Plans that write take their output folder from :func:`tillflow.session.work_dir`
(under the cluster's shared checkpoint folder) and return what they wrote,
read back, so a caller can verify the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillflow.functions.dates import parse_iso_timestamp
from tillflow.plans import common as C
from tillflow.plans.common import sql_strict_ts
from tillflow.schemas import CLIENT_DOCUMENT_SCHEMA, SALE_RECORD_SCHEMA, SALE_TABLE_SCHEMA
from tillflow.session import work_dir
from tillflow.sinks import files
from tillflow.sources import responses as R


def rest_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Captured ERP records bound by name to the declared sale schema, wrong types flagged."""
    return R.bind_sale_records(R.capture_elements(C.responses(spark, folder)))


def normalize_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Captured records mapped to the seven sale fields, with the strict mapping's errors."""
    return R.normalize_sale_records(R.capture_elements(C.responses(spark, folder)))


def check_sale_types(spark: SparkSession, folder: str) -> DataFrame:
    """Captured records with fields that are neither NULL nor of the declared JSON type."""
    return R.sale_type_violations(R.capture_elements(C.responses(spark, folder)))


def erp_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each key and kind of value in an endpoint's records, with when it was first and last seen."""
    return R.schema_drift(C.responses(spark, folder))


def capture_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Non-200 and unparseable captures, the ones that yield no records."""
    return R.capture_report(C.responses(spark, folder))


def json_inferred_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Captured records with a schema inferred from the records (keys sorted by name)."""
    return R.read_inferred_records(R.capture_elements(C.responses(spark, folder)))


def response_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint: captures, failures, unparseable and empty bodies, records and distinct ids.

    Bodies are parsed where they are read and never shuffled: each capture
    is reduced to a few flags and its element count, copies (rows sharing
    ``fetch_id``) collapse on that small row, and record ids are counted
    distinct per endpoint, which copies cannot change.
    """
    caps = R.classify_captures(C.responses(spark, folder))
    per_capture = caps.select(
        "fetch_id",
        "endpoint",
        "fetched_at",
        "ok",
        "parsed",
        "empty",
        F.when(F.col("parsed"), F.size("elements")).otherwise(F.lit(0)).alias("n"),
    ).dropDuplicates(["fetch_id"])
    summary = per_capture.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
        F.count(F.when(F.col("ok") & ~F.col("parsed"), 1)).alias("unparseable"),
        F.count(F.when(F.col("empty"), 1)).alias("empty"),
        F.sum("n").alias("records"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    elems = caps.select("endpoint", F.explode("elements").alias("record"))
    id_value = R.J.field("record", "id")
    ids = elems.select("endpoint", F.when(R.J.is_whole_number(id_value), R.J.as_type(id_value, "bigint")).alias("rid"))
    distinct_ids = ids.where(F.col("rid").isNotNull()).distinct().groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("distinct_ids")
    )
    out = summary.join(distinct_ids, "endpoint", "left")
    return out.select(
        "endpoint",
        "captures",
        "failed",
        "unparseable",
        "empty",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("distinct_ids", F.lit(0)).alias("distinct_ids"),
        "first_at",
        "last_at",
    )


def preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """A repeatable first page of the target: the rows with the lowest ids.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its ``n``
    smallest rows and only those reach the final merge.
    """
    return C.target(spark, folder).orderBy("id").limit(rows)


PREVIEW_SQL = "SELECT * FROM sellout_loaded ORDER BY id LIMIT 20"


def export_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the target as JSON records to a folder; return each id with its JSON object."""
    path = work_dir(spark, "export-json")
    files.write_json_records(C.target(spark, folder), path)
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read sale JSON records back through the declared schema (fractions allowed in times)."""
    raw = spark.read.schema(SALE_RECORD_SCHEMA).json(path)
    return raw.select(
        "id",
        "product_name",
        "customer_name",
        parse_iso_timestamp("sale_date", allow_fraction=True).alias("sale_date"),
        "quantity",
        "sale_amount",
        "store_location",
    )


def json_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the target as JSON records and ingest them back, losing nothing."""
    path = work_dir(spark, "json-round-trip")
    files.write_json_records(C.target(spark, folder), path)
    return read_json_records(spark, path)


JSON_ROUND_TRIP_SQL = """
SELECT id, product_name, customer_name, sale_date, quantity, CAST(sale_amount AS DOUBLE) AS sale_amount,
       store_location
FROM sellout_loaded
"""


def repartition_for_write(spark: SparkSession, folder: str, writers: int = 10) -> DataFrame:
    """Write the target spread evenly over ``writers`` files; return it read back."""
    path = work_dir(spark, "even-write")
    files.write_evenly(C.target(spark, folder), path, writers)
    return spark.read.schema(SALE_TABLE_SCHEMA).parquet(path)


REPARTITION_FOR_WRITE_SQL = "SELECT * FROM sellout_loaded"


def monthly_partitioned_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the target partitioned by sale month; return the partitioned table read back.

    A later lookback read filters on ``month`` as well as ``sale_date`` so
    only the recent month folders are listed and scanned
    (:func:`read_recent_months`).
    """
    path = work_dir(spark, "by-month")
    files.write_by_month(C.target(spark, folder), path)
    return read_month_partitioned(spark, path)


def read_month_partitioned(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*SALE_TABLE_SCHEMA.fields, StructField("month", DateType(), True)])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_recent_months(spark: SparkSession, path: str, cutoff) -> DataFrame:
    """Rows dated at or after ``cutoff`` from a month-partitioned table, pruning older months."""
    from tillflow.functions.dates import ntz_literal

    c = ntz_literal(cutoff)
    df = read_month_partitioned(spark, path)
    return df.where((F.col("month") >= F.trunc(c.cast("date"), "month")) & (F.col("sale_date") >= c))


MONTHLY_PARTITIONED_LOAD_SQL = """
SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM sellout_loaded
"""


def client_registry_write(spark: SparkSession, folder: str) -> DataFrame:
    """Append every client document to a fresh document folder and read the folder back."""
    path = work_dir(spark, "documents")
    files.append_documents(C.registry(spark, folder), path)
    return spark.read.schema(CLIENT_DOCUMENT_SCHEMA).json(path)


# Equivalent DuckDB SQL for the capture plans: DuckDB reads each successful body as
# a JSON list, unnests it with 0-based positions and types values with
# json_type, which names integers UBIGINT or BIGINT.
CAPTURE_ELEMENTS_CTE = """
c AS (SELECT DISTINCT fetch_id, body FROM sellout_responses WHERE http_status = 200),
p AS (SELECT fetch_id, try_cast(body AS JSON[]) AS arr FROM c),
e AS (SELECT fetch_id, unnest(arr) AS j, unnest(range(len(arr))) AS position FROM p WHERE len(arr) > 0)"""


def _sql_bound(field: str) -> str:
    t = f"json_type(j, '$.{field}')"
    if field == "id":
        return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.id') AS BIGINT) END"
    if field == "quantity":
        return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.quantity') AS INTEGER) END"
    if field == "sale_amount":
        return (
            f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, '$.sale_amount') AS DOUBLE) END"
        )
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{field}') END"


def _sql_bad_fields() -> str:
    from tillflow.schemas import SALE_COLUMNS

    parts = [
        f"CASE WHEN coalesce(json_type(j, '$.{f}') <> 'NULL', false) AND ({_sql_bound(f)}) IS NULL THEN '{f}' END"
        for f in SALE_COLUMNS
    ]
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


REST_JSON_SCAN_SQL = (
    "WITH "
    + CAPTURE_ELEMENTS_CTE
    + "\nSELECT fetch_id, CAST(position AS INTEGER) AS position, "
    + ", ".join(
        f"{_sql_bound(f)} AS {f}"
        for f in ("id", "product_name", "customer_name", "sale_date", "quantity", "sale_amount", "store_location")
    )
    + f", {_sql_bad_fields()} AS bad_fields FROM e"
)

CHECK_SALE_TYPES_SQL = (
    "WITH "
    + CAPTURE_ELEMENTS_CTE
    + f""", v AS (
  SELECT fetch_id, CAST(position AS INTEGER) AS position,
         CASE WHEN json_type(j) <> 'OBJECT' THEN ['record'] ELSE {_sql_bad_fields()} END AS violations
  FROM e)
SELECT * FROM v WHERE len(violations) > 0"""
)

NORMALIZE_SALE_RECORDS_SQL = (
    "WITH "
    + CAPTURE_ELEMENTS_CTE
    + f""", m AS (
  SELECT fetch_id, CAST(position AS INTEGER) AS position,
    CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.id') AS BIGINT) END AS id,
    json_extract_string(j, '$.product_name') AS product_name,
    json_extract_string(j, '$.customer_name') AS customer_name,
    CASE WHEN json_type(j, '$.sale_date') = 'VARCHAR'
         THEN {sql_strict_ts("json_extract_string(j, '$.sale_date')")} END AS sale_date,
    CASE WHEN json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract(j, '$.quantity') AS BIGINT) END AS quantity,
    CASE WHEN json_type(j, '$.sale_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           THEN CAST(json_extract(j, '$.sale_amount') AS DOUBLE)
         WHEN json_type(j, '$.sale_amount') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.sale_amount'), '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*')
           THEN CAST(trim(json_extract_string(j, '$.sale_amount')) AS DOUBLE) END AS sale_amount,
    json_extract_string(j, '$.store_location') AS store_location
  FROM e)
SELECT *, list_filter([CASE WHEN sale_date IS NULL THEN 'sale_date' END,
                       CASE WHEN sale_amount IS NULL THEN 'sale_amount' END], lambda x: x IS NOT NULL) AS error
FROM m"""
)

RESPONSE_ERROR_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM sellout_responses),
p AS (SELECT *, CASE WHEN http_status = 200 THEN try_cast(body AS JSON[]) END AS arr FROM c),
e AS (SELECT endpoint, unnest(arr) AS j FROM p WHERE len(arr) > 0),
ids AS (
  SELECT endpoint, count(*) AS records,
         count(DISTINCT CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
                             THEN try_cast(json_extract(j, '$.id') AS BIGINT) END) AS distinct_ids
  FROM e GROUP BY endpoint)
SELECT p.endpoint, count(*) AS captures, count(*) FILTER (WHERE http_status <> 200) AS failed,
       count(*) FILTER (WHERE http_status = 200 AND arr IS NULL) AS unparseable,
       count(*) FILTER (WHERE arr IS NOT NULL AND len(arr) = 0) AS empty,
       coalesce(max(ids.records), 0) AS records, coalesce(max(ids.distinct_ids), 0) AS distinct_ids,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM p LEFT JOIN ids USING (endpoint) GROUP BY p.endpoint
"""

CAPTURE_PROBLEMS_SQL = """
WITH c AS (SELECT DISTINCT fetch_id, endpoint, fetched_at, http_status, body FROM sellout_responses)
SELECT fetch_id, endpoint, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'failed' ELSE 'unparseable' END AS problem
FROM c WHERE http_status <> 200 OR try_cast(body AS JSON[]) IS NULL
"""

ERP_SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT DISTINCT fetch_id, endpoint, fetched_at, body FROM sellout_responses WHERE http_status = 200),
e AS (SELECT endpoint, fetched_at, unnest(try_cast(body AS JSON[])) AS j FROM c),
o AS (SELECT * FROM e WHERE json_type(j) = 'OBJECT'),
k AS (SELECT DISTINCT endpoint, unnest(json_keys(j)) AS key FROM o),
v AS (SELECT endpoint, key, fetched_at, json_type(CAST(j AS MAP(VARCHAR, JSON))[key]) AS t, list_contains(json_keys(j), key) AS has
      FROM o JOIN k USING (endpoint))
SELECT endpoint, key, CASE WHEN NOT has THEN 'missing' WHEN t IS NULL OR t = 'NULL' THEN 'null' WHEN t = 'VARCHAR' THEN 'string'
         WHEN t IN ('ARRAY', 'OBJECT', 'BOOLEAN') THEN lower(t) ELSE 'number' END AS kind,
       count(*) AS records, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM v GROUP BY 1, 2, 3
"""
