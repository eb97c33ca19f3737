"""Streaming plans: each streams a bundled table from its folder, runs until the
input present at start is consumed, and returns the final result read back
from its sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import common as C
from tillflow.plans.common import sql_cents, sql_city, sql_money, sql_strict_ts, sql_too_long
from tillflow.session import work_dir
from tillflow.sinks.target import is_folder
from tillflow.sources.tables import table_path
from tillflow.streaming import feed as S


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as a stream, whether it is a folder of files or one file beside others."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return S.read_stream(spark, path, schema)
    return S.read_stream(spark, folder, schema, file_glob=f"{name}.parquet")


def incremental_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental rule applied fetch by fetch to the streamed feed; the rows it appended."""
    root = work_dir(spark, "incremental-stream")
    job = S.IncrementalStream(spark, C.target(spark, folder), f"{root}/appended")
    job.run(_stream(spark, folder, C.FEED), f"{root}/checkpoint")
    return job.result()


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed feed rows routed to a clean and a quarantine sink; both read back."""
    root = work_dir(spark, "stream-quarantine")
    S.run_quarantine_stream(_stream(spark, folder, C.FEED), f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    cols = ["id", "fetch_id", "valid", "reasons"]
    return spark.read.parquet(f"{root}/clean").select(*cols).unionByName(
        spark.read.parquet(f"{root}/quarantine").select(*cols)
    )


def stream_store_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-store daily totals of distinct records, as they stand at the end."""
    root = work_dir(spark, "store-day-totals")
    sink = S.ChangeSink(spark, f"{root}/totals", ["store", "day"])
    S.run_changes_stream(S.store_day_totals_stream(_stream(spark, folder, C.FEED)), sink, f"{root}/checkpoint")
    return sink.read_latest(S.STORE_DAY_SCHEMA)


def stream_dedup_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record once, with the fetch of its first delivery."""
    root = work_dir(spark, "stream-dedup")
    job = S.FirstDeliveryStream(spark, f"{root}/records")
    job.run(_stream(spark, folder, C.FEED), f"{root}/checkpoint")
    return job.result()


def stream_response_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Captured responses landed continuously as typed sale records."""
    root = work_dir(spark, "response-ingest")
    S.run_response_ingest(
        _stream(spark, folder, C.RESPONSES), f"{root}/records", f"{root}/problems", f"{root}/checkpoint"
    )
    return spark.read.parquet(f"{root}/records")


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, dated rows, rows over a day late and the worst lag in hours."""
    root = work_dir(spark, "late-arrivals")
    sink = S.ChangeSink(spark, f"{root}/days", ["day"])
    S.run_changes_stream(S.late_arrivals_stream(_stream(spark, folder, C.FEED)), sink, f"{root}/checkpoint")
    return sink.read_latest(S.LATE_ARRIVALS_SCHEMA)




# Equivalent DuckDB SQL for the final results of the streams.
INCREMENTAL_STREAM_SQL = f"""
WITH start AS (SELECT max(sale_date) AS m FROM sellout_loaded),
rows AS (
  SELECT DISTINCT fetch_id, id, product_name, customer_name, sale_date, quantity,
         sale_amount, store_location, {sql_strict_ts('sale_date')} AS parsed
  FROM sellout_feed
), t AS (SELECT fetch_id, min(fetched_at) AS fetched_at FROM sellout_feed GROUP BY fetch_id),
b AS (SELECT fetch_id, min(t.fetched_at) AS fetched_at, max(parsed) AS bmax FROM rows JOIN t USING (fetch_id) GROUP BY fetch_id),
marks AS (
  SELECT fetch_id,
         greatest((SELECT m FROM start),
                  max(bmax) OVER (ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           AS mark_before
  FROM b
)
SELECT r.id, r.product_name, r.customer_name, r.parsed AS sale_date, r.quantity,
       {sql_cents('r.sale_amount')} AS sale_amount, r.store_location, r.fetch_id
FROM rows r JOIN marks m USING (fetch_id)
WHERE m.mark_before IS NULL OR r.parsed > m.mark_before
"""

STREAM_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT id, fetch_id, list_filter([
    CASE WHEN id IS NULL THEN 'null_id' END,
    CASE WHEN sale_date IS NOT NULL AND {sql_strict_ts('sale_date')} IS NULL THEN 'sale_date' END,
    CASE WHEN quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'quantity' END,
    CASE WHEN sale_amount IS NOT NULL AND {sql_money('sale_amount')} IS NULL THEN 'sale_amount' END,
    CASE WHEN {sql_too_long('product_name')} OR {sql_too_long('customer_name')}
              OR {sql_too_long('store_location')} THEN 'length' END], lambda x: x IS NOT NULL) AS reasons
  FROM sellout_feed
)
SELECT id, fetch_id, len(reasons) = 0 AS valid, reasons FROM r
"""

STREAM_STORE_DAY_TOTALS_SQL = f"""
WITH d AS (SELECT DISTINCT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location
           FROM sellout_feed)
SELECT {sql_city('store_location')} AS store, CAST({sql_strict_ts('sale_date')} AS DATE) AS day,
       count(*) AS records, sum(quantity) AS units, sum(sale_amount) AS amount
FROM d WHERE {sql_strict_ts('sale_date')} IS NOT NULL GROUP BY 1, 2
"""

STREAM_DEDUP_FEED_SQL = """
SELECT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location,
       arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id
FROM sellout_feed
GROUP BY id, product_name, customer_name, sale_date, quantity, sale_amount, store_location
"""

STREAM_LATE_ARRIVALS_SQL = f"""
WITH p AS (SELECT fetched_at, {sql_strict_ts('sale_date')} AS parsed FROM sellout_feed),
l AS (SELECT fetched_at, parsed, epoch_us(fetched_at) - epoch_us(parsed) AS lag_us FROM p)
SELECT CAST(fetched_at AS DATE) AS day, count(*) AS rows, count(parsed) AS dated,
       count(*) FILTER (WHERE lag_us > CAST(86400000000 AS BIGINT)) AS late, max(lag_us) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1
"""
