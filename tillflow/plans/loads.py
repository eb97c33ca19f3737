"""Incremental-load plans over the feed and the loaded target.

Each plan is a function of ``(spark, folder)`` that reads the sell-out
tables from ``folder`` and returns a DataFrame; the ``*_SQL`` constants
state the same result in DuckDB SQL over views named like the tables, and
the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import iso_text_not_before, ntz_literal, parse_iso_timestamp
from tillflow.functions.money import decimal_to_double
from tillflow.operators import incremental as inc
from tillflow.operators.conform import conform_for_load as _conform_for_load
from tillflow.plans import common as C
from tillflow.plans.common import sql_cents, sql_strict_ts
from tillflow.schemas import SALE_COLUMNS, SALE_TABLE_SCHEMA
from tillflow.sinks.target import path_exists
from tillflow.sources.tables import table_path

FEED_COLUMNS = [*SALE_COLUMNS, "fetch_id"]


def incremental_delta(spark: SparkSession, folder: str, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS) -> DataFrame:
    """Feed rows newer than the target's high-water mark (every row when it has none)."""
    delta = inc.incremental_delta(C.feed(spark, folder), C.target(spark, folder), as_of, lookback_days)
    return delta.select(*FEED_COLUMNS)


INCREMENTAL_DELTA_SQL = f"""
WITH mark AS (
  SELECT max(sale_date) AS m FROM sellout_loaded
  WHERE sale_date >= TIMESTAMP '{C.AS_OF}' - INTERVAL {C.LOOKBACK_DAYS} DAY
), f AS (
  SELECT id, product_name, customer_name, {sql_strict_ts('sale_date')} AS sale_date,
         quantity, sale_amount, store_location, fetch_id
  FROM sellout_feed
)
SELECT f.* FROM f, mark WHERE mark.m IS NULL OR f.sale_date > mark.m
"""


def target_high_water_mark(spark: SparkSession, folder: str, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS):
    """One row: the lookback cutoff, the target's mark and how many recent rows it has."""
    return inc.high_water_mark(C.target(spark, folder), as_of, lookback_days)


TARGET_HIGH_WATER_MARK_SQL = f"""
SELECT TIMESTAMP '{C.AS_OF}' - INTERVAL {C.LOOKBACK_DAYS} DAY AS cutoff,
       max(sale_date) AS mark, count(*) AS recent_rows
FROM sellout_loaded WHERE sale_date >= TIMESTAMP '{C.AS_OF}' - INTERVAL {C.LOOKBACK_DAYS} DAY
"""


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored sales table; an absent path reads as zero typed rows.

    Only absence counts as empty.  A present table that cannot be read
    (corrupt files, refused access) fails the job that reads it.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], SALE_TABLE_SCHEMA)
    return spark.read.schema(SALE_TABLE_SCHEMA).parquet(path)


def scan_or_empty_at(spark: SparkSession, path: str, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS) -> DataFrame:
    """The recent rows of the sales table at ``path`` (see :func:`read_sales_table`)."""
    return inc.recent_rows(read_sales_table(spark, path), as_of, lookback_days)


def scan_or_empty(spark: SparkSession, folder: str, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS) -> DataFrame:
    """The target's recent rows, read for the mark; an absent target reads as empty."""
    return scan_or_empty_at(spark, table_path(folder, C.TARGET), as_of, lookback_days)


SCAN_OR_EMPTY_SQL = f"""
SELECT * FROM sellout_loaded
WHERE sale_date >= TIMESTAMP '{C.AS_OF}' - INTERVAL {C.LOOKBACK_DAYS} DAY
"""


def conform_for_load(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows with the strict sale time parsed and the amount rounded to cents."""
    return _conform_for_load(C.feed(spark, folder))


CONFORM_FOR_LOAD_SQL = f"""
SELECT id, product_name, customer_name, {sql_strict_ts('sale_date')} AS sale_date, quantity,
       {sql_cents('sale_amount')} AS sale_amount, store_location, fetch_id
FROM sellout_feed
"""


def fetch_high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: its time, rows, dated rows and the latest sale time it delivered."""
    f = C.feed(spark, folder).withColumn("parsed", parse_iso_timestamp("sale_date"))
    return f.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count("parsed").alias("dated_rows"),
        F.max("parsed").alias("max_sale_date"),
    )


FETCH_HIGH_WATER_MARKS_SQL = f"""
SELECT fetch_id, min(fetched_at) AS fetched_at, count(*) AS rows,
       count({sql_strict_ts('sale_date')}) AS dated_rows, max({sql_strict_ts('sale_date')}) AS max_sale_date
FROM sellout_feed GROUP BY fetch_id
"""


BATCHES_FROM = "2025-12-01"


def incremental_batches(
    spark: SparkSession, folder: str, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS, fetched_from=BATCHES_FROM
) -> DataFrame:
    """Rows appended when the feed's later fetches load one after another.

    One batch per fetch fetched on or after ``fetched_from``, in order of
    fetched_at then fetch_id.  Each batch keeps its rows dated strictly
    after the carried mark (every row while it is NULL), exact copies once;
    the mark then moves to the latest appended date.  The carried mark is a
    running maximum over batches, computed in one pass
    (:func:`tillflow.operators.incremental.load_batches_closed_form`).
    """
    start = inc.collect_mark(C.target(spark, folder), as_of, lookback_days)
    f = C.feed(spark, folder).where(F.col("fetched_at") >= ntz_literal(_dt.datetime.fromisoformat(fetched_from)))
    if start is not None:
        # Rows at or before the start mark can neither be appended nor raise a
        # later mark above it; the text pre-filter lets the reader skip them.
        f = f.where(iso_text_not_before("sale_date", start))
    rows = f.withColumn("parsed_date", parse_iso_timestamp("sale_date")).withColumn("batch", F.col("fetch_id"))
    appended = inc.load_batches_closed_form(rows, start, ["fetched_at"], ts="parsed_date")
    return appended.select("fetch_id", "id", F.col("parsed_date").alias("sale_date"), "mark_before")


INCREMENTAL_BATCHES_SQL = f"""
WITH start AS (
  SELECT max(sale_date) AS m FROM sellout_loaded
  WHERE sale_date >= TIMESTAMP '{C.AS_OF}' - INTERVAL {C.LOOKBACK_DAYS} DAY
), rows AS (
  SELECT DISTINCT fetch_id, id, product_name, customer_name, sale_date, quantity,
         sale_amount, store_location, {sql_strict_ts('sale_date')} AS parsed
  FROM sellout_feed WHERE fetched_at >= TIMESTAMP '{BATCHES_FROM}'
), t AS (SELECT fetch_id, min(fetched_at) AS fetched_at FROM sellout_feed
        WHERE fetched_at >= TIMESTAMP '{BATCHES_FROM}' GROUP BY fetch_id),
b AS (
  SELECT fetch_id, min(t.fetched_at) AS fetched_at, max(parsed) AS bmax FROM rows JOIN t USING (fetch_id) GROUP BY fetch_id
), marks AS (
  SELECT fetch_id,
         greatest((SELECT m FROM start),
                  max(bmax) OVER (ORDER BY fetched_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           AS mark_before
  FROM b
)
SELECT r.fetch_id, r.id, r.parsed AS sale_date, m.mark_before
FROM rows r JOIN marks m USING (fetch_id)
WHERE m.mark_before IS NULL OR r.parsed > m.mark_before
"""


def backfill_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a target from an empty start by replaying the feed month by month.

    Each calendar month of fetched_at is one batch; exact copies count once
    within a month; the mark starts NULL and is carried as in
    :func:`incremental_batches`.
    """
    f = C.feed(spark, folder)
    rows = f.withColumn("parsed_date", parse_iso_timestamp("sale_date")).withColumn(
        "batch", F.trunc(F.col("fetched_at").cast("date"), "month")
    )
    appended = inc.load_batches_closed_form(rows, None, ["batch"], ts="parsed_date")
    return appended.select(F.col("batch").alias("month"), "id", F.col("parsed_date").alias("sale_date"))


BACKFILL_BY_MONTH_SQL = f"""
WITH rows AS (
  SELECT DISTINCT CAST(date_trunc('month', fetched_at) AS DATE) AS month, id, product_name, customer_name,
         sale_date, quantity, sale_amount, store_location, {sql_strict_ts('sale_date')} AS parsed
  FROM sellout_feed
), b AS (
  SELECT month, max(parsed) AS bmax FROM rows GROUP BY month
), marks AS (
  SELECT month, max(bmax) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
  FROM b
)
SELECT r.month, r.id, r.parsed AS sale_date
FROM rows r JOIN marks m USING (month)
WHERE m.mark_before IS NULL OR r.parsed > m.mark_before
"""


# --- loads that write -------------------------------------------------------------------------


def load_feed(spark: SparkSession, feed: DataFrame, target, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS,
              quarantine_root: str | None = None):
    """Select feed rows newer than the target's mark, check them, append the accepted ones.

    ``target`` is a :class:`~tillflow.sinks.target.ParquetTarget`.  Rejected
    rows go to ``quarantine_root`` with their reasons.  Returns the
    :class:`~tillflow.operators.incremental.LoadResult` with the marks before
    and after; the appended rows are ``target.read_batch(result.batch)``.
    """
    loader = inc.IncrementalLoader(spark, target, as_of, lookback_days, quarantine_root=quarantine_root)
    return loader.load(feed.select(*SALE_COLUMNS))


def load_captures(spark: SparkSession, responses_df: DataFrame, target, as_of=C.AS_OF,
                  lookback_days=C.LOOKBACK_DAYS, quarantine_root: str | None = None):
    """Load captured ERP responses through the declared sale schema (the documented job).

    Non-200 and unparseable captures yield no records (see
    :func:`tillflow.sources.responses.capture_report`).  Records with a field
    of the wrong JSON type are rejected with reason ``type`` once they fall in
    the delta; the others follow :func:`load_feed`'s rule and contract.
    """
    from tillflow.sources import responses as R

    bound = R.bind_sale_records(R.capture_elements(responses_df))
    return load_bound_records(spark, bound, target, as_of, lookback_days, quarantine_root)


def load_bound_records(spark: SparkSession, bound: DataFrame, target, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS,
                       quarantine_root: str | None = None):
    """Load records whose wrongly typed fields are NULL and named in ``bad_fields``; see :func:`load_captures`."""
    parsed = bound.withColumn("sale_date", parse_iso_timestamp("sale_date"))
    loader = inc.IncrementalLoader(spark, target, as_of, lookback_days, quarantine_root=quarantine_root)
    delta = inc.newer_than(parsed, loader.current_mark())
    # Parse the captures once: the delta feeds the type check, its quarantine and the load.
    delta = delta.checkpoint(eager=True)
    typed_ok = delta.where(F.size("bad_fields") == 0).select(*SALE_COLUMNS)
    if quarantine_root is not None:
        bad = delta.where(F.size("bad_fields") > 0).select(*SALE_COLUMNS, F.array(F.lit("type")).alias("reasons"))
        bad.write.mode("errorifexists").parquet(f"{quarantine_root}/type")
        loader.quarantine_root = f"{quarantine_root}/contract"
    # An id that a refused record also carries is in doubt, so its other records are refused too.
    return loader.load(typed_ok, date_parsed=True, refused_ids=delta.where(F.size("bad_fields") > 0))


class FetchError(RuntimeError):
    """An address answered with something other than a JSON array."""


def fetch_and_load(spark: SparkSession, addresses: list[str], target, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS,
                   quarantine_root: str | None = None, addresses_per_task: int = 500):
    """Fetch every address once and append the new sales to ``target``, all in one run.

    The answers are kept in the checkpoint folder, so that no address is asked
    twice.  An address that can't be reached, or whose answer is not a JSON
    array, fails the run before anything is appended.  The rest is
    :func:`load_captures`, with its result.
    """
    captures = fetch_answers(spark, addresses, addresses_per_task)
    return load_captures(spark, captures, target, as_of, lookback_days, quarantine_root)


def fetch_answers(spark: SparkSession, addresses: list[str], addresses_per_task: int = 500, tokens: list[str] | None = None) -> DataFrame:
    """The answers of all addresses, kept in the checkpoint folder, or :class:`FetchError` if one is no JSON array."""
    from tillflow.sources import responses as R
    from tillflow.sources.http import fetch_captures

    captures = fetch_captures(spark, addresses, urls_per_task=addresses_per_task, tokens=tokens).checkpoint(eager=True)
    problem = R.capture_report(captures, deduplicate=False).first()
    if problem is not None:
        raise FetchError(f"{problem['endpoint']} answered with status {problem['http_status']} ({problem['problem']})")
    return captures


class StrictMappingError(ValueError):
    """A captured record has a sale_date or sale_amount the strict mapping refuses."""


def strict_sale_records(responses_df: DataFrame) -> DataFrame:
    """Captured records mapped strictly, or :class:`StrictMappingError` if any record fails.

    The check is one aggregate over all records, run before anything is
    written; only the count of refused records reaches the driver.  The
    result has the columns of a schema inferred from the records: sorted by
    name, whole numbers as bigint, amounts as double.
    """
    from tillflow.sources import responses as R

    mapped = R.normalize_sale_records(R.capture_elements(responses_df))
    refused = mapped.where(F.size("error") > 0).select(F.count(F.lit(1))).first()[0]
    if refused:
        raise StrictMappingError(f"{refused} captured records have a malformed sale_date or sale_amount")
    return mapped.select(
        "customer_name", "id", "product_name", "quantity", "sale_amount", "sale_date", "store_location"
    )


def load_captures_strict(spark: SparkSession, responses_df: DataFrame, target, as_of=C.AS_OF,
                         lookback_days=C.LOOKBACK_DAYS):
    """The alternative job: strict mapping first, then the load; any bad record stops it.

    Returns the accepted rows in the inferred shape (columns sorted by name,
    amounts as rounded doubles).  Raises :class:`StrictMappingError` before
    writing anything when a record is malformed, leaving target and mark as
    they were.
    """
    records = strict_sale_records(responses_df)
    loader = inc.IncrementalLoader(spark, target, as_of, lookback_days)
    result = loader.load(records.select(*SALE_COLUMNS), date_parsed=True)
    rows = target.read_batch(result.batch)
    return rows.select(
        "customer_name",
        "id",
        "product_name",
        F.col("quantity").cast("bigint").alias("quantity"),
        decimal_to_double("sale_amount").alias("sale_amount"),
        "sale_date",
        "store_location",
    )


# Columns of the strict job's output: inferred from the records, sorted by name.
STRICT_COLUMNS = (
    "customer_name string, id bigint, product_name string, quantity bigint, sale_amount double, "
    "sale_date timestamp_ntz, store_location string"
)


def rewrite_target_types(target_df: DataFrame) -> DataFrame:
    """The target with sale_amount as double and sale_date as spaced text."""
    from tillflow.functions.dates import timestamp_to_text

    return target_df.withColumns(
        {"sale_amount": decimal_to_double("sale_amount"), "sale_date": timestamp_to_text("sale_date")}
    )


def rewrite_in_place(spark: SparkSession, path: str) -> DataFrame:
    """Retype the sales table at ``path`` onto itself without losing rows; return it read back."""
    from tillflow.sinks.target import replace_in_place

    current = spark.read.parquet(path)
    replace_in_place(spark, path, rewrite_target_types(current))
    return spark.read.parquet(path)


def checked_versions(feed: DataFrame) -> DataFrame:
    """The latest version of each sale with the ``reasons`` that bar it from the target."""
    from tillflow.operators.contracts import reasons_array
    from tillflow.functions.money import fits_int, money_overflow
    from tillflow.functions.text import too_long
    from tillflow.operators.records import latest_sale_version

    v = latest_sale_version(feed, count_versions=False)
    reasons = reasons_array(
        (F.col("sale_date").isNull(), "sale_date"),
        (F.coalesce(~fits_int(F.col("quantity")), F.lit(False)), "quantity"),
        (money_overflow("sale_amount"), "sale_amount"),
        (too_long("product_name") | too_long("customer_name") | too_long("store_location"), "length"),
    )
    return v.withColumn("reasons", reasons)


def accepted_versions(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted latest versions in stored form, rejected versions with reasons)."""
    checked = checked_versions(feed)
    accepted = inc.to_stored_sale(checked.where(F.size("reasons") == 0))
    return accepted, checked.where(F.size("reasons") > 0)


def upsert_sales(table, feed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Merge each sale's latest accepted version into ``table`` in one publish; return the table.

    ``table`` is a :class:`~tillflow.sinks.target.MonthlyTable`.  Sales that it
    holds with the same values are left alone, and only the months that a
    changed sale leaves or enters are written.  Of the sales that the table
    holds, only ids, months and 128 bits of their values meet the versions,
    which are found once and kept in the checkpoint folder.
    """
    columns = table.schema.fieldNames()

    def values() -> Column:
        # Hashes skip NULLs, so which values are NULL counts too.
        parts = [*columns, *[F.col(c).isNull() for c in columns]]
        return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *parts).alias("b"))

    held = table.read().where("id IS NOT NULL").select("id", values().alias("held"), table.month_name().alias("month"))
    held = held.groupBy("id").agg(F.min("held").alias("low"), F.max("held").alias("high"), F.collect_set("month").alias("months"))
    versions = checked_versions(feed)
    checked = versions.join(held, "id", "left").checkpoint(eager=True)
    if quarantine_path is not None:
        rejected = checked.where(F.size("reasons") > 0).select(*versions.columns)
        rejected.write.mode("errorifexists").parquet(quarantine_path)
    accepted = inc.to_stored_sale(checked.where(F.size("reasons") == 0), "low", "high", "months")
    unchanged = F.col("low").eqNullSafe(values()) & F.col("high").eqNullSafe(values())
    changed = accepted.where(~unchanged).checkpoint(eager=True)
    touched = F.array_append(F.coalesce("months", F.array().cast("array<string>")), table.month_name())
    months = [r[0] for r in changed.select(F.explode(touched)).distinct().collect()]
    if months:
        kept = table.read(months).join(changed.select("id"), "id", "left_anti")
        table.replace_months(kept.unionByName(changed.select(*columns)), months)
    return table.read()


def create_sales_table_if_absent(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Create the sales table ``name`` at ``location`` unless it exists; return it.

    Columns follow the stored sale: texts as ``varchar(100)`` (enforced by
    Spark on insert), money as ``decimal(10,2)``.  Key and NOT NULL rules
    are declared as table properties; Parquet tables do not enforce them,
    so loads check them with the sale contract.  An existing table, or
    existing data at ``location``, is left untouched.
    """
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} (
          id BIGINT, product_name VARCHAR(100), customer_name VARCHAR(100), sale_date TIMESTAMP_NTZ,
          quantity INT, sale_amount DECIMAL(10,2), store_location VARCHAR(100))
        USING parquet LOCATION '{location}'
        TBLPROPERTIES ('primary_key' = 'id', 'not_null' = 'id')
        """
    )
    return spark.table(name)
