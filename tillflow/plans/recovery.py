"""Recovery plans: rows the incremental rule cannot load, lost loads and lost dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_iso_timestamp
from tillflow.operators import incremental as inc
from tillflow.plans import common as C
from tillflow.plans.common import sql_fraction_ts, sql_strict_ts
from tillflow.schemas import SALE_COLUMNS


def late_rows(feed: DataFrame, target: DataFrame, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS) -> DataFrame:
    """Distinct feed records the rule never loads: late, tied with the mark, or undated.

    Only records with an id that the target does not hold are candidates.
    The target's ids are removed with an anti-join; both sides shuffle on id,
    and copies of a record, which share its id, are then found in place.
    """
    mark = inc.recent_rows(target, as_of, lookback_days).select(F.max("sale_date")).scalar()
    records = feed.where(F.col("id").isNotNull()).select(*SALE_COLUMNS)
    candidates = records.join(target.select("id").where(F.col("id").isNotNull()), "id", "left_anti").distinct()
    parsed = parse_iso_timestamp("sale_date")
    reason = (
        F.when(parsed.isNull(), "undated").when(parsed < mark, "late").when(parsed == mark, "tied")
    )
    out = candidates.select(
        "id", "product_name", "customer_name", "quantity", "sale_amount", "store_location",
        F.col("sale_date").alias("sale_date_text"), parsed.alias("sale_date"), reason.alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())


def late_row_recovery(spark: SparkSession, folder: str, late: DataFrame | None = None) -> DataFrame:
    """Feed sales the incremental rule can never load and the target lacks, with the reason.

    ``late`` has the result of :func:`late_rows` if that is already known.
    """
    if late is None:
        late = late_rows(C.feed(spark, folder), C.target(spark, folder))
    return late.select("id", "sale_date_text", "sale_date", "reason")


LATE_ROW_RECOVERY_SQL = f"""
WITH mark AS (
  SELECT max(sale_date) AS m FROM sellout_loaded
  WHERE sale_date >= TIMESTAMP '{C.AS_OF}' - INTERVAL {C.LOOKBACK_DAYS} DAY
), r AS (
  SELECT DISTINCT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location
  FROM sellout_feed WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM sellout_loaded)
), p AS (SELECT id, sale_date AS sale_date_text, {sql_strict_ts('sale_date')} AS sale_date FROM r)
SELECT id, sale_date_text, sale_date,
       CASE WHEN sale_date IS NULL THEN 'undated' WHEN sale_date < (SELECT m FROM mark) THEN 'late'
            WHEN sale_date = (SELECT m FROM mark) THEN 'tied' END AS reason
FROM p
WHERE sale_date IS NULL OR sale_date <= (SELECT m FROM mark)
"""


def load_reconciliation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day: ids the feed delivered, ids the target holds, ids never loaded, amounts."""
    feed = C.feed(spark, folder).withColumn("day", F.to_date(parse_iso_timestamp("sale_date")))
    target = C.target(spark, folder)
    dated = feed.where(F.col("day").isNotNull())
    ids = dated.where(F.col("id").isNotNull()).select("day", "id").distinct()
    loaded_any = target.select("id").where(F.col("id").isNotNull()).distinct().withColumn("loaded", F.lit(True))
    ids = ids.join(loaded_any, "id", "left")
    feed_ids = ids.groupBy("day").agg(
        F.count(F.lit(1)).alias("feed_ids"), F.count(F.when(F.col("loaded").isNull(), 1)).alias("missing_ids")
    )
    amounts = dated.select("day", *SALE_COLUMNS).distinct().groupBy("day").agg(F.sum("sale_amount").alias("feed_amount"))
    loaded = (
        target.where(F.col("sale_date").isNotNull())
        .groupBy(F.to_date("sale_date").alias("day"))
        .agg(F.count_distinct("id").alias("loaded_ids"), F.sum("sale_amount").alias("loaded_amount"))
    )
    feed_side = amounts.join(feed_ids, "day", "left")
    j = feed_side.join(loaded, "day", "full")
    return j.select(
        "day",
        F.coalesce("feed_ids", F.lit(0)).alias("feed_ids"),
        F.coalesce("loaded_ids", F.lit(0)).alias("loaded_ids"),
        F.coalesce("missing_ids", F.lit(0)).alias("missing_ids"),
        "feed_amount",
        F.col("loaded_amount").cast("decimal(20,2)").alias("loaded_amount"),
    )


LOAD_RECONCILIATION_DAILY_SQL = f"""
WITH f AS (
  SELECT DISTINCT id, product_name, customer_name, sale_date, quantity, sale_amount, store_location,
         CAST({sql_strict_ts('sale_date')} AS DATE) AS day
  FROM sellout_feed
), fd AS (SELECT * FROM f WHERE day IS NOT NULL),
fi AS (
  SELECT day, count(DISTINCT id) AS feed_ids,
         count(DISTINCT CASE WHEN id NOT IN (SELECT id FROM sellout_loaded) THEN id END) AS missing_ids,
         sum(sale_amount) AS feed_amount
  FROM fd GROUP BY day
), t AS (
  SELECT CAST(sale_date AS DATE) AS day, count(DISTINCT id) AS loaded_ids,
         CAST(sum(sale_amount) AS DECIMAL(20,2)) AS loaded_amount
  FROM sellout_loaded WHERE sale_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(fi.day, t.day) AS day, coalesce(feed_ids, 0) AS feed_ids, coalesce(loaded_ids, 0) AS loaded_ids,
       coalesce(missing_ids, 0) AS missing_ids, feed_amount, loaded_amount
FROM fi FULL JOIN t ON fi.day = t.day
"""


def restored_dates(target: DataFrame, feed: DataFrame) -> DataFrame:
    """For target rows without a sale_date, the date of the first feed delivery that has one.

    First delivery = earliest fetched_at, then smallest fetch_id, then
    earliest parsed date; dates parse from strict ISO text with an optional
    fraction.  Resolved with a ``min`` over a struct per id (partial
    aggregation), after a semi-join that keeps only candidate ids.
    """
    candidates = target.where(F.col("sale_date").isNull() & F.col("id").isNotNull()).select("id").distinct()
    f = feed.where(F.col("id").isNotNull()).withColumn("parsed", parse_iso_timestamp("sale_date", allow_fraction=True))
    f = f.where(F.col("parsed").isNotNull()).join(candidates, "id", "left_semi")
    first = f.groupBy("id").agg(F.min(F.struct("fetched_at", "fetch_id", "parsed")).alias("d"))
    return first.select("id", F.col("d.parsed").alias("sale_date"))


def repair_lost_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Sale times to restore into target rows that an earlier load stored without one."""
    return restored_dates(C.target(spark, folder), C.feed(spark, folder))


REPAIR_LOST_DATES_SQL = f"""
WITH c AS (SELECT DISTINCT id FROM sellout_loaded WHERE sale_date IS NULL),
f AS (
  SELECT id, fetched_at, fetch_id, {sql_fraction_ts('sale_date')} AS parsed FROM sellout_feed
  WHERE id IN (SELECT id FROM c)
)
SELECT id, arg_min(parsed, (fetched_at, fetch_id, parsed)) AS sale_date
FROM f WHERE parsed IS NOT NULL GROUP BY id
"""


def apply_restored_dates(target: DataFrame, restored: DataFrame) -> DataFrame:
    """The target with restored dates filled in; every other row and column untouched."""
    r = restored.select("id", F.col("sale_date").alias("_restored"))
    j = target.join(r, "id", "left")
    return j.select(
        *[F.coalesce("sale_date", "_restored").alias(c) if c == "sale_date" else F.col(c) for c in target.columns]
    )


def recover_late_rows(
    spark: SparkSession, feed: DataFrame, target, as_of=C.AS_OF, lookback_days=C.LOOKBACK_DAYS, late: DataFrame | None = None
):
    """Append the late, tied and undated records that pass the sale contract to ``target``.

    ``target`` is a :class:`~tillflow.sinks.target.ParquetTarget` (or any
    target with ``read`` and ``publish``).  The records are checked like a
    delta (ids already loaded or shared with other values are rejected) and
    published in one rename.  Returns ``(accepted, rejected)`` where
    ``accepted`` is the published batch read back.  ``late`` has the result of
    :func:`late_rows` if that is already known; else it is kept in the
    checkpoint folder, since the checks read it several times.
    """
    if late is None:
        late = late_rows(feed, target.read(), as_of, lookback_days).checkpoint(eager=True)
    delta = late.select(*SALE_COLUMNS)
    checked = inc.delta_reasons(delta, target.read()).checkpoint(eager=True)
    accepted, rejected = inc.split_checked(checked)
    token = target.publish(accepted)
    return target.read_batch(token), rejected


def repair_dates_in_place(spark: SparkSession, path: str, feed: DataFrame):
    """Fill lost sale times of the sales table at ``path`` from the feed, in one publish.

    Returns ``(restored, still_missing)``: the ids with their restored time,
    and the ids that keep a NULL sale_date because no delivery has one.
    """
    from tillflow.schemas import SALE_TABLE_SCHEMA
    from tillflow.sinks.target import replace_in_place

    current = spark.read.schema(SALE_TABLE_SCHEMA).parquet(path)
    restored = restored_dates(current, feed).checkpoint(eager=True)
    replace_in_place(spark, path, apply_restored_dates(current, restored))
    repaired = spark.read.schema(SALE_TABLE_SCHEMA).parquet(path)
    return restored, repaired.where(F.col("sale_date").isNull()).select("id")
