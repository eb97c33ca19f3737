"""History of sales and of the loads that delivered them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.functions.dates import ntz_literal, parse_iso_timestamp
from tillflow.operators import incremental as inc
from tillflow.operators.contracts import reasons_array
from tillflow.operators.records import record_struct
from tillflow.plans import common as C
from tillflow.plans.common import sql_strict_ts
from tillflow.schemas import SALE_COLUMNS


def sale_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every sale with the period in which it was current.

    Deliveries of one moment are reduced to the one that counts before any
    sort; repeated deliveries of the same values extend a version.
    """
    feed = C.feed(spark, folder).where(F.col("id").isNotNull())
    order = F.struct(
        "fetch_id",
        parse_iso_timestamp("sale_date").alias("parsed"),
        "sale_date",
        "quantity",
        "sale_amount",
        "product_name",
        "customer_name",
        "store_location",
    )
    told = feed.groupBy("id", "fetched_at").agg(F.max(order).alias("v")).select("id", "fetched_at", "v.*")
    by_time = Window.partitionBy("id").orderBy("fetched_at")
    record = record_struct()
    changes = told.withColumn("same", record.eqNullSafe(F.lag(record).over(by_time))).where("NOT same")
    return changes.select(
        "id",
        F.row_number().over(by_time).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
        *SALE_COLUMNS[1:],
    )


_VALUES = ", ".join(SALE_COLUMNS)
SALE_HISTORY_SQL = f"""
WITH told AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, fetched_at ORDER BY fetch_id DESC,
      {sql_strict_ts('sale_date')} DESC NULLS LAST, sale_date DESC NULLS LAST, quantity DESC NULLS LAST,
      sale_amount DESC NULLS LAST, product_name DESC NULLS LAST, customer_name DESC NULLS LAST,
      store_location DESC NULLS LAST) AS rn
    FROM sellout_feed WHERE id IS NOT NULL) WHERE rn = 1
), c AS (
  SELECT *, lag(row({_VALUES})) OVER w IS DISTINCT FROM row({_VALUES}) AS changed
  FROM told WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       {", ".join(SALE_COLUMNS[1:])}
FROM c WHERE changed WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
"""


def load_marks(feed: DataFrame) -> DataFrame:
    """Per fetch: the marks before and after its load into a once empty target, and what became of its rows.

    The loads follow one another, since each one's mark depends on what the
    earlier ones appended.  Given all marks, though, one pass tells what every
    load appends, and that gives all marks anew.  The passes start from the
    marks that would hold if no key were refused.  Loads before the first whose
    mark changes are settled: later passes leave them out, and know only the
    highest mark and which of the remaining records have a key that is stored.
    """
    first_at = F.coalesce(F.min("fetched_at"), ntz_literal(dt.datetime(1, 1, 1)))
    runs = feed.groupBy("fetch_id").agg(first_at.alias("first_at")).checkpoint()
    parsed = feed.select("fetch_id", *SALE_COLUMNS).withColumn("sale_date", parse_iso_timestamp("sale_date")).distinct()
    fits = F.col("id").isNotNull() & (F.size(reasons_array(*inc.sale_rules())) == 0)
    records = parsed.select("fetch_id", "id", "sale_date", fits.alias("fits")).join(runs, "fetch_id").checkpoint()
    reached: dt.datetime | None = None

    def with_marks(latest: DataFrame) -> DataFrame:
        told = runs.join(latest, "fetch_id", "left")
        told = inc.running_max_before(told, ["first_at", "fetch_id"], "latest")
        return told.withColumn("before", F.greatest("before", ntz_literal(reached))).checkpoint()

    marks = with_marks(records.where("fits").groupBy("fetch_id").agg(F.max("sale_date").alias("latest")))
    settled: list[DataFrame] = []
    while True:
        used = marks.select("fetch_id", F.col("before").alias("mark_before"))
        delta = records.join(used, "fetch_id").where("mark_before IS NULL OR sale_date > mark_before")
        by_id = delta.groupBy("fetch_id", "first_at", "id").agg(
            F.count(F.lit(1)).alias("n"), F.min("fits").alias("fits"), F.max("sale_date").alias("sale_date")
        ).checkpoint()
        first = F.min(F.struct("first_at", "fetch_id", "sale_date")).alias("first")
        appended = by_id.where("n = 1 AND fits").groupBy("id").agg(first).select("id", "first.*")
        latest = appended.groupBy("fetch_id").agg(F.max("sale_date").alias("latest"), F.count(F.lit(1)).alias("appended"))
        marks = with_marks(latest.join(by_id.groupBy("fetch_id").agg(F.sum("n").alias("offered")), "fetch_id", "full"))
        changed = marks.join(used, "fetch_id").where(~F.col("before").eqNullSafe(F.col("mark_before")))
        edge = changed.select(F.min(F.struct("first_at", "fetch_id", "before")).alias("edge")).first()["edge"]
        if edge is None:
            settled.append(marks)
            break
        reached = edge["before"]
        at = ntz_literal(edge["first_at"])
        is_open = (F.col("first_at") > at) | ((F.col("first_at") == at) & F.coalesce(F.col("fetch_id") >= edge["fetch_id"], F.lit(False)))
        settled.append(marks.where(~is_open))
        stored = appended.where(~is_open).select("id", F.lit(True).alias("stored"))
        records = records.where(is_open).join(stored, "id", "left")
        records = records.withColumn("fits", F.col("fits") & F.col("stored").isNull()).drop("stored").checkpoint()
        runs, marks = runs.where(is_open).checkpoint(), marks.where(is_open)
    added = F.coalesce("appended", F.lit(0))
    return reduce(DataFrame.unionByName, settled).select(
        "fetch_id",
        F.col("before").alias("mark_before"),
        F.greatest("before", "latest").alias("mark_after"),
        added.alias("appended"),
        (F.coalesce("offered", F.lit(0)) - added).alias("quarantined"),
    )


def load_marks_report(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`load_marks` of the whole feed."""
    return load_marks(C.feed(spark, folder))
