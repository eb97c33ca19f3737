"""Recovery and rewrite jobs: late rows appended once, lost dates repaired in place,
merges that are idempotent, month partitions that prune, documents appended twice."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillflow.plans import io, loads, recovery
from tillflow.schemas import CLIENT_DOCUMENT_SCHEMA, SALE_TABLE_SCHEMA
from tillflow.sinks import files
from tillflow.sinks.target import MonthlyTable, ParquetTarget

FEED_DDL = (
    "fetch_id long, fetched_at timestamp_ntz, id long, product_name string, customer_name string, "
    "sale_date string, quantity long, sale_amount double, store_location string"
)
AS_OF = "2024-03-31"


def _feed(spark, rows):
    return spark.createDataFrame(
        [(f, dt.datetime(2024, 4, 1) + dt.timedelta(hours=f), i, "P", "C", d, 1, 1.0, "S") for f, i, d in rows], FEED_DDL
    )


def test_late_rows_are_recovered_once(spark, scratch):
    target = ParquetTarget(spark, os.path.join(scratch, "t"))
    target.publish(spark.createDataFrame([(1, "P", "C", dt.datetime(2024, 3, 10), 1, None, "S")], SALE_TABLE_SCHEMA))
    feed = _feed(spark, [
        (1, 10, "2024-03-09T00:00:00"),  # late
        (1, 11, "2024-03-10T00:00:00"),  # tied
        (1, 12, None),                   # undated
        (1, 13, "2024-03-11T00:00:00"),  # newer: the rule loads it, not recovery
        (1, 1, "2024-03-01T00:00:00"),   # already loaded
        (2, 14, "2024-03-05T00:00:00"),  # late, but two versions
        (2, 14, "2024-03-06T00:00:00"),
    ])
    reasons = {r["id"]: r["reason"] for r in recovery.late_rows(feed, target.read(), AS_OF).collect()}
    assert reasons == {10: "late", 11: "tied", 12: "undated", 14: "late"}
    accepted, rejected = recovery.recover_late_rows(spark, feed, target, AS_OF)
    assert sorted(r["id"] for r in accepted.collect()) == [10, 11, 12]
    assert {r["id"]: r["reasons"] for r in rejected.collect()} == {14: ["repeated_id"]}
    again, _ = recovery.recover_late_rows(spark, feed, target, AS_OF)
    assert again.count() == 0
    assert target.read().count() == 4


def test_lost_dates_are_repaired_in_place(spark, scratch):
    path = os.path.join(scratch, "sales")
    rows = [(1, "P", "C", None, 1, None, "S"), (2, "P", "C", None, 1, None, "S"), (3, "P", "C", dt.datetime(2024, 1, 1), 1, None, "S")]
    spark.createDataFrame(rows, SALE_TABLE_SCHEMA).write.parquet(path)
    feed = _feed(spark, [(2, 1, "2024-02-02T02:02:02.5"), (1, 1, "2024-02-01T01:01:01"), (3, 1, "junk")])
    restored, missing = recovery.repair_dates_in_place(spark, path, feed)
    assert {r["id"]: r["sale_date"] for r in restored.collect()} == {1: dt.datetime(2024, 2, 1, 1, 1, 1)}
    assert [r["id"] for r in missing.collect()] == [2]
    table = {r["id"]: r["sale_date"] for r in spark.read.parquet(path).collect()}
    assert table == {1: dt.datetime(2024, 2, 1, 1, 1, 1), 2: None, 3: dt.datetime(2024, 1, 1)}


def test_upsert_is_idempotent(spark, scratch, small_dir):
    table = MonthlyTable(spark, os.path.join(scratch, "target"))
    table.replace_months(spark.read.parquet(f"{small_dir}/sellout_loaded.parquet"))
    feed = spark.read.parquet(f"{small_dir}/sellout_feed.parquet")
    once = sorted(map(tuple, loads.upsert_sales(table, feed).collect()))
    versions = os.listdir(table.root)
    assert sorted(map(tuple, loads.upsert_sales(table, feed).collect())) == once
    assert os.listdir(table.root) == versions
    assert len({row[0] for row in once}) == len(once)


def test_upsert_writes_only_the_months_that_change(spark, scratch):
    table = MonthlyTable(spark, os.path.join(scratch, "target"))
    day = dt.datetime(2024, 1, 5, 10)
    rows = [(1, day), (2, day.replace(month=2)), (3, day.replace(month=3)), (4, None)]
    table.replace_months(spark.createDataFrame([(i, "A", "B", d, 1, None, "C") for i, d in rows], table.schema))
    before = table.months()
    # Sale 2 moves to May and leaves February empty; sale 5 is new.
    feed = _feed(spark, [(1, 2, "2024-05-05T10:00:00"), (1, 5, "2024-01-06T10:00:00")])
    found = {r["id"]: r["sale_date"] for r in loads.upsert_sales(table, feed).collect()}
    assert found == {1: day, 2: day.replace(month=5), 3: day.replace(month=3), 4: None, 5: day.replace(day=6)}
    after = table.months()
    changed = {month for month in after if after[month] != before.get(month)}
    assert changed == {"month=2024-01-01", "month=2024-02-01", "month=2024-05-01"}


def _counted(spark, feed):
    """``feed`` and a counter of the rows read from it."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return feed.mapInArrow(count, feed.schema), seen


def test_late_rows_are_looked_for_once(spark, scratch):
    target = ParquetTarget(spark, os.path.join(scratch, "t"))
    target.publish(spark.createDataFrame([(1, "P", "C", dt.datetime(2024, 3, 10), 1, None, "S")], SALE_TABLE_SCHEMA))
    feed, seen = _counted(spark, _feed(spark, [(1, 10, "2024-03-09T00:00:00"), (2, 10, "2024-03-09T00:00:00")]))
    accepted, _ = recovery.recover_late_rows(spark, feed, target, AS_OF)
    assert [r["id"] for r in accepted.collect()] == [10]
    assert seen.value == 2


def test_upsert_reads_the_feed_once(spark, scratch):
    table = MonthlyTable(spark, os.path.join(scratch, "target"))
    rows = [(1, "P", None, dt.datetime(2024, 1, 5), 1, Decimal(1), "S"), (2, "P", "C", dt.datetime(2024, 1, 5), 1, Decimal(1), "S")]
    table.replace_months(spark.createDataFrame(rows, SALE_TABLE_SCHEMA))
    feed = _feed(spark, [(1, 1, "2024-01-05T00:00:00"), (1, 3, None)]).withColumns({"product_name": F.lit(None).cast("string"), "customer_name": F.lit("P")})
    feed, seen = _counted(spark, feed)
    found = loads.upsert_sales(table, feed, os.path.join(scratch, "refused"))
    # The same text in another column is a change.
    assert sorted((r["id"], r["product_name"], r["customer_name"]) for r in found.collect()) == [(1, None, "P"), (2, "P", "C")]
    assert [(r["id"], r["reasons"]) for r in spark.read.parquet(os.path.join(scratch, "refused")).collect()] == [(3, ["sale_date"])]
    assert seen.value == 2


def test_month_partitions_prune_lookback_reads(spark, scratch, small_dir):
    path = os.path.join(scratch, "by-month")
    files.write_by_month(spark.read.parquet(f"{small_dir}/sellout_loaded.parquet"), path)
    recent = io.read_recent_months(spark, path, dt.datetime(2025, 11, 15))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "month#" in plan
    months = {r["month"] for r in recent.select("month").distinct().collect()}
    assert months <= {dt.date(2025, 11, 1), dt.date(2025, 12, 1)}
    expected = spark.read.parquet(f"{small_dir}/sellout_loaded.parquet").where(
        F.col("sale_date") >= F.lit(dt.datetime(2025, 11, 15))
    )
    assert recent.count() == expected.count()


def test_documents_append_twice_doubles_clients(spark, scratch, small_dir):
    path = os.path.join(scratch, "docs")
    registry = spark.read.parquet(f"{small_dir}/client_registry.parquet")
    files.append_documents(registry, path)
    files.append_documents(registry, path)
    back = spark.read.schema(CLIENT_DOCUMENT_SCHEMA).json(path)
    counts = {r["cliente_id"]: r["count"] for r in back.groupBy("cliente_id").count().collect()}
    assert set(counts.values()) == {2} and len(counts) == registry.count()


def test_even_write_balances_a_hot_store(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    rows = [(i, "hot" if i % 3 else f"s{i % 50}") for i in range(30_000)]
    df = spark.createDataFrame(rows, "id long, store_location string").repartition(7, "store_location")
    out = os.path.join(scratch, "even")
    files.write_evenly(df, out, 10)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(out + "/part-*.parquet")]
    assert len(counts) == 10 and sum(counts) == 30_000
    assert max(counts) - min(counts) <= 0.01 * 30_000 + 1
