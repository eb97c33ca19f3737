"""Load scenarios: marks, late and tied rows, stale and future targets, batches, failures."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tillflow.operators import incremental as inc
from tillflow.plans import loads as loads_module
from tillflow.plans.loads import load_feed, read_sales_table
from tillflow.schemas import SALE_TABLE_SCHEMA
from tillflow.sinks.target import ParquetTarget

AS_OF = "2024-03-31"
FEED_DDL = (
    "fetch_id long, fetched_at timestamp_ntz, id long, product_name string, customer_name string, "
    "sale_date string, quantity long, sale_amount double, store_location string"
)


def day(md: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{md}T00:00:00")


def target_with(spark, root, dates, first_id=1):
    target = ParquetTarget(spark, root)
    if dates is not None:
        rows = [(first_id + i, "P", "C", d and day(d), 1, None, "S") for i, d in enumerate(dates)]
        target.publish(spark.createDataFrame(rows, SALE_TABLE_SCHEMA))
    return target


def feed_with(spark, dates, first_id=100, fetch_id=1):
    rows = [
        (fetch_id, day("04-01"), first_id + i, "P", "C", d and f"2024-{d}T00:00:00", 1, 1.0, "S")
        for i, d in enumerate(dates)
    ]
    return spark.createDataFrame(rows, FEED_DDL)


def appended_dates(target, result):
    rows = target.read_batch(result.batch).collect()
    return sorted((r["sale_date"] for r in rows), key=lambda d: (d is None, d))


@pytest.mark.parametrize(
    "target_dates, source_dates, lookback, appended, mark_after",
    [
        (None, ["03-10", None], 30, ["03-10", None], "03-10"),
        (["03-10"], ["03-09", "03-10", "03-11", None], 30, ["03-11"], "03-11"),
        (["03-10"], ["03-09"], 30, [], "03-10"),
        (["03-01"], ["02-28", "03-02"], 30, ["03-02"], "03-02"),
        (["02-29"], ["02-28", "03-02"], 30, ["02-28", "03-02"], "03-02"),
        (["02-29"], ["02-28", "03-02"], None, ["03-02"], "03-02"),
        (["12-31"], ["03-11"], 30, [], "12-31"),
    ],
)
def test_load_scenarios(spark, scratch, target_dates, source_dates, lookback, appended, mark_after):
    target = target_with(spark, os.path.join(scratch, "t"), target_dates)
    result = load_feed(spark, feed_with(spark, source_dates), target, AS_OF, lookback)
    assert appended_dates(target, result) == [d and day(d) for d in appended]
    assert result.mark_after == day(mark_after)
    again = load_feed(spark, feed_with(spark, source_dates), target, AS_OF, lookback)
    if target_dates is not None or None not in source_dates:
        assert again.appended == 0, "a rerun right after a load appends nothing"


def test_two_batches_carry_the_mark(spark, scratch):
    target = target_with(spark, os.path.join(scratch, "t"), ["03-10"])
    loader = inc.IncrementalLoader(spark, target, AS_OF)
    first = loader.load(feed_with(spark, ["03-12"], first_id=100).select(*inc.SALE_COLUMNS))
    second = loader.load(feed_with(spark, ["03-11", "03-13"], first_id=200).select(*inc.SALE_COLUMNS))
    assert appended_dates(target, first) == [day("03-12")]
    assert appended_dates(target, second) == [day("03-13")]
    assert (first.mark_before, first.mark_after, second.mark_after) == (day("03-10"), day("03-12"), day("03-13"))


def test_unreadable_target_raises(spark, scratch):
    root = os.path.join(scratch, "broken")
    os.makedirs(os.path.join(root, "batch=x"))
    with open(os.path.join(root, "batch=x", "part-0.parquet"), "wb") as f:
        f.write(b"this is not parquet")  # made-up corrupt file for the test
    with pytest.raises(Exception):
        load_feed(spark, feed_with(spark, ["03-11"]), ParquetTarget(spark, root), AS_OF)
    absent = read_sales_table(spark, os.path.join(scratch, "absent"))
    assert absent.count() == 0 and absent.schema == SALE_TABLE_SCHEMA
    with pytest.raises(Exception):
        read_sales_table(spark, os.path.join(root, "batch=x")).collect()


class _FailOnce(ParquetTarget):
    failed = False

    def publish(self, batch, token=None):
        if not self.failed:
            self.failed = True
            batch = batch.withColumn(
                "id", F.coalesce(F.when(F.col("id") % 2 == 0, F.raise_error(F.lit("disk full"))).cast("long"), "id")
            )
        return super().publish(batch, token)


def test_failed_write_leaves_target_and_mark(spark, scratch):
    target = _FailOnce(spark, os.path.join(scratch, "t"))
    ParquetTarget.publish(target, spark.createDataFrame([(1, "P", "C", day("03-10"), 1, None, "S")], SALE_TABLE_SCHEMA))
    source = feed_with(spark, ["03-11", "03-12", "03-13", "03-14"], first_id=100)
    with pytest.raises(Exception, match="disk full"):
        load_feed(spark, source, target, AS_OF)
    assert target.read().count() == 1
    assert inc.collect_mark(target.read(), AS_OF) == day("03-10")
    result = load_feed(spark, source, target, AS_OF)
    assert result.appended == 4 and target.read().count() == 5
    assert target.read().groupBy("id").count().where("count > 1").count() == 0


def test_contract_rejections_are_quarantined(spark, scratch):
    target = target_with(spark, os.path.join(scratch, "t"), ["03-10"], first_id=1)
    rows = [
        (1, day("04-01"), None, "P", "C", "2024-03-20T00:00:00", 1, 1.0, "S"),
        (1, day("04-01"), 1, "P", "C", "2024-03-20T00:00:00", 1, 1.0, "S"),
        (1, day("04-01"), 50, "P", "C", "2024-03-20T00:00:00", 1, 1.0, "S"),
        (1, day("04-01"), 50, "Q", "C", "2024-03-20T00:00:00", 1, 1.0, "S"),
        (1, day("04-01"), 51, "P", "C", "2024-03-20T00:00:00", 3_000_000_000, 1.0, "S"),
        (1, day("04-01"), 52, "P", "C", "2024-03-20T00:00:00", 1, 99999999.995, "S"),
        (1, day("04-01"), 53, "é" * 101, "C", "2024-03-20T00:00:00", 1, 1.0, "S"),
        (1, day("04-01"), 54, "é" * 100 + "  ", "C", "2024-03-20T00:00:00", 1, 2.675, "S"),
        (1, day("04-01"), 54, "é" * 100 + "  ", "C", "2024-03-20T00:00:00", 1, 2.675, "S"),
    ]
    q = os.path.join(scratch, "q")
    result = load_feed(spark, spark.createDataFrame(rows, FEED_DDL), target, AS_OF, quarantine_root=q)
    got = target.read_batch(result.batch).collect()
    assert [(r["id"], len(r["product_name"]), str(r["sale_amount"])) for r in got] == [(54, 100, "2.68")]
    reasons = {r["id"]: r["reasons"] for r in spark.read.parquet(result.quarantine_path).collect()}
    assert reasons == {
        None: ["null_id"], 1: ["in_target"], 50: ["repeated_id"], 51: ["quantity"], 52: ["sale_amount"], 53: ["length"]
    }


def test_more_rows_are_replayed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(inc, "ROWS_PER_TASK", 10)
    feed = spark.createDataFrame([(1, day("04-01"), i % 300, "P", "C", "2024-03-11T00:00:00", 1, 1.0, "S") for i in range(600)], FEED_DDL)
    rows = feed.withColumn("parsed_date", inc.parse_iso_timestamp("sale_date")).withColumn("batch", F.col("fetch_id"))
    found = inc.load_batches_closed_form(rows, None, ["fetched_at"], ts="parsed_date")
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 300 and len(sizes) > 30 and max(sizes) < 30


def test_closed_form_batches_equal_sequential_loads(spark, scratch):
    rng = random.Random(7)
    start = day("03-10")
    rows, fid = [], 0
    for b in range(12):
        fid += 1
        for _ in range(rng.randint(0, 4)):
            md = rng.choice(["03-08", "03-10", "03-11", "03-12", "03-15", "03-20", None])
            rows.append((fid, day("04-01") + dt.timedelta(hours=b), len(rows) + 1000, "P", "C",
                         md and f"2024-{md}T00:00:00", 1, 1.0, "S"))
    feed = spark.createDataFrame(rows, FEED_DDL)
    parsed = feed.withColumn("parsed_date", inc.parse_iso_timestamp("sale_date")).withColumn("batch", F.col("fetch_id"))
    closed = {(r["fetch_id"], r["id"]) for r in inc.load_batches_closed_form(parsed, start, ["fetched_at"], ts="parsed_date").collect()}
    mark, sequential = start, set()
    for b in range(1, fid + 1):
        batch = [r for r in rows if r[0] == b]
        for r in batch:
            d = r[5] and dt.datetime.fromisoformat(r[5])
            if mark is None or (d is not None and d > mark):
                sequential.add((r[0], r[2]))
        dates = [dt.datetime.fromisoformat(r[5]) for r in batch if r[5] and (mark is None or dt.datetime.fromisoformat(r[5]) > mark)]
        if dates:
            mark = max(dates) if mark is None else max(mark, max(dates))
    assert closed == sequential


def test_target_lookback_reads_prune_month_folders(spark, scratch):
    target = ParquetTarget(spark, os.path.join(scratch, "t"))
    rows = [(i, "P", "C", dt.datetime(2024, 1 + i % 4, 5), 1, None, "S") for i in range(40)]
    target.publish(spark.createDataFrame(rows, SALE_TABLE_SCHEMA))
    target.publish(spark.createDataFrame([(99, "P", "C", None, 1, None, "S")], SALE_TABLE_SCHEMA))
    recent = target.read_since(day("03-01"))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert sorted({r["sale_date"].month for r in recent.collect()}) == [3, 4]
    assert target.read().count() == 41


def test_strict_capture_job_refuses_before_writing(spark, scratch):
    # Made-up capture bodies for the test: one clean record, then one with a comma decimal amount.
    good = '[{"id": 500, "product_name": "A", "sale_date": "2024-03-20T10:00:00", "quantity": 2, "sale_amount": "12.5"}]'
    bad = '[{"id": 501, "product_name": "B", "sale_date": "2024-03-21T10:00:00", "quantity": 1, "sale_amount": "12,5"}]'
    ddl = "fetch_id long, endpoint string, fetched_at timestamp_ntz, http_status int, body string"
    target = target_with(spark, os.path.join(scratch, "t"), ["03-10"])
    caps = spark.createDataFrame([(1, "e", day("04-01"), 200, good), (2, "e", day("04-01"), 200, bad)], ddl)
    with pytest.raises(loads_module.StrictMappingError):
        loads_module.load_captures_strict(spark, caps, target, AS_OF)
    assert target.read().count() == 1
    rows = loads_module.load_captures_strict(spark, caps.where("fetch_id = 1"), target, AS_OF).collect()
    assert [(r["id"], r["sale_amount"], r["quantity"]) for r in rows] == [(500, 12.5, 2)]
    assert rows[0].__fields__ == sorted(rows[0].__fields__)


def test_two_level_running_max_matches_a_loop(spark):
    import random

    rng = random.Random(2)
    rows = [(i, rng.choice([None, rng.randint(0, 1000)])) for i in range(700)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["before"] for r in inc.running_max_before(df, ["k"], "v").collect()}
    best = None
    for k, v in rows:
        assert got[k] == best
        if v is not None:
            best = v if best is None else max(best, v)
