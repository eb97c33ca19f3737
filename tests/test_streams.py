"""Streaming jobs survive a stop and restart: the final result equals one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import rows_of
from tillflow.streaming import feed as S

FEED_DDL = (
    "fetch_id long, fetched_at timestamp_ntz, id long, product_name string, customer_name string, "
    "sale_date string, quantity long, sale_amount double, store_location string"
)


def _feed_rows():
    base = dt.datetime(2025, 12, 1)
    rows = []
    for f in range(1, 7):
        for i in range(5):
            sid = f * 10 + i
            date = f"2025-11-{10 + f + i:02d}T10:00:00" if i != 4 else None
            rows.append((f, base + dt.timedelta(hours=f), sid, "P", "C", date, i, 10.005 * i, " Vila  X " if i % 2 else "vila x"))
        rows.append((f, base + dt.timedelta(hours=f), 12, "P", "C", "2025-11-13T10:00:00", 2, 20.01, "vila x"))
    return rows


def _land(spark, rows, folder, fetches):
    for f in fetches:
        part = [r for r in rows if r[0] == f]
        spark.createDataFrame(part, FEED_DDL).coalesce(1).write.parquet(os.path.join(folder, f"fetch={f:04d}"))


def _stream(spark, folder):
    schema = spark.createDataFrame([], FEED_DDL).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true"
    ).parquet(folder)


def _target(spark):
    return spark.createDataFrame(
        [(1, "P", "C", dt.datetime(2025, 11, 14, 10), 1, None, "S")],
        "id long, product_name string, customer_name string, sale_date timestamp_ntz, quantity int, "
        "sale_amount decimal(10,2), store_location string",
    )


def test_incremental_stream_restart_equals_one_run(spark, scratch):
    rows = _feed_rows()
    one = os.path.join(scratch, "one")
    _land(spark, rows, f"{one}/in", range(1, 7))
    job = S.IncrementalStream(spark, _target(spark), f"{one}/out")
    job.run(_stream(spark, f"{one}/in"), f"{one}/ck")
    expected = rows_of(job.result().collect())

    two = os.path.join(scratch, "two")
    _land(spark, rows, f"{two}/in", range(1, 4))
    job = S.IncrementalStream(spark, _target(spark), f"{two}/out")
    job.run(_stream(spark, f"{two}/in"), f"{two}/ck")
    _land(spark, rows, f"{two}/in", range(4, 7))
    job = S.IncrementalStream(spark, _target(spark), f"{two}/out")
    job.run(_stream(spark, f"{two}/in"), f"{two}/ck")
    assert rows_of(job.result().collect()) == expected
    got = job.result()
    assert got.where(F.col("sale_date") <= F.lit(dt.datetime(2025, 11, 14, 10))).count() == 0
    assert got.groupBy(*[c for c in got.columns]).count().where("count > 1").count() == 0


def test_quarantine_and_totals_streams_restart(spark, scratch):
    rows = _feed_rows()
    root = os.path.join(scratch, "q")
    _land(spark, rows, f"{root}/in", range(1, 3))
    sink = S.ChangeSink(spark, f"{root}/totals", ["store", "day"])
    S.run_quarantine_stream(_stream(spark, f"{root}/in"), f"{root}/clean", f"{root}/bad", f"{root}/ck")
    S.run_changes_stream(S.store_day_totals_stream(_stream(spark, f"{root}/in")), sink, f"{root}/ck-totals")
    _land(spark, rows, f"{root}/in", range(3, 7))
    S.run_quarantine_stream(_stream(spark, f"{root}/in"), f"{root}/clean", f"{root}/bad", f"{root}/ck")
    S.run_changes_stream(S.store_day_totals_stream(_stream(spark, f"{root}/in")), sink, f"{root}/ck-totals")
    clean = spark.read.parquet(f"{root}/clean").count()
    bad = spark.read.parquet(f"{root}/bad").count()
    assert clean + bad == len(rows)
    totals = sink.read_latest(S.STORE_DAY_SCHEMA)
    distinct_dated = {r[2:] for r in rows if r[5] is not None}
    assert totals.agg(F.sum("records")).first()[0] == len(distinct_dated)
    assert {r["store"] for r in totals.collect()} == {"vila x"}


def test_first_delivery_stream_emits_each_record_once(spark, scratch):
    rows = _feed_rows()
    root = os.path.join(scratch, "d")
    _land(spark, rows, f"{root}/in", range(1, 4))
    job = S.FirstDeliveryStream(spark, f"{root}/out")
    job.run(_stream(spark, f"{root}/in"), f"{root}/ck")
    _land(spark, rows, f"{root}/in", range(4, 7))
    job.run(_stream(spark, f"{root}/in"), f"{root}/ck")
    got = {(r["id"], r["fetch_id"]) for r in job.result().collect()}
    first = {}
    for r in rows:
        first.setdefault(r[2:], r[0])
    assert got == {(k[0], f) for k, f in first.items()}
    assert job.result().count() == len(first)


def test_response_landing_and_lateness_survive_a_restart(spark, scratch):
    # Made-up capture bodies for the test; fetch 2 is stored twice and fetch 3 failed.
    caps = [
        (1, "e", dt.datetime(2025, 12, 2), 200, '[{"id": 1, "sale_date": "2025-12-01T10:00:00", "sale_amount": 5}]'),
        (2, "e", dt.datetime(2025, 12, 3), 200, '[{"id": 2, "quantity": "x"}, {"id": 3}]'),
        (2, "e", dt.datetime(2025, 12, 3), 200, '[{"id": 2, "quantity": "x"}, {"id": 3}]'),
        (3, "e", dt.datetime(2025, 12, 4), 503, '{"detail": "down"}'),
    ]
    ddl = "fetch_id long, endpoint string, fetched_at timestamp_ntz, http_status int, body string"
    root = os.path.join(scratch, "caps")
    schema = spark.createDataFrame([], ddl).schema

    def land(rows, name):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(os.path.join(root, "in", name))

    def run():
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/in")
        S.run_response_ingest(stream, f"{root}/records", f"{root}/problems", f"{root}/ck")

    land(caps[:2], "a")
    run()
    land(caps[2:], "b")
    run()
    records = spark.read.parquet(f"{root}/records")
    assert sorted((r["fetch_id"], r["position"]) for r in records.collect()) == [(1, 0), (2, 0), (2, 1)]
    assert [r["bad_fields"] for r in records.where("fetch_id = 2 AND position = 0").collect()] == [["quantity"]]
    problems = spark.read.parquet(f"{root}/problems").collect()
    assert [(r["fetch_id"], r["problem"]) for r in problems] == [(3, "failed")]


def test_lateness_snapshot_counts_each_row_once_across_restarts(spark, scratch):
    rows = _feed_rows()
    root = os.path.join(scratch, "late")
    sink = S.ChangeSink(spark, f"{root}/days", ["day"])
    _land(spark, rows, f"{root}/in", range(1, 4))
    S.run_changes_stream(S.late_arrivals_stream(_stream(spark, f"{root}/in")), sink, f"{root}/ck")
    _land(spark, rows, f"{root}/in", range(4, 7))
    S.run_changes_stream(S.late_arrivals_stream(_stream(spark, f"{root}/in")), sink, f"{root}/ck")
    days = sink.read_latest(S.LATE_ARRIVALS_SCHEMA).collect()
    assert sum(r["rows"] for r in days) == len(rows)
    assert sum(r["dated"] for r in days) == sum(1 for r in rows if r[5] is not None)


def test_merged_folders_change_no_result(spark, scratch):
    schema = spark.createDataFrame([], "k long, v long").schema
    plain, merged = S.ChangeSink(spark, f"{scratch}/plain", ["k"]), S.ChangeSink(spark, f"{scratch}/merged", ["k"], merge_every=3)
    for epoch in range(8):
        rows = spark.createDataFrame([(epoch % 4, epoch), (9, -epoch)], schema)
        plain.write(rows, epoch)
        merged.write(rows, epoch)
        merged = S.ChangeSink(spark, f"{scratch}/merged", ["k"], merge_every=3)  # as after a restart
    merged.write(rows, 7)  # a replayed micro-batch
    assert sorted(map(tuple, merged.read(schema).collect())) == sorted(map(tuple, plain.read(schema).collect())) == [(0, 4, 4), (1, 5, 5), (2, 6, 6), (3, 7, 7), (9, -7, 7)]
    assert sorted(os.listdir(f"{scratch}/merged/_merged")) == ["000000000002", "000000000005"]
