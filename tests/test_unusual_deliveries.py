"""Expected rows written by hand for deliveries that loads, streams and reports must not lose."""

import datetime as dt

from pyspark.sql import functions as F

from tillflow.functions.dates import format_iso_timestamp, parse_iso_timestamp
from tillflow.plans import common as C
from tillflow.plans import insights, loads, registry, reports, star
from tillflow.schemas import SALE_TABLE_SCHEMA
from tillflow.sinks.target import ParquetTarget
from tillflow.sources import responses as R
from tillflow.streaming import feed as S

CAPTURE = "fetch_id long, endpoint string, fetched_at timestamp_ntz, http_status int, body string"
FEED = (
    "fetch_id long, fetched_at timestamp_ntz, id long, product_name string, customer_name string, "
    "sale_date string, quantity long, sale_amount double, store_location string"
)
NOON = dt.datetime(2025, 12, 1, 12)


def capture(fetch_id, body, status=200):
    return (fetch_id, "http://erp.example.test/sales", NOON, status, body)


def sale(fetch_id, id_, date, quantity=1, name="Ana", store="Recife", at=NOON):
    return (fetch_id, at, id_, "Caneta", name, date, quantity, 2.5, store)


def test_dates_end_with_their_text(spark):
    rows = spark.createDataFrame([("2025-01-01T10:00:00\n",), ("2025-01-01T10:00:00",)], "t string")
    assert [r[0] for r in rows.select(parse_iso_timestamp("t")).collect()] == [None, dt.datetime(2025, 1, 1, 10)]


def test_stored_times_ignore_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 does not exist there on this day
    try:
        rows = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2025-03-09 02:30:00.05'")
        shown = {r[0] for r in rows.select(format_iso_timestamp("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shown == {"2025-03-09T02:30:00", "2025-03-09T02:30:00.050000"}


def test_elements_of_unusual_bodies(spark):
    bodies = ['[{"id": 1}, "text", null, 5]', "[]", '[{"id": 2}', '{"id": 3}', "junk", None]
    rows = spark.createDataFrame([capture(n, b) for n, b in enumerate(bodies)] + [capture(0, bodies[0])], CAPTURE)
    elements = R.capture_elements(rows)
    assert sorted((r["fetch_id"], r["position"]) for r in elements.collect()) == [(0, 0), (0, 1), (0, 2), (0, 3)]
    wrong = R.sale_type_violations(elements).collect()
    assert sorted((r["position"], r["violations"]) for r in wrong) == [(1, ["record"]), (2, ["record"]), (3, ["record"])]
    assert {r["fetch_id"] for r in R.capture_report(rows).collect()} == {2, 3, 4, 5}


def test_bodies_that_only_look_like_arrays_are_refused(spark):
    # Made-up bodies: text behind an array, two arrays, single quotes, stray ends and a trailing comma.
    bodies = ['[{"id": 7}] <html>oops', '[{"id": 7}][{"id": 8}]', "[{'id': 7}]", '[{"id": 7}],[{"id": 8}]', '[{"id": 7}]}', "[1]] x", '[{"id": 7},]', "[NaN]", ""]
    rows = spark.createDataFrame([capture(n, b) for n, b in enumerate(bodies)], CAPTURE)
    assert R.capture_elements(rows).collect() == []
    assert {r["fetch_id"]: r["problem"] for r in R.capture_report(rows).collect()} == dict.fromkeys(range(len(bodies)), "unparseable")


def test_a_text_that_holds_json_is_no_record(spark):
    elements = R.capture_elements(spark.createDataFrame([capture(1, '["{\\"id\\": 7}"]')], CAPTURE))
    assert [r["violations"] for r in R.sale_type_violations(elements).collect()] == [["record"]]
    assert R.bind_sale_records(elements).first()["id"] is None


def test_a_repeated_key_has_its_last_value(spark):
    assert R.bind_sale_records(R.capture_elements(spark.createDataFrame([capture(1, '[{"id": 7, "id": 8}]')], CAPTURE))).first()["id"] == 8


def test_large_bodies_yield_every_record(spark):
    body = F.concat(F.lit("["), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda i: F.format_string('{"id": %d, "product_name": "%s"}', i, F.lit("x" * 100))), ","), F.lit("]"))
    rows = spark.createDataFrame([capture(1, "")], CAPTURE).withColumn("body", body)
    assert R.bind_sale_records(R.capture_elements(rows)).agg(F.count_distinct("id")).first()[0] == 200_000


def test_each_element_is_parsed_once(spark):
    rows = spark.createDataFrame([capture(1, "[]")], CAPTURE)
    plan = R.sale_type_violations(R.capture_elements(rows, deduplicate=False))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2 and "parse_json" not in plan


def test_keys_with_brackets_dots_and_quotes(spark):
    rows = spark.createDataFrame([capture(1, '[{"a[0]": 7, "b.c": 1.5, "d\\"e": "x", "f\'g": 2}]')], CAPTURE)
    record = R.read_inferred_records(R.capture_elements(rows)).first().asDict()
    assert record == {"fetch_id": 1, "a[0]": 7, "b.c": 1.5, 'd"e': "x", "f'g": 2}


def test_id_shared_with_a_wrongly_typed_record_is_refused(spark, scratch):
    good = '{{"id": {}, "product_name": "Caneta", "sale_date": "2025-12-01T10:00:00", "quantity": 1, "sale_amount": 2.5}}'
    bad = good.format(1).replace('"quantity": 1', '"quantity": "1"')
    rows = spark.createDataFrame([capture(1, f"[{good.format(1)}, {bad}, {good.format(2)}]")], CAPTURE)
    target = ParquetTarget(spark, f"{scratch}/target", SALE_TABLE_SCHEMA)
    result = loads.load_captures(spark, rows, target, quarantine_root=f"{scratch}/quarantine")
    assert [r["id"] for r in target.read_batch(result.batch).collect()] == [2]


def write_parts(spark, folder, *parts):
    for part in parts:
        spark.createDataFrame(part, FEED).coalesce(1).write.mode("append").parquet(folder)


def test_fetch_over_two_micro_batches_keeps_all_rows(spark, scratch):
    first = [sale(1, 1, "2025-12-01T10:00:00"), sale(1, 2, "2025-12-01T08:00:00")]
    second = [sale(1, 3, "2025-12-01T09:00:00"), sale(1, 4, "2025-12-01T07:00:00"), first[0]]
    write_parts(spark, f"{scratch}/feed", first, second)
    target = spark.createDataFrame([], SALE_TABLE_SCHEMA)
    job = S.IncrementalStream(spark, target, f"{scratch}/sink")
    stream = S.read_stream(spark, f"{scratch}/feed", spark.read.parquet(f"{scratch}/feed").schema, max_files_per_trigger=1)
    job.run(stream, f"{scratch}/checkpoint")
    assert sorted(r["id"] for r in job.result().collect()) == [1, 2, 3, 4]


def test_published_micro_batch_is_read_again_on_replay(spark, scratch):
    sink = S.ChangeSink(spark, f"{scratch}/totals", ["store", "day"])
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(5).mapInArrow(count, "id long")
    sink.write(rows, 0)
    sink.write(rows, 0)
    assert seen.value == 10


def test_large_sales_count_as_demand(spark, scratch):
    rows = [sale(1, 1, "2025-12-01T10:00:00", 20_000), sale(1, 2, "2025-12-01T10:00:00", -3), sale(1, 3, "2025-12-01T10:00:00", 2)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{scratch}/{C.FEED}.parquet")
    assert sorted(r["quantity"] for r in insights.demand_history(spark, scratch).collect()) == [2, 20_000]


def test_names_of_punctuation_are_different_buyers(spark):
    names = spark.createDataFrame([("-",), ("???",), ("Zé  Lima",), ("ze lima.",)], "n string")
    assert [r[0] for r in names.select(insights.name_key("n")).collect()] == ["-", "???", "ze lima", "ze lima"]


def test_a_day_does_not_hide_in_its_own_baseline(spark, scratch):
    days = [dt.datetime(2025, 9, 1) + dt.timedelta(weeks=w) for w in range(9)]
    rows = [sale(w, 1000 * w + n, f"{day:%Y-%m-%d}T10:00:00") for w, day in enumerate(days) for n in range(300 if w == 4 else 10)]
    spark.createDataFrame(rows, FEED).write.parquet(f"{scratch}/{C.FEED}.parquet")
    found = reports.store_sales_anomalies(spark, scratch).select("day", "sales", F.round("baseline_mean")).collect()
    assert [tuple(r) for r in found] == [(days[4].date(), 300, 10.0)]


def test_silent_and_unknown_stores(spark, scratch):
    later = NOON + dt.timedelta(days=3)
    feed = [sale(1, 1, None), sale(2, 1, None, at=later), sale(1, 2, None), sale(1, None, None), sale(1, 9, None)]
    captures = [capture(7, '[{"id": 3}, {"id": "4"}]'), capture(7, '[{"id": 3}, {"id": "4"}]'), capture(8, '[{"id": 4}]', 500)]
    stores = [(1, " S1"), (2, "s1"), (3, "s2"), (4, "s2"), (9, None)]
    methods = "array(named_struct('tipo_metodo', ' FTP'), named_struct('tipo_metodo', 'api'), named_struct('tipo_metodo', NULL), named_struct('tipo_metodo', 'ftp'))"
    lojas = f"array(named_struct('loja_id', 'S1', 'metodos', {methods}), named_struct('loja_id', 's2', 'metodos', NULL), named_struct('loja_id', 's3', 'metodos', array()))"
    spark.createDataFrame(feed, FEED).write.parquet(f"{scratch}/{C.FEED}.parquet")
    spark.createDataFrame(captures, CAPTURE).write.parquet(f"{scratch}/{C.RESPONSES}.parquet")
    spark.createDataFrame(stores, "id long, loja_id string").write.parquet(f"{scratch}/sale_stores.parquet")
    spark.sql(f"SELECT 'c' AS cliente_id, {lojas} AS lojas").write.parquet(f"{scratch}/{C.REGISTRY}.parquet")
    rows = [tuple(r)[1:] for r in registry.store_delivery_status(spark, scratch).orderBy("loja_id").collect()]
    assert rows == [("s1", ["api", "ftp"], 2, NOON, later, 0), ("s2", [], 1, NOON, NOON, 3), ("s3", [], 0, None, None, None)]


def first_wide_step_above(df, name):
    """The join or aggregate that the rows of plan node ``name`` reach first."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    steps = [(len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-")) for line in lines]
    at = next(n for n, (_, step) in enumerate(steps) if step.startswith(name))
    depth = steps[at][0]
    for indent, step in reversed(steps[:at]):
        if indent < depth:
            depth = indent
            if step.startswith(("Join", "Aggregate")):
                return step.split()[0]


def test_captured_records_are_reduced_before_any_join(spark, scratch):
    spark.createDataFrame([sale(1, 1, None)], FEED).write.parquet(f"{scratch}/{C.FEED}.parquet")
    spark.createDataFrame([capture(7, '[{"id": 3}]')], CAPTURE).write.parquet(f"{scratch}/{C.RESPONSES}.parquet")
    spark.createDataFrame([(3, "s1")], "id long, loja_id string").write.parquet(f"{scratch}/sale_stores.parquet")
    lojas = "array(named_struct('loja_id', 's1', 'metodos', array(named_struct('tipo_metodo', 'api'))))"
    spark.sql(f"SELECT 'c' AS cliente_id, {lojas} AS lojas").write.parquet(f"{scratch}/{C.REGISTRY}.parquet")
    assert first_wide_step_above(registry.store_delivery_status(spark, scratch), "Generate posexplode") == "Aggregate"
    assert first_wide_step_above(star.captured_sales(C.responses(spark, scratch)), "Generate posexplode") == "Aggregate"
