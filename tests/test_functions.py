"""Edge records for the column expressions: dates, money, text and JSON typing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.functions import dates, money, text
from tillflow.sources import responses as R


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_strict_timestamp_accepts_only_the_iso_shape(spark):
    values = [
        "2020-03-04T05:06:07",
        None,
        "junk",
        "2020-03-04",
        "2020-03-04 05:06:07",
        "2020-02-30T00:00:00",
        "2020-03-04T05:06:07+03:00",
        "2020-03-04T05:06:07Z",
        "2020-03-04T05:06:07.123456",
        "2020-3-04T05:06:07",
        " 2020-03-04T05:06:07",
        "2020-03-04T24:00:00",
        "",
    ]
    got = _one(spark, values, "s string", dates.parse_iso_timestamp("s"))
    assert got[0] == dt.datetime(2020, 3, 4, 5, 6, 7)
    assert all(v is None for v in got[1:])


def test_fraction_allowed_only_when_asked(spark):
    got = _one(
        spark,
        ["2020-03-04T05:06:07.123456", "2020-03-04T05:06:07.5", "2020-03-04T05:06:07.1234567"],
        "s string",
        dates.parse_iso_timestamp("s", allow_fraction=True),
    )
    assert got == [dt.datetime(2020, 3, 4, 5, 6, 7, 123456), dt.datetime(2020, 3, 4, 5, 6, 7, 500000), None]


def test_strict_parse_raises_on_bad_text(spark):
    df = spark.createDataFrame([("2020-03-04",)], "s string")
    with pytest.raises(Exception, match="malformed sale_date"):
        df.select(dates.parse_iso_timestamp_strict("s")).collect()


def test_timestamp_renderings(spark):
    rows = [(dt.datetime(2025, 1, 2, 3, 4, 5),), (dt.datetime(2025, 1, 2, 3, 4, 5, 120000),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = df.select(dates.timestamp_to_text("t"), dates.format_iso_timestamp("t")).collect()
    assert [tuple(r) for r in got] == [
        ("2025-01-02 03:04:05", "2025-01-02T03:04:05"),
        ("2025-01-02 03:04:05.12", "2025-01-02T03:04:05.120000"),
        (None, None),
    ]


def test_lookback_cutoff_is_midnight(spark):
    got = spark.range(1).select(dates.lookback_cutoff("2025-12-15", 30)).first()[0]
    assert got == dt.datetime(2025, 11, 15)


def test_rounding_half_away_from_zero(spark):
    got = _one(spark, [1.005, 2.675, 0.125, -0.125, None], "x double", money.round_amount("x"))
    assert got == [1.01, 2.68, 0.13, -0.13, None]


def test_money_fits_decimal_10_2(spark):
    got = _one(spark, [99999999.99, 99999999.995, -99999999.995, 12.345], "x double", money.to_money("x"))
    assert got == [Decimal("99999999.99"), None, None, Decimal("12.35")]
    flags = _one(spark, [99999999.99, 99999999.995, None], "x double", money.money_overflow("x"))
    assert flags == [False, True, False]


def test_float_prices_widen_through_text(spark):
    got = _one(spark, [5.65], "x float", F.round(money.float_to_double("x"), 2))
    assert got == [5.65]


def test_coerce_double(spark):
    got = _one(spark, ["12.5", " 7 ", "12,5", None, "abc", ".5"], "s string", money.coerce_double("s"))
    assert got == [12.5, 7.0, None, None, None, 0.5]


def test_length_rule_ignores_trailing_spaces_only(spark):
    e100 = "é" * 100
    values = [e100, e100 + "   ", "é" * 101, " " + e100, None]
    got = _one(spark, values, "s string", text.too_long("s"))
    assert got == [False, False, True, True, False]


def test_name_normal_forms(spark):
    values = ["  vila   FAFELUM ", "Ção\tdo  sul", None]
    assert _one(spark, values, "s string", text.city_key("s")) == ["vila fafelum", "ção do sul", None]
    assert _one(spark, values, "s string", text.product_key("s")) == ["Vila fafelum", "Ção do sul", None]


def test_json_binding_flags_wrong_types(spark):
    # Made-up capture bodies for the test: a numeric-text amount, a text quantity,
    # an out-of-range quantity, a missing key, an unknown key and a non-object.
    body = (
        '[{"id": 1, "product_name": "A", "sale_date": "2025-01-01T00:00:00", "quantity": "3", '
        '"sale_amount": "12.5", "store_location": "X", "extra": 1},'
        ' {"id": 2, "customer_name": null, "quantity": 3000000000, "sale_amount": 10},'
        ' 7]'
    )
    caps = spark.createDataFrame(
        [(1, "e", dt.datetime(2025, 1, 1), 200, body), (1, "e", dt.datetime(2025, 1, 1), 200, body),
         (2, "e", dt.datetime(2025, 1, 1), 500, '{"detail": "x"}'), (3, "e", dt.datetime(2025, 1, 1), 200, "[{")],
        "fetch_id long, endpoint string, fetched_at timestamp_ntz, http_status int, body string",
    )
    elements = R.capture_elements(caps)
    bound = {r["position"]: r for r in R.bind_sale_records(elements).collect()}
    assert len(bound) == 3
    assert bound[0]["bad_fields"] == ["quantity", "sale_amount"] and bound[0]["quantity"] is None
    assert bound[1]["bad_fields"] == ["quantity"] and bound[1]["sale_amount"] == 10.0
    assert bound[1]["customer_name"] is None
    violations = {r["position"]: r["violations"] for r in R.sale_type_violations(elements).collect()}
    assert violations[2] == ["record"]
    normalized = {r["position"]: r for r in R.normalize_sale_records(elements).collect()}
    assert normalized[0]["sale_amount"] == 12.5 and normalized[0]["error"] == []
    assert normalized[1]["error"] == ["sale_date"]
    problems = {r["fetch_id"]: r["problem"] for r in R.capture_report(caps).collect()}
    assert problems == {2: "failed", 3: "unparseable"}
    schema = R.infer_record_schema(elements)
    assert [k for k, _ in schema] == sorted(k for k, _ in schema)
    assert dict(schema)["quantity"] == "string" and dict(schema)["id"] == "bigint"


def test_text_prefilter_never_drops_a_newer_strict_time(spark):
    import random

    rng = random.Random(11)
    base = dt.datetime(2025, 1, 1)
    texts = [(base + dt.timedelta(seconds=rng.randint(0, 10**7))).strftime("%Y-%m-%dT%H:%M:%S") for _ in range(300)]
    texts += ["2025-02-30T00:00:00", "junk", None, "2025-03-01", "2025-03-01 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for mark in (base + dt.timedelta(seconds=rng.randint(0, 10**7), microseconds=rng.choice([0, 500000])) for _ in range(5)):
        exact = df.where(dates.parse_iso_timestamp("s") > dates.ntz_literal(mark))
        both = df.where(dates.iso_text_not_before("s", mark)).where(dates.parse_iso_timestamp("s") > dates.ntz_literal(mark))
        assert sorted(r[0] for r in exact.collect()) == sorted(r[0] for r in both.collect())


def test_inferred_schema_matches_python_json(spark, odd_dir):
    import json

    from tillflow.plans import io

    got = io.json_inferred_scan(spark, odd_dir)
    captures = spark.read.parquet(f"{odd_dir}/sellout_responses.parquet").where("http_status = 200").collect()
    seen, records = set(), []
    for c in captures:
        if c["fetch_id"] in seen:
            continue
        seen.add(c["fetch_id"])
        try:
            body = json.loads(c["body"])
        except ValueError:
            continue
        if isinstance(body, list):
            records += [(c["fetch_id"], r) for r in body]
    kinds = {}
    for _, r in records:
        for k, v in (r.items() if isinstance(r, dict) else []):
            if v is None:
                kinds.setdefault(k, 0)
                continue
            rank = 0 if isinstance(v, int) and not isinstance(v, bool) else 1 if isinstance(v, (int, float)) else 2
            kinds[k] = max(kinds.get(k, 0), rank)
    names = {0: "bigint", 1: "double", 2: "string"}
    assert got.columns == ["fetch_id", *sorted(kinds)]
    assert dict(got.dtypes) == {"fetch_id": "bigint", **{k: names[v] for k, v in kinds.items()}}
    assert got.count() == len(records)
