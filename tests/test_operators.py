"""Operators checked against brute force: numbering, medians, samples, heavy hitters,
sketch error bounds, generated data and nested documents."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F
from tillflow.operators import sketches
from tillflow.operators.generate import generate_sales
from tillflow.operators.numbering import dense_global_number
from tillflow.plans import approx, common


def test_dense_numbering_matches_a_sorted_enumeration(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "b", "c"]), rng.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, i int").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last(), F.col("i").asc()]
    got = {r["i"]: r["n"] for r in dense_global_number(df, order, start=101).collect()}
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert got == {r[2]: 101 + pos for pos, r in enumerate(expected)}


def test_exact_median_matches_statistics(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 40))) for g in "abc" for _ in range(rng.randint(1, 60))]
    rows += [("a", None), (None, 4.0), (None, 1.0)]
    rows += [("hot", float(rng.randint(0, 10**6))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(9)
    got = {r["g"]: (r["n"], r["median"]) for r in sketches.exact_median(df, "g", "x").collect()}
    for g in ["a", "b", "c", None, "hot"]:
        xs = [x for k, x in rows if k == g and x is not None]
        assert got[g] == (len(xs), statistics.median(xs))


def test_sample_per_group_is_exact_in_size_and_repeatable(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(3000, 3007)]
    df = spark.createDataFrame(rows, "g string, id long")
    one = sketches.sample_per_group(df.repartition(1), "g", "id", 20, seed=9).collect()
    many = sketches.sample_per_group(df.repartition(13), "g", "id", 20, seed=9).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    counts = {g: sum(1 for r in one if r["g"] == g) for g in ("hot", "cold")}
    assert counts == {"hot": 20, "cold": 7}
    other = sketches.sample_per_group(df, "g", "id", 20, seed=10).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, one))


def test_heavy_hitters_are_exact(spark):
    items = ["a"] * 50 + ["b"] * 9 + [f"x{i}" for i in range(941)] + [None] * 5
    df = spark.createDataFrame([(i,) for i in items], "p string")
    got = {r["item"]: r["n"] for r in sketches.heavy_hitters(df, F.col("p"), 0.01).collect()}
    assert got == {"a": 50}


def test_approximations_stay_within_their_bounds(spark, small_dir):
    from tillflow.operators.records import current_sales
    from tillflow.functions.text import city_key, customer_key

    cur = current_sales(common.feed(spark, small_dir)).withColumn("store", city_key("store_location"))
    cur = cur.where(F.col("store").isNotNull())
    exact = {
        (r["store"], r["month"]): r["n"]
        for r in cur.groupBy("store", F.trunc(F.to_date("sale_date"), "month").alias("month"))
        .agg(F.count_distinct(customer_key("customer_name")).alias("n"))
        .collect()
    }
    est = {(r["store"], r["month"]): r["customers"] for r in approx.approx_distinct_customers(spark, small_dir).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= (2 if n < 40 else 0.05 * n)
    amounts = {}
    for r in cur.where(F.col("sale_amount").isNotNull()).select("store", "sale_amount").collect():
        amounts.setdefault(r["store"], []).append(r["sale_amount"])
    for r in approx.approx_amount_quantiles(spark, small_dir).collect():
        xs = sorted(amounts[r["store"]])
        assert r["n"] == len(xs)
        for q, est_value in ((0.5, r["p50"]), (0.95, r["p95"])):
            lo = sum(1 for x in xs if x < est_value)
            hi = sum(1 for x in xs if x <= est_value)
            tol = max(1, 0.01 * len(xs))
            assert lo - tol <= q * len(xs) <= hi + tol


def test_generated_sales_are_repeatable_and_in_range(spark, small_dir):
    feed = common.feed(spark, small_dir)
    products = common.products(spark, small_dir).select("product_name")

    def make(seed, parts):
        return generate_sales(
            spark, 500, seed, products.repartition(parts), feed.select("customer_name").repartition(parts),
            feed.select("store_location"),
        )

    a = sorted(map(tuple, make(1, 3).collect()))
    b = sorted(map(tuple, make(1, 11).collect()))
    c = sorted(map(tuple, make(2, 3).collect()))
    assert a == b and a != c
    assert [r[0] for r in a] == list(range(1, 501))
    for r in a:
        assert 1 <= r[4] <= 20 and 10 <= float(r[5]) <= 500
        assert r[1] == r[1][:1].upper() + r[1][1:].lower()
        assert r[3].year == 2025 and r[3].microsecond == 0


def test_reports_from_a_materialised_current_sales_table(spark, small_dir, scratch):
    import os

    from helpers import rows_of, same_rows
    from tillflow.plans import reports

    table = reports.write_current_sales(spark, small_dir, os.path.join(scratch, "current"))
    for report in (reports.daily_store_sales, reports.monthly_store_rollup, reports.top_products_per_store,
                   reports.client_city_sales, approx.approx_top_products, approx.amount_outliers):
        direct = rows_of(report(spark, small_dir).collect())
        shared = rows_of(report(spark, small_dir, current=table).collect())
        assert same_rows(direct, shared), report.__name__


def test_key_rules_with_a_third_of_rows_without_id(spark):
    """NULL ids bypass the per-id join; the reasons equal a brute-force evaluation."""
    import datetime as dt

    from tillflow.operators import contracts

    rows = []
    for i in range(900):
        sid = None if i % 3 == 0 else i % 200
        qty = 3_000_000_000 if i % 97 == 0 else i % 20
        rows.append((1, dt.datetime(2025, 1, 1), sid, "P" if i % 7 else "Q", "C", "2025-01-01T00:00:00", qty, 1.0, "S"))
    ddl = ("fetch_id long, fetched_at timestamp_ntz, id long, product_name string, customer_name string, "
           "sale_date string, quantity long, sale_amount double, store_location string")
    feed = spark.createDataFrame(rows, ddl).repartition(5)
    got = sorted(
        (r["id"] is None, -1 if r["id"] is None else r["id"], tuple(r["reasons"]))
        for r in contracts.sale_quarantine(feed).collect()
    )
    records = {}
    for r in rows:
        if r[2] is not None:
            records.setdefault(r[2], set()).add(r[2:])
    expected = []
    for r in rows:
        reasons = []
        if r[2] is None:
            reasons.append("null_id")
        elif len(records[r[2]]) > 1:
            reasons.append("repeated_id")
        if not -2**31 <= r[6] < 2**31:
            reasons.append("quantity")
        expected.append((r[2] is None, r[2] if r[2] is not None else -1, tuple(reasons)))
    assert got == sorted(expected)


def test_two_stage_top_k_matches_a_full_sort(spark):
    import random

    rng = random.Random(4)
    rows = [("hot", f"p{i}", rng.randint(0, 50)) for i in range(4000)] + [("cold", f"q{i}", i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, item string, units int").repartition(6)
    order = [F.col("units").desc(), F.col("item").asc()]
    got = {(r["g"], r["rank"]): r["item"] for r in sketches.top_k_per_group(df, "g", order, 5, key="item", salts=16).collect()}
    for g in ("hot", "cold"):
        best = sorted((x for x in rows if x[0] == g), key=lambda x: (-x[2], x[1]))[:5]
        assert [got[(g, i + 1)] for i in range(len(best))] == [b[1] for b in best]
    assert sum(1 for key in got if key[0] == "cold") == 3


def test_audit_sample_and_seed_sales_keep_their_promises(spark, small_dir):
    from tillflow.functions.text import city_key
    from tillflow.operators.records import current_sales
    from tillflow.plans import generate

    cur = current_sales(common.feed(spark, small_dir)).withColumn("store", city_key("store_location"))
    sizes = {r["store"]: r["n"] for r in cur.where("store IS NOT NULL").groupBy("store").agg(F.count("*").alias("n")).collect()}
    sample = approx.audit_sample(spark, small_dir).collect()
    counts = {}
    for r in sample:
        counts[r["store"]] = counts.get(r["store"], 0) + 1
    assert counts == {s: min(20, n) for s, n in sizes.items()}
    assert len({r["id"] for r in sample}) == len(sample)

    seeded = generate.seed_sales(spark, small_dir, n=300).collect()
    feed = common.feed(spark, small_dir)
    customers = {r[0] for r in feed.select("customer_name").distinct().collect()}
    cities = {r[0] for r in feed.select("store_location").distinct().collect()}
    assert sorted(r["id"] for r in seeded) == list(range(1, 301))
    assert all(r["customer_name"] in customers and r["store_location"] in cities for r in seeded)
