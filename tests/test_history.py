"""Sale history, load marks, trips and product tables on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tillflow.plans import history, loads, products, reports
from tillflow.plans.loads import FetchError
from tillflow.schemas import KEYED_SALE_SCHEMA
from tillflow.sinks.target import ParquetTarget

FEED_DDL = (
    "fetch_id long, fetched_at timestamp_ntz, id long, product_name string, customer_name string, "
    "sale_date string, quantity long, sale_amount double, store_location string"
)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2024, 4, 1) + dt.timedelta(hours=hour)


def store(df, folder: str, name: str) -> None:
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_versions_follow_each_other_without_gaps(spark, scratch):
    quantities = [(1, 5), (2, 5), (3, 6), (4, None), (5, None), (6, 5)]
    rows = [(h, at(h), 7, "P", "C", "2024-03-01T00:00:00", q, 1.0, "S") for h, q in quantities]
    rows += [(2, at(2), 7, "P", "C", "2024-03-01T00:00:00", 4, 1.0, "S"), (1, at(1), None, "P", "C", None, 1, 1.0, "S")]
    store(spark.createDataFrame(rows, FEED_DDL), scratch, "sellout_feed")
    found = sorted((r["version"], r["quantity"], r["valid_from"], r["valid_to"]) for r in history.sale_history(spark, scratch).collect())
    assert found == [(1, 5, at(1), at(3)), (2, 6, at(3), at(4)), (3, None, at(4), at(6)), (4, 5, at(6), None)]


def load_one_by_one(rows: list[tuple]) -> dict:
    """``fetch: (mark before, mark after, appended, quarantined)`` by loading each fetch in turn."""
    mark, have, told = None, set(), {}
    for fetch in sorted({r[0] for r in rows}):
        records = {r[2:] for r in rows if r[0] == fetch}
        delta = [r for r in records if mark is None or (r[3] is not None and r[3] > mark)]
        shared = Counter(r[0] for r in delta)
        good = [r for r in delta if r[0] is not None and r[0] not in have and shared[r[0]] == 1 and r[4] < 2**31]
        after = max([r[3] for r in good if r[3]] + [m for m in [mark] if m], default=None)
        told[fetch] = (mark, after, len(good), len(delta) - len(good))
        mark, have = after, have | {r[0] for r in good}
    return told


@pytest.mark.parametrize("seed", range(3))
def test_load_marks_equal_loads_one_by_one(spark, seed):
    rng = random.Random(seed)
    dates = [None, *(f"2024-03-{d:02d}T00:00:00" for d in range(1, 29))]
    rows = [
        (f, at(f), rng.choice([None, *range(25)]), "P", "C", dates[min(28, max(0, f + rng.randint(-4, 4)))], rng.choice([1, 2, 2**31]), 1.0, "S")
        for f in range(1, 25) for _ in range(rng.randint(1, 5))
    ]
    found = {
        r["fetch_id"]: tuple(m and m.isoformat() for m in (r["mark_before"], r["mark_after"])) + (r["appended"], r["quarantined"])
        for r in history.load_marks(spark.createDataFrame(rows, FEED_DDL)).collect()
    }
    assert found == load_one_by_one(rows)


def test_load_marks_of_loads_that_depend_on_each_other(spark):
    # Fetches made up so that each repeats a key of the one before.
    rows = [(f, at(f), key, "P", "C", f"2024-03-{f + 2 * (key % 2):02d}T00:00:00", 1, 1.0, "S") for f in range(1, 13) for key in (f, f + 1)]
    found = {
        r["fetch_id"]: tuple(m and m.isoformat() for m in (r["mark_before"], r["mark_after"])) + (r["appended"], r["quarantined"])
        for r in history.load_marks(spark.createDataFrame(rows, FEED_DDL)).collect()
    }
    assert found == load_one_by_one(rows)


def test_products_bought_on_one_trip(spark, scratch):
    bought = [("Ana", "bread", 1), ("ana ", "MILK", 1), ("Ana", "milk", 1), ("Ana", "tea", 2), ("Bo", "bread", 1), ("Bo", "milk", 1), ("Bo", "tea", 1)]
    rows = [(1, at(1), i, p, c, f"2024-03-0{d}T0{i}:00:00", 1, 1.0, "S") for i, (c, p, d) in enumerate(bought)]
    store(spark.createDataFrame(rows, FEED_DDL), scratch, "sellout_feed")
    found = {tuple(r) for r in reports.bought_together(spark, scratch).collect()}
    assert found == {
        ("Bread", 1, "Milk", 2, 1.0), ("Bread", 2, "Tea", 1, 0.5), ("Milk", 1, "Bread", 2, 1.0), ("Milk", 2, "Tea", 1, 0.5),
        ("Tea", 1, "Bread", 1, 0.5), ("Tea", 2, "Milk", 1, 0.5),
    }


def test_tickets_load_through_the_sales_loader(spark, scratch):
    target = ParquetTarget(spark, os.path.join(scratch, "t"), KEYED_SALE_SCHEMA)
    ddl = "sale_id string, product_id string, quantity_sold int, sale_date string"
    first = products.load_tickets(spark, spark.createDataFrame([("a", "P1", 1, "2025-12-01")], ddl), target)
    offer = [("a", "P1", 1, "2025-12-02"), ("b", "P1", 2, "2025-12-01"), ("c", None, 2, "2025-12-03"), ("d", "P1", 2, "2025-12-03"),
             ("e", "P1", 2, "2025-12-03"), ("e", "P2", 2, "2025-12-03"), (None, "P1", 2, "2025-12-03")]
    second = products.load_tickets(spark, spark.createDataFrame(offer, ddl), target, quarantine_root=os.path.join(scratch, "q"))
    assert (first.mark_before, second.mark_before, second.mark_after) == (None, dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 3))
    assert [r["sale_id"] for r in target.read_batch(second.batch).collect()] == ["d"]
    reasons = {(r["sale_id"], *r["reasons"]) for r in spark.read.parquet(second.quarantine_path).collect()}
    assert reasons == {("a", "in_target"), ("c", "product_id"), ("e", "repeated_id"), (None, "null_id")}


def test_product_overview_counts_clear_tickets_and_latest_stock(spark, scratch):
    store(spark.createDataFrame([(1, "A", "X", 2.345, 9, "d"), (2, "B", None, None, None, None)],
                                "product_id long, product_name string, category string, price float, supplier_id long, description string"), scratch, "products")
    stock = [(1, "Rio", 5, dt.date(2025, 1, 1)), (1, " RIO", 7, dt.date(2025, 2, 1)), (1, "Ubá", 1, None), (1, None, 50, None)]
    store(spark.createDataFrame(stock, "product_id long, store_location string, stock_quantity int, last_restock_date date"), scratch, "stock_levels")
    tickets = [("a", " p000001", 2, "2025-01-01"), ("a", " p000001", 2, "2025-01-01"), ("b", "P000001", None, "2025-13-01"), ("c", "P000001", 1, None), ("c", "P000001", 2, None)]
    store(spark.createDataFrame(tickets, "sale_id string, product_id string, quantity_sold int, sale_date string"), scratch, "product_sales")
    found = {r["product_id"]: (str(r["price"]), r["stock"], r["tickets"], r["units"], r["last_sale"]) for r in products.product_overview(spark, scratch).collect()}
    assert found == {1: ("2.35", 8, 2, 2, dt.date(2025, 1, 1)), 2: ("None", None, 0, 0, None)}


def test_a_bad_answer_fails_the_run_before_anything_is_appended(spark, scratch):
    addresses = []
    for name, body in (("good", '[{"id": 1, "sale_date": "2025-12-01T00:00:00"}]'), ("bad", '{"error": "down"}')):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(body)
        addresses.append(f"file://{file.name}")
    target = ParquetTarget(spark, os.path.join(scratch, "t"))
    with pytest.raises(FetchError, match="bad"):
        loads.fetch_and_load(spark, addresses, target)
    with pytest.raises(Exception, match="absent"):
        loads.fetch_and_load(spark, [addresses[0], f"file://{scratch}/absent"], target)
    assert not target.exists()
    assert loads.fetch_and_load(spark, addresses[:1], target).appended == 1
