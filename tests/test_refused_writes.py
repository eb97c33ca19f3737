"""Contracts in fail mode stop a write whole, and database tables keep their declared types."""

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from tillflow.operators import conform, contracts
from tillflow.plans import partners, publish
from tillflow.schemas import SALE_TABLE_SCHEMA
from tillflow.sinks.target import WholeTable
from tillflow.sources import responses as R

FEED = "fetch_id long, fetched_at timestamp_ntz, id long, product_name string, customer_name string, sale_date string, quantity long, sale_amount double, store_location string"
DAY = dt.datetime(2025, 3, 1)


def feed(spark, *rows):
    """Rows given as id, name, date, quantity, amount; the rest is made up."""
    return spark.createDataFrame([(1, DAY, i, name, "Ana", date, q, a, "Recife") for i, name, date, q, a in rows], FEED)


GOOD = (1, "Caneta", "2025-03-01T10:00:00", 2, 2.5)


def checks(spark):
    """For each contract its rows in fail mode, from good rows and with one bad row added."""
    target = spark.createDataFrame([(9,)], "id long")
    tickets = "sale_id string, product_id string, quantity_sold int, sale_date string"
    ticket = [("S1", "P000001", 2, "2025-03-01")]
    products = "product_id long, product_name string, category string, price float"
    stock = "product_id long, store_location string, stock_quantity int, last_restock_date date"
    master = spark.createDataFrame([(1, "Caneta", "papelaria", 2.5)], products)
    captured = "fetch_id long, endpoint string, fetched_at timestamp_ntz, http_status int, body string"

    def elements(body):
        return R.capture_elements(spark.createDataFrame([(1, "e", DAY, 200, body)], captured))

    yield "types", lambda bad: R.sale_type_violations(elements('[{"id": 1}, {"id": "2"}]' if bad else '[{"id": 1}, {"id": 2}]'), "fail")
    yield "null", lambda bad: contracts.check_not_null(spark.createDataFrame(ticket + [(None, "P1", 1, None)] * bad, tickets), on_violation="fail")
    yield "length", lambda bad: contracts.check_length(feed(spark, GOOD, *[(2, "x" * 101, None, 1, 1.0)] * bad), "fail")
    yield "decimal", lambda bad: contracts.fit_decimal(feed(spark, GOOD, *[(2, "x", None, 1, 1e9)] * bad), "fail")
    yield "key", lambda bad: contracts.check_primary_key(feed(spark, GOOD, *[(9, "x", None, 1, 1.0)] * bad), target, "fail")
    yield "products", lambda bad: contracts.refuse_violations(conform.conform_products(master.unionByName(spark.createDataFrame([(2, None, None, 1.0)] * bad, products))))
    yield "stock", lambda bad: contracts.refuse_violations(conform.conform_stock(spark.createDataFrame([(1, "Recife", 1, None)] + [(1, "Recife", -1, None)] * bad, stock), master))
    yield "tickets", lambda bad: contracts.refuse_violations(conform.conform_keyed_sales(spark.createDataFrame(ticket + [("S2", "P1", 1, "junk")] * bad, tickets)))


def test_each_contract_stops_a_write_at_one_bad_row(spark, scratch):
    for name, rows in checks(spark):
        assert rows(False).count() >= 1, name
        path = f"{scratch}/{name}"
        with pytest.raises(PySparkException, match=contracts.REFUSED):
            rows(True).write.parquet(path)
        assert not [f for f in os.listdir(path) if f.startswith("part-") or f == "_SUCCESS"], name


def test_a_refused_publish_leaves_the_table_as_it_was(spark, scratch):
    table = WholeTable(spark, f"{scratch}/sales", SALE_TABLE_SCHEMA)
    checked = contracts.sale_quarantine(feed(spark, GOOD)).withColumnRenamed("reasons", "violations")
    publish.publish(table, "sales", checked)
    before = table.read().collect()
    bad = contracts.sale_quarantine(feed(spark, GOOD, (None, "x", None, 3_000_000_000, 1.0))).withColumnRenamed("reasons", "violations")
    with pytest.raises(contracts.ContractError, match="null_id, quantity"):
        publish.publish(table, "sales", bad)
    assert table.read().collect() == before and len(before) == 1
    with pytest.raises(PySparkException, match="absent"):  # other errors pass unchanged
        contracts.write_whole(lambda rows: rows.select("absent"), bad)


def test_each_supplier_has_a_folder_of_its_own_rows(spark, scratch):
    rows = spark.createDataFrame([(1, "recife", 1, 2, 2.5, DAY, None, None, 7), (2, "recife", 0, None, None, None, 4, None, 8)], partners.SUPPLIER_REPORT)
    assert partners.write_supplier_reports(rows, f"{scratch}/reports").count() == 2
    assert [r["product_id"] for r in spark.read.parquet(f"{scratch}/reports/supplier_id=7").collect()] == [1]
