"""Collecting registered stores, on a registry, deliveries and credentials made up for the test."""

from __future__ import annotations

import json
import os
import urllib.request

import pytest

from tillflow.plans import intake
from tillflow.plans.loads import FetchError
from tillflow.schemas import CLIENT_DOCUMENT_SCHEMA, SALE_COLUMNS
from tillflow.sinks.target import ParquetTarget
from tillflow.sources.http import _CaptureReader

SALE_DDL = "id long, product_name string, customer_name string, sale_date string, quantity long, sale_amount double, store_location string"
DATE = "2025-12-01T10:00:00"
FTP = {"tipo_metodo": " FTP", "configuracao": {"host": "h", "user": "u", "password": "p"}}
ODD_TEXTS = [None, "", " ", " a ", '"', 'say "hi", twice', "two\nlines", "two\r\nlines", "a\rb", "\\", '\\"', "\\N", "null", "#1", "Ubá ☕", ","]


def api(url: str) -> dict:
    return {"tipo_metodo": "Api ", "configuracao": {"url": url, "token": "t"}}


def registry_of(spark, *stores: tuple[str | None, list | None]):
    lojas = [{"loja_id": key, "metodos": methods} for key, methods in stores]
    return spark.createDataFrame([{"cliente_id": "c1", "lojas": lojas}], CLIENT_DOCUMENT_SCHEMA)


def answer(folder: str, name: str, body: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as file:
        file.write(body)
    return f"file://{path}"


def leave_files(spark, folder: str, loja_id: str, sales: list[tuple]) -> str:
    spark.createDataFrame(sales, SALE_DDL).write.options(**intake.CSV_FORMAT).csv(f"{folder}/landing/loja_id={loja_id}")
    return f"{folder}/landing"


def test_the_first_complete_method_counts_and_other_stores_are_reported(spark, scratch):
    no_token = {"tipo_metodo": "api", "configuracao": {"url": "x", "token": None}}
    registry = registry_of(spark, (" S1", [no_token, FTP, api("x")]), ("s2", [no_token]), ("s3", None), ("S4", [FTP]), ("s4 ", [FTP]), (None, [FTP]), (" ", [FTP]), ("s5", [{"tipo_metodo": None}, api("x")]))
    found = sorted((r["loja_id"] or "", r["problem"] or r["method"]) for r in intake.choose_methods(registry).collect())
    assert found == [("", "key"), ("", "key"), ("s1", "ftp"), ("s2", "method"), ("s3", "method"), ("s4", "repeated"), ("s4", "repeated"), ("s5", "api")]


def test_texts_survive_files_and_answers_alike(spark, scratch):
    by_file = [(i, text, text, DATE, None, 0.1, text) for i, text in enumerate(ODD_TEXTS)]
    by_api = [(i + 100, *rest) for i, *rest in by_file]
    landing = leave_files(spark, scratch, "s1", by_file)
    url = answer(scratch, "s2", json.dumps([dict(zip(SALE_COLUMNS, sale, strict=True)) for sale in by_api]))
    target = ParquetTarget(spark, os.path.join(scratch, "t"))
    loaded = intake.load_registered_stores(spark, registry_of(spark, ("s1", [FTP]), ("s2", [api(url)])), landing, target).collect()
    found = {r["id"]: (r["loja_id"], r["method"], r["product_name"], r["customer_name"], r["store_location"]) for r in loaded}
    assert found == {r[0]: (*store, r[1], r[1], r[1]) for store, sales in ((("s1", "ftp"), by_file), (("s2", "api"), by_api)) for r in sales}


def test_rejected_records_are_kept_with_their_reasons(spark, scratch):
    landing = leave_files(spark, scratch, "s1", [(1, "a", "b", DATE, 1, 1.0, "c"), (2, "a", "b", DATE, 2**31, 1.0, "c")])
    with open(f"{landing}/loja_id=s1/more.csv", "w", encoding="utf-8") as file:
        file.write(",".join(SALE_COLUMNS) + f"\n3,a,b,{DATE},many,1.0,c\n")
    target, kept = ParquetTarget(spark, os.path.join(scratch, "t")), os.path.join(scratch, "q")
    loaded = intake.load_registered_stores(spark, registry_of(spark, ("s1", [FTP]), ("s2", [])), landing, target, quarantine_root=kept)
    assert [r["id"] for r in loaded.collect()] == [1]
    assert [(r["id"], r["reasons"]) for r in spark.read.parquet(f"{kept}/type").collect()] == [(3, ["type"])]
    assert [(r["id"], r["reasons"]) for r in spark.read.parquet(f"{kept}/contract/*").collect()] == [(2, ["quantity"])]
    assert [tuple(r) for r in spark.read.parquet(f"{kept}/stores").collect()] == [("c1", "s2", "method")]


@pytest.mark.parametrize("text", ["<html>\nfull disk\n", ",".join(SALE_COLUMNS) + "\n1,a\n"])
def test_an_unreadable_delivery_stops_the_run_before_anything_is_appended(spark, scratch, text):
    landing = leave_files(spark, scratch, "s1", [(1, "a", "b", DATE, 1, 1.0, "c")])
    target = ParquetTarget(spark, os.path.join(scratch, "t"))
    bad_answer = answer(scratch, "s2", "down")
    with pytest.raises(FetchError):
        intake.load_registered_stores(spark, registry_of(spark, ("s1", [FTP]), ("s2", [api(bad_answer)])), landing, target)
    with open(f"{landing}/loja_id=s1/more.csv", "w", encoding="utf-8") as file:
        file.write(text)
    with pytest.raises(Exception, match="CSV|MALFORMED|header"):
        intake.load_registered_stores(spark, registry_of(spark, ("s1", [FTP])), landing, target)
    assert not target.exists()


def test_each_address_gets_its_own_token(monkeypatch):
    sent = []

    def refuse(request, timeout):
        sent.append((request.full_url, request.get_header("Authorization")))
        raise OSError("not reached")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    options = {"urls": '["http://a", "http://b", "http://c"]', "tokens": '["x", null, "z"]', "urls_per_task": "2", "on_connection_error": "capture"}
    reader = _CaptureReader(options)
    assert [row[0] for part in reader.partitions() for row in reader.read(part)] == [1, 2, 3]
    assert sent == [("http://a", "Bearer x"), ("http://b", None), ("http://c", "Bearer z")]
