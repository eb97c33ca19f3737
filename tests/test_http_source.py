"""The endpoint fetcher reads each URL on an executor and yields capture rows
that the capture parsing accepts; file URLs stand in for ERP endpoints."""

from __future__ import annotations

import json
import os

import pytest

from tillflow.sources import responses as R
from tillflow.sources.http import fetch_captures


def test_fetches_bodies_as_captures(spark, scratch):
    # Made-up ERP response bodies for the test.
    bodies = [
        [{"id": 1, "product_name": "Café", "sale_date": "2025-01-01T10:00:00", "quantity": 2, "sale_amount": 9.5}],
        [],
    ]
    urls = []
    for i, body in enumerate(bodies):
        path = os.path.join(scratch, f"erp{i}.json")
        with open(path, "w", encoding="utf-8") as f:
            json.dump(body, f)
        urls.append("file://" + path)
    caps = fetch_captures(spark, urls, first_fetch_id=10)
    rows = sorted(caps.collect(), key=lambda r: r["fetch_id"])
    assert [r["fetch_id"] for r in rows] == [10, 11]
    assert all(r["http_status"] == 200 for r in rows)
    records = R.bind_sale_records(R.capture_elements(caps)).collect()
    assert len(records) == 1 and records[0]["product_name"] == "Café" and records[0]["bad_fields"] == []


def test_unreachable_endpoint_fails_or_is_captured(spark, scratch):
    missing = "file://" + os.path.join(scratch, "absent.json")
    with pytest.raises(Exception):
        fetch_captures(spark, [missing]).collect()
    row = fetch_captures(spark, [missing], on_connection_error="capture").first()
    assert row["http_status"] == 0 and row["body"]
