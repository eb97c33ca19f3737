"""Plan checks: filters reach the scan, only needed columns are read, no Python UDFs."""

from __future__ import annotations

import os

import pytest

from tillflow.operators import incremental as inc
from tillflow.plans import common, loads, registry, stock


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_and_pruning_reach_the_parquet_scan(spark, small_dir):
    mark = inc.high_water_mark(common.target(spark, small_dir), common.AS_OF)
    plan = _plan(mark)
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date," in plan
    assert "ReadSchema: struct<sale_date:timestamp_ntz>" in plan
