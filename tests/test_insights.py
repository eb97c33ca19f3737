"""Name clusters and the demand forecast against brute-force computations."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np

from tillflow.operators.forecast import fit_trend, forecast, weekly_units
from tillflow.plans import insights


def _py_key(name: str) -> str:
    folded = name.translate(str.maketrans(insights.ACCENTED, insights.UNACCENTED))
    letters = re.sub(r"[^\w\s]|_", "", folded)
    return re.sub(r"\s+", " ", letters.strip()).lower()


def test_name_key_folds_case_space_accents_and_punctuation(spark):
    # Made-up customer names for the test.
    names = ["  JOÃO  da Silva ", "Joao da silva", "joão da  silva.", "Maria-José", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(insights.name_key("n")).collect()]
    assert got == [_py_key(n) if n is not None else None for n in names]
    assert len(set(got[:3])) == 1


def test_clusters_cover_every_spelling(spark, small_dir):
    out = insights.customer_name_clusters(spark, small_dir)
    rows = out.collect()
    feed = spark.read.parquet(f"{small_dir}/sellout_feed.parquet").where("customer_name IS NOT NULL")
    assert len(rows) == feed.select("customer_name").distinct().count()
    by_cluster = {}
    for r in rows:
        assert r["cluster"] == _py_key(r["customer_name"])
        by_cluster.setdefault(r["cluster"], []).append(r)
    for members in by_cluster.values():
        assert all(m["spellings"] == len(members) for m in members)
        assert all(m["cluster_rows"] == sum(x["rows"] for x in members) for m in members)


def test_trend_fit_matches_weighted_least_squares(spark):
    as_of = "2025-12-15"
    rng = np.random.default_rng(1)
    rows = []
    for series in ("a", "b"):
        for k in range(1, 27):
            if rng.random() < 0.7:
                week = dt.datetime(2025, 12, 15) - dt.timedelta(weeks=k) + dt.timedelta(days=2)
                rows.append((series, week, int(rng.integers(0, 30))))
    sales = spark.createDataFrame(rows, "s string, sale_date timestamp_ntz, quantity int")
    fitted = {r["s"]: r for r in fit_trend(weekly_units(sales, ["s"]), ["s"], as_of, 26, 4.0).collect()}
    for series in ("a", "b"):
        y = np.zeros(26)
        for s, d, q in rows:
            if s == series:
                k = (dt.datetime(2025, 12, 15) - d).days // 7 + 1
                y[26 - k] += q
        x = np.arange(-26, 0, dtype=float)
        w = 0.5 ** (-x / 4.0)
        trend, level = np.polyfit(x, y, 1, w=np.sqrt(w))
        assert abs(fitted[series]["trend"] - trend) < 1e-6
        assert abs(fitted[series]["level"] - level) < 1e-6
    weeks = [r["week"] for r in forecast(fit_trend(weekly_units(sales, ["s"]), ["s"], as_of), ["s"], as_of).where("s = 'a'").collect()]
    assert sorted(weeks) == [dt.date(2025, 12, 15) + dt.timedelta(weeks=i) for i in range(4)]


def test_forecast_on_held_out_weeks(spark, small_dir):
    """Fit on the history before four held-out weeks; in squared error the forecast
    must beat both predicting no sales and the trend variant."""
    from pyspark.sql import functions as F

    held_out = insights.demand_forecast(spark, small_dir, as_of="2025-11-17")
    assert held_out.where("forecast_units < 0").count() == 0
    assert held_out.count() == 4 * held_out.select("product", "store").distinct().count()
    actual = weekly_units(insights.demand_history(spark, small_dir), ["product", "store"]).where(
        (F.col("week") >= F.lit(dt.date(2025, 11, 17))) & (F.col("week") < F.lit(dt.date(2025, 12, 15)))
    )

    def squared_error(fc):
        j = fc.join(actual, ["product", "store", "week"], "full").fillna(0, ["units", "forecast_units"])
        return j.agg(
            F.sum((F.col("forecast_units") - F.col("units")) ** 2).alias("model"), F.sum(F.col("units") ** 2).alias("zero")
        ).first()

    model = squared_error(held_out)
    trend = squared_error(insights.demand_forecast(spark, small_dir, as_of="2025-11-17", with_trend=True))
    assert model["model"] < model["zero"]
    assert model["model"] < trend["model"]


def test_trips_with_many_products_are_counted_in_blocks(spark):
    from tillflow.plans.reports import shared_trips

    bought = spark.range(1500).selectExpr("'big' AS trip", "format_string('p%04d', id) AS product")
    bought = bought.unionByName(spark.createDataFrame([("small", "p0001"), ("small", "p0002")], "trip string, product string"))
    pairs = shared_trips(bought, ["trip"], block=100)
    assert pairs.count() == 1500 * 1499 // 2
    assert pairs.where("trips > 1").collect() == [("p0001", "p0002", 2)]
