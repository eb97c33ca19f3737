"""Weekly demand per product and store, and a short-horizon forecast.

The model is an exponentially weighted mean of each series' recent weekly
units (weights halve every ``half_life`` weeks, weeks without sales count
as zero demand), optionally with a weighted least-squares trend.  Either
fit needs only a few weighted sums per series (Σw, Σwx, Σwx², Σwy, Σwxy),
so the whole fit is one ``groupBy`` aggregation -- no per-series Python, no
series ever gathered into one task.  Forecasts extend the fit over the
horizon, floored at zero.  On sparse, noisy product-store series the
trend-free fit forecasts held-out weeks better, so it is the default.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def week_start(c) -> F.Column:
    """Monday of the week of a date or timestamp."""
    return F.date_trunc("week", c).cast("date")


def weekly_units(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Units per series and week: ``keys``, ``week``, ``units`` (NULL quantities ignored)."""
    return sales.groupBy(*keys, week_start(F.col("sale_date")).alias("week")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )


def fit_trend(
    weekly: DataFrame, keys: list[str], as_of, history_weeks: int = 26, half_life: float = 4.0, with_trend: bool = True
) -> DataFrame:
    """Per series: weighted level and trend over the ``history_weeks`` before ``as_of``.

    Week index x runs from -history_weeks (oldest) to -1 (the last full week
    before ``as_of``); weeks with no sales count as zero.  Returns
    ``keys``, ``level`` (fitted units at x = 0, the first forecast week),
    ``trend`` (units per week) and ``weeks_with_sales``.
    """
    first_week = _dt.date.fromisoformat(str(as_of))
    first_week = first_week - _dt.timedelta(days=first_week.weekday())
    start = first_week - _dt.timedelta(weeks=history_weeks)
    recent = weekly.where((F.col("week") >= F.lit(start)) & (F.col("week") < F.lit(first_week)))
    x = (F.datediff(F.col("week"), F.lit(first_week)) / 7).cast("double")
    w = F.pow(F.lit(0.5), -x / F.lit(half_life))
    y = F.col("units").cast("double")
    sums = recent.groupBy(*keys).agg(
        F.sum(w * y).alias("swy"), F.sum(w * x * y).alias("swxy"), F.count(F.lit(1)).alias("weeks_with_sales")
    )
    # Σw, Σwx and Σwx² run over every week of the window, sales or not.
    weeks = [-(i + 1) for i in range(history_weeks)]
    ws = [0.5 ** (-k / half_life) for k in weeks]
    sw = sum(ws)
    swx = sum(wi * k for wi, k in zip(ws, weeks))
    swxx = sum(wi * k * k for wi, k in zip(ws, weeks))
    det = sw * swxx - swx * swx
    if with_trend:
        trend = (F.lit(sw) * F.col("swxy") - F.lit(swx) * F.col("swy")) / F.lit(det)
        level = (F.col("swy") - trend * F.lit(swx)) / F.lit(sw)
    else:
        trend = F.lit(0.0)
        level = F.col("swy") / F.lit(sw)
    return sums.select(*keys, level.alias("level"), trend.alias("trend"), "weeks_with_sales")


def forecast(fitted: DataFrame, keys: list[str], as_of, horizon: int = 4) -> DataFrame:
    """``horizon`` weekly forecasts per series from the fitted line, floored at zero."""
    first_week = _dt.date.fromisoformat(str(as_of))
    first_week = first_week - _dt.timedelta(days=first_week.weekday())
    steps = F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("step")
    out = fitted.select("*", steps)
    units = F.greatest(F.lit(0.0), F.col("level") + F.col("trend") * F.col("step"))
    return out.select(
        *keys,
        F.date_add(F.lit(first_week), F.col("step") * 7).alias("week"),
        units.alias("forecast_units"),
        "level",
        "trend",
        "weeks_with_sales",
    )
