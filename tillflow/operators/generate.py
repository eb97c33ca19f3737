"""Repeatable synthetic sales for testing loads.

Every draw is a seeded 64-bit hash of (seed, field, id), reduced to its
range with ``pmod``: the same seed gives the same rows whatever the number
of partitions, and each row is computed independently on its executor.
Names and cities are drawn from dictionaries of values found in real data;
each dictionary is numbered 0..m-1 in value order (a distributed numbering)
and joined on the drawn index, so dictionaries of any size stay on the
executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import capitalize
from tillflow.operators.numbering import dense_global_number


def draw(seed: int, field: str, modulus) -> F.Column:
    """A value in ``[0, modulus)`` from the hash of (seed, field, id)."""
    m = modulus if isinstance(modulus, F.Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), m)


def dictionary(values: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` numbered 0..m-1 in value order: (``idx``, ``value``)."""
    distinct = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return dense_global_number(distinct, [F.col("value").asc()], start=0, name="idx")


def generate_sales(
    spark: SparkSession,
    n: int,
    seed: int,
    product_names: DataFrame,
    customer_names: DataFrame,
    store_locations: DataFrame,
    start: str = "2025-01-01 00:00:00",
    end: str = "2025-12-15 00:00:00",
) -> DataFrame:
    """``n`` sales with ids 1..n, drawn independently and roughly uniformly.

    product_name from ``product_names`` (capitalised), customer_name and
    store_location from the given one-column frames; sale_date whole seconds
    in [start, end); quantity 1..20; sale_amount whole cents 10.00..500.00.
    """
    start_ts = _dt.datetime.fromisoformat(start)
    seconds = int((_dt.datetime.fromisoformat(end) - start_ts).total_seconds())
    base = spark.range(1, n + 1).select(F.col("id"))
    rows = base.select(
        "id",
        (F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(secs=draw(seed, "sale_date", seconds))).alias(
            "sale_date"
        ),
        (draw(seed, "quantity", 20) + 1).cast("int").alias("quantity"),
        ((draw(seed, "sale_amount", 49_001) + 1_000) / 100).cast("decimal(10,2)").alias("sale_amount"),
    )
    out = rows
    for field, source, col in (
        ("product_name", product_names, product_names.columns[0]),
        ("customer_name", customer_names, customer_names.columns[0]),
        ("store_location", store_locations, store_locations.columns[0]),
    ):
        d = dictionary(source, col)
        size = d.select(F.count(F.lit(1))).first()[0]
        if size == 0:
            raise ValueError(f"no values to draw {field} from")
        picked = out.withColumn("idx", draw(seed, field, size))
        out = picked.join(d, "idx").drop("idx").withColumnRenamed("value", field)
    return out.select(
        "id",
        capitalize("product_name").alias("product_name"),
        "customer_name",
        "sale_date",
        "quantity",
        "sale_amount",
        "store_location",
    )
