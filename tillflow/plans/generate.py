"""Synthetic sales drawn from the names and cities of existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.generate import generate_sales
from tillflow.plans import common as C

SEED = 42


def seed_sales(spark: SparkSession, folder: str, n: int = 10_000, seed: int = SEED) -> DataFrame:
    """``n`` repeatable synthetic sales: product names from the product master,
    customers and cities from the feed."""
    feed = C.feed(spark, folder)
    return generate_sales(
        spark,
        n,
        seed,
        C.products(spark, folder).select("product_name"),
        feed.select("customer_name"),
        feed.select("store_location"),
    )
