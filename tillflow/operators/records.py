"""Sale records in the feed: deliveries, distinct records and current versions.

The feed holds one row per record per fetch.  A record is delivered again
by later fetches (same values), updated (same id, later values) or stored
twice as an exact copy.  These operators collapse deliveries and pick each
sale's current version.  All of them aggregate by key with map-side partial
aggregation, so a record delivered many times costs one row per partition
before the shuffle, and no per-key group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_iso_timestamp
from tillflow.schemas import SALE_COLUMNS

PARSED_DATE = "parsed_date"


def with_parsed_date(feed: DataFrame, name: str = PARSED_DATE, allow_fraction: bool = False) -> DataFrame:
    """Add the strictly parsed ``sale_date`` as ``name``."""
    return feed.withColumn(name, parse_iso_timestamp("sale_date", allow_fraction=allow_fraction))



def record_struct(prefix: str = "") -> F.Column:
    """The seven sale columns as one struct: the identity of a record."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in SALE_COLUMNS])


def feed_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct record with its first delivery time and delivery count.

    NULLs compare equal here and texts compare exactly, which is what a
    ``GROUP BY`` over the seven columns does.
    """
    return feed.groupBy(*SALE_COLUMNS).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def delivery_order() -> F.Column:
    """The values of a version in the order that decides which was delivered last (see :func:`latest_sale_version`)."""
    text = F.col("sale_date").alias("sale_date_text")
    return F.struct("fetched_at", "fetch_id", PARSED_DATE, text, "quantity", "sale_amount", "product_name", "customer_name", "store_location")


def latest_sale_version(feed: DataFrame, count_versions: bool = True) -> DataFrame:
    """For every non-NULL id, the version delivered last, and how many versions exist.

    Delivery order is fetched_at, fetch_id, parsed sale_date, sale_date text,
    quantity, sale_amount (NULL first in each); the remaining texts only
    break exact ties so the choice is deterministic.  ``max`` over a struct
    in that order is a mergeable aggregate: each task passes on one row per
    id, so a record delivered many times never gathers in one task.
    """
    parsed = with_parsed_date(feed.where(F.col("id").isNotNull()))
    aggs = [F.max(delivery_order()).alias("v")]
    if count_versions:
        aggs.append(F.count_distinct(record_struct()).alias("versions"))
    latest = parsed.groupBy("id").agg(*aggs)
    return latest.select(
        "id",
        F.col("v.product_name").alias("product_name"),
        F.col("v.customer_name").alias("customer_name"),
        F.col(f"v.{PARSED_DATE}").alias("sale_date"),
        F.col("v.quantity").alias("quantity"),
        F.col("v.sale_amount").alias("sale_amount"),
        F.col("v.store_location").alias("store_location"),
        F.col("v.fetch_id").alias("fetch_id"),
        *(["versions"] if count_versions else []),
    )


def current_sales(feed: DataFrame) -> DataFrame:
    """Each sale once, in its latest delivered version, when that version is dated.

    This is the basis of every sales report: repeated deliveries and exact
    copies count once, updates replace the earlier values.
    """
    v = latest_sale_version(feed, count_versions=False)
    return v.where(F.col("sale_date").isNotNull())
