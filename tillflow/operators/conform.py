"""Typing tables into the short forms the sell-out contracts declare.

Each conform step is one projection: typed columns plus a ``violations``
array naming the required fields the row leaves unusable.  Nothing is
dropped, so a caller can route flagged rows to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_iso_date, parse_iso_timestamp
from tillflow.functions.money import float_to_double, round_amount
from tillflow.operators.contracts import reasons_array


def product_code(product_id) -> F.Column:
    """Text product code: ``P`` and the numeric id zero-padded to six digits."""
    c = F.col(product_id) if isinstance(product_id, str) else product_id
    return F.format_string("P%06d", c)


def money_price() -> F.Column:
    """``price`` rounded half away from zero to cents; NULL if it doesn't fit."""
    return F.round(float_to_double("price"), 2).try_cast("decimal(10,2)").alias("price")


def full_products(products: DataFrame) -> DataFrame:
    """Product master in the full form, with supplier and description."""
    return products.select("product_id", "product_name", "category", money_price(), "supplier_id", "description")


def product_stock(counts: DataFrame) -> DataFrame:
    """Stock in the per-product form: code and total quantity, products without any count left out."""
    totals = counts.groupBy("product_id").agg(F.sum("stock_quantity").alias("quantity"))
    return totals.where("quantity IS NOT NULL").select(product_code("product_id").alias("product_id"), "quantity")


def text_dated_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets in the text-dated form: product code, whole quantity, date as given.

    Exact copies count once; ids that stand for different rows are left out.
    """
    columns = ["sale_id", "product_id", "quantity_sold", "sale_date"]
    row = F.struct(*columns)
    told = tickets.where("sale_id IS NOT NULL").groupBy("sale_id").agg(F.min(row).alias("row"), F.max(row).alias("other"))
    clear = told.where(F.col("row").eqNullSafe(F.col("other"))).select("row.*")
    return clear.withColumn("product_id", F.upper(F.trim("product_id")))


def conform_products(products: DataFrame) -> DataFrame:
    """Product master in the short form: code, name, category, money price."""
    return products.select(
        product_code("product_id").alias("product_id"),
        "product_name",
        "category",
        money_price(),
        reasons_array(
            (F.col("product_name").isNull(), "product_name"),
            (F.col("price").isNull(), "price"),
        ).alias("violations"),
    )


def conform_stock(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Per-store stock with product codes; flags unknown products and unusable quantities.

    Product existence is a left join on the product id; the product master
    is a dimension, and adaptive execution broadcasts it when its measured
    size allows and falls back to a sort-merge join otherwise.
    """
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    joined = stock.join(known, "product_id", "left")
    return joined.select(
        product_code("product_id").alias("product_id"),
        "store_location",
        "stock_quantity",
        "last_restock_date",
        reasons_array(
            (F.col("_known").isNull(), "product_id"),
            (F.col("stock_quantity").isNull() | (F.col("stock_quantity") < 0), "stock_quantity"),
        ).alias("violations"),
    )


def conform_keyed_sales(tickets: DataFrame) -> DataFrame:
    """Product-keyed tickets in the timestamped keyed-sale shape, flagging NULL required fields."""
    sale_date = parse_iso_date("sale_date").cast("timestamp_ntz")
    out = tickets.select(
        "sale_id",
        "product_id",
        sale_date.alias("sale_date"),
        F.col("quantity_sold").cast("double").alias("quantity"),
    )
    return out.withColumn(
        "violations",
        reasons_array(*[(F.col(c).isNull(), c) for c in ("sale_id", "product_id", "sale_date", "quantity")]),
    )


def conform_for_load(feed: DataFrame) -> DataFrame:
    """Feed rows ready to write: strict timestamp kept intact, amount rounded to cents."""
    return feed.withColumns(
        {"sale_date": parse_iso_timestamp("sale_date"), "sale_amount": round_amount("sale_amount")}
    ).select("id", "product_name", "customer_name", "sale_date", "quantity", "sale_amount", "store_location", "fetch_id")
