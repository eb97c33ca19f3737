"""Publishing typed tables that refuse a whole write if one row breaks the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_iso_timestamp
from tillflow.operators import conform
from tillflow.operators.contracts import ContractError, sale_quarantine, write_whole
from tillflow.operators.incremental import to_stored_sale
from tillflow.plans import common as C
from tillflow.plans import quality
from tillflow.schemas import SALE_COLUMNS, SALE_TABLE_SCHEMA
from tillflow.session import work_dir
from tillflow.sinks.target import WholeTable

# The declared schema of each published table.
SCHEMAS = {
    "products": "product_id string, product_name string, category string, price decimal(10,2)",
    "stock": "product_id string, store_location string, stock_quantity int, last_restock_date date",
    "tickets": "sale_id string, product_id string, sale_date timestamp_ntz, quantity double",
    "sales": SALE_TABLE_SCHEMA,
}


def checked_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The rows of each table, with the ``violations`` of its contract."""
    records = C.feed(spark, folder).select(*SALE_COLUMNS).distinct()
    return {
        "products": conform.conform_products(C.products(spark, folder)),
        "stock": conform.conform_stock(C.stock(spark, folder), C.products(spark, folder)),
        "tickets": conform.conform_keyed_sales(C.tickets(spark, folder)),
        "sales": sale_quarantine(records).drop("valid").withColumnRenamed("reasons", "violations"),
    }


def stored(entity: str, rows: DataFrame) -> DataFrame:
    """``rows`` in the form in which their table holds them."""
    return to_stored_sale(rows.withColumn("sale_date", parse_iso_timestamp("sale_date"))) if entity == "sales" else rows


def publish(table: WholeTable, entity: str, rows: DataFrame) -> None:
    """Replace ``table`` by ``rows``, or raise :class:`ContractError` and leave it if one of them has a violation."""
    write_whole(lambda accepted: table.replace(stored(entity, accepted)), rows)


def publish_checked_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish products, stock, tickets and sales: first all rows, then those without a violation.

    The tables go to a new folder under the shared one, and the rows with a
    violation beside them.  Returns what became of each attempt.
    """
    root, told = work_dir(spark, "published"), []
    for entity, rows in checked_tables(spark, folder).items():
        table = WholeTable(spark, f"{root}/{entity}", SCHEMAS[entity])
        rows = rows.checkpoint(eager=True)
        broken = F.size("violations") > 0
        offered, violating = rows.agg(F.count(F.lit(1)), F.count_if(broken)).first()
        rows.where(broken).write.parquet(f"{root}/{entity}_refused")
        for attempt, (some, bad) in enumerate([(rows, violating), (rows.where(~broken), 0)], 1):
            failed = False
            try:
                publish(table, entity, some)
            except ContractError:
                failed = True
            told.append((entity, attempt, offered if attempt == 1 else offered - violating, bad, failed, table.read().count()))
    return spark.createDataFrame(told, "entity string, attempt int, offered bigint, violating bigint, failed boolean, published bigint")


# The quarantine of the feed, with one row per distinct record instead of one per delivery.
_RECORDS_SQL = quality.SALE_QUARANTINE_SQL.replace("id, fetch_id, list_filter", f"DISTINCT {', '.join(SALE_COLUMNS[1:])}, id, 0 AS fetch_id, list_filter")
PUBLISH_CHECKED_TABLES_SQL = f"""
WITH r AS (
  SELECT 'products' AS entity, len(violations) > 0 AS bad FROM ({quality.CONFORM_PRODUCTS_SQL})
  UNION ALL SELECT 'stock', len(violations) > 0 FROM ({quality.CONFORM_STOCK_SQL})
  UNION ALL SELECT 'tickets', len(violations) > 0 FROM ({quality.CONFORM_KEYED_SALES_SQL})
  UNION ALL SELECT 'sales', NOT valid FROM ({_RECORDS_SQL})
), n AS (SELECT entity, count(*) AS offered, count(*) FILTER (bad) AS violating FROM r GROUP BY 1)
SELECT entity, 1 AS attempt, offered, violating, violating > 0 AS failed,
       CASE WHEN violating > 0 THEN 0 ELSE offered END AS published FROM n
UNION ALL SELECT entity, 2, offered - violating, 0, false, offered - violating FROM n
"""
