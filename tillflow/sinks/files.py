"""File sinks: JSON records, evenly sized outputs, month partitions, documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import format_iso_timestamp
from tillflow.schemas import SALE_COLUMNS


def sale_json(df: DataFrame) -> F.Column:
    """One JSON object per sale: keys in declared order, explicit nulls, ISO times, numeric amounts."""
    fields = []
    for c in SALE_COLUMNS:
        if c == "sale_date":
            fields.append(format_iso_timestamp(c).alias(c))
        elif c == "sale_amount":
            fields.append(F.col(c).cast("double").alias(c))
        else:
            fields.append(F.col(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def write_json_records(df: DataFrame, path: str) -> None:
    """Write each sale as one JSON line (see :func:`sale_json`) to ``path``."""
    df.select(sale_json(df).alias("value")).write.mode("errorifexists").text(path)


def write_evenly(df: DataFrame, path: str, files: int) -> None:
    """Write ``df`` as exactly ``files`` Parquet files of near-equal row counts.

    Round-robin repartitioning spreads rows evenly whatever the skew of any
    column; adaptive execution keeps an explicitly requested partition count.
    """
    df.repartition(files).write.mode("errorifexists").parquet(path)


def write_by_month(df: DataFrame, path: str, ts: str = "sale_date") -> None:
    """Write partitioned by ``month`` = first day of the month of ``ts`` (NULL dates apart).

    Rows are rebalanced by month first: a small month becomes one file, and
    adaptive execution splits a large one over several tasks.
    """
    with_month = df.withColumn("month", F.trunc(F.col(ts).cast("date"), "month")).hint("rebalance", "month")
    with_month.write.mode("errorifexists").partitionBy("month").parquet(path)


def append_documents(df: DataFrame, path: str) -> None:
    """Append nested documents as JSON lines; nulls, empty arrays and map entries are kept."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)
