"""A Parquet sales target with all-or-nothing publishes.

Layout::

    <root>/batch=<token>/part-*.parquet      published batches
    <root>/_staging/<token>/                 batches being written (hidden)

A batch is written in parallel into ``_staging`` (a folder Spark's file
listing skips) and then moved under the table with one directory rename.
Readers therefore see a batch whole or not at all: a write that fails half
way leaves the visible table and its high-water mark exactly as they were,
and a retry publishes the batch once.  This assumes a file system with
atomic directory rename (HDFS, local and most cluster file systems); object
stores without it need a table format with a commit log instead.

Rename goes through the Hadoop ``FileSystem`` of the session, which PySpark
reaches through its JVM gateway; Spark Connect clients have no such gateway.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampNTZType, TimestampType

from tillflow.schemas import SALE_TABLE_SCHEMA


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it is absent."""
    fs, p = _fs(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def rename(spark: SparkSession, source: str, dest: str) -> None:
    """Move ``source`` to ``dest`` with one file-system rename; raise if it fails."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, dest)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {source} as {dest}")


def new_token() -> str:
    """Batch token that sorts by publish time."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass
class ParquetTarget:
    """A sales table kept as Parquet batches under ``root``.

    When the schema has a timestamp ``month_column``, each batch is written
    partitioned by the first day of that column's month
    (``batch=<token>/month=<date>/``), so reads of a recent period --
    the loader's lookback -- list and scan only the matching month folders
    of every batch.
    """

    spark: SparkSession
    root: str
    schema: StructType = SALE_TABLE_SCHEMA
    month_column: str | None = "sale_date"

    def _by_month(self) -> bool:
        if self.month_column is None or self.month_column not in self.schema.fieldNames():
            return False
        return isinstance(self.schema[self.month_column].dataType, (TimestampNTZType, TimestampType, DateType))

    def _stored_schema(self) -> StructType:
        if not self._by_month():
            return self.schema
        return StructType([*self.schema.fields, StructField("month", DateType(), True)])

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).option("basePath", path).parquet(path)

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def read(self) -> DataFrame:
        """All published rows with the declared columns.

        An absent table reads as zero typed rows.  A present table is read
        as it is: corrupt or unreadable files fail the job that reads them.
        """
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self._read(self.root).select(*self.schema.fieldNames())

    def read_since(self, cutoff) -> DataFrame:
        """Rows whose month column is at or after ``cutoff``, pruning older month folders."""
        from tillflow.functions.dates import ntz_literal

        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        c = ntz_literal(cutoff)
        df = self._read(self.root)
        if self._by_month():
            df = df.where(F.col("month") >= F.trunc(c.cast("date"), "month"))
        return df.where(F.col(self.month_column) >= c).select(*self.schema.fieldNames())

    def publish(self, batch: DataFrame, token: str | None = None) -> str:
        """Write ``batch`` in parallel, then make it visible with one rename.

        Returns the batch token.  On a failed write nothing becomes visible
        and the error propagates.
        """
        token = token or new_token()
        staged = f"{self.root}/_staging/{token}"
        rows = batch.select(*self.schema.fieldNames())
        writer = rows.write.mode("errorifexists")
        if self._by_month():
            # Rows of a month meet before the write, so files stay few; large months are split.
            rows = rows.withColumn("month", F.trunc(F.to_date(F.col(self.month_column)), "month")).hint("rebalance", "month")
            writer = rows.write.mode("errorifexists").partitionBy("month")
        writer.parquet(staged)
        rename(self.spark, staged, f"{self.root}/batch={token}")
        return token

    def read_batch(self, token: str) -> DataFrame:
        return self._read(f"{self.root}/batch={token}").select(*self.schema.fieldNames())

    def initialize_from(self, rows: DataFrame) -> str:
        """Publish ``rows`` as the table's first batch."""
        return self.publish(rows)


@dataclass
class MonthlyTable:
    """A sales table of which any months can be replaced together, with one rename.

    Layout: ``<root>/version=<token>/month=<date>/part-*.parquet``.  A version
    holds only the months it changed, and readers take each month from the
    newest version that has it.  They see all changes of a version or none.
    Replaced months stay on disk, for readers that began before; versions
    that are older than any reader can be removed by whoever runs the store.
    """

    spark: SparkSession
    root: str
    schema: StructType = SALE_TABLE_SCHEMA
    month_column: str = "sale_date"

    def months(self) -> dict[str, str]:
        """The folder that holds each month now."""
        found: dict[str, str] = {}
        for version in sorted(v for v in folder_names(self.spark, self.root) if v.startswith("version=")):
            path = f"{self.root}/{version}"
            found |= {m: f"{path}/{m}" for m in folder_names(self.spark, path) if m.startswith("month=")}
        return found

    def month_name(self) -> Column:
        """The name of the folder that a row belongs in."""
        month = F.trunc(F.to_date(F.col(self.month_column)), "month").cast("string")
        return F.concat(F.lit("month="), F.coalesce(month, F.lit("__HIVE_DEFAULT_PARTITION__")))

    def read(self, months: list[str] | None = None) -> DataFrame:
        """All rows, or those of the named months."""
        paths = [path for month, path in self.months().items() if months is None or month in months]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace_months(self, rows: DataFrame, months: list[str] = ()) -> None:
        """Replace the months of ``rows`` by them; other named ``months`` become empty."""
        token = new_token()
        staged = f"{self.root}/_staging/{token}"
        dated = rows.select(*self.schema.fieldNames(), F.trunc(F.to_date(F.col(self.month_column)), "month").alias("month"))
        dated.hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(staged)
        for month in months:
            fs, path = _fs(self.spark, f"{staged}/{month}")
            fs.mkdirs(path)
        rename(self.spark, staged, f"{self.root}/version={token}")


@dataclass
class WholeTable:
    """A table that is replaced whole, with one rename.

    Layout: ``<root>/version=<token>/part-*.parquet``; readers take the newest
    version.  Earlier ones stay on disk for readers that began before.
    """

    spark: SparkSession
    root: str
    schema: StructType | str

    def read(self) -> DataFrame:
        """The rows of the newest version; none before the first."""
        versions = sorted(v for v in folder_names(self.spark, self.root) if v.startswith("version="))
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{versions[-1]}")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table; if their write fails, it stays as it was."""
        token = new_token()
        staged = f"{self.root}/_staging/{token}"
        rows.to(self.spark.createDataFrame([], self.schema).schema).write.mode("errorifexists").parquet(staged)
        rename(self.spark, staged, f"{self.root}/version={token}")


def replace_in_place(spark: SparkSession, path: str, new_rows: DataFrame) -> str:
    """Replace the table at ``path`` with ``new_rows``, which may be computed from it.

    The new rows are first written completely to a sibling staging folder;
    only then is the old folder moved aside (kept as ``<path>._replaced-<token>``
    for recovery) and the staged folder moved into place.  A job that reads
    the table it replaces therefore never loses rows: the read finishes
    before anything is moved.  Between the two renames the path is briefly
    absent; readers that must never see that should read through a catalog
    table whose location is switched instead.
    """
    token = new_token()
    staged = f"{path}._staging-{token}"
    new_rows.write.mode("errorifexists").parquet(staged)
    rename(spark, path, f"{path}._replaced-{token}")
    rename(spark, staged, path)
    return path
