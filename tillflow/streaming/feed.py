"""Structured Streaming jobs over the sell-out feed and captured responses.

Every job checkpoints to a folder under the cluster's shared checkpoint
root and survives stops and restarts without loss or duplicates:

* File sinks (quarantine, response landing) use Spark's exactly-once file
  sink, whose metadata log records which micro-batches were committed.
* ``foreachBatch`` sinks publish each micro-batch as one folder named after
  the batch id, staged and renamed; a batch replayed after a crash finds
  its folder and is only read, which restores the state behind it.
* Running totals keep their state (seen records, partial sums) in the
  state store and publish a complete snapshot per micro-batch.

``available_now=True`` processes all input present at start, in as many
micro-batches as the source limits allow, and stops: the batch mode of a
streaming job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tillflow.functions.dates import parse_iso_timestamp
from tillflow.functions.text import city_key
from tillflow.operators import incremental as inc
from tillflow.operators.contracts import stream_row_reasons
from tillflow.schemas import SALE_COLUMNS
from tillflow.sinks.target import ParquetTarget, folder_names, new_token, path_exists, rename

# Rows a streaming load appends: the sale with its delivering fetch.
STREAM_LOAD_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("product_name", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("sale_date", TimestampNTZType(), True),
        StructField("quantity", LongType(), True),
        StructField("sale_amount", DoubleType(), True),
        StructField("store_location", StringType(), True),
        StructField("fetch_id", LongType(), True),
    ]
)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in folder ``path`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _epoch_token(epoch_id: int) -> str:
    return f"epoch-{epoch_id:012d}"


def _read_only(batch: DataFrame) -> None:
    """Compute a published batch again without writing it: its state must still be committed."""
    batch.write.format("noop").mode("overwrite").save()


@dataclass
class ChangeSink:
    """What each micro-batch changed in a result table, as ``<root>/epoch=<n>``.

    After every ``merge_every`` micro-batches the rows that still count, one per
    value of ``keys``, are written to ``<root>/_merged/<n>``.  Readers take the newest
    of these and the epochs after it, so a stream that runs for years reads few
    folders.  Merged folders stay for readers that began before; whoever runs
    the store can remove those with older numbers.
    """

    spark: SparkSession
    root: str
    keys: list[str]
    first: bool = False
    merge_every: int = 100

    def write(self, df: DataFrame, epoch_id: int) -> None:
        final = f"{self.root}/epoch={epoch_id:012d}"
        if path_exists(self.spark, final):
            _read_only(df)
            return
        staged = f"{self.root}/_staging/{new_token()}"
        df.write.parquet(staged)
        rename(self.spark, staged, final)
        if (epoch_id + 1) % self.merge_every == 0:
            staged = f"{self.root}/_staging/{new_token()}"
            self.read(df.schema).write.parquet(staged)
            rename(self.spark, staged, f"{self.root}/_merged/{epoch_id:012d}")

    def read(self, schema: StructType) -> DataFrame:
        """For each value of ``keys`` the row that was written last (or ``first``), with its ``epoch``."""
        merged = max(folder_names(self.spark, f"{self.root}/_merged"), default="")
        later = [n for n in folder_names(self.spark, self.root) if n.startswith("epoch=") and n.removeprefix("epoch=") > merged]
        stored = StructType([*schema.fields, StructField("epoch", LongType(), True)])
        rows = self.spark.createDataFrame([], stored)
        if merged:
            rows = self.spark.read.schema(stored).parquet(f"{self.root}/_merged/{merged}")
        if later:
            rows = rows.unionByName(self.spark.read.schema(stored).option("basePath", self.root).parquet(*[f"{self.root}/{n}" for n in later]))
        values = F.struct(*[c for c in stored.fieldNames() if c not in self.keys])
        pick = F.min_by if self.first else F.max_by
        return rows.groupBy(*self.keys).agg(pick(values, "epoch").alias("row")).select(*self.keys, "row.*").select(*stored.fieldNames())

    def read_latest(self, schema: StructType) -> DataFrame:
        """:meth:`read` without the epoch."""
        return self.read(schema).select(*schema.fieldNames())


# --- incremental load as a stream ------------------------------------------------------------


class IncrementalStream:
    """Apply the incremental rule fetch by fetch to a streamed feed.

    Each fetch is its own batch in order of fetched_at then fetch_id: it
    appends its rows dated strictly after the current mark (exact copies
    once) and moves the mark to the latest appended date.  A micro-batch may
    hold many fetches; their carried marks are computed in one pass as a
    running maximum (:func:`tillflow.operators.incremental.marks_by_batch`),
    starting from the latest date of the existing target and of everything
    this stream appended before.  A fetch may also span micro-batches: the
    mark it began with is stored beside the sink and holds for all its parts.
    """

    def __init__(self, spark: SparkSession, existing_target: DataFrame, sink_root: str):
        self.spark = spark
        self.sink = ParquetTarget(spark, sink_root, STREAM_LOAD_SCHEMA)
        self.base_mark = existing_target.agg(F.max("sale_date")).first()[0]
        self._mark = None
        self._mark_known = False

    def current_mark(self):
        """The carried mark: read from the sink once per run, then kept from the batches it publishes."""
        if not self._mark_known:
            appended = self.sink.read().agg(F.max("sale_date")).first()[0]
            marks = [m for m in (self.base_mark, appended) if m is not None]
            self._mark = max(marks) if marks else None
            self._mark_known = True
        return self._mark

    def marks(self, rows: DataFrame, epoch_id: int) -> DataFrame:
        """``batch, mark_before, begun`` per fetch of a micro-batch; ``begun`` if an earlier one had a part."""
        marks = inc.marks_by_batch(rows, self.current_mark(), ["fetched_at"], ts="parsed_date").drop("batch_rows")
        folder = f"{self.sink.root}_marks"
        sink = ChangeSink(self.spark, folder, ["batch"], first=True)
        stored = sink.read(marks.withColumn("begun", F.lit(False)).schema).where(F.col("epoch") < epoch_id)
        first = stored.select("batch", F.col("mark_before").alias("first"), F.lit(True).alias("known"))
        mark = F.when(F.col("known"), F.col("first")).otherwise(F.col("mark_before"))
        marks = marks.join(first, "batch", "left").select("batch", mark.alias("mark_before"), F.coalesce("known", F.lit(False)).alias("begun"))
        final = f"{folder}/epoch={epoch_id:012d}"
        if not path_exists(self.spark, final):
            sink.write(marks, epoch_id)
        return self.spark.read.parquet(final)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        from pyspark.sql import Observation

        token = _epoch_token(epoch_id)
        if path_exists(self.spark, f"{self.sink.root}/batch={token}"):
            _read_only(batch)
            return
        rows = batch.withColumn("parsed_date", parse_iso_timestamp("sale_date")).withColumn("batch", F.col("fetch_id"))
        marks = self.marks(rows, epoch_id)
        appended = inc.rows_after_marks(rows, marks.select("batch", "mark_before"), ts="parsed_date")
        out = appended.select(
            "id",
            "product_name",
            "customer_name",
            F.col("parsed_date").alias("sale_date"),
            "quantity",
            F.round("sale_amount", 2).alias("sale_amount"),
            "store_location",
            "fetch_id",
        )
        begun = marks.where("begun").select(F.col("batch").alias("fetch_id"))
        if not begun.isEmpty():
            # Drop exact copies of what an earlier part of the fetch delivered.
            earlier = self.sink.read().join(begun, "fetch_id", "left_semi").select(*[F.col(c).alias(f"old_{c}") for c in out.columns])
            same = [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in out.columns]
            out = out.join(earlier, same, "left_anti")
        obs = Observation(f"stream-{epoch_id}")
        self.sink.publish(out.observe(obs, F.max("sale_date").alias("max_date")), token=token)
        new_max = obs.get.get("max_date")
        if new_max is not None and (self._mark is None or new_max > self._mark):
            self._mark = new_max

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return _run(writer, available_now)

    def result(self) -> DataFrame:
        return self.sink.read()


# --- validation with two sinks --------------------------------------------------------------------


def run_quarantine_stream(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str,
                          available_now: bool = True):
    """Route valid rows to ``clean_path`` and rows breaking row rules, with reasons, to ``quarantine_path``.

    Two exactly-once file sinks fed by one stream definition; each keeps its
    own checkpoint under ``checkpoint``.
    """
    checked = stream.withColumn("reasons", stream_row_reasons()).withColumn("valid", F.size("reasons") == 0)
    clean = checked.where("valid").writeStream.format("parquet").option("path", clean_path)
    bad = checked.where("NOT valid").writeStream.format("parquet").option("path", quarantine_path)
    q1 = _run(clean.option("checkpointLocation", f"{checkpoint}/clean"), available_now)
    q2 = _run(bad.option("checkpointLocation", f"{checkpoint}/quarantine"), available_now)
    return q1, q2


# --- running totals ------------------------------------------------------------------------------


STORE_DAY_SCHEMA = StructType(
    [
        StructField("store", StringType(), True),
        StructField("day", DateType(), True),
        StructField("records", LongType(), True),
        StructField("units", LongType(), True),
        StructField("amount", DoubleType(), True),
    ]
)


def store_day_totals_stream(stream: DataFrame) -> DataFrame:
    """Running per-store daily totals over distinct records (a record delivered again adds nothing).

    No watermark: a late record still updates its day, so the dedup state
    keeps every distinct record key (use the RocksDB state store at scale).
    """
    distinct = stream.dropDuplicates(SALE_COLUMNS)
    dated = distinct.withColumn("day", F.to_date(parse_iso_timestamp("sale_date"))).where(F.col("day").isNotNull())
    return dated.groupBy(city_key("store_location").alias("store"), "day").agg(
        F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("units"), F.sum("sale_amount").alias("amount")
    )


def late_arrivals_stream(stream: DataFrame) -> DataFrame:
    """Per arrival day: rows, dated rows, rows over a day late and the worst lag in hours."""
    parsed = stream.withColumn("parsed", parse_iso_timestamp("sale_date"))
    micros = F.timestamp_diff("MICROSECOND", F.col("parsed"), F.col("fetched_at"))
    parsed = parsed.withColumn("lag_hours", micros / F.lit(3_600_000_000.0))
    return parsed.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("parsed").alias("dated"),
        F.count(F.when(F.col("lag_hours") > 24, 1)).alias("late"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


LATE_ARRIVALS_SCHEMA = StructType(
    [
        StructField("day", DateType(), True),
        StructField("rows", LongType(), True),
        StructField("dated", LongType(), True),
        StructField("late", LongType(), True),
        StructField("max_lag_hours", DoubleType(), True),
    ]
)


def run_changes_stream(aggregated: DataFrame, sink: ChangeSink, checkpoint: str, available_now: bool = True):
    """Keep an aggregate and publish the groups that each micro-batch changed."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: sink.write(df, epoch))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# --- first deliveries ----------------------------------------------------------------------------------


class FirstDeliveryStream:
    """Emit each distinct record once, with the fetch that first delivered it.

    A streaming aggregation per record keeps, in the state store, the
    earliest delivery (fetched_at, fetch_id) and the first and last
    micro-batch time in which the record appeared.  In ``update`` mode a
    micro-batch outputs only the records it touched; those whose first and
    last micro-batch times are equal appeared for the first time in it, and
    are published.  State lookups cost per record touched, not per record
    ever seen, and replays of a micro-batch restore the same state and time.
    """

    def __init__(self, spark: SparkSession, sink_root: str):
        self.spark = spark
        self.sink = ParquetTarget(spark, sink_root, DEDUP_SCHEMA)
        self._last_batch_time = None

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        token = _epoch_token(epoch_id)
        if path_exists(self.spark, f"{self.sink.root}/batch={token}"):
            _read_only(batch)
            return
        batch_time = batch.agg(F.max("seen_last")).first()[0]
        if batch_time is not None and self._last_batch_time is not None and batch_time <= self._last_batch_time:
            # Equal micro-batch times would make a re-delivery look like a first one.
            raise RuntimeError(f"micro-batch {epoch_id} does not start after the previous one")
        if batch_time is not None:
            self._last_batch_time = batch_time
        new = batch.where(F.col("seen_first") == F.col("seen_last"))
        self.sink.publish(new.select(*SALE_COLUMNS, F.col("first.fetch_id").alias("fetch_id")), token=token)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        # current_timestamp() is fixed per micro-batch (and restored on replay).
        stamped = stream.withColumn("_batch_time", F.current_timestamp())
        return stamped.groupBy(*SALE_COLUMNS).agg(
            F.min(F.struct("fetched_at", "fetch_id")).alias("first"),
            F.min("_batch_time").alias("seen_first"),
            F.max("_batch_time").alias("seen_last"),
        )

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        writer = (
            self.aggregate(stream).writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
        )
        return _run(writer, available_now)

    def result(self) -> DataFrame:
        return self.sink.read()


DEDUP_SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("product_name", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("sale_date", StringType(), True),
        StructField("quantity", LongType(), True),
        StructField("sale_amount", DoubleType(), True),
        StructField("store_location", StringType(), True),
        StructField("fetch_id", LongType(), True),
    ]
)


# --- captured responses ------------------------------------------------------------------------


def run_response_ingest(stream: DataFrame, records_path: str, problems_path: str, checkpoint: str,
                        available_now: bool = True):
    """Land captured responses as typed sale records, one row per array element.

    A capture stored twice lands once (streaming dedup on ``fetch_id``;
    its state holds one key per capture).  Non-200 and unparseable captures
    go to ``problems_path``.
    """
    from tillflow.sources import responses as R

    unique = stream.dropDuplicates(["fetch_id"])
    records = R.bind_sale_records(R.capture_elements(unique, deduplicate=False))
    problems = R.capture_report(unique, deduplicate=False)
    q1 = _run(
        records.writeStream.format("parquet").option("path", records_path)
        .option("checkpointLocation", f"{checkpoint}/records"),
        available_now,
    )
    q2 = _run(
        problems.writeStream.format("parquet").option("path", problems_path)
        .option("checkpointLocation", f"{checkpoint}/problems"),
        available_now,
    )
    return q1, q2
