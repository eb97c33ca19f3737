"""Timestamp-based incremental load of sales into a target.

The rule::

    cutoff = midnight ``lookback_days`` before ``as_of``
    mark   = latest sale_date among target rows dated at or after cutoff
    delta  = every source row if mark is NULL, else rows dated strictly after it
    target += delta rows that pass the sale contract
    mark   = the latest appended date if later (it never moves back)

Rows that tie the mark, arrive late or lack a date are never loaded by the
rule (see :mod:`tillflow.plans.recovery` for the report of such rows).  A
target with nothing in the lookback window has a NULL mark, so the whole
source is offered again; key checks keep that from duplicating rows.

The mark is a single scalar.  :func:`incremental_delta` keeps it inside the
plan as a scalar subquery; the loader collects it once because it reports
the mark before and after each load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.functions.dates import cutoff_literal, iso_text_not_before, ntz_literal, parse_iso_timestamp
from tillflow.functions.money import fits_int, money_overflow, to_money
from tillflow.functions.text import cut, too_long
from tillflow.operators.contracts import _flag_by_id, ids_with_conflicts, reasons_array, target_ids
from tillflow.schemas import SALE_COLUMNS

DEFAULT_LOOKBACK_DAYS = 30
ROWS_PER_TASK = 250_000  # rows among which one task looks for copies


def recent_rows(target: DataFrame, as_of, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS, ts: str = "sale_date"):
    """Target rows dated at or after the cutoff (NULL dates never qualify).

    The cutoff is a literal, so the predicate reaches the Parquet reader (or
    the database, for JDBC targets) and skips old row groups.
    ``lookback_days=None`` keeps every dated row.
    """
    if lookback_days is None:
        return target.where(F.col(ts).isNotNull())
    return target.where(F.col(ts) >= ntz_literal(cutoff_literal(as_of, lookback_days)))


def high_water_mark(
    target: DataFrame, as_of, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS, ts: str = "sale_date"
) -> DataFrame:
    """One row: ``cutoff``, ``mark`` (NULL when no recent rows) and ``recent_rows``."""
    cutoff = ntz_literal(cutoff_literal(as_of, lookback_days)) if lookback_days is not None else ntz_literal(None)
    return recent_rows(target, as_of, lookback_days, ts).agg(
        F.max(ts).alias("mark"), F.count(F.lit(1)).alias("recent_rows")
    ).select(cutoff.alias("cutoff"), "mark", "recent_rows")


def collect_mark(target: DataFrame, as_of, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS, ts: str = "sale_date"):
    """The mark as a Python ``datetime`` (or ``None``): one aggregated row reaches the driver."""
    return recent_rows(target, as_of, lookback_days, ts).agg(F.max(ts).alias("mark")).first()["mark"]


def newer_than(df: DataFrame, mark, ts: str = "sale_date") -> DataFrame:
    """Rows dated strictly after ``mark``; every row (NULL dates included) when it is None.

    ``mark`` may be a Python value or a scalar Column (for example a scalar
    subquery); with a Column, a NULL mark also keeps every row.
    """
    if mark is None:
        return df
    if isinstance(mark, F.Column):
        return df.where(mark.isNull() | (F.col(ts) > mark))
    return df.where(F.col(ts) > ntz_literal(mark))


def incremental_delta(
    source: DataFrame, target: DataFrame, as_of, lookback_days: int | None = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Source rows newer than the target's mark, sale_date parsed.

    The mark (one aggregated row) is taken from the target first, so it
    enters the source plan as a literal: the raw sale-date text is
    pre-filtered against it, which lets the reader skip old row groups of
    the source, and the parsed time is then compared exactly.  Nothing is
    checked, rounded or deduplicated.
    """
    return newer_than_text(source, collect_mark(target, as_of, lookback_days))


def newer_than_text(source: DataFrame, mark) -> DataFrame:
    """Rows of ``source`` (sale_date as text) dated strictly after ``mark``, sale_date parsed.

    With no mark every row is kept, NULL and unparseable dates included.
    """
    if mark is not None:
        source = source.where(iso_text_not_before("sale_date", mark))
    parsed = source.withColumn("sale_date", parse_iso_timestamp("sale_date"))
    return newer_than(parsed, mark)


# --- contract for appending ---------------------------------------------------------------


def sale_rules() -> list[tuple[Column, str]]:
    """What bars a sale from being stored, apart from its key."""
    return [
        (F.coalesce(~fits_int(F.col("quantity")), F.lit(False)), "quantity"),
        (money_overflow("sale_amount"), "sale_amount"),
        (too_long("product_name") | too_long("customer_name") | too_long("store_location"), "length"),
    ]


def to_stored_sale(rows: DataFrame, *keep: str) -> DataFrame:
    """Accepted rows in the stored form: int quantity, cents, texts cut to 100.  Columns named in ``keep`` stay."""
    return rows.select(
        "id",
        *[cut(c).alias(c) for c in ("product_name", "customer_name")],
        "sale_date",
        F.col("quantity").cast("int").alias("quantity"),
        to_money("sale_amount").alias("sale_amount"),
        cut("store_location").alias("store_location"),
        *keep,
    )


@dataclass(frozen=True)
class Entity:
    """What the loader has to know of the rows it loads.

    ``rules`` gives conditions that reject a row, each with its reason;
    ``stored`` turns accepted rows into the target's form.
    """

    columns: tuple[str, ...]
    key: str
    timestamp: str
    rules: Callable[[], list[tuple[Column, str]]] = list
    stored: Callable[[DataFrame], DataFrame] = lambda rows: rows


SALE = Entity(tuple(SALE_COLUMNS), "id", "sale_date", sale_rules, to_stored_sale)


def required(*columns: str) -> Callable[[], list[tuple[Column, str]]]:
    """Rules that reject rows with a NULL in any of ``columns``, named after the column."""
    return lambda: [(F.col(c).isNull(), c) for c in columns]


def delta_reasons(
    delta: DataFrame, target: DataFrame, refused_ids: DataFrame | None = None, entity: Entity = SALE
) -> DataFrame:
    """Delta rows (timestamp already parsed) with the reasons that bar them from the target.

    Exact copies count once.  Reasons, in order: null_id, in_target,
    repeated_id (another delta record carries the key with other values),
    then those of the entity's rules.

    The target is probed only for the delta's keys: its key column is
    semi-joined with the (small) set of delta keys, which adaptive execution
    broadcasts when its measured size allows, so the large target is
    scanned for one column and never shuffled.  ``refused_ids`` are keys of
    further delta records, refused before; they bar their key here as well.
    """
    key, columns = entity.key, entity.columns
    records = delta.select(*columns).distinct()
    delta_ids = records.select(key).where(F.col(key).isNotNull()).distinct()
    loaded = target.select(key).join(delta_ids, key, "left_semi")
    flagged = _flag_by_id(records, target_ids(loaded, key), "in_target", key)
    conflicts = ids_with_conflicts(records, key, columns)
    if refused_ids is not None:
        refused = refused_ids.select(key).where(F.col(key).isNotNull())
        conflicts = conflicts.unionByName(refused.withColumn("repeated_id", F.lit(True))).distinct()
    flagged = _flag_by_id(flagged, conflicts, "repeated_id", key)
    reasons = reasons_array(
        (F.col(key).isNull(), "null_id"),
        (F.col("in_target"), "in_target"),
        (F.col("repeated_id"), "repeated_id"),
        *entity.rules(),
    )
    return flagged.select(*columns, reasons.alias("reasons"))


def split_checked(checked: DataFrame, entity: Entity = SALE) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in stored form, rejected rows with reasons) of a checked delta."""
    accepted = entity.stored(checked.where(F.size("reasons") == 0))
    return accepted, checked.where(F.size("reasons") > 0)


# --- loader ---------------------------------------------------------------------------------


@dataclass
class LoadResult:
    """What one load did: marks, counts and where the rows went."""

    mark_before: _dt.datetime | None
    mark_after: _dt.datetime | None
    appended: int
    quarantined: int
    batch: str | None
    quarantine_path: str | None = None
    extra: dict = field(default_factory=dict)


class IncrementalLoader:
    """Incremental loader of an :class:`Entity` (sales by default) into a :class:`~tillflow.sinks.target.ParquetTarget`.

    The mark is derived from the target itself, never kept only in memory,
    so a failed publish cannot move it and a restarted job resumes where
    the table stands.  ``mark`` carries an already known mark between
    successive loads of the same session (batches), saving the target scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        target,
        as_of,
        lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
        quarantine_root: str | None = None,
        entity: Entity = SALE,
    ):
        self.entity = entity
        self.spark = spark
        self.target = target
        self.as_of = as_of
        self.lookback_days = lookback_days
        self.quarantine_root = quarantine_root
        self.mark: _dt.datetime | None = None
        self._mark_known = False

    def current_mark(self):
        if not self._mark_known:
            cutoff = cutoff_literal(self.as_of, self.lookback_days) if self.lookback_days is not None else None
            if cutoff is not None and hasattr(self.target, "mark_since"):
                # Databases compute the maximum themselves; one row comes back.
                self.mark = self.target.mark_since(cutoff, self.entity.timestamp)
            else:
                rows = self.target.read()
                if cutoff is not None and hasattr(self.target, "read_since"):
                    # Targets that can prune by period read only the lookback window.
                    rows = self.target.read_since(cutoff)
                self.mark = collect_mark(rows, self.as_of, self.lookback_days, self.entity.timestamp)
            self._mark_known = True
        return self.mark

    def checked(self, source: DataFrame, date_parsed: bool = False, refused_ids: DataFrame | None = None) -> DataFrame:
        """The delta of ``source`` (exact copies once) with the reasons barring each row.

        The target is probed for existing ids only within the delta's id
        range, a literal filter: serial ids rise with sale time, so the
        Parquet reader (or the database) skips every older row group and the
        probe reads the recent end of the target, not all of it.
        ``date_parsed`` says that the timestamp is one; else it is sale-date text.
        """
        key = self.entity.key
        if date_parsed:
            delta = newer_than(source, self.current_mark(), self.entity.timestamp)
        else:
            delta = newer_than_text(source, self.current_mark())
        lo, hi = delta.agg(F.min(key), F.max(key)).first()
        ids = self.target.read().select(key)
        probe = ids.where(F.lit(False)) if lo is None else ids.where(F.col(key).between(F.lit(lo), F.lit(hi)))
        return delta_reasons(delta, probe, refused_ids, self.entity)

    def plan(self, source: DataFrame, date_parsed: bool = False) -> tuple[DataFrame, DataFrame]:
        """(accepted rows in stored form, rejected rows with reasons) for ``source``."""
        checked = self.checked(source, date_parsed)
        return split_checked(checked, self.entity)

    def load(self, source: DataFrame, date_parsed: bool = False, refused_ids: DataFrame | None = None) -> LoadResult:
        """Select, check and append one batch; the mark moves only after the publish.

        With a quarantine folder, the checked delta is checkpointed once to
        the shared checkpoint folder (it feeds two writes) and the rejected
        rows are written first.  The accepted rows are staged and published
        with one rename; their maximum date and count are observed during
        that write rather than recomputed.
        """
        from pyspark.sql import Observation

        mark_before = self.current_mark()
        checked = self.checked(source, date_parsed, refused_ids)
        quarantine_path = None
        quarantined = 0
        if self.quarantine_root is not None:
            from tillflow.sinks.target import new_token

            checked = checked.checkpoint(eager=True)
            quarantine_path = f"{self.quarantine_root}/{new_token()}"
            q_obs = Observation("quarantine")
            rejected = split_checked(checked, self.entity)[1].observe(q_obs, F.count(F.lit(1)).alias("rows"))
            rejected.write.mode("errorifexists").parquet(quarantine_path)
            quarantined = int(q_obs.get.get("rows", 0) or 0)
        accepted = split_checked(checked, self.entity)[0]
        obs = Observation("load")
        observed = accepted.observe(obs, F.max(self.entity.timestamp).alias("max_date"), F.count(F.lit(1)).alias("rows"))
        token = self.target.publish(observed)
        stats = obs.get
        appended = int(stats.get("rows", 0) or 0)
        new_max = stats.get("max_date")
        if new_max is not None and (mark_before is None or new_max > mark_before):
            self.mark = new_max
        self._mark_known = True
        return LoadResult(mark_before, self.mark, appended, quarantined, token, quarantine_path)


# --- sequences of batches ----------------------------------------------------------------------


def marks_by_batch(batches: DataFrame, start_mark, batch_order: list[str], ts: str = "sale_date") -> DataFrame:
    """The mark each batch is filtered by when batches load one after another.

    Loading a batch moves the mark to ``greatest(mark, latest date appended)``
    and every appended date is later than the mark, so the mark a batch sees
    is the running maximum of the start mark and all earlier batches' latest
    dates.  This computes it with one aggregate per batch and a running max
    over the (small) table of batches, one row per batch, instead of one job
    per batch.  ``batches`` must carry a ``batch`` key and the ``batch_order``
    columns; the result has one row per batch: ``batch``, ``mark_before`` and
    its number of rows, ``batch_rows``.
    """
    order_cols = [c for c in batch_order if c != "batch"]
    per_batch = batches.groupBy("batch").agg(
        F.max(ts).alias("batch_max"), F.count(F.lit(1)).alias("batch_rows"), *[F.min(c).alias(c) for c in order_cols]
    )
    earlier = running_max_before(per_batch, [*order_cols, "batch"], "batch_max")
    return earlier.select("batch", F.greatest(ntz_literal(start_mark), F.col("before")).alias("mark_before"), "batch_rows")


def running_max_before(table: DataFrame, order: list[str], value: str) -> DataFrame:
    """``table`` with ``before`` = max of ``value`` over all rows earlier in ``order``.

    A running maximum over one global order, computed in two levels so no
    single task sees every row: the table is range-partitioned and sorted by
    ``order``; each partition's maximum gives, by a running max over the
    partitions (one row each, broadcast), the maximum of everything in
    earlier partitions; a window within each partition adds the earlier rows
    of the same partition.  The sorted table is checkpointed so both levels
    see the same partitions.
    """
    sorted_rows = (
        table.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = sorted_rows.groupBy("_part").agg(F.max(value).alias("_part_max"))
    prior_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.max("_part_max").over(prior_parts).alias("_before_part"))
    within = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    with_parts = sorted_rows.join(F.broadcast(parts), "_part")
    before = F.greatest(F.col("_before_part"), F.max(value).over(within))
    return with_parts.withColumn("before", before).drop("_part", "_pos", "_before_part")


def load_batches_closed_form(rows: DataFrame, start_mark, batch_order: list[str], ts: str = "sale_date") -> DataFrame:
    """Rows each batch appends under the carried mark, with ``mark_before``.

    ``rows`` carries ``batch``, the ``batch_order`` columns and parsed dates.
    The batch table (one row per batch, not per sale) is checkpointed once.
    Copies are looked for in as many tasks as the number of rows asks for, so
    that a task needs no more memory when there are more rows.
    """
    marks = marks_by_batch(rows, start_mark, batch_order, ts).checkpoint(eager=True)
    total = marks.agg(F.sum("batch_rows")).first()[0] or 0
    return rows_after_marks(rows, marks.drop("batch_rows"), ts, tasks=1 + total // ROWS_PER_TASK)


def rows_after_marks(rows: DataFrame, marks: DataFrame, ts: str = "sale_date", tasks: int | None = None) -> DataFrame:
    """Rows dated after their batch's ``mark_before``, exact copies within a batch once.

    Rows are filtered before copies are removed, so only appended rows take
    part in that shuffle, which deals them to ``tasks`` tasks if that is given.
    """
    keep = F.col("mark_before").isNull() | (F.col(ts) > F.col("mark_before"))
    appended, record = rows.join(marks, "batch").where(keep), ["batch", *SALE_COLUMNS]
    return (appended.repartition(tasks, *record) if tasks else appended).dropDuplicates(record)
