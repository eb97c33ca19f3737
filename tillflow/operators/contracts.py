"""Sale, ticket and money contracts evaluated over whole tables.

Each rule is a column expression; a check returns the offending rows with
the names of the rules they break, in declared order, so that a load can
quarantine them with reasons.  With ``on_violation="fail"`` a check returns
all rows instead, behind a gate inside their own plan: whatever job writes
them fails at the first offending row, without a second pass over the rows.

Key rules need a view of all rows sharing an id.  They are computed with a
per-id aggregate joined back on id (partial aggregation first, one shuffle
by id), and rows without an id bypass that join so a flood of NULL ids never
lands in a single join task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.dates import parse_iso_timestamp
from tillflow.functions.money import fits_int, money_overflow, to_money
from tillflow.functions.text import too_long
from tillflow.schemas import SALE_COLUMNS, TEXT_COLUMNS


def reasons_array(*pairs: tuple[Column, str]) -> Column:
    """An ``array<string>`` of the names whose condition is true, in order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in pairs]), lambda x: x.isNotNull())


REFUSED = "a row breaks its contract: "


class ContractError(ValueError):
    """A write was refused because a row breaks its contract."""


def refuse_violations(rows: DataFrame, column: str = "violations") -> DataFrame:
    """``rows`` without ``column``; a job that reads them fails at the first row for which it is not empty."""
    stop = F.raise_error(F.concat(F.lit(REFUSED), F.array_join(column, ", "))).cast("boolean")
    return rows.where(F.when(F.size(column) > 0, stop).otherwise(True)).drop(column)


def write_whole(write: Callable[[DataFrame], object], rows: DataFrame, column: str = "violations") -> None:
    """Call ``write`` with ``rows``; raise :class:`ContractError` if one of them has a violation.

    ``write`` must publish all rows or none, like the targets of
    :mod:`tillflow.sinks.target` do, so that a refused write leaves no row behind.
    """
    try:
        write(refuse_violations(rows, column))
    except Exception as error:
        found = re.search(rf"{REFUSED}\w[\w, ]*", str(error))
        if not found:
            raise
        raise ContractError(found.group()) from error


def report_or_refuse(rows: DataFrame, on_violation: str, column: str = "violations") -> DataFrame:
    """The offending rows (``report``), or all of them behind the gate of :func:`refuse_violations` (``fail``)."""
    if on_violation not in ("report", "fail"):
        raise ValueError(f"on_violation is report or fail, not {on_violation}")
    return refuse_violations(rows, column) if on_violation == "fail" else rows.where(F.size(column) > 0)


def length_violations(columns=TEXT_COLUMNS) -> Column:
    return reasons_array(*[(too_long(c), c) for c in columns])


def check_length(feed: DataFrame, on_violation: str = "report") -> DataFrame:
    """Feed rows whose names or store exceed 100 characters, trailing spaces ignored."""
    columns = ["id", "fetch_id"] if on_violation == "report" else feed.columns
    return report_or_refuse(feed.select(*columns, length_violations().alias("violations")), on_violation)


def check_not_null(tickets: DataFrame, required=("sale_id", "product_id", "quantity_sold"), on_violation: str = "report") -> DataFrame:
    """Ticket rows that leave a required field NULL (empty text is not NULL)."""
    v = reasons_array(*[(F.col(c).isNull(), c) for c in required])
    return report_or_refuse(tickets.select(*tickets.columns, v.alias("violations")), on_violation)


def fit_decimal(feed: DataFrame, on_violation: str = "report") -> DataFrame:
    """Each non-NULL feed amount as ``decimal(10,2)``; ``violation`` when it does not fit.

    To fail instead returns all rows, with ``sale_amount`` in that type.
    """
    if on_violation == "fail":
        checked = feed.withColumn("violations", reasons_array((money_overflow("sale_amount"), "sale_amount")))
        return refuse_violations(checked).withColumn("sale_amount", to_money("sale_amount"))
    amount = to_money("sale_amount")
    return feed.where(F.col("sale_amount").isNotNull()).select(
        "id", "fetch_id", "sale_amount", amount.alias("amount"), amount.isNull().alias("violation")
    )


def ids_with_conflicts(records: DataFrame, key: str = "id", columns=SALE_COLUMNS) -> DataFrame:
    """Ids carried by more than one distinct record (same id, different values).

    ``min`` and ``max`` of the record struct differ exactly when two distinct
    records share the id; both aggregate partially before the shuffle.
    """
    rec = F.struct(*columns)
    g = records.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(rec).alias("lo"), F.max(rec).alias("hi"))
    return g.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(key, F.lit(True).alias("repeated_id"))


def _flag_by_id(rows: DataFrame, flags: DataFrame, flag: str, key: str = "id") -> DataFrame:
    """Left-join a per-id boolean flag; rows with NULL id skip the join."""
    keyed = rows.where(F.col(key).isNotNull()).join(flags, key, "left")
    unkeyed = rows.where(F.col(key).isNull()).withColumn(flag, F.lit(None).cast("boolean"))
    return keyed.unionByName(unkeyed).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def target_ids(target: DataFrame, key: str = "id") -> DataFrame:
    return target.select(key).where(F.col(key).isNotNull()).distinct().withColumn("in_target", F.lit(True))


def check_primary_key(feed: DataFrame, target: DataFrame, on_violation: str = "report") -> DataFrame:
    """Distinct feed records whose id is NULL, shared with a different record, or already loaded."""
    records = feed.select(*SALE_COLUMNS).distinct()
    flagged = _flag_by_id(records, ids_with_conflicts(records), "repeated_id")
    flagged = _flag_by_id(flagged, target_ids(target), "in_target")
    v = reasons_array(
        (F.col("id").isNull(), "null_id"),
        (F.col("repeated_id"), "repeated_id"),
        (F.col("in_target"), "in_target"),
    )
    columns = ["id", "sale_date"] if on_violation == "report" else SALE_COLUMNS
    return report_or_refuse(flagged.select(*columns, v.alias("violations")), on_violation)


def row_rule_reasons(date_text: str | None = "sale_date") -> list[tuple[Column, str]]:
    """Per-row sale rules: date shape, int quantity, storable amount, text length.

    ``date_text`` names the sale-date text column; ``None`` skips the date rule.
    """
    rules = []
    if date_text is not None:
        date_text = F.col(date_text)
        rules.append((date_text.isNotNull() & parse_iso_timestamp(date_text).isNull(), "sale_date"))
    rules += [
        (F.coalesce(~fits_int(F.col("quantity")), F.lit(False)), "quantity"),
        (money_overflow("sale_amount"), "sale_amount"),
        (too_long("product_name") | too_long("customer_name") | too_long("store_location"), "length"),
    ]
    return rules


def sale_quarantine(feed: DataFrame) -> DataFrame:
    """Every feed row with the sale-contract rules it breaks and ``valid``.

    Reasons, in order: null_id, repeated_id (another row with the id differs
    in a sale column), sale_date (text present but not strict ISO), quantity
    (outside int), sale_amount (does not fit decimal(10,2)), length.
    """
    flagged = _flag_by_id(feed, ids_with_conflicts(feed), "repeated_id")
    reasons = reasons_array(
        (F.col("id").isNull(), "null_id"),
        (F.col("repeated_id"), "repeated_id"),
        *row_rule_reasons(),
    )
    return flagged.select(*feed.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def stream_row_reasons() -> Column:
    """Row-local sale rules (no cross-row key rule), for validating a stream."""
    return reasons_array((F.col("id").isNull(), "null_id"), *row_rule_reasons())
