"""Date and time column expressions.

ERP payloads carry sale times as text.  The load accepts exactly one shape,
``yyyy-MM-ddTHH:mm:ss`` with no zone, and treats everything else (date only,
a space separator, offsets, ``Z``, impossible dates, junk) as missing.  The
shape is checked with a regular expression first because a bare cast to
``timestamp_ntz`` is lenient: it accepts date-only text, single-digit fields,
surrounding spaces and silently drops zone offsets.  The cast then rejects
impossible calendar values (February 30th, hour 24, second 60).

All expressions stay inside Spark's code generation; none needs a UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-time text: ISO date, a literal T, then two-digit time fields.
STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
# The same, optionally followed by a dot and one to six fraction digits.
FRACTION_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Accepted sale-day text for product-keyed tickets.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c, allow_fraction: bool = False) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` text to ``timestamp_ntz``; NULL otherwise.

    With ``allow_fraction`` a dot and one to six fraction digits may follow
    the seconds and are kept.
    """
    c = _col(c)
    pattern = FRACTION_TIMESTAMP_PATTERN if allow_fraction else STRICT_TIMESTAMP_PATTERN
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_iso_timestamp_strict(c, field: str = "sale_date") -> Column:
    """As :func:`parse_iso_timestamp`, but a NULL or malformed value fails the job."""
    c = _col(c)
    return F.coalesce(
        parse_iso_timestamp(c),
        F.raise_error(F.concat(F.lit(f"malformed {field}: "), F.coalesce(c, F.lit("NULL")))).cast(
            "timestamp_ntz"
        ),
    )


def parse_iso_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real date to ``date``; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def timestamp_to_text(c) -> Column:
    """Render ``yyyy-MM-dd HH:mm:ss`` with a space; a non-zero fraction follows
    a dot without trailing zeros.  This is Spark's own cast to string."""
    return _col(c).cast("string")


def format_iso_timestamp(c) -> Column:
    """Render ISO 8601 with ``T``; six fraction digits only when the fraction is not zero.

    Built from the cast to string, which shows a ``timestamp_ntz`` as stored;
    ``date_format`` would move it through the session time zone.
    """
    text = F.replace(_col(c).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def lookback_cutoff(as_of, days: int) -> Column:
    """Midnight ``days`` days before ``as_of`` as ``timestamp_ntz``.

    ``as_of`` may be a ``date``, ISO text or a Column; ``None`` means the
    session's current date.  Passing an explicit date keeps loads repeatable.
    """
    if as_of is None:
        day = F.current_date()
    elif isinstance(as_of, Column):
        day = as_of.cast("date")
    else:
        day = F.lit(str(as_of)).cast("date")
    return F.date_sub(day, days).cast("timestamp_ntz")


def cutoff_literal(as_of, days: int) -> _dt.datetime:
    """Driver-side value of :func:`lookback_cutoff` for an explicit ``as_of``.

    Used where a literal predicate lets the Parquet reader skip row groups.
    """
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    return _dt.datetime.combine(day - _dt.timedelta(days=days), _dt.time())


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def iso_text_not_before(c, moment) -> Column:
    """A predicate on ISO sale-time *text* that keeps every strict text dated at or after ``moment``'s second.

    Strict ``yyyy-MM-ddTHH:mm:ss`` texts have fixed width, so their string
    order is their time order; comparing the raw text with a literal lets the
    Parquet reader skip row groups by their min/max statistics before any
    parsing.  It is a pre-filter: texts of other shapes may pass it and are
    dropped by the parse and the exact timestamp comparison that follow.
    """
    c = _col(c)
    if isinstance(moment, _dt.datetime):
        m = moment
        text = f"{m.year:04d}-{m.month:02d}-{m.day:02d}T{m.hour:02d}:{m.minute:02d}:{m.second:02d}"
    else:
        text = str(moment)[:19].replace(" ", "T")
    return c >= F.lit(text)
