"""Money and number column expressions.

Stored amounts are ``decimal(10,2)``: two places, magnitude below 10^8.
Rounding is half away from zero on the shortest decimal text of the double,
which is exactly what Spark's ``round`` does for doubles (1.005 -> 1.01,
2.675 -> 2.68, -0.125 -> -0.13).  Floats are first widened through their
text so that 5.65f stays 5.65 instead of 5.6499996.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
INT_MIN = -2147483648
INT_MAX = 2147483647
# A dot-decimal number as text, surrounding spaces allowed ("12.5", " -3 ").
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_amount(c) -> Column:
    """Round a double to cents, halves away from zero."""
    return F.round(_col(c), 2)


def float_to_double(c) -> Column:
    """Widen a float through its shortest text, so 5.65f becomes 5.65."""
    return _col(c).cast("string").cast("double")


def to_money(c) -> Column:
    """Round to cents and store as ``decimal(10,2)``; NULL when it does not fit."""
    return round_amount(c).try_cast(MONEY_TYPE)


def money_overflow(c) -> Column:
    """True when a non-NULL amount, rounded to cents, has magnitude 10^8 or more."""
    c = _col(c)
    return c.isNotNull() & to_money(c).isNull()


def decimal_to_double(c) -> Column:
    """Decimal to double, keeping NULL."""
    return _col(c).cast("double")


def coerce_double(c) -> Column:
    """Number, or dot-decimal text with optional surrounding spaces, to double; NULL otherwise."""
    c = _col(c)
    return F.when(c.cast("string").rlike(DECIMAL_TEXT_PATTERN), F.trim(c.cast("string")).try_cast("double"))


def fits_int(c) -> Column:
    """True when a whole number lies in the 32-bit integer range (NULL for NULL)."""
    c = _col(c)
    return c.between(F.lit(INT_MIN), F.lit(INT_MAX))
