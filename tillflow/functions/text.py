"""Text column expressions: normal forms for names and length rules.

Feeds spell the same store, customer or product with different case and
white space.  Reports group by a normal form: surrounding white space
removed, inner runs collapsed to one space, then a case rule.  Spark's
``upper``/``lower`` use Unicode case mapping, so accented text folds too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_spaces(c) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def capitalize(c) -> Column:
    """First character upper case, the rest lower case (``str.capitalize``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def city_key(c) -> Column:
    """Normal form of a store city: collapsed spaces, lower case."""
    return F.lower(collapse_spaces(c))


def customer_key(c) -> Column:
    """Normal form of a customer name: collapsed spaces, lower case."""
    return F.lower(collapse_spaces(c))


def product_key(c) -> Column:
    """Normal form of a product or category name: collapsed spaces, capitalised."""
    return capitalize(collapse_spaces(c))


def too_long(c, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True when the text exceeds ``limit`` characters once trailing spaces are
    removed; NULL never violates.  Length counts characters, not bytes."""
    c = _col(c)
    return F.coalesce(F.length(F.rtrim(c)) > limit, F.lit(False))


def cut(c, limit: int = MAX_TEXT_LENGTH) -> Column:
    """Keep the first ``limit`` characters."""
    return F.substring(_col(c), 1, limit)
