"""JSON record expressions built on Spark's ``variant`` type.

ERP bodies are JSON arrays of flat sale objects.  Parsing each object into a
``variant`` keeps every value's JSON type, so a declared schema can tell a
number from numeric text, a missing key from an explicit ``null``, and a
whole number from a fraction -- distinctions that ``from_json`` with a
declared struct would blur.  Everything here runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_elements(text) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for any text that is not one whole JSON array.

    A ``variant`` has a size limit that a whole response can exceed, so each
    element becomes one of its own, in a single parse.  The text is parsed
    as the first of two arrays in a third: what follows its end is then part
    of the parse, which would else stop there, and must be the other array.
    An object with a repeated key makes the text unreadable unless the session
    has ``spark.sql.variant.allowDuplicateKeys``, which keeps the last value.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), _col(text), F.lit(",[]]")), "array<array<variant>>", strict)
    return F.when(F.size(pair) == 2, F.element_at(pair, 1))


def json_type(v) -> Column:
    """Spark's name for the JSON type of a variant: ``BIGINT``, ``STRING``,
    ``DOUBLE``, ``DECIMAL(p,s)``, ``ARRAY<...>``, ``OBJECT<...>``, ``VOID`` for null."""
    return F.schema_of_variant(_col(v))


def is_json_object(v) -> Column:
    return json_type(v).startswith("OBJECT")


def field(v, name: str) -> Column:
    """The value stored under key ``name``; SQL NULL when the key is absent."""
    if '"' in name:  # no path can quote such a key
        return F.element_at(as_type(v, "map<string,variant>"), name)
    return F.variant_get(_col(v), f'$["{name}"]', "variant")


def is_present(value) -> Column:
    """True for a present, non-null JSON value (false for absent keys and ``null``)."""
    value = _col(value)
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


def is_whole_number(value) -> Column:
    return json_type(value).rlike(_WHOLE_TYPES)


def is_number(value) -> Column:
    return json_type(value).rlike(_NUMBER_TYPES)


def is_string(value) -> Column:
    return json_type(value) == F.lit("STRING")


def as_type(value, spark_type: str) -> Column:
    """Cast a variant to a Spark type, NULL when it does not fit."""
    return F.try_variant_get(_col(value), "$", spark_type)


def as_text(value) -> Column:
    """A string value as text; any other present value as its JSON text."""
    value = _col(value)
    return F.when(is_string(value), as_type(value, "string")).when(is_present(value), F.to_json(value))
