"""Captured ERP responses: from raw HTTP bodies to sale records.

A capture is one HTTP fetch of an ERP endpoint: status, URL, time and body.
Bodies of successful captures are JSON arrays of sale objects.  This module
turns captures into one row per array element and binds elements to the
declared sale schema, keeping JSON types visible so that wrongly typed
fields are reported rather than silently coerced.

Captures stored twice share their ``fetch_id``; they are deduplicated on that
key before bodies are parsed, so each body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import json as J
from tillflow.functions.dates import parse_iso_timestamp
from tillflow.functions.money import coerce_double
from tillflow.operators.contracts import report_or_refuse
from tillflow.schemas import SALE_COLUMNS, TEXT_COLUMNS

OK_STATUS = 200


def unique_captures(responses: DataFrame, broadcast_ids: int = 1_000_000) -> DataFrame:
    """One row per capture: copies (rows sharing ``fetch_id``) count once.

    Repeated ids are found without reading a body, and only captures stored
    more than once are shuffled.  Up to ``broadcast_ids`` such ids are broadcast.
    """
    repeated = responses.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fetch_id")
    ids = F.broadcast(repeated) if repeated.count() <= broadcast_ids else repeated
    copies = responses.join(ids, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return responses.join(ids, "fetch_id", "left_anti").unionByName(copies)


def classify_captures(responses: DataFrame) -> DataFrame:
    """Each capture with flags: ``ok`` (status 200), ``parsed`` (200 with a JSON
    array body), ``empty`` (an empty array) and ``elements``, the array's variants."""
    ok = F.col("http_status") == OK_STATUS
    return responses.select(
        "fetch_id",
        "endpoint",
        "fetched_at",
        "http_status",
        ok.alias("ok"),
        F.when(ok, J.array_elements("body")).alias("elements"),
    ).select("*", F.col("elements").isNotNull().alias("parsed"), (F.size("elements") == 0).alias("empty"))


def capture_elements(responses: DataFrame, deduplicate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of every successful capture whose body is a JSON array.

    Columns: ``fetch_id``, those of the capture named in ``keep``, 0-based
    ``position`` and the element as a variant ``record``, parsed once.  Non-200 captures and bodies that are not
    JSON arrays give no rows; :func:`capture_report` lists them.
    """
    ok = responses.where(F.col("http_status") == OK_STATUS).select("fetch_id", *keep, "body")
    if deduplicate:
        ok = unique_captures(ok)
    return ok.select("fetch_id", *keep, F.posexplode(J.array_elements("body")).alias("position", "record"))


def capture_report(responses: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Captures that yield no records: non-200 status or a body that is not a JSON array."""
    c = classify_captures(unique_captures(responses) if deduplicate else responses)
    return c.where(~F.col("parsed")).select(
        "fetch_id",
        "endpoint",
        "fetched_at",
        "http_status",
        F.when(~F.col("ok"), F.lit("failed")).otherwise(F.lit("unparseable")).alias("problem"),
    )


def _bound(value, name: str) -> Column:
    """A variant as the declared type of the sale column ``name``; NULL for another JSON type or a number out of range."""
    if name == "id":
        return F.when(J.is_whole_number(value), J.as_type(value, "bigint"))
    if name == "quantity":
        return F.when(J.is_whole_number(value), J.as_type(value, "int"))
    if name == "sale_amount":
        return F.when(J.is_number(value), J.as_type(value, "double"))
    return F.when(J.is_string(value), J.as_type(value, "string"))


def _names_of(bad: dict[str, Column]) -> Column:
    return F.filter(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in bad.items()]), lambda x: x.isNotNull())


def _bad_fields(record):
    values = {name: J.field(record, name) for name in SALE_COLUMNS}
    return _names_of({name: J.is_present(value) & _bound(value, name).isNull() for name, value in values.items()})


def bind_sale_records(elements: DataFrame) -> DataFrame:
    """Bind each element to the declared sale schema by exact key name.

    Missing keys and JSON ``null`` give NULL.  A present value of another
    JSON type (or a whole number out of range) gives NULL and its field name
    goes into ``bad_fields`` in schema order.  ``sale_date`` stays text.
    Unknown keys are dropped.
    """
    # In steps, so that each value is looked up once and converted once.
    values = elements.select("fetch_id", "position", *[J.field("record", name).alias(name) for name in SALE_COLUMNS])
    present = [J.is_present(name).alias(f"has_{name}") for name in SALE_COLUMNS]
    bound = values.select("fetch_id", "position", *[_bound(F.col(name), name).alias(name) for name in SALE_COLUMNS], *present)
    bad = _names_of({name: F.col(f"has_{name}") & F.col(name).isNull() for name in SALE_COLUMNS})
    return bound.select("fetch_id", "position", *SALE_COLUMNS, bad.alias("bad_fields"))


def sale_type_violations(elements: DataFrame, on_violation: str = "report") -> DataFrame:
    """Elements with at least one field neither NULL nor of its declared type.

    ``violations`` names the offending fields in declared order; an element
    that is not a JSON object reports ``record``.  With ``on_violation="fail"``
    all elements return instead, and a job that reads them fails at such a one.
    """
    record = F.col("record")
    violations = F.when(~F.coalesce(J.is_json_object(record), F.lit(False)), F.array(F.lit("record"))).otherwise(_bad_fields(record))
    columns = ["fetch_id", "position"] if on_violation == "report" else elements.columns
    return report_or_refuse(elements.select(*columns, violations.alias("violations")), on_violation)


def value_kind(value) -> Column:
    """``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    name = F.regexp_extract(J.json_type(value), "^[A-Z]+", 0)
    kinds = {"BOOLEAN": "boolean", "STRING": "string", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
    named = F.element_at(F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]), name)
    return F.when(value.isNull(), "null").otherwise(F.coalesce(named, F.lit("number")))


def schema_drift(responses: DataFrame) -> DataFrame:
    """Per endpoint, key and kind of value: how many records have it, and when first and last.

    A record without a key that others of its endpoint have is of kind
    ``missing``.  Records are counted by their shape (the kinds of all their
    keys) first; an endpoint has few shapes, and only these meet its keys.
    """
    ok = unique_captures(responses.where(F.col("http_status") == OK_STATUS))
    records = ok.select("endpoint", "fetched_at", F.explode(J.array_elements("body")).alias("record"))
    values = F.map_entries(J.as_type("record", "map<string,variant>"))
    shape = F.array_sort(F.transform(values, lambda e: F.struct(e["key"].alias("key"), value_kind(e["value"]).alias("kind"))))
    shapes = records.where(J.is_json_object("record")).groupBy("endpoint", shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("records"), F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
    ).checkpoint(eager=True)
    keys = shapes.select("endpoint", F.explode("shape.key").alias("key")).distinct()
    own = F.element_at(F.map_from_entries("shape"), F.col("key"))
    return shapes.join(keys, "endpoint").groupBy("endpoint", "key", F.coalesce(own, F.lit("missing")).alias("kind")).agg(
        F.sum("records").alias("records"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )


def normalize_sale_records(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map each element to the seven sale fields the lenient way.

    ``sale_amount`` accepts a JSON number or dot-decimal text; ``sale_date``
    parses only from the strict ISO shape; ``id`` and ``quantity`` must be
    whole JSON numbers; texts take any value as text.  ``error`` lists
    ``sale_date`` and ``sale_amount`` when they did not map, the two fields a
    strict mapping refuses.  Columns named in ``keep`` stay.
    """
    r = F.col("record")
    amount_value = J.field(r, "sale_amount")
    amount = F.when(J.is_number(amount_value), J.as_type(amount_value, "double")).when(
        J.is_string(amount_value), coerce_double(J.as_type(amount_value, "string"))
    )
    date_text = J.as_type(J.field(r, "sale_date"), "string")
    date = F.when(J.is_string(J.field(r, "sale_date")), parse_iso_timestamp(date_text))
    texts = {name: J.as_type(J.field(r, name), "string").alias(name) for name in TEXT_COLUMNS}

    def whole(name):
        v = J.field(r, name)
        return F.when(J.is_whole_number(v), J.as_type(v, "bigint")).alias(name)

    out = elements.select(
        "fetch_id",
        "position",
        *keep,
        whole("id"),
        texts["product_name"],
        texts["customer_name"],
        date.alias("sale_date"),
        whole("quantity"),
        amount.alias("sale_amount"),
        texts["store_location"],
    )
    return out.withColumn(
        "error",
        F.filter(
            F.array(
                F.when(F.col("sale_date").isNull(), F.lit("sale_date")),
                F.when(F.col("sale_amount").isNull(), F.lit("sale_amount")),
            ),
            lambda x: x.isNotNull(),
        ),
    )


def infer_record_schema(elements: DataFrame) -> list[tuple[str, str]]:
    """Infer one column per key found in any element, sorted by name.

    A key whose non-null values are all whole numbers is ``bigint``; all
    numbers, ``double``; otherwise ``string``.  Runs as a distributed
    aggregate over ``(key, type)``; only the key list reaches the driver.
    """
    kv = elements.select(F.explode(J.as_type("record", "map<string,variant>")).alias("key", "value"))
    rank = F.when(J.is_whole_number("value"), 0).when(J.is_number("value"), 1).otherwise(2)
    # A key seen only with nulls has no value that is not a whole number: bigint.
    keys = kv.groupBy("key").agg(F.coalesce(F.max(F.when(J.is_present("value"), rank)), F.lit(0)).alias("rank"))
    keys = keys.orderBy("key")
    rows = keys.collect()
    names = {0: "bigint", 1: "double", 2: "string"}
    return [(row["key"], names[row["rank"]]) for row in rows]


def read_inferred_records(elements: DataFrame, schema: list[tuple[str, str]] | None = None) -> DataFrame:
    """Records as columns of an inferred schema (see :func:`infer_record_schema`).

    String columns hold text values as given and other values as their JSON text.
    """
    schema = schema if schema is not None else infer_record_schema(elements)
    cols = []
    for key, kind in schema:
        value = J.field("record", key)
        if kind == "string":
            cols.append(J.as_text(value).alias(key))
        else:
            cols.append(J.as_type(value, kind).alias(key))
    return elements.select("fetch_id", *cols)
