"""Secret scans that tell copied examples from live-looking credentials.

Patterns find the candidates; how widely a value is spread over the corpus says what it
is.  A key that many owners show is an example from documentation, a value that only
one owner has is likely real.  Candidate values are hashed, counted by distinct
repositories and owners over the whole corpus, and joined back to their places.

Everything is built from Spark SQL functions, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.text import free_name

# Patterns by kind, in listed order: assignments, access keys and hexadecimal strings.
# Group 2 of an assignment is the value; shorter ones than 12 characters are no secret.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12
# Long words that mix lower case, upper case and digits; secrets only if no other owner has them.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{24,}"
KINDS = ("assign", "access", "hex", "opaque")

PART = "array<struct<rank:int,at:int,gap:int,size:int,value:string>>"


def pattern_parts(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Leftmost matches that don't overlap: length, value, and characters since the one before.

    ``split`` gives the text between the matches.  Running sums of both lengths are the
    offsets; they are taken later, over rows, as adding them up in an expression would copy
    the list for each match.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)) if value_group else matches
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    parts = F.transform(
        F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")),
        lambda p, i: F.struct(F.lit(KINDS.index(kind)).alias("rank"), i.alias("at"), p["gap"].alias("gap"), F.length(p["match"]).alias("size"), p["value"].alias("value")),
    )
    # The last gap has no match behind it.
    return F.when(text.rlike(pattern), F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(F.array().cast(PART))


def place(parts: DataFrame) -> DataFrame:
    """``row, rank, start, end, value`` of all matches (``row`` and the fields of :data:`PART`), opaque ones only if they overlap no other."""
    before = Window.partitionBy("row", "rank").orderBy("at")
    end = F.sum(F.col("gap") + F.col("size")).over(before)
    spans = parts.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.col("size"))
    long_enough = F.length("value") >= F.when(F.col("rank") == KINDS.index("assign"), MIN_ASSIGNED).otherwise(1)
    opaque = F.col("rank") == KINDS.index("opaque")
    # The furthest end of base spans that begin no later, and the nearest start of those that begin no earlier.
    left, right = Window.partitionBy("row").orderBy("start"), Window.partitionBy("row").orderBy(F.desc("start"))
    spans = spans.where(long_enough).withColumns({"reach": F.max(F.when(~opaque, F.col("end"))).over(left), "next": F.min(F.when(~opaque, F.col("start"))).over(right)})
    clear = (F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("end")))
    return spans.where(~opaque | clear).drop("reach", "next", "at", "gap", "size")


def find_secrets(
    documents: DataFrame,
    *,
    text_col: str = "text",
    repository: Column,
    owner: Column,
    example_owners: int = 3,
) -> DataFrame:
    """``documents`` without their text, with ``secrets``: sorted spans and what each looks like.

    A span has ``start, kind, end, value_hash, repositories, owners`` and ``status``:
    ``example`` if at least ``example_owners`` distinct owners show the value,
    ``live`` if only one does, ``shared`` between.  Spans of the base patterns are all
    kept.  Opaque words are added where they are live and overlap no base span.

    NULL and empty texts have no spans.  A NULL repository or owner counts as one of
    its own.  Repeated rows are repeated in the result and count once.
    """
    row, text = free_name(documents, "row_number"), F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(
        pattern_parts(text, ASSIGN, "assign", 2), pattern_parts(text, ACCESS, "access"), pattern_parts(text, HEX, "hex"), pattern_parts(text, OPAQUE, "opaque")
    )
    found = documents.withColumns({f"{row}_parts": found, f"{row}_repo": repository.cast("string"), f"{row}_owner": owner.cast("string")})
    # The checkpoint holds matches, not texts; it fixes the row numbers and saves a second scan.
    found = found.drop(*[text_col] if "secrets" not in documents.columns else [text_col, "secrets"])
    found = found.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    parts = found.select(F.col(row).alias("row"), F.col(f"{row}_repo").alias("repo"), F.col(f"{row}_owner").alias("owner"), F.inline(f"{row}_parts"))
    kind = F.element_at(F.lit(list(KINDS)), F.col("rank") + 1)
    spans = place(parts).withColumns({"kind": kind, "value_hash": F.sha2("value", 256)}).drop("value")

    # Distinct places first, so that a value in a third of the corpus is a few rows per task.
    places = spans.groupBy("value_hash", "owner", "repo").agg(F.lit(1).alias("one"))
    by_owner = places.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    status = F.when(F.col("owners") >= example_owners, "example").when(F.col("owners") == 1, "live").otherwise("shared")
    judged = spans.join(spread, "value_hash").withColumn("status", status).where((F.col("kind") != "opaque") | (F.col("status") == "live"))
    secrets = judged.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "rank", "kind", "end", "value_hash", "repositories", "owners", "status"))).alias("secrets")
    )
    shape = "array<struct<start:int,rank:int,kind:string,end:int,value_hash:string,repositories:bigint,owners:bigint,status:string>>"
    kept = [c for c in documents.columns if c not in (text_col, "secrets")]
    return found.join(secrets.withColumnRenamed("row", row), row, "left").select(*kept, F.coalesce("secrets", F.array().cast(shape)).alias("secrets"))
