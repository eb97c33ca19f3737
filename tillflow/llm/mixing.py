"""Mixing sources to target weights without sorting the documents.

Each document hashes to a fixed point between 0 and 2^60.  Words are summed by source
and hash bucket; the running sum over the buckets shows in which one a source reaches
its budget, and only that bucket is split again.  After a few levels each source has a
threshold, and the mix is a filter on the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.text import free_name, word_count

HASH_BITS = 60
LEVEL_BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source, source_size``, one row per source).

    Sources in code point order, NULL last, take the ``weights`` in turn and share the
    sum of all sizes by them.  No target exceeds ``max_repeats`` times its source's size;
    the excess goes to the others by weight.  With the sources in order of cap over
    weight, the level that all uncapped ones share is the highest of the levels that
    result from capping the first none, one, two and so on.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(every) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    weighed = weighed.withColumn("cap", cap)
    whole = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)

    def rest(total: Column, column: str) -> Column:
        return total - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    level = rest(F.sum("source_size").over(whole), "cap") / rest(F.sum("weight").over(whole), "weight")
    shared = weighed.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    return shared.withColumn("target", F.least("cap", F.col("level") * F.col("weight"))).select("source", "source_size", "target")


def mix_sources(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    broadcast_sources: int = 100_000,
) -> DataFrame:
    """``documents`` with ``mix``: how many ``copies`` of each the mix takes, and why.

    The struct has ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to
    ``max_repeats``).  A source with a target above its size is taken whole as often as it
    fits, and in part for the rest.  The sum taken differs from the target by less than
    the words that share one hash bucket of 2^-36 of the range, normally one document.

    NULL and empty texts have size 0; a source without words has target 0.  A NULL source
    is a source.  The hash covers id and text, so equal rows are taken alike and reruns
    agree.  All columns stay; a column already named ``mix`` is replaced.
    """
    documents = documents.drop("mix")
    point = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 64 - HASH_BITS)
    columns = [F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), point.alias("point")]
    light = documents.select(*columns).where("size > 0").checkpoint()
    # Histogram of the first level; its sums over all buckets are the sizes of the sources.
    bits = HASH_BITS - LEVEL_BITS
    first = light.groupBy("source", F.shiftright("point", bits).alias("bucket")).agg(F.sum("size").alias("words")).checkpoint()
    sources = documents.select(F.col(source_col).alias("source")).distinct()
    sums = first.groupBy("source").agg(F.sum("words").alias("source_size")).withColumnRenamed("source", "summed")
    sizes = sources.join(sums, F.col("source").eqNullSafe(F.col("summed")), "left").select("source", F.coalesce("source_size", F.lit(0)).alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sizes, weights, max_repeats).withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()
    small = plan.count() <= broadcast_sources

    def by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
        named = per_source.withColumnRenamed("source", "of")
        return rows.join(F.broadcast(named) if small else named, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")

    histogram, state = first, plan.select("source", "need")
    for level in range(LEVELS):
        running = Window.partitionBy("source").orderBy("bucket")
        summed = by_source(histogram, state).withColumn("upto", F.sum("words").over(running))
        crossed = summed.where(F.col("upto") > F.col("need"))
        edge = crossed.groupBy("source").agg(F.min(F.struct("bucket", "upto", "words", "need")).alias("e")).select("source", "e.*")
        edge = edge.withColumn("need", F.col("need") - F.col("upto") + F.col("words"))
        if level == LEVELS - 1:
            break
        state = edge.select("source", F.col("bucket").alias("edge"), "need").checkpoint()
        inside = by_source(light, state).where(F.shiftright("point", bits) == F.col("edge"))
        bits -= LEVEL_BITS
        histogram = inside.groupBy("source", F.shiftright("point", bits).alias("bucket")).agg(F.sum("size").alias("words"))
        state = state.drop("edge")
    # The last bucket goes in if that brings the sum nearer to the target.
    nearer = F.when(F.col("need") * 2 > F.col("words"), F.col("bucket") + 1).otherwise(F.col("bucket"))
    limits = edge.select("source", F.shiftleft(nearer, bits).alias("limit"))
    limits = by_source(plan, limits).select("source", "source_size", "target", "whole", F.coalesce("limit", F.lit(0)).alias("limit"))

    name = free_name(documents, "mix_plan")
    ready = limits.select(F.col("source").alias(f"{name}_source"), F.struct("source_size", "target", "whole", "limit").alias(name)).checkpoint()
    joined = documents.join(F.broadcast(ready) if small else ready, F.col(source_col).eqNullSafe(F.col(f"{name}_source")), "left")
    # An empty text in a source at its limit adds nothing, but counts against the limit too.
    copies = F.least(F.col(f"{name}.whole") + (point < F.col(f"{name}.limit")).cast("int"), F.lit(max_repeats))
    mix = F.struct(word_count(F.col(text_col)).alias("size"), F.col(f"{name}.source_size"), F.col(f"{name}.target"), copies.alias("copies"))
    return joined.withColumn("mix", mix).select(*documents.columns, "mix")
