"""Summaries of large groups that stay distributed when one group is huge.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), a fixed-size
  mergeable sketch per group.
* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary
  with a rank-error bound of ``1 / accuracy``).
* Exact medians count equal values first and rank the counts over range
  partitions, so a huge group is spread over many tasks and nothing per group is gathered in one place.
* Per-group samples rank rows by a seeded hash and keep the ``k`` smallest in
  two stages: first within (group, salt) buckets, then within the group over
  at most ``salts * k`` survivors, so a group with a third of all rows is
  spread over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def exact_median(df: DataFrame, group: str, value: str, name: str = "median", weight: str | None = None) -> DataFrame:
    """Per ``group``: the median of non-NULL ``value`` (mean of the two middle values when even).

    Each value counts ``weight`` times (once without it).  Equal values are
    counted before anything is sorted, so a common price is one row however
    often it occurs.  The counted values are range-partitioned by (group,
    value): a huge group spreads over many tasks, each of which knows the ranks
    of its values from its own running count and the size of the group's
    earlier pieces.  Returns ``group``, ``n`` (count of values) and ``name``.
    """
    times = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(times.alias("_times"))
    # The checkpoint fixes the partition numbers that both uses below refer to.
    local = counted.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = local.groupBy("_part", group).agg(F.sum("_times").alias("_size")).select(
        F.col("_part").alias("_p"),
        F.col(group).alias("_g"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(group)).alias("n"),
    )
    upto = F.sum("_times").over(Window.partitionBy("_part", group).orderBy(value))
    on = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))
    ranked = local.withColumn("_upto", upto).join(pieces, on).withColumn("_end", F.col("_offset") + F.col("_upto"))
    # Ranks count from 0; a value holds those from _end - _times up to, not including, _end.
    middle = ranked.where(
        (F.col("_end") > F.floor((F.col("n") - 1) / 2)) & (F.col("_end") - F.col("_times") <= F.floor(F.col("n") / 2))
    )
    return middle.groupBy(group).agg(
        F.first("n").alias("n"), ((F.min(value) + F.max(value)) / 2).cast("double").alias(name)
    )


def sample_per_group(df: DataFrame, group: str, key: str, k: int, seed: int, salts: int = 64) -> DataFrame:
    """``min(k, n)`` rows per group, chosen by the smallest seeded hash of ``key``.

    A seeded hash orders rows like a random permutation that depends only on
    the seed and the key, so the sample is the same whatever the
    partitioning and every subset of size ``k`` is equally likely across
    seeds.  Ties of the 64-bit hash are broken by the key.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = df.withColumn("_h", h).withColumn("_salt", F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(salts)))
    first = Window.partitionBy(group, "_salt").orderBy("_h", key)
    survivors = ranked.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    second = Window.partitionBy(group).orderBy("_h", key)
    picked = survivors.withColumn("_r", F.row_number().over(second)).where(F.col("_r") <= k)
    return picked.drop("_h", "_salt", "_r")


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, key: str, salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total order), with ``rank``.

    Two stages keep a huge group off a single task: rows are first ranked
    within (group, salt) buckets, where the salt is a hash of ``key``, and
    only the top ``k`` of each bucket -- at most ``salts * k`` rows per group
    -- are ranked again within the group.  The global top ``k`` of a group
    is always among its buckets' top ``k``, so the result is exact.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.lit(salts)))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    second = Window.partitionBy(group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(second)).where(F.col("rank") <= k)
    return ranked.drop("_salt", "_r")


def heavy_hitters(df: DataFrame, item: Column, share: float) -> DataFrame:
    """Items making up at least ``share`` of the non-NULL items, with their counts.

    Counting per item is a partial aggregate (one row per item per task
    before the shuffle), so the result is exact; the threshold compares with
    the total taken as a scalar subquery in the same plan.
    """
    items = df.select(item.alias("item")).where(F.col("item").isNotNull())
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = items.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= total * F.lit(share))
