"""Dense, gap-free numbering of rows in a global order without one big partition.

A global ``row_number()`` moves every row into a single task.  Instead the
rows are range-partitioned and sorted by the ordering (Spark samples the
keys to balance the ranges), each partition numbers its own rows, and each
partition's first number is the running sum of the sizes of the partitions
before it -- a table with one row per partition, tiny whatever the data
size.  The sorted, locally numbered rows are checkpointed first so that
counting and numbering see the very same partitions even if a task reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def dense_global_number(df: DataFrame, order: list[Column], start: Column | int = 1, name: str = "n") -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ties broken by all columns).

    ``order`` should make rows distinct (include every column for a total
    order); equal rows get consecutive numbers in an unspecified order.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = sorted_df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition id in the upper bits and
    # the row index within the partition in the lower 33 bits.
    local = local.withColumn("_local", F.col("_local").bitwiseAND(F.lit((1 << 33) - 1)))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, start_col + F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
