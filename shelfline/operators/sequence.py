"""Consecutive ids in a global order without funnelling rows through one task.

A global ``row_number()`` moves every row into a single partition.  Here
the rows are range-partitioned on the order (balanced by sampling),
sorted within partitions, and pinned with a reliable checkpoint so the
partition assignment cannot change between the two passes.  The per-
partition row counts (one row per partition, so their size is bounded by
the partition count) give each partition its starting offset; rows are
numbered inside their own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import checkpoint_dir


def consecutive_ids(df: DataFrame, order: list[str | Column], start: int, id_col: str = "id") -> DataFrame:
    """Adds ``id_col`` = start, start+1, ... following ``order``, which must be total."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
    )
    pinned = ranged.checkpoint(eager=True)
    counts = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (
        pinned.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + local - 1).cast("bigint"))
        .drop("_part", "_offset")
    )
