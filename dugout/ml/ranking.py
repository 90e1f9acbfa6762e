"""Exact row numbers over a global order without funnelling rows into one task.

``row_number() OVER (ORDER BY ...)`` (or partitioned by a low-cardinality key
such as a 0/1 label) puts every row of a group into one task. Here the rows
are range-partitioned on the order instead, numbered inside each partition,
and shifted by the row counts of the partitions before them -- a table of
one row per (partition, group), small by construction. The range-partitioned
frame is checkpointed to the shared folder first, so that the counts and the
rows are computed from the same partitioning even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import shared_dir


def row_numbers(df: DataFrame, order_cols, group_cols=(), name: str = "rn",
                partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1-based row number within ``group_cols`` by ``order_cols``.

    ``order_cols`` must order rows uniquely within a group for the result to
    be deterministic.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    local = Window.partitionBy("_part", *group_cols).orderBy(*order_cols)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group_cols,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), ["_part", *group_cols])
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_part", "_local", "_offset"))


def group_sizes(df: DataFrame, group_cols=(), name: str = "n") -> DataFrame:
    """Row count per group (one aggregate)."""
    if not group_cols:
        return df.agg(F.count(F.lit(1)).alias(name))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))
