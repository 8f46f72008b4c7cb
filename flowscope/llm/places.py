"""Number the rows of each group, whatever the group's size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import scratch_path

_PARTITION_SHIFT = 33
"""Row numbers that Spark hands out hold the partition above this many bits."""


def placed(rows: DataFrame, group: str) -> DataFrame:
    """Write ``rows`` and add ``place``, a row's position in its group from 0, and ``members``, the group's size.

    Each partition of ``rows`` must be sorted by ``group`` first. A group's rows count in the order of
    partitions, then of rows within them. Only the runs of a group, at most one a partition, are ordered
    together. A null group is a group like any other.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "placed")
    rows.withColumn("_serial", F.monotonically_increasing_id()).write.parquet(path)
    part = F.shiftright("_serial", _PARTITION_SHIFT)
    written = spark.read.parquet(path).withColumn("_part", part)
    runs = written.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_run")).agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    members = Window.partitionBy("_group")
    runs = runs.select(
        "_group",
        "_run",
        (F.sum("size").over(members.orderBy("_run")) - F.col("size") - F.col("first")).alias("_shift"),
        F.sum("size").over(members).alias("members"),
    )
    found = written.join(runs, (F.col("_part") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
    return found.select(*rows.columns, (F.col("_serial") + F.col("_shift")).alias("place"), "members")
