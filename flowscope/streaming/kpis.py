"""Dashboard counts kept current as security events stream in.

Counts are grouped by one-hour event-time window (whole UTC hours) and event type.
No event is dropped as late: the aggregation runs in complete mode without a
watermark (its state is one row per hour and type, small however long the stream), and
each micro-batch replaces the result table. The checkpoint makes a restart resume
with the same counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.sources.tables import read_stream


def hourly_counts(events: DataFrame, window: str = "1 hour") -> DataFrame:
    """Events, attacks and threat-score sum and count per window and event type (batch or stream)."""
    grouped = events.groupBy(F.window("timestamp", window).alias("w"), F.col("event_type"))
    agg = grouped.agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.col("is_attack"), F.lit(0))).cast("long").alias("attacks"),
        F.coalesce(F.sum("threat_probability"), F.lit(0.0)).alias("threat_sum"),
        F.count("threat_probability").alias("threat_count"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        "event_type",
        F.col("events").cast("long"),
        "attacks",
        "threat_sum",
        F.col("threat_count").cast("long"),
    )


def run_hourly_counts(spark: SparkSession, events_path: str, state_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every available event through the hourly counts; return the result table."""
    stream = read_stream(spark, events_path, max_files_per_trigger)
    result_path = os.path.join(state_root, "result")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        hourly_counts(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", os.path.join(state_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(result_path)
