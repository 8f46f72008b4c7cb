"""Continuous detection: gateway requests streamed into security events.

Every micro-batch re-reads the model registry, so a changed threshold or a new
champion applies from the next batch without a restart. The batch's event records are
appended to the event log as batch ``stream-<epoch>``: ids already logged are skipped, so a
replayed epoch or a restart from the checkpoint neither loses nor doubles an event.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators.detect import security_event_records
from flowscope.sources.event_log import EventLog
from flowscope.sources.tables import read_stream


def start_detection(
    spark: SparkSession,
    requests: DataFrame,
    read_versions: Callable[[SparkSession], DataFrame],
    log: EventLog,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the streaming query; ``read_versions`` gives the registry as it is at each micro-batch."""

    def process(batch: DataFrame, epoch_id: int) -> None:
        versions = read_versions(batch.sparkSession)
        log.append(security_event_records(batch, versions), f"stream-{epoch_id}")

    writer = requests.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder (or one file) of gateway request Parquet files."""
    return read_stream(spark, path, max_files_per_trigger)


def run_detection(
    spark: SparkSession,
    requests_path: str,
    read_versions: Callable[[SparkSession], DataFrame],
    log: EventLog,
    state_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything available now, then return the event table."""
    query = start_detection(
        spark,
        request_stream(spark, requests_path, max_files_per_trigger),
        read_versions,
        log,
        os.path.join(state_root, "checkpoint"),
    )
    query.awaitTermination()
    return log.table()
