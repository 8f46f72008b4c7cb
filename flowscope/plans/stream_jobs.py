"""Streaming jobs over the stored gateway requests, security events and decoded frames.

Each run streams the whole table through the query (available-now trigger) and returns
the final result; state and outputs live under a new folder of the shared checkpoint
folder unless a ``state_root`` is given, in which case a rerun resumes from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowscope.session import scratch_path
from flowscope.sources.event_log import EventLog
from flowscope.sources.registry import read_registry
from flowscope.sources.tables import read_table, table_path
from flowscope.streaming.detect import run_detection
from flowscope.streaming.flows import run_flow_features
from flowscope.streaming.kpis import run_hourly_counts


def stream_detect(spark: SparkSession, data_dir: str, state_root: str | None = None, registry_root: str | None = None) -> DataFrame:
    """Gateway requests streamed into security events.

    Each micro-batch reads the registry anew, from the snapshots under ``registry_root`` if there are any, so
    that a release counts from the next batch on.
    """
    root = state_root or scratch_path(spark, "stream-detect")
    log = EventLog(spark, os.path.join(root, "events"), seed=read_table(spark, data_dir, "security_events"))
    return run_detection(
        spark,
        table_path(data_dir, "gateway_requests"),
        lambda session: read_registry(session, data_dir, registry_root),
        log,
        root,
    )


def stream_threat_kpis(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Hourly per-type dashboard counts, kept current as security events stream in."""
    root = state_root or scratch_path(spark, "stream-kpis")
    return run_hourly_counts(spark, table_path(data_dir, "security_events"), root)


# A flow ends after this many seconds without a frame of its key.
IDLE_GAP_SECONDS = 120.0


def stream_flow_features(
    spark: SparkSession,
    data_dir: str,
    idle_gap_seconds: float = IDLE_GAP_SECONDS,
    state_root: str | None = None,
) -> DataFrame:
    """Decoded frames streamed into flows that end after an idle gap, with their 64 features.

    Each flow is one row: capture file, flow start, frame count and the features.
    """
    root = state_root or scratch_path(spark, "stream-flows")
    return run_flow_features(spark, table_path(data_dir, "packets"), root, idle_gap_seconds)
