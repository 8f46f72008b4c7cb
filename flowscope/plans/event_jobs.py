"""Jobs over gateway traffic and the security event log: verdicts, event records, the
score-to-log job, dashboard queries, metric flattening and the attack export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import detect, events
from flowscope.session import scratch_path
from flowscope.sources.event_log import EventLog
from flowscope.sources.export import export_attack_events as run_export
from flowscope.sources.export import read_ledger
from flowscope.sources.tables import read_table


def traffic_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or pass each gateway request and name its threat type."""
    return detect.traffic_verdicts(read_table(spark, data_dir, "gateway_requests"), read_table(spark, data_dir, "model_versions"))


def security_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway verdicts shaped as security event records."""
    return detect.security_event_records(read_table(spark, data_dir, "gateway_requests"), read_table(spark, data_dir, "model_versions"))


def gateway_event_log(
    spark: SparkSession,
    data_dir: str,
    log_root: str | None = None,
    requests: DataFrame | None = None,
    batch_id: str = "gateway",
) -> DataFrame:
    """Score-to-log: gateway requests become security events, appended once to the log.

    The log starts as the stored ``security_events`` table; appended batches go under
    ``log_root`` (default: a new folder in the shared checkpoint folder). Rerunning a
    batch adds nothing. Returns the event table after the run.
    """
    root = log_root or scratch_path(spark, "event-log")
    log = EventLog(spark, root, seed=read_table(spark, data_dir, "security_events"))
    reqs = requests if requests is not None else read_table(spark, data_dir, "gateway_requests")
    log.append(detect.security_event_records(reqs, read_table(spark, data_dir, "model_versions")), batch_id)
    return log.table()


def _events_and_ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "security_events"), read_table(spark, data_dir, "export_ledger")


def recent_events(spark: SparkSession, data_dir: str, n: int = events.DEFAULT_RECENT) -> DataFrame:
    """The newest ``n`` events by id, marked exported or not."""
    ev, ledger = _events_and_ledger(spark, data_dir)
    return events.recent_events(ev, ledger, n)


def threat_kpis(spark: SparkSession, data_dir: str, n: int | None = events.DEFAULT_RECENT) -> DataFrame:
    """Headline figures over the newest ``n`` events (all events when ``n`` is None)."""
    ev, ledger = _events_and_ledger(spark, data_dir)
    return events.threat_kpis(events.recent_events(ev, ledger, n))


def event_type_breakdown(spark: SparkSession, data_dir: str, n: int | None = events.DEFAULT_RECENT) -> DataFrame:
    """Events per type among the newest ``n`` (all when None), largest first."""
    ev = read_table(spark, data_dir, "security_events")
    scope = ev.orderBy(ev["id"].desc()).limit(n) if n is not None else ev
    return events.event_type_breakdown(scope)


def threat_feed(spark: SparkSession, data_dir: str, n: int = events.DEFAULT_RECENT, event_types: list[str | None] | None = None) -> DataFrame:
    """The dashboard feed over the newest ``n`` events, optionally of chosen types."""
    ev, ledger = _events_and_ledger(spark, data_dir)
    return events.threat_feed(events.recent_events(ev, ledger, n), event_types)


def event_details(spark: SparkSession, data_dir: str, event_id: int) -> DataFrame:
    """One event's headers and metrics as JSON text."""
    return events.event_details(read_table(spark, data_dir, "security_events"), event_id)


def flatten_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's metric map spread into one column per key."""
    return events.flatten_event_metrics(read_table(spark, data_dir, "security_events"))


def export_attack_events(
    spark: SparkSession,
    data_dir: str,
    export_root: str | None = None,
    attacks_only: bool = True,
    export_all: bool = False,
    batch_id: str | None = None,
) -> DataFrame:
    """Export unexported attack events as a dated CSV batch and record them in the ledger.

    Files go under ``export_root`` (default: a new folder in the shared checkpoint
    folder); the ledger is the stored ``export_ledger`` plus the batches appended there.
    Returns the exported rows in id order.
    """
    root = export_root or scratch_path(spark, "exports")
    ledger_path = os.path.join(root, "ledger")
    ev, seed = _events_and_ledger(spark, data_dir)
    ledger = read_ledger(spark, ledger_path, seed)
    result = run_export(spark, ev, ledger, root, ledger_path, batch_id=batch_id, attacks_only=attacks_only, export_all=export_all)
    return result.rows


def attack_campaigns(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Attack events grouped into campaigns: who attacked, when and how."""
    return events.attack_campaigns(read_table(spark, data_dir, "security_events"), gap_seconds)


def audit_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log against the export ledger: waiting attacks, repeated and orphaned exports, per day."""
    return events.audit_exports(*_events_and_ledger(spark, data_dir))
