"""Event log idempotency, the attack export and its ledger, and stream-equals-batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from flowscope.operators import detect, events
from flowscope.plans import event_jobs, stream_jobs
from flowscope.sources.event_log import EventLog
from flowscope.sources.export import export_attack_events, read_ledger
from flowscope.sources.tables import read_table
from flowscope.streaming.kpis import hourly_counts

T0 = dt.datetime(2026, 11, 2, 10, 30)


def made_up_events(spark, ids, attack=1):
    rows = [
        (i, T0 + dt.timedelta(hours=i % 3), "10.0.0.1", "SYN_PORT_SCAN", 403, 0.9, attack, "ua", {"x-attack": "scan"}, None if i % 2 else {"Total_Packets": 2.0})
        for i in ids
    ]
    return spark.createDataFrame(
        rows,
        "id bigint, timestamp timestamp, client_ip string, event_type string, status_code int, threat_probability double, "
        "is_attack int, user_agent string, headers map<string,string>, flow_metrics map<string,double>",
    )


def test_append_skips_known_ids_and_reruns_add_nothing(spark, scratch):
    log = EventLog(spark, os.path.join(scratch, "log"), seed=made_up_events(spark, [1, 2]))
    batch = made_up_events(spark, [2, 3, 4])
    log.append(batch, "b1")
    assert sorted(r.id for r in log.table().collect()) == [1, 2, 3, 4]
    log.append(batch, "b1")
    log.append(batch, "b2")
    table = log.table()
    assert table.count() == 4
    held = {r.id: r for r in table.collect()}
    assert all(held[r.id] == r for r in made_up_events(spark, [1, 2]).select(*table.columns).collect())
    assert held[1].flow_metrics is None
    assert table.where("id = 3").collect()[0].flow_metrics == {}


def test_append_in_halves_equals_one_run(spark, scratch):
    one = EventLog(spark, os.path.join(scratch, "one"))
    one.append(made_up_events(spark, range(10)), "all")
    two = EventLog(spark, os.path.join(scratch, "two"))
    two.append(made_up_events(spark, range(5)), "h1")
    two.append(made_up_events(spark, range(5, 10)), "h2")
    def key(df):
        return sorted(tuple(r) for r in df.select("id", "timestamp", "event_type").collect())

    assert key(one.table()) == key(two.table())


def test_gateway_runs_on_two_halves_equal_one_run(spark, small_dir, scratch):
    requests = read_table(spark, small_dir, "gateway_requests")
    whole = event_jobs.gateway_event_log(spark, small_dir, log_root=os.path.join(scratch, "one"))
    for half in (0, 1, 1):
        halves = event_jobs.gateway_event_log(
            spark, small_dir, log_root=os.path.join(scratch, "two"), requests=requests.where(F.col("request_id") % 2 == half)
        )

    def key(df):
        return sorted(map(str, df.collect()))

    assert key(halves) == key(whole)


def test_only_ids_in_the_range_of_new_ones_are_read(spark, scratch):
    log = EventLog(spark, os.path.join(scratch, "log"))
    for start in (0, 100, 200):
        log.append(made_up_events(spark, range(start, start + 10)), "b")
    plan = log.known_ids(205, 230)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(id,205)" in plan and "ReadSchema: struct<id:bigint>" in plan
    assert sorted(r.id for r in log.known_ids(205, 230).collect()) == [205, 206, 207, 208, 209]
    log.append(made_up_events(spark, []), "b")
    assert log.table().count() == 30


def exported(spark, ledger_path):
    return sorted((r.id, r.batch_id) for r in read_ledger(spark, ledger_path).collect())


def test_a_retried_export_keeps_its_rows(spark, scratch):
    root = os.path.join(scratch, "exports")
    ledger_path = os.path.join(root, "ledger")

    def run(ids, **options):
        return export_attack_events(spark, made_up_events(spark, ids), read_ledger(spark, ledger_path), root, ledger_path, **options)

    run([1, 2], batch_id="b1")
    again = run([1, 2, 3], batch_id="b1", now=T0 + dt.timedelta(days=400))
    assert [r.id for r in again.rows.collect()] == [1, 2]
    assert len([d for d in os.listdir(root) if d.startswith("export_date=")]) == 1
    run([1, 2, 3], batch_id="b2")
    assert exported(spark, ledger_path) == [(1, "b1"), (2, "b1"), (3, "b2")]


def test_an_export_that_stops_halfway_is_finished_by_the_next(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "exports")
    ledger_path = os.path.join(root, "ledger")

    def run(ids, **options):
        return export_attack_events(spark, made_up_events(spark, ids), read_ledger(spark, ledger_path), root, ledger_path, **options)

    class StoppedError(Exception):
        pass

    def stop(*_):
        raise StoppedError

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "csv", stop)
        with pytest.raises(StoppedError):
            run([1, 2], batch_id="b1")
    # Another batch in between leaves the frozen events alone.
    assert [r.id for r in run([1, 2, 3], batch_id="b2").rows.collect()] == [3]
    finished = run([1, 2, 3, 4])
    assert finished.batch_id == "b1" and [r.id for r in finished.rows.collect()] == [1, 2]
    assert [r.id for r in run([1, 2, 3, 4]).rows.collect()] == [4]
    assert [i for i, _ in exported(spark, ledger_path)] == [1, 2, 3, 4]


def test_export_then_second_run_exports_nothing(spark, scratch):
    ev = made_up_events(spark, [1, 2, 3]).unionByName(made_up_events(spark, [4], attack=0))
    seed = spark.createDataFrame([(1, "old", T0)], "id bigint, batch_id string, exported_at timestamp")
    root = os.path.join(scratch, "exports")
    ledger_path = os.path.join(root, "ledger")
    first = export_attack_events(spark, ev, read_ledger(spark, ledger_path, seed), root, ledger_path, batch_id="b1")
    assert [r.id for r in first.rows.collect()] == [2, 3]
    assert "flow_Total_Packets" in first.rows.columns
    assert os.path.isdir(first.files_path)
    second = export_attack_events(spark, ev, read_ledger(spark, ledger_path, seed), root, ledger_path, batch_id="b2")
    assert second.count == 0 and second.files_path is None
    retry = export_attack_events(spark, ev, read_ledger(spark, ledger_path, seed), root, ledger_path, batch_id="b1", export_all=True)
    assert retry.count == 3
    assert read_ledger(spark, ledger_path).where("batch_id = 'b1'").count() == 3


def test_recent_events_and_kpis(spark, small_dir):
    ev = read_table(spark, small_dir, "security_events")
    led = read_table(spark, small_dir, "export_ledger")
    recent = events.recent_events(ev, led, 50)
    ids = [r.id for r in recent.collect()]
    assert len(ids) == min(50, ev.count())
    assert min(ids) > ev.where(~F.col("id").isin(ids)).agg(F.max("id")).collect()[0][0]
    k = events.threat_kpis(recent).collect()[0]
    assert k.attacks + k.benign == k.requests
    feed = events.threat_feed(events.recent_events(ev, led, 50))
    assert feed.count() == len(ids)


def test_stream_kpis_equal_batch(spark, small_dir, scratch):
    streamed = stream_jobs.stream_threat_kpis(spark, small_dir, state_root=os.path.join(scratch, "kpi"))
    batch = hourly_counts(read_table(spark, small_dir, "security_events"))
    def key(df):
        return sorted(tuple(r) for r in df.select("window_start", "event_type", "events", "attacks", "threat_count").collect())

    assert key(streamed) == key(batch)
    again = stream_jobs.stream_threat_kpis(spark, small_dir, state_root=os.path.join(scratch, "kpi"))
    assert key(again) == key(batch)


def test_stream_detect_equals_batch_and_restart(spark, small_dir, scratch):
    root = os.path.join(scratch, "sd")
    streamed = stream_jobs.stream_detect(spark, small_dir, state_root=root)
    batch = event_jobs.gateway_event_log(spark, small_dir, log_root=os.path.join(scratch, "batchlog"))
    def key(df):
        return sorted(tuple(r) for r in df.select("id", "event_type", "is_attack", "threat_probability").collect())

    assert key(streamed) == key(batch)
    restarted = stream_jobs.stream_detect(spark, small_dir, state_root=root)
    assert restarted.count() == streamed.count()
    assert restarted.select("id").distinct().count() == restarted.count()
