"""Jobs that train a model and use it: retraining, API request logging, unseen families, serving drift."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flowscope.functions.schema import MODEL_FEATURES
from flowscope.operators.features import align_features
from flowscope.operators.training import TRAINERS, TUNING, fit_classifier, refit_final, tune_classifier
from flowscope.plans import flow_reports, serving, training_jobs
from flowscope.plans.training_jobs import DEFAULT_SPACE
from flowscope.sources.event_log import EventLog
from flowscope.sources.tables import read_table


def test_search_ends_at_its_timeout(spark, small_dir):
    rows, feats = training_jobs.frame(spark, small_dir)
    start = time.monotonic()
    trials = tune_classifier(rows, feats, TRAINERS["gbt"], TUNING["gbt"].space, trials=4, timeout_seconds=10)
    assert trials.count() == 0 and time.monotonic() - start < 30
    # The session still works, and an unhurried search completes.
    assert [r.status for r in tune_classifier(rows, feats, TRAINERS["decision_tree"], DEFAULT_SPACE, trials=2).collect()] == ["COMPLETE"] * 2


def test_api_requests_are_logged_once(spark, small_dir, scratch):
    stored = read_table(spark, small_dir, "security_events")
    run = lambda: {r.request_id: r for r in serving.log_api_requests(spark, small_dir, "decision_tree", log_root=scratch).collect()}
    first = run()
    requests = {r.request_id: r for r in read_table(spark, small_dir, "predict_requests").collect()}
    assert set(first) == set(requests) and run() == first
    # The log grows in between.
    EventLog(spark, scratch).append(stored.limit(1).withColumn("id", F.lit(10**12)), "gateway")
    assert run() == first
    assert not {r.id for r in first.values()} & {r.id for r in stored.collect()}
    for key, event in first.items():
        sent = requests[key]
        assert event.client_ip == (sent.client_ip or "127.0.0.1") and event.status_code == 200
        assert event.flow_metrics == {k: sent.features.get(k) for k in ("Destination_Port", "Flow_Duration", "Total_Fwd_Packets")}
    attacks = [r.threat_probability for r in first.values() if r.is_attack]
    benign = [r.threat_probability for r in first.values() if not r.is_attack]
    assert min(attacks, default=1) >= max(benign, default=0)


def test_unseen_families_count_all_their_flows(spark, small_dir):
    rows = training_jobs.unseen_family_benchmark(spark, small_dir, trainer="decision_tree").collect()
    flows = {r.Label: r["count"] for r in flow_reports.feature_matrix(spark, small_dir).groupBy("Label").count().collect()}
    assert {r.Label: r.flows for r in rows} == {k: v for k, v in flows.items() if k in ("Bot", "PortScan", "DDoS")}
    assert all(r.recall == pytest.approx(r.detected / r.flows) for r in rows)


def test_refit_learns_from_all_but_test_rows(spark, small_dir, scratch):
    rows, feats = training_jobs.frame(spark, small_dir)
    path = os.path.join(scratch, "final")
    got = refit_final(rows, feats, TRAINERS["decision_tree"], model_path=path).metrics.collect()[0]
    test = rows.where("split = 'test'")
    assert (got.fit_rows, got.test_rows, got.feature_count) == (rows.where("split <> 'test'").count(), test.count(), len(feats))
    right = PipelineModel.load(path).transform(test).where("prediction = is_attack").count()
    assert got.accuracy == pytest.approx(right / got.test_rows)
    # Turned labels of test rows change the verdict on the model, not the model.
    turned = rows.withColumn("is_attack", F.when(F.col("split") == "test", 1 - F.col("is_attack")).otherwise(F.col("is_attack")))
    again = refit_final(turned, feats, TRAINERS["decision_tree"]).metrics.collect()[0]
    assert again.accuracy == pytest.approx(1 - got.accuracy)


def test_decision_tree_finds_most_attacks(spark, data_root):
    got = training_jobs.train_decision_tree(spark, os.path.join(data_root, "sf0.1")).collect()[0]
    assert got.train_rows > 5000 and got.recall >= 0.9 and got.roc_auc >= 0.9
