"""Evaluation reports against their parts, and releases written to the model registry."""

from __future__ import annotations

import os

import pytest
from flowscope.plans import model_reports as mr
from flowscope.sources.registry import deployed_model


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_evaluation_report_agrees_with_its_parts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    report = {r.model_version: r for r in mr.evaluation_report(spark, data_dir).collect()}
    scores = mr.load_scores(spark, data_dir)
    assert set(report) == {r.model_version for r in scores.select("model_version").distinct().collect()}
    tested = {r.model_version: r["count"] for r in scores.where("split = 'test'").groupBy("model_version").count().collect()}
    gates = mr.quality_gates(spark, data_dir).collect()
    metrics = {(r.model_version, r.decision): r for r in mr.evaluate_model(spark, data_dir).collect()}
    for version, r in report.items():
        assert sum(s.sample_count for s in r.slices) == tested.get(version, 0)
        assert [s.Label for s in r.slices] == sorted(s.Label for s in r.slices)
        failed = sorted(g.metric for g in gates if g.model_version == version and not g.passed)
        assert r.failed_gates == failed and r.gate_passed == (not failed)
        for decision, values in (("default", r.default_metrics), ("selected", r.selected_metrics)):
            assert values["recall"] == metrics[version, decision].recall
            assert values["roc_auc"] == metrics[version, decision].roc_auc
