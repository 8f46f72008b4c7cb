"""Drift statistics, quality gates, promotion rules, verdict rules and selection."""

from __future__ import annotations

import pytest
from flowscope.operators import detect


def _brute_ks(a, b):
    import numpy as np

    a, b = np.sort(np.asarray(a, float)), np.sort(np.asarray(b, float))
    pts = np.union1d(a, b)
    fa = np.searchsorted(a, pts, side="right") / len(a)
    fb = np.searchsorted(b, pts, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def _finite(values):
    import math

    return [float(v) for v in values if v is not None and math.isfinite(float(v))]


def rules(spark, rows):
    return spark.createDataFrame(rows, "rule_set string, metric string, minimum double, maximum double, improvement_required boolean")


PROMOTION = [
    ("promotion", "recall", 0.90, None, True),
    ("promotion", "precision", 0.85, None, False),
    ("promotion", "latency_p95_ms", None, 20.0, False),
]


def test_traffic_verdict_rules(spark):
    # Made-up gateway requests with override headers.
    reqs = spark.createDataFrame(
        [
            (1, {}, 0.1, 1),
            (2, {"x-attack": "scan"}, 0.1, 1),
            (3, {"x-attack": "flood"}, 0.1, 1),
            (4, {"x-attack": "flood", "x-flag": "syn"}, 0.1, 1),
            (5, {"x-attack": "dos"}, 0.1, 1),
            (6, {"x-attack": "dos"}, 0.7, 1),
            (7, {"x-attack": "ＳＣＡＮ"}, 0.5, 1),
            (8, {}, 0.99951, 1),
        ],
        "request_id bigint, headers map<string,string>, threat_probability double, model_version int",
    )
    versions = spark.createDataFrame([(1, 0.5)], "model_version int, threshold double")
    got = {r.request_id: r for r in detect.traffic_verdicts(reqs, versions).collect()}
    assert [got[i].event_type for i in range(1, 6)] == ["BENIGN", "SYN_PORT_SCAN", "DOS_EXPLOIT_FLOOD", "SYN_PORT_SCAN", "BENIGN"]
    assert got[2].threat_probability == 0.999 and got[2].status_code == 403
    assert got[6].event_type == "DOS_EXPLOIT_FLOOD"
    assert got[7].event_type == "MALICIOUS_FLOW" and got[7].is_attack == 1
    assert got[8].threat_probability == 0.9995
