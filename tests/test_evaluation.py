"""Evaluation operators on small hand-made score tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowscope.operators import evaluation as ev


def scored(spark, rows):
    df = spark.createDataFrame(rows, "g string, label int, score double")
    return df.withColumn("is_attack", F.col("label"))


def test_confusion_metrics_small_case(spark):
    truth = [0, 0, 1, 1, 1]
    pred = [0, 1, 0, 1, 1]
    df = spark.createDataFrame([("m", t, p) for t, p in zip(truth, pred)], "g string, is_attack int, predicted int")
    r = ev.confusion_metrics(df, ["g"]).collect()[0]
    assert r.accuracy == pytest.approx(0.6)
    assert r.f1 == pytest.approx(2 / 3)
    assert r.false_positive_rate == pytest.approx(0.5)
    assert r.false_negative_rate == pytest.approx(1 / 3)


def test_roc_and_average_precision_small_case(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.7), ("m", 1, 0.4), ("m", 1, 0.9), ("m", 1, 0.85)]
    df = scored(spark, rows)
    auc = ev.roc_auc(df, ["g"]).collect()[0]
    assert auc.roc_auc == pytest.approx(5 / 6)
    assert (auc.positives, auc.negatives) == (3, 2)
    ap = ev.average_precision(df, ["g"]).collect()[0]
    assert ap.average_precision == pytest.approx(11 / 12)


def test_roc_auc_single_class_is_zero(spark):
    df = scored(spark, [("m", 1, 0.2), ("m", 1, 0.3)])
    assert ev.roc_auc(df, ["g"]).collect()[0].roc_auc == 0.0
    assert ev.average_precision(df, ["g"]).collect()[0].average_precision == 0.0


def brute_auc(rows):
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairs_with_ties(spark):
    import random

    rnd = random.Random(7)
    rows = [("m", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(400)]
    rows += [("m", 1, 0.5)] * 5 + [("m", 0, 0.5)] * 5
    got = ev.roc_auc(scored(spark, rows), ["g"]).collect()[0].roc_auc
    assert got == pytest.approx(brute_auc(rows))


def test_best_threshold_small_case(spark):
    neg = [0.05, 0.1, 0.15, 0.2]
    pos = [0.35, 0.4, 0.45, 0.5]
    df = scored(spark, [("m", 0, s) for s in neg] + [("m", 1, s) for s in pos])
    sweep = ev.threshold_sweep(df, ["g"], objective="f1")
    assert sweep.count() == 100
    best = ev.best_threshold(sweep, ["g"]).collect()[0]
    assert best.threshold == pytest.approx(0.208)
    assert best.best_value == pytest.approx(1.0)


def test_grid_index_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    vals = [rnd.random() for _ in range(300)] + ev.CUTOFFS + [0.0, 1.0, 0.009, 0.995]
    df = spark.createDataFrame([(v,) for v in vals], "score double")
    got = df.select("score", ev._grid_index(F.col("score")).alias("j")).collect()
    for r in got:
        expect = max([k for k, c in enumerate(ev.CUTOFFS) if c <= r.score], default=-1)
        assert r.j == expect, r


def test_apply_threshold_small_case(spark):
    df = spark.createDataFrame([(s,) for s in [0.1, 0.45, 0.6, 0.8]], "score double")
    at5 = [r.predicted for r in ev.apply_threshold(df.withColumn("threshold", F.lit(0.5))).collect()]
    at4 = [r.predicted for r in ev.apply_threshold(df.withColumn("threshold", F.lit(0.4))).collect()]
    assert at5 == [0, 0, 1, 1]
    assert at4 == [0, 1, 1, 1]


def test_latency_summary_interpolates(spark):
    import numpy as np

    vals = [5.0, 1.0, 3.0, 3.0, 10.0, 2.5, 7.25]
    df = spark.createDataFrame([(1, v) for v in vals] + [(1, None)], "model_version int, latency_ms double")
    r = ev.latency_summary(df, ["model_version"]).collect()[0]
    assert r.samples == 7
    assert r.median_ms == pytest.approx(round(float(np.percentile(vals, 50)), 4))
    assert r.p95_ms == pytest.approx(round(float(np.percentile(vals, 95)), 4))
    assert r.p99_ms == pytest.approx(round(float(np.percentile(vals, 99)), 4))
    assert (r.min_ms, r.max_ms) == (1.0, 10.0)
