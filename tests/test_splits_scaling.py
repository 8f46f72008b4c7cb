"""Reproducible splits and train-only scalers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.operators import scaling as sc
from flowscope.operators import splits as sp


def hundred(spark):
    labels = ["BENIGN"] * 80 + ["DDoS"] * 10 + ["PortScan"] * 6 + ["Bot"] * 4
    rows = [(i, float(i % 7), float(i * 3 % 11), float(i), float(i % 2), lab, 0 if lab == "BENIGN" else 1) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, "rid int, a double, b double, c double, d double, Label string, is_attack int")


def test_stratified_split_sizes_and_balance(spark):
    df = sp.stratified_split(hundred(spark)).cache()
    counts = {r.split: (r.n, r.attacks) for r in df.groupBy("split").agg(F.count("*").alias("n"), F.sum("is_attack").alias("attacks")).collect()}
    assert {k: v[0] for k, v in counts.items()} == {"train": 70, "validation": 15, "test": 15}
    for n, a in counts.values():
        assert abs(a / n - 0.20) <= 0.03


def test_split_ignores_partitioning_and_is_seeded(spark):
    base = hundred(spark)
    a = {r.rid: r.split for r in sp.stratified_split(base.repartition(1)).collect()}
    b = {r.rid: r.split for r in sp.stratified_split(base.repartition(7)).collect()}
    c = {r.rid: r.split for r in sp.stratified_split(base, seed=7).collect()}
    assert a == b
    assert a != c


def test_family_holdout_split(spark):
    df = sp.family_holdout_split(hundred(spark), ["DDoS"])
    counts = {r.split: r.n for r in df.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert counts == {"test": 10, "train": 72, "validation": 18}


def test_sample_exact_size(spark):
    assert sp.sample_flows(hundred(spark), 0.37).count() == 37
    assert sp.sample_flows(hundred(spark), 1.0).count() == 100


def matrix(spark):
    rows = [("train", [1.0, 5.0, 2.0]), ("train", [3.0, 5.0, 4.0]), ("train", [5.0, 5.0, 9.0]), ("train", [7.0, 5.0, 9.0]), ("test", [100.0, 1.0, -3.0])]
    return spark.createDataFrame([(s, 0, "BENIGN", f) for s, f in rows], "split string, is_attack int, Label string, features array<float>")


def test_scalers_match_numpy_and_use_train_rows_only(spark):
    train = np.array([[1.0, 5.0, 2.0], [3.0, 5.0, 4.0], [5.0, 5.0, 9.0], [7.0, 5.0, 9.0]])
    test = np.array([100.0, 1.0, -3.0])
    std = train.std(axis=0)
    std[std == 0] = 1
    rng = train.max(axis=0) - train.min(axis=0)
    rng[rng == 0] = 1
    q25, q50, q75 = np.percentile(train, [25, 50, 75], axis=0)
    iqr = q75 - q25
    iqr[iqr == 0] = 1
    want = {
        "standard": (test - train.mean(axis=0)) / std,
        "minmax": (test - train.min(axis=0)) / rng,
        "robust": (test - q50) / iqr,
    }
    for method, expect in want.items():
        got = sc.scale_matrix(matrix(spark), method).where("split = 'test'").collect()[0].scaled
        assert got == pytest.approx(list(expect)), method
    approx = sc.scale_matrix(matrix(spark), "robust_approx", with_stats=True).collect()[0]
    assert len(approx.center) == 3 and approx.spread[1] == 1.0


def test_scaler_statistics_ignore_other_rows(spark):
    m = matrix(spark)
    changed = m.withColumn("features", F.when(F.col("split") == "test", F.array(F.lit(1e6), F.lit(1e6), F.lit(1e6)).cast("array<float>")).otherwise(F.col("features")))
    a = sc.fit_vector_scaler(m, "standard")
    b = sc.fit_vector_scaler(changed, "standard")
    assert a == b


def test_column_scaler_round_trip(spark, scratch):
    from pyspark.ml import Pipeline, PipelineModel

    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (5.0, 2.0)], "x double, y double")
    model = Pipeline(stages=[sc.ColumnScaler(inputCols=["x", "y"], method="standard")]).fit(df)
    model.write().overwrite().save(scratch + "/scaler")
    again = PipelineModel.load(scratch + "/scaler")
    assert [tuple(r) for r in model.transform(df).collect()] == [tuple(r) for r in again.transform(df).collect()]
    assert [r.y for r in again.transform(df).collect()] == [0.0, 0.0, 0.0]
