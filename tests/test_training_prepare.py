"""MLlib training on a made-up learnable rule, model save/load, the tournament's
failure handling, seeded search, and dataset preparation from CSV exports."""

from __future__ import annotations

import os
import random
import threading

import pytest
from pyspark.ml import PipelineModel

from flowscope.operators import training as tr
from flowscope.plans.prepare import prepare_dataset
from flowscope.session import compiled_wide_rows
from flowscope.sources.flow_csv import read_flow_csv


def made_up_frame(spark, n=400):
    rnd = random.Random(42)
    rows = []
    for i in range(n):
        a, b = rnd.random() * 10, rnd.random() * 10
        y = 1 if a + rnd.random() > 6 else 0
        split = "train" if i % 10 < 7 else ("validation" if i % 10 < 9 else "test")
        rows.append((split, y, "DDoS" if y else "BENIGN", a, b))
    return spark.createDataFrame(rows, "split string, is_attack int, Label string, a double, b double"), ["a", "b"]


def test_fit_learns_rule_and_model_round_trips(spark, scratch):
    frame, feats = made_up_frame(spark)
    path = os.path.join(scratch, "tree")
    res = tr.fit_classifier(frame, feats, tr.TRAINERS["decision_tree"], model_path=path)
    assert res.values["recall"] > 0.8 and res.values["roc_auc"] > 0.85
    assert res.values["train_rows"] + res.values["validation_rows"] == frame.where("split != 'test'").count()
    again = PipelineModel.load(path)
    assert tr.model_features(again) == feats
    a = [r.prediction for r in res.model.transform(frame).collect()]
    b = [r.prediction for r in again.transform(frame).collect()]
    assert a == b


def test_svm_has_no_auc_and_logistic_scales(spark):
    frame, feats = made_up_frame(spark)
    svm = tr.fit_classifier(frame, feats, tr.TRAINERS["linear_svm"]).values
    assert svm["roc_auc"] is None and svm["accuracy"] > 0.8
    lr = tr.fit_classifier(frame, feats, tr.TRAINERS["logistic_regression"], {"C": 1.0}).values
    assert lr["roc_auc"] > 0.85


def test_tournament_records_failures(spark):
    frame, feats = made_up_frame(spark)

    def broken(params):
        raise RuntimeError("cannot build")

    bad = tr.Trainer("broken", broken)
    board = {r.model: r for r in tr.model_tournament(frame, feats, [tr.TRAINERS["decision_tree"], bad]).collect()}
    assert board["broken"].status == "FAILED" and board["broken"].rank is None
    assert board["decision_tree"].rank == 1 and board["decision_tree"].shortlisted
    with pytest.raises(RuntimeError):
        tr.model_tournament(frame, feats, [bad])


def test_seeded_search_is_reproducible_and_bounded(spark):
    frame, feats = made_up_frame(spark, 200)
    space = [tr.SearchParam("max_depth", "int", 2, 5), tr.SearchParam("criterion", "categorical", choices=["gini", "entropy"])]
    a = tr.tune_classifier(frame, feats, tr.TRAINERS["decision_tree"], space, trials=3, parallelism=1).collect()
    b = tr.tune_classifier(frame, feats, tr.TRAINERS["decision_tree"], space, trials=3, parallelism=1).collect()
    assert [r.params for r in a] == [r.params for r in b]
    assert all(2 <= int(r.params["max_depth"]) <= 5 for r in a)
    assert sum(r.best for r in a) == 1


def test_wide_rows_are_compiled_and_the_setting_comes_back(spark):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    with pytest.raises(RuntimeError), compiled_wide_rows(spark):
        assert int(spark.conf.get(limit)) == 8000
        raise RuntimeError
    assert spark.conf.get(limit) == before


def test_stored_vectors_lie_evenly_on_all_cores(spark):
    frame, feats = made_up_frame(spark)
    vectors = tr.FeatureVectors(frame.coalesce(1), feats)
    _, rows, sizes = vectors.scaled("standard")
    held = [len(part) for part in rows.rdd.glom().collect()]
    assert sizes == {"train": 280, "validation": 80, "test": 40} and sum(held) == 400
    assert len(held) == spark.sparkContext.defaultParallelism and max(held) - min(held) <= len(held)
    vectors.release()


def test_trials_share_their_vectors_and_keep_the_best_model(spark, monkeypatch):
    frame, feats = made_up_frame(spark)
    made, make = [], tr.FeatureVectors._make
    monkeypatch.setattr(tr.FeatureVectors, "_make", lambda self, method: made.append(method) or make(self, method))
    models = {}
    space = [tr.SearchParam("max_depth", "int", 1, 6)]
    trials = tr.tune_classifier(frame, feats, tr.TRAINERS["decision_tree"], space, trials=4, metric="accuracy", fitted=models).collect()
    assert len(trials) == 4 and made == [None]
    judged = models["decision_tree"].transform(frame.where("split = 'validation'"))
    assert judged.where("prediction = is_attack").count() / judged.count() == pytest.approx(max(r.value for r in trials))


def test_tournament_fits_candidates_side_by_side(spark):
    frame, feats = made_up_frame(spark)
    both = threading.Barrier(2, timeout=60)

    def tree(params):
        both.wait()
        return tr.TRAINERS["decision_tree"].make(params)

    board = tr.model_tournament(frame, feats, [tr.Trainer("first", tree), tr.Trainer("second", tree)]).collect()
    assert [(r.model, r.status, r.rank) for r in board] == [("first", "OK", 1), ("second", "OK", 2)]


def test_prepare_from_csv_exports_then_cached(spark, scratch):
    # Made-up exports with the meter's header spellings; two files, one repeated row.
    header = " Flow ID, Flow Duration, Total Fwd Packets, Total Backward Packets,Total Length of Fwd Packets, Total Length of Bwd Packets,Flow Bytes/s, Flow Packets/s, Fwd Header Length, Fwd Header Length, Label"
    rows = [
        "a,100,5,1,10,5,1.5,2,20,20,BENIGN",
        "b,Infinity,10,1,10,5,Infinity,2,20,20,DDoS",
        "c,300,15,1,10,5,1.5,2,20,20,PortScan",
        "d,400,20,1,10,5,1.5,2,20,20,BENIGN",
    ]
    folder = os.path.join(scratch, "exports", "sensor-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "flows-1.pcap_ISCX.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(rows) + "\n")
    with open(os.path.join(folder, "flows-2.pcap_ISCX.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "e,400,20,1,10,5,1.5,2,20,20,BENIGN\n")
    raw = read_flow_csv(spark, os.path.join(scratch, "exports"))
    assert "Fwd_Header_Length_duplicated_0" in raw.columns and "Flow_Bytes_s" in raw.columns
    out = os.path.join(scratch, "clean")
    first = prepare_dataset(spark, os.path.join(scratch, "exports"), out).collect()[0]
    assert (first.status, first.total_records, first.attacks, first.benign) == ("success", 3, 1, 2)
    second = prepare_dataset(spark, os.path.join(scratch, "exports"), out).collect()[0]
    assert second.status == "cached" and second.total_records == 3


def test_exports_with_different_headers_are_joined_by_name(spark, tmp_path):
    """Lines made up for the test: spaces and slashes in headers, a repeated column, another order, and columns that come and go."""
    first = [" Flow Bytes/s,Label, Fwd Header Length, Fwd Header Length", "1.5,BENIGN,20,21", "Infinity,Bot,22,23"]
    second = ["Label,Idle Mean,Flow Bytes/s", "BENIGN,7,2.5", "NA,oops,3"]
    for name, lines in (("a.csv", first), ("b.csv", second), ("c.csv", second[:1])):
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    flows = read_flow_csv(spark, str(tmp_path))
    columns = ["Flow_Bytes_s", "Label", "Fwd_Header_Length", "Fwd_Header_Length_duplicated_0", "Idle_Mean"]
    assert [c for c in flows.columns if c != "source_file"] == columns
    rows = {tuple(r) for r in flows.select(columns).collect()}
    assert rows == {
        (1.5, "BENIGN", 20.0, 21.0, None),
        (None, "Bot", 22.0, 23.0, None),
        (2.5, "BENIGN", None, None, 7.0),
        (3.0, None, None, None, None),
    }
