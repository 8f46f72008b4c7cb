"""Validation, cleaning and derived features on small made-up flow tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowscope.operators import features as fe
from flowscope.operators import quality as q
from flowscope.sources.flow_csv import normalize_name, normalize_names


def flows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


BASE = (
    "Flow_ID string, Flow_Duration double, Total_Fwd_Packets double, Total_Backward_Packets double, "
    "Total_Length_of_Fwd_Packets double, Total_Length_of_Bwd_Packets double, Flow_Bytes_s string, "
    "Flow_Packets_s string, Bwd_PSH_Flags double, Subflow_Fwd_Packets double, Label string"
)


def test_normalize_names():
    assert [normalize_name(x) for x in [" Flow ID ", " Total/Fwd Packets ", " Label "]] == [
        "Flow_ID",
        "Total_Fwd_Packets",
        "Label",
    ]
    assert normalize_names([" Fwd Header Length", " Fwd Header Length", "a  b"]) == [
        "Fwd_Header_Length",
        "Fwd_Header_Length_duplicated_0",
        "a__b",
    ]
    assert normalize_names(normalize_names(["Flow Bytes/s"])) == ["Flow_Bytes_s"]


def test_clean_small_case(spark):
    inf = "Infinity"
    rows = [
        ("a", 100.0, 5.0, 1.0, 10.0, 5.0, "1.5", "2", 0.0, 5.0, "BENIGN"),
        ("b", float("inf"), 10.0, 1.0, 10.0, 5.0, inf, "2", 0.0, 10.0, "DDoS"),
        ("c", 300.0, 15.0, 1.0, 10.0, 5.0, "1.5", "2", 0.0, 15.0, "PortScan"),
        ("d", 400.0, 20.0, 1.0, 10.0, 5.0, "1.5", "2", 0.0, 20.0, "BENIGN"),
        ("e", 400.0, 20.0, 1.0, 10.0, 5.0, "1.5", "2", 0.0, 20.0, "BENIGN"),
    ]
    clean = q.clean_flows(flows(spark, rows, BASE))
    assert clean.count() == 3
    assert "Flow_ID" not in clean.columns and "Bwd_PSH_Flags" not in clean.columns
    assert "Subflow_Fwd_Packets" not in clean.columns
    assert dict((r.Label, r.is_attack) for r in clean.collect()) == {"BENIGN": 0, "PortScan": 1}


def test_clean_keeps_nan_and_drops_negative_duration_and_nulls(spark):
    rows = [
        ("a", 100.0, 5.0, 1.0, 10.0, 5.0, "NaN", "2", 0.0, 5.0, "BENIGN"),
        ("b", -1.0, 5.0, 1.0, 10.0, 5.0, "3", "2", 0.0, 5.0, "BENIGN"),
        ("c", 7.0, float("nan"), 1.0, 10.0, 5.0, "3", "2", 0.0, 5.0, "BENIGN"),
        ("d", 7.0, float("nan"), 1.0, 10.0, 5.0, "3", "2", 0.0, 5.0, "BENIGN"),
        ("e", 8.0, 1.0, 1.0, 10.0, 5.0, "3", "2", 0.0, 5.0, None),
    ]
    clean = q.clean_flows(flows(spark, rows, BASE))
    # Text "NaN" is a null token (row dropped); a NaN number survives and repeats collapse.
    assert clean.count() == 1
    assert math.isnan(clean.collect()[0].Total_Fwd_Packets)
    assert q.clean_flows(clean.drop("is_attack")).count() == 1


def test_validate_flows_errors_in_order(spark):
    ok = flows(spark, [("a", 1.0, 1.0, 1.0, 1.0, 1.0, "1", "1", 0.0, 1.0, "BENIGN")], BASE)
    report = q.validate_flows(ok).collect()
    assert report[0].label == "BENIGN" and report[0].rows == 1 and report[0].columns_count == 11
    with pytest.raises(q.MissingLabelColumn):
        q.validate_flows(ok.drop("Label"))
    with pytest.raises(q.MissingRequiredColumns):
        q.validate_flows(ok.drop("Flow_Duration"))
    bad = ok.withColumn("Label", F.lit("UNKNOWN_TROJAN"))
    with pytest.raises(q.UnknownLabels):
        q.validate_flows(bad)
    web = ok.withColumn("Label", F.lit("Web Attack \ufffd XSS"))
    assert q.validate_flows(web).count() == 1


def test_null_profile_counts_only_nulls(spark):
    rows = [
        ("a", None, 1.0, 1.0, 1.0, 1.0, "Infinity", "1", 0.0, 1.0, "BENIGN"),
        ("b", float("nan"), 1.0, 1.0, 1.0, 1.0, "x", "1", 0.0, 1.0, None),
    ]
    prof = {r.column: (r.nulls, r.rows) for r in q.null_profile(flows(spark, rows, BASE)).collect()}
    assert prof == {"Flow_Duration": (1, 2), "Flow_Bytes_s": (2, 2)}


def test_derived_features_small_case(spark):
    df = spark.createDataFrame(
        [(10.0, 5.0, 1000.0, 500.0, 1.0, 0.0, 2.0, 1000.0)],
        "Total_Fwd_Packets double, Total_Backward_Packets double, Total_Length_of_Fwd_Packets double, "
        "Total_Length_of_Bwd_Packets double, SYN_Flag_Count double, ACK_Flag_Count double, RST_Flag_Count double, Flow_Duration double",
    )
    r = fe.engineer_features(df).collect()[0]
    assert r.Fwd_to_Bwd_Packet_Ratio == pytest.approx(1.6667, abs=1e-4)
    assert r.Fwd_to_Bwd_Byte_Ratio == pytest.approx(1.996, abs=1e-3)
    assert r.Avg_Fwd_Packet_Payload == pytest.approx(99.9999, abs=1e-3)
    assert r.SYN_no_ACK_Indicator == 1.0
    assert r.RST_Density == pytest.approx(0.181818, abs=1e-6)
    assert r.Log_Flow_Duration == pytest.approx(6.908755, abs=1e-5)
    assert r.Flow_Packet_Density == pytest.approx(0.014985, abs=1e-6)


def test_derived_features_all_zero(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0)],
        "Total_Fwd_Packets double, Total_Backward_Packets double, Total_Length_of_Fwd_Packets double, "
        "Total_Length_of_Bwd_Packets double, SYN_Flag_Count double, ACK_Flag_Count double, RST_Flag_Count double, Flow_Duration double",
    )
    r = fe.engineer_features(df).collect()[0].asDict()
    assert r["SYN_no_ACK_Indicator"] == 0.0 and r["Log_Flow_Duration"] == 0.0
    assert all(v is not None and not math.isnan(v) for v in r.values())


def test_feature_matrix_replaces_non_finite(spark):
    df = spark.createDataFrame(
        [(float("nan"), float("inf"), float("-inf"), 1e300, 2.5, 1, "DDoS")],
        "a double, b double, c double, d double, e double, is_attack int, Label string",
    )
    r = fe.feature_matrix(df).collect()[0]
    assert r.features == [0.0, 1e9, -1e9, 1e9, 2.5]
    assert (r.is_attack, r.Label) == (1, "DDoS")


def test_align_features_from_arrays(spark):
    # Made-up scoring requests: one value too many, too few values with a null among them, and none.
    df = spark.createDataFrame([(1, [float(i) for i in range(72)]), (2, [1.0, None, 3.0]), (3, None)], "id int, features array<double>")
    rows = {r.id: r[1:] for r in fe.align_features(df, array_col="features", keep=["id"]).collect()}
    assert rows[1] == tuple(float(i) for i in range(71))
    assert rows[2] == (1.0, 0.0, 3.0, *[0.0] * 68) and rows[3] == (0.0,) * 71
    last = fe.align_features(df, features=fe.MODEL_FEATURES[:-3:-1], array_col="features").first()
    assert tuple(last) == (70.0, 69.0)


def test_align_features_from_maps(spark):
    # Made-up scoring requests.
    df = spark.createDataFrame(
        [({"Total_Fwd_Packets": 10.0, "Total_Backward_Packets": 5.0, "Flow_Duration": -1.0},), ({"Flow_Packet_Density": 7.0},), ({},)],
        "features map<string,double>",
    )
    rows = fe.align_features(df, map_col="features").collect()
    assert len(rows[0]) == 71
    assert rows[0].Protocol == 6.0 and rows[0].Fwd_to_Bwd_Packet_Ratio == pytest.approx(10 / 6, rel=1e-6)
    assert rows[0].Log_Flow_Duration == 0.0 and rows[0].Flow_Packet_Density == pytest.approx(15.0)
    assert rows[1].Flow_Packet_Density == 7.0 and rows[1].Fwd_to_Bwd_Packet_Ratio == 0.0
    assert all(v == 0.0 for k, v in rows[2].asDict().items() if k != "Protocol")
