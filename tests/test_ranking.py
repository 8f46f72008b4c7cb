"""Bucketed running totals and percentiles against brute force over small built rows."""

from __future__ import annotations

import random

import pytest

from flowscope.functions.ranking import cumulative_sums, exact_percentiles, log_bucket, running_sums


def _rows(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for g, n in [("hot", 400), ("small", 7), ("one", 1)]:
        for _ in range(n):
            # Rounded values give ties; a few negatives and large magnitudes cross buckets.
            v = round(rnd.choice([rnd.gauss(0, 3), rnd.gauss(1e6, 5e5)]), 0)
            rows.append((g, float(v), rnd.randint(0, 3)))
    rows.append(("hot", rows[5][1], rows[5][2]))  # a repeated row
    return rows


def test_cumulative_sums_count_ties_and_totals(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = cumulative_sums(df, ["g"], "v", ["w"], log_bucket("v")).collect()
    for r in got:
        same = [x for x in rows if x[0] == r.g]
        assert r.w_through == sum(x[2] for x in same if x[1] <= r.v)
        assert r.w_total == sum(x[2] for x in same)
    assert len(got) == len(rows)


def test_running_sums_strictly_before_distinct_values(spark):
    rows = _rows()
    distinct = {}
    for g, v, w in rows:
        distinct[(g, v)] = distinct.get((g, v), 0) + w
    df = spark.createDataFrame([(g, v, w) for (g, v), w in distinct.items()], "g string, v double, w long")
    for descending in (False, True):
        got = running_sums(df, ["g"], "v", ["w"], log_bucket("v"), descending=descending).collect()
        for r in got:
            before = [w for (g, v), w in distinct.items() if g == r.g and (v > r.v if descending else v < r.v)]
            assert r.w_before == sum(before)


def test_exact_percentiles_match_linear_interpolation(spark):
    import numpy as np

    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double, w int").union(
        spark.createDataFrame([("hot", None, 0)], "g string, v double, w int")
    )
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p25": 25.0, "p50": 50.0, "p99": 99.0}).collect()}
    for g in ("hot", "small", "one"):
        vals = [x[1] for x in rows if x[0] == g]
        assert got[g].n == len(vals)
        for name, p in (("p25", 25), ("p50", 50), ("p99", 99)):
            assert got[g][name] == pytest.approx(float(np.percentile(vals, p)), rel=1e-12, abs=1e-9)


def test_log_buckets_follow_order_and_spread_small_values(spark):
    values = [-1e308, -3.5, -1.0, -1e-9, -5e-324, 0.0, 5e-324, 1e-300, 1e-9, 1e-4, 0.1, 0.5, 0.999, 1.0, 2.0, 1e308]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", log_bucket("v").alias("b")).sort("v").collect()
    buckets = [r.b for r in rows]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == len(values)
