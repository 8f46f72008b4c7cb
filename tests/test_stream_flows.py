"""Streamed flows against a plain walk over each capture's frames."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flowscope.streaming.flows import run_flow_features

IDLE = 120.0


def walked_flows(frames):
    """(capture, start) -> (frames, bytes) of every flow, frame by frame."""
    captures = defaultdict(dict)
    for r in frames.select("capture_file", "frame_no", "ts", "length").collect():
        captures[r.capture_file][r.frame_no] = (r.ts, r.length)
    flows = {}
    for capture, held in captures.items():
        last = start = None
        for number in sorted(held):
            ts, length = held[number]
            if last is None or (ts - last).total_seconds() > IDLE:
                start = ts
            count, size = flows.get((capture, start), (0, 0))
            flows[capture, start] = (count + 1, size + length)
            last = ts
    return flows


def streamed(spark, folder, state, **options):
    rows = run_flow_features(spark, folder, state, IDLE, **options).collect()
    assert len(rows) == len({(r.capture_file, r.flow_start) for r in rows})
    return {(r.capture_file, r.flow_start): r for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flows_do_not_depend_on_files_or_batches(spark, data_root, folder):
    frames = spark.read.parquet(os.path.join(data_root, folder, "packets.parquet"))
    want = walked_flows(frames)
    results = []
    for files in (1, 4, 20):
        source = tempfile.mkdtemp(prefix="frames-")
        frames.repartition(files, F.rand(3)).write.mode("append").parquet(source)
        results.append(streamed(spark, source, tempfile.mkdtemp(prefix="flows-"), max_files_per_trigger=5))
        assert {k: (r.frames, r.Total_Length_of_Fwd_Packets) for k, r in results[-1].items()} == want
    distinct = frames.select("capture_file", "frame_no").distinct().count()
    assert sum(r.frames for r in results[0].values()) == distinct
    assert {k: r.Flow_Duration for k, r in results[0].items()} == {k: r.Flow_Duration for k, r in results[2].items()}


def test_a_later_run_reads_new_files_and_extends_flows(spark, data_root):
    frames = spark.read.parquet(os.path.join(data_root, "sf0.001", "packets.parquet"))
    source, state = tempfile.mkdtemp(prefix="frames-"), tempfile.mkdtemp(prefix="flows-")
    frames.where("frame_no % 2 = 0").write.mode("append").parquet(source)
    early = streamed(spark, source, state)
    frames.where("frame_no % 2 = 1").write.mode("append").parquet(source)
    late = streamed(spark, source, state)
    assert sum(r.frames for r in early.values()) < sum(r.frames for r in late.values())
    assert {k: r.frames for k, r in late.items()} == {k: n for k, (n, _) in walked_flows(frames).items()}


def test_a_later_run_computes_only_captures_with_new_frames(spark, data_root):
    frames = spark.read.parquet(os.path.join(data_root, "sf0.001", "packets.parquet"))
    captures = sorted(r.capture_file for r in frames.select("capture_file").distinct().collect())
    late = F.col("capture_file").isin(captures[3], captures[5]) & (F.col("frame_no") % 2 == 1)
    source, state = tempfile.mkdtemp(prefix="frames-"), tempfile.mkdtemp(prefix="flows-")
    frames.where(~late).write.mode("append").parquet(source)
    streamed(spark, source, state)
    frames.where(late).write.mode("append").parquet(source)
    got = streamed(spark, source, state)
    assert {k: r.frames for k, r in got.items()} == {k: n for k, (n, _) in walked_flows(frames).items()}
    runs = [spark.read.parquet(str(folder)) for folder in Path(state).glob("flows-*/run-*")]
    held = sorted((sorted({r.capture_file for r in run.select("capture_file").collect()}) for run in runs), key=len)
    assert held == [[c for c in (captures[3], captures[5]) if frames.where(late & (F.col("capture_file") == c)).count()], captures]
    assert streamed(spark, source, state).keys() == got.keys()
    assert len(list(Path(state).glob("flows-*/run-*"))) == 2
