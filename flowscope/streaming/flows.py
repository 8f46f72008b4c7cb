"""Flow features from a stream of decoded frames.

A flow is a run of frames of one capture, in capture order, whose consecutive gaps stay
within an idle gap. The stream adds new frames to a frame table exactly once; flows are
then cut from each capture's own frames. No watermark decides which frames count, so the
flows are the same however many files or micro-batches bring the frames, and in whatever
order. A later run that brings more frames of a capture extends its flows.

Flows are kept from run to run: only captures that got new frames have theirs cut again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.ranking import running_sums
from flowscope.operators.packets import distinct_frames, flow_features, packet_gaps
from flowscope.session import scratch_path
from flowscope.sources.folders import named_parts
from flowscope.sources.tables import read_stream

# Frame numbers whose flow breaks are counted in one window, so a long capture is spread over tasks.
FRAME_SPAN = 1 << 16


def idle_gap_flows(frames: DataFrame, idle_gap_seconds: float) -> DataFrame:
    """Capture file, flow start, frame count and the 64 base features of every flow in ``frames``."""
    breaks = (F.col("gap_us") > int(round(idle_gap_seconds * 1e6))).cast("long")
    marked = packet_gaps(distinct_frames(frames)).withColumn("breaks", F.coalesce(breaks, F.lit(0)))
    counted = running_sums(
        marked.drop("gap_us"), ["capture_file"], "frame_no", ["breaks"], F.floor(F.col("frame_no") / FRAME_SPAN)
    )
    number = F.col("breaks") + F.col("breaks_before")
    keyed = counted.withColumn("flow", F.concat_ws("#", "capture_file", number.cast("string")))
    spans = keyed.groupBy("flow", "capture_file").agg(
        F.min(F.struct("frame_no", "ts")).getField("ts").alias("flow_start"), F.count("*").alias("frames")
    )
    features = flow_features(keyed.drop("breaks", "breaks_before", "capture_file"), key="flow")
    return spans.join(features, "flow").drop("flow")


def changed_captures(frames: DataFrame, after: int) -> DataFrame:
    """All frames of the captures that got frames in a batch later than ``after``."""
    spark = frames.sparkSession
    path = scratch_path(spark, "changed-captures")
    frames.where(F.col("batch") > after).select("capture_file").distinct().write.parquet(path)
    changed = spark.read.parquet(path)
    low, high = changed.agg(F.min("capture_file"), F.max("capture_file")).first()
    # Frame files are sorted by capture, so those outside this range are skipped.
    near = frames.where(F.col("capture_file").between(F.lit(low), F.lit(high)))
    return near.join(changed, "capture_file", "left_semi").drop("batch")


def run_flow_features(
    spark: SparkSession,
    frames_path: str,
    state_root: str,
    idle_gap_seconds: float,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream every available frame file into the frame table; return the flows of all frames so far.

    The tables and the checkpoint are under ``state_root``. A rerun reads only new files, and
    computes the flows of their captures only. Each run stores what it computed with the number of the last batch it
    saw; the latest such result of a capture counts. A run that breaks off leaves its batches to the next one.
    """
    stream = read_stream(spark, frames_path, max_files_per_trigger)
    out = os.path.join(state_root, "frames")

    def store(batch: DataFrame, number: int) -> None:
        # A batch that is stored again after a failure repeats frames, and repeated frames count once.
        sorted_frames = batch.sortWithinPartitions("capture_file", "frame_no")
        sorted_frames.write.mode("append").parquet(os.path.join(out, f"batch={number}"))

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", os.path.join(state_root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    batches = [int(number) for number in named_parts(spark, out, "batch=")]
    if not batches:
        return idle_gap_flows(spark.createDataFrame([], stream.schema), idle_gap_seconds)
    frames = spark.read.schema(stream.schema.add("batch", "long")).parquet(out)
    flows = os.path.join(state_root, f"flows-{round(idle_gap_seconds * 1e6)}")
    runs = {int(name.split("-")[0]): name for name, complete in named_parts(spark, flows, "run-").items() if complete}
    last, newest = max(runs, default=-1), max(batches)
    if newest > last:
        runs[newest] = f"{newest}-{uuid.uuid4().hex}"
        cut = idle_gap_flows(changed_captures(frames, last), idle_gap_seconds)
        cut.withColumn("run", F.lit(newest)).write.parquet(os.path.join(flows, f"run-{runs[newest]}"))
    stored = spark.read.parquet(*[os.path.join(flows, f"run-{name}") for name in runs.values()])
    latest = stored.groupBy("capture_file").agg(F.max("run").alias("run"))
    return stored.join(latest, ["capture_file", "run"]).select(*[c for c in stored.columns if c != "run"])
