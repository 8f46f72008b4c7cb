"""Jobs over decoded frames (``packets``) and raw capture files (``capture_files``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import packets as pk
from flowscope.session import scratch_path
from flowscope.sources import captures as cap
from flowscope.sources.capture_ranges import RANGE_BYTES, decode_capture_files
from flowscope.sources.tables import read_table


def packet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microseconds between consecutive frames of each capture file, in capture order."""
    frames = read_table(spark, data_dir, "packets")
    return pk.packet_gaps(frames).select("capture_file", "frame_no", "ts", "gap_us")


def packet_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64 base flow features of every capture file's frames."""
    return pk.flow_features(pk.distinct_frames(read_table(spark, data_dir, "packets")))


def read_captures(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Decode every capture file into frames; rejected files are written with a reason.

    Decoded frames and rejections are written once under ``output`` (default: a new
    folder in the shared checkpoint folder), so the decoder runs a single time and
    the returned frames survive executor loss.
    """
    root = output or scratch_path(spark, "captures")
    decoded = cap.decode_captures(read_table(spark, data_dir, "capture_files"))
    decoded.write.mode("overwrite").parquet(os.path.join(root, "decoded"))
    stored = spark.read.parquet(os.path.join(root, "decoded"))
    cap.rejections_of(stored).write.mode("overwrite").parquet(os.path.join(root, "rejected"))
    return cap.frames_of(stored)


def read_capture_folder(spark: SparkSession, folder: str, pattern: str = "*", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Frames of all capture files in a folder tree, large ones decoded in byte ranges by many tasks."""
    return cap.frames_of(decode_capture_files(spark, folder, pattern, range_bytes))
