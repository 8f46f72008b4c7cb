"""Readers for the stored tables a data folder holds, one Parquet dataset per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and optional file-name filter for streaming ``path``.

    A streaming file source watches a folder; a single stored file is streamed as
    its folder filtered to that file name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return str(p.getParent()), p.getName()
    return path, None


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over ``path`` (a folder or one file), with the stored schema."""
    schema = spark.read.parquet(path).schema
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
