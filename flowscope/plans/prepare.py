"""Prepare the clean flow table: scan the exports, validate every row, clean, and
write Parquet, reusing a complete earlier output unless forced.

The output is complete exactly when Spark's ``_SUCCESS`` marker is present: a run that
stopped midway leaves none, so the next run recomputes and overwrites it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.schema import TARGET
from flowscope.operators import quality as q
from flowscope.sources.folders import path_exists
from flowscope.sources.flow_csv import read_flow_csv

SUMMARY_SCHEMA = "status string, output_path string, total_records bigint, total_features int, attacks bigint, benign bigint"


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def summarize(spark: SparkSession, clean: DataFrame, status: str, output_path: str) -> DataFrame:
    agg = clean.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.count_if(F.col(TARGET) == 1).cast("long").alias("attacks"),
        F.count_if(F.col(TARGET) == 0).cast("long").alias("benign"),
    )
    return agg.select(
        F.lit(status).alias("status"),
        F.lit(output_path).alias("output_path"),
        "total_records",
        F.lit(len(clean.columns)).cast("int").alias("total_features"),
        "attacks",
        "benign",
    )


def prepare_dataset(spark: SparkSession, source: str | DataFrame, output_path: str, force: bool = False) -> DataFrame:
    """Validate and clean the flow exports at ``source`` (a path of CSV exports, or an
    already scanned flow table) into Parquet at ``output_path``; one summary row.

    A validation failure raises before anything is written.
    """
    if not force and is_complete(spark, output_path):
        return summarize(spark, spark.read.parquet(output_path), "cached", output_path)
    raw = read_flow_csv(spark, source) if isinstance(source, str) else source
    q.validate_flows(raw)
    clean = q.clean_flows(raw)
    clean.write.mode("overwrite").option("compression", "snappy").parquet(output_path)
    return summarize(spark, spark.read.parquet(output_path), "success", output_path)
