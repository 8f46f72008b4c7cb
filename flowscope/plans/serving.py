"""Batch forms of the live scoring path: score requests or flows with the champion
model, and turn capture files into scored flows, verdicts and logged security events.

A deployed model is a saved MLlib ``PipelineModel`` (its feature list is the input
columns of its assembler). Its folder, threshold and version come together from one snapshot of the
model registry, read afresh on every run.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowscope.functions.schema import MODEL_FEATURES, SPLIT
from flowscope.operators import packets as pk
from flowscope.operators.detect import EVENT_COLUMNS, scored_request_events, verdict_columns
from flowscope.operators.features import align_features
from flowscope.operators.training import TRAINERS, fit_classifier, model_features, positive_score, scored_rows, tuned_threshold
from flowscope.plans.training_jobs import frame
from flowscope.session import scratch_path
from flowscope.sources import captures as cap
from flowscope.sources.event_log import EventLog
from flowscope.sources.registry import DeployedModel, deployed_model, read_registry
from flowscope.sources.tables import read_table


API_EVENT_IDS = 1 << 61
"""Events of direct requests take their ids from here on: far above those of the gateway, whatever it has logged."""


def loaded_model(spark: SparkSession, data_dir: str, registry_root: str | None, version: int | None, model_path: str | None) -> tuple[PipelineModel, DeployedModel]:
    """The champion, or a given version, with its pipeline: all from one snapshot of the registry, unless a path is given."""
    deployed = deployed_model(read_registry(spark, data_dir, registry_root), version)
    path = model_path or deployed.path
    if path is None:
        raise LookupError(f"the registry names no saved pipeline for version {deployed.version}")
    return PipelineModel.load(path), deployed


def score_aligned(aligned: DataFrame, model: PipelineModel, version: int, threshold: float | None, keep: list[str]) -> DataFrame:
    """Class, probability (4 decimals) and version per row; the class uses the unrounded probability."""
    preds = model.transform(aligned)
    has_prob = "probability" in preds.columns
    if has_prob and threshold is None:
        raise ValueError(f"model version {version} has no stored threshold")
    p = positive_score(preds)
    cls = (p >= F.lit(threshold)).cast("int") if has_prob else F.col("prediction").cast("int")
    return preds.select(
        *keep,
        cls.alias("prediction"),
        F.bround(p, 4).alias("probability"),
        p.alias("_raw_probability"),
        F.lit(version).alias("model_version"),
    )


def score_flows(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    version: int | None = None,
    requests: DataFrame | None = None,
    registry_root: str | None = None,
) -> DataFrame:
    """Score every direct scoring request with the champion model.

    A request's ``features`` are a sparse map by name, or an array in the order of ``MODEL_FEATURES``.

    Model, version and threshold come from the registry written under ``registry_root``, so that a release takes
    effect with the next run. ``model_path`` names a pipeline that isn't in the registry.

    Columns: request_id, prediction, probability, model_version.
    """
    model, deployed = loaded_model(spark, data_dir, registry_root, version, model_path)
    reqs = requests if requests is not None else read_table(spark, data_dir, "predict_requests")
    form = "array_col" if isinstance(reqs.schema["features"].dataType, ArrayType) else "map_col"
    aligned = align_features(reqs, features=model_features(model), keep=["request_id"], **{form: "features"})
    return score_aligned(aligned, model, deployed.version, deployed.threshold, ["request_id"]).drop("_raw_probability")


def capture_events(scored: DataFrame) -> DataFrame:
    """Scored capture flows as security event records, with the gateway's four flow metrics."""
    v = verdict_columns(F.col("_raw_probability"), F.col("_threshold"), F.create_map().cast("map<string,string>"))
    metrics = F.map_from_arrays(
        F.array(F.lit("Destination_Port"), F.lit("Flow_Duration_us"), F.lit("Total_Packets"), F.lit("Flow_Bytes_s")),
        F.array(F.col("Destination_Port"), F.col("Flow_Duration"), F.col("Total_Fwd_Packets"), F.bround(F.col("Flow_Bytes_s"), 2)),
    )
    return scored.select(
        F.abs(F.xxhash64(F.col("path"))).alias("id"),
        F.col("_first_ts").alias("timestamp"),
        F.lit("127.0.0.1").alias("client_ip"),
        F.when(v["is_attack"] == 1, F.lit("MALICIOUS_FLOW")).otherwise(F.lit("BENIGN")).alias("event_type"),
        v["status_code"].alias("status_code"),
        v["threat_probability"].alias("threat_probability"),
        v["is_attack"].alias("is_attack"),
        F.lit("capture").alias("user_agent"),
        F.create_map().cast("map<string,string>").alias("headers"),
        metrics.alias("flow_metrics"),
    )


def detect_from_captures(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    version: int | None = None,
    log_root: str | None = None,
    batch_id: str = "captures",
    registry_root: str | None = None,
) -> DataFrame:
    """Capture files to flow features, aligned model rows, champion scores, verdicts and
    security events appended once to the event log (seeded with ``security_events``).

    Returns the event records of this run's flows.
    """
    model, deployed = loaded_model(spark, data_dir, registry_root, version, model_path)
    folder = scratch_path(spark, "captures")
    # Decoded once: flows and their start times both read the frames.
    cap.decode_captures(read_table(spark, data_dir, "capture_files")).write.parquet(f"{folder}/frames")
    frames = cap.frames_of(spark.read.parquet(f"{folder}/frames"))
    flows = pk.flow_features(frames, key="path")
    starts = frames.groupBy("path").agg(F.min("ts").alias("_first_ts"))
    keep = ["path", "Destination_Port", "Flow_Duration", "Total_Fwd_Packets", "Flow_Bytes_s"]
    base = flows.join(starts, on=["path"], how="inner")
    aligned = align_features(base, features=model_features(model), keep=["path", "_first_ts"])
    extras = base.select(*keep)
    scored = score_aligned(aligned, model, deployed.version, deployed.threshold, ["path", "_first_ts"]).join(extras, on=["path"], how="inner")
    scored = scored.withColumn("_threshold", F.lit(deployed.threshold if deployed.threshold is not None else 0.5))
    capture_events(scored).write.parquet(f"{folder}/events")
    records = spark.read.parquet(f"{folder}/events")
    log = EventLog(spark, log_root or scratch_path(spark, "event-log"), seed=read_table(spark, data_dir, "security_events"))
    log.append(records, batch_id)
    return log.table().join(records.select("id"), on=["id"], how="left_semi")


def log_api_requests(
    spark: SparkSession,
    data_dir: str,
    trainer: str = "random_forest",
    requests: DataFrame | None = None,
    log_root: str | None = None,
    batch_id: str = "api",
) -> DataFrame:
    """Score direct requests with a detector trained on the flow table and log each as an event.

    An event's id is ``API_EVENT_IDS`` plus its request's id, which must not be negative. It follows from the
    request alone, so a second run adds nothing, however much the log has grown in between.
    Returns the logged events with their request ids.
    """
    f, feats = frame(spark, data_dir)
    feats = [c for c in feats if c in MODEL_FEATURES]
    recipe = TRAINERS[trainer]
    model = fit_classifier(f, feats, recipe).model
    threshold = tuned_threshold(recipe, scored_rows(model, f.where(F.col(SPLIT) == "validation")))

    requests = requests if requests is not None else read_table(spark, data_dir, "predict_requests")
    sent = ["request_id", "received_at", "client_ip", "user_agent", "features"]
    aligned = align_features(
        requests.select(F.struct(*sent).alias("_sent"), F.col("features").alias("_map")), feats, map_col="_map", keep=["_sent"]
    )
    preds = model.transform(aligned)
    score = positive_score(preds)
    scored = preds.select("_sent.*", score.alias("probability"), (score >= F.lit(threshold)).cast("int").alias("prediction"))

    stored = read_table(spark, data_dir, "security_events")
    records = scored_request_events(scored).withColumn("id", F.col("id") + F.lit(API_EVENT_IDS))
    log = EventLog(spark, log_root or scratch_path(spark, "event-log"), seed=stored)
    log.append(records, batch_id)
    ids = requests.select((F.col("request_id") + F.lit(API_EVENT_IDS)).alias("id"))
    logged = log.table().join(ids, on=["id"], how="left_semi")
    return logged.select((F.col("id") - F.lit(API_EVENT_IDS)).alias("request_id"), *[c for c in EVENT_COLUMNS if c != "headers"])
