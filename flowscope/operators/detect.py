"""Gateway verdicts: block or pass each scored request and name the threat, then shape
the verdicts into security event records.

The override rules trust headers the client sends (``x-attack``, ``x-flag``); they
exist to exercise the blocking path in tests and drills, not as detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.joins import join_small

VERSION = "model_version"
FORCED_PROBABILITY = 0.999
EVENT_COLUMNS = [
    "id",
    "timestamp",
    "client_ip",
    "event_type",
    "status_code",
    "threat_probability",
    "is_attack",
    "user_agent",
    "headers",
    "flow_metrics",
]


def _header(headers: Column, name: str) -> Column:
    # Unicode lower case; no trimming or width folding; a missing header is empty.
    return F.lower(F.coalesce(F.try_element_at(headers, F.lit(name)), F.lit("")))


def verdict_columns(probability: Column, threshold: Column, headers: Column) -> dict[str, Column]:
    """is_attack, threat_probability (4 decimals), event_type and status_code of one request."""
    a = _header(headers, "x-attack")
    f = _header(headers, "x-flag")
    scan = a.contains("scan") | f.contains("syn")
    flood = a.contains("flood")
    forced = scan | flood
    attack = forced | (probability >= threshold)
    rounded = F.bround(probability, 4)
    prob = F.when(forced & (rounded < F.lit(FORCED_PROBABILITY)), F.lit(FORCED_PROBABILITY)).otherwise(rounded)
    kind = (
        F.when(~attack, F.lit("BENIGN"))
        .when(scan, F.lit("SYN_PORT_SCAN"))
        .when(flood | a.contains("dos"), F.lit("DOS_EXPLOIT_FLOOD"))
        .otherwise(F.lit("MALICIOUS_FLOW"))
    )
    return {
        "is_attack": attack.cast("int"),
        "threat_probability": prob,
        "event_type": kind,
        "status_code": F.when(attack, F.lit(403)).otherwise(F.lit(200)).cast("int"),
    }


def with_serving_threshold(requests: DataFrame, versions: DataFrame, default: float = 0.5) -> DataFrame:
    """Add the threshold of the version that served each request (``default`` when null)."""
    reg = versions.select(VERSION, F.coalesce(F.col("threshold"), F.lit(default)).alias("_threshold"))
    out = join_small(requests, reg, on=[VERSION], how="left")
    return out.withColumn("_threshold", F.coalesce(F.col("_threshold"), F.lit(default)))


def traffic_verdicts(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per gateway request: request_id, is_attack, threat_probability, event_type, status_code."""
    t = with_serving_threshold(requests, versions)
    v = verdict_columns(F.col("threat_probability"), F.col("_threshold"), F.col("headers"))
    return t.select("request_id", *[c.alias(n) for n, c in v.items()])


def empty_metrics() -> Column:
    return F.create_map().cast("map<string,double>")


def security_event_records(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Gateway requests as security event records (one projection over the scored requests).

    The user agent comes from the ``user-agent`` header (``unknown`` when absent), a
    missing client address becomes ``127.0.0.1``. The gateway's own packet metrics are
    not part of the request table, so ``flow_metrics`` is an empty map.
    """
    t = with_serving_threshold(requests, versions)
    v = verdict_columns(F.col("threat_probability"), F.col("_threshold"), F.col("headers"))
    return t.select(
        F.col("request_id").alias("id"),
        F.col("received_at").alias("timestamp"),
        F.coalesce(F.col("client_ip"), F.lit("127.0.0.1")).alias("client_ip"),
        v["event_type"].alias("event_type"),
        v["status_code"].alias("status_code"),
        v["threat_probability"].alias("threat_probability"),
        v["is_attack"].alias("is_attack"),
        F.coalesce(F.try_element_at(F.col("headers"), F.lit("user-agent")), F.lit("unknown")).alias("user_agent"),
        F.col("headers"),
        empty_metrics().alias("flow_metrics"),
    )


def scored_request_events(scored: DataFrame, probability_col: str = "probability", prediction_col: str = "prediction") -> DataFrame:
    """Direct scoring requests as security event records: REST_API_ATTACK or REST_API_BENIGN, status 200.

    ``scored`` holds request_id, received_at, client_ip, user_agent, the request's
    feature map ``features`` and the model's unrounded probability and class. The three logged
    metrics keep the values as sent, null where a request lacks one.
    """
    attack = F.col(prediction_col).cast("int")
    feats = F.col("features")
    names = ["Destination_Port", "Flow_Duration", "Total_Fwd_Packets"]
    metrics = F.map_from_arrays(
        F.array(*[F.lit(c) for c in names]), F.array(*[F.try_element_at(feats, F.lit(c)) for c in names])
    )
    return scored.select(
        F.col("request_id").alias("id"),
        F.col("received_at").alias("timestamp"),
        F.coalesce(F.col("client_ip"), F.lit("127.0.0.1")).alias("client_ip"),
        F.when(attack == 1, F.lit("REST_API_ATTACK")).otherwise(F.lit("REST_API_BENIGN")).alias("event_type"),
        F.lit(200).alias("status_code"),
        F.bround(F.col(probability_col), 4).alias("threat_probability"),
        attack.alias("is_attack"),
        F.coalesce(F.col("user_agent"), F.lit("unknown")).alias("user_agent"),
        F.create_map().cast("map<string,string>").alias("headers"),
        metrics.alias("flow_metrics"),
    )
