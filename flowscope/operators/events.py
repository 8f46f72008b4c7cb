"""Security-event analytics for the threat dashboard: the newest events, headline
figures, per-type counts, the feed with per-event details, and metric flattening."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.columns import count_where, utc_date
from flowscope.functions.joins import collect_small

DEFAULT_RECENT = 200
RECENT_RANGE = (50, 2000)


def exported_ids(ledger: DataFrame) -> DataFrame:
    """Distinct ids that some export batch holds."""
    return ledger.select("id").distinct()


def mark_exported(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``exported``: the event's id appears in the ledger (any batch)."""
    ids = exported_ids(ledger).withColumn("_exported", F.lit(True))
    out = events.join(ids, on=["id"], how="left")
    return out.withColumn("exported", F.coalesce(F.col("_exported"), F.lit(False))).drop("_exported")


def recent_events(events: DataFrame, ledger: DataFrame, n: int | None = DEFAULT_RECENT) -> DataFrame:
    """The ``n`` events with the largest id (all events when ``n`` is None), with ``exported``.

    The newest rows are a top-k (no full sort), and only the ledger rows of those ids
    are looked up, against a broadcast of at most ``n`` ids.
    """
    if n is None:
        return mark_exported(events, ledger)
    lo, hi = RECENT_RANGE
    if not lo <= n <= hi:
        raise ValueError(f"n must lie between {lo} and {hi}")
    top = events.orderBy(F.col("id").desc()).limit(n)
    hits = ledger.select("id").join(F.broadcast(top.select("id")), on=["id"], how="left_semi").distinct()
    out = top.join(F.broadcast(hits.withColumn("_exported", F.lit(True))), on=["id"], how="left")
    return out.withColumn("exported", F.coalesce(F.col("_exported"), F.lit(False))).drop("_exported")


def threat_kpis(marked: DataFrame) -> DataFrame:
    """Requests, attacks, benign, attack share, mean threat probability and exported count."""
    agg = marked.agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.coalesce(F.sum(F.coalesce(F.col("is_attack"), F.lit(0))), F.lit(0)).cast("long").alias("attacks"),
        F.avg("threat_probability").alias("avg_threat_probability"),
        count_where(F.col("exported")).alias("exported"),
    )
    return agg.select(
        "requests",
        "attacks",
        (F.col("requests") - F.col("attacks")).alias("benign"),
        F.when(F.col("requests") > 0, F.lit(100.0) * F.col("attacks") / F.col("requests")).otherwise(F.lit(0.0)).alias("attack_pct"),
        "avg_threat_probability",
        "exported",
    )


def event_type_breakdown(events: DataFrame) -> DataFrame:
    """Events per non-null type, largest first, then by type."""
    counts = events.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(F.count(F.lit(1)).cast("long").alias("events"))
    return counts.orderBy(F.col("events").desc(), F.col("event_type").asc())


def attack_campaigns(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each client's attacks, joined into one campaign while at most ``gap_seconds`` lie between them.

    Events are first counted per client and time slot of that length: attacks in one slot always
    belong together. So the ordered step sees one row per slot, however many events a client sends.
    A null client address is a client of its own; only ``is_attack`` = 1 counts.
    Columns: client_ip, started_at, ended_at, attacks, blocked, event_types, max_threat.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros("timestamp")
    slots = (
        events.where(F.col("is_attack") == 1)
        .groupBy("client_ip", F.floor(micros / F.lit(gap)).alias("_slot"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count(F.lit(1)).alias("attacks"),
            count_where(F.col("status_code") == 403).alias("blocked"),
            F.collect_set("event_type").alias("_types"),
            F.max("threat_probability").alias("max_threat"),
        )
    )
    by_client = Window.partitionBy("client_ip").orderBy("_slot")
    pause = F.unix_micros("started_at") - F.lag(F.unix_micros("ended_at")).over(by_client)
    starts = slots.withColumn("_starts", F.when(pause <= gap, 0).otherwise(1))
    numbered = starts.withColumn("_campaign", F.sum("_starts").over(by_client))
    return (
        numbered.groupBy("client_ip", "_campaign")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attacks").alias("attacks"),
            F.sum("blocked").alias("blocked"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("_types")))).alias("event_types"),
            F.max("max_threat").alias("max_threat"),
        )
        .drop("_campaign")
    )


def audit_exports(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per UTC day of the events: attacks, attacks not exported, events exported, and exported again.

    An id under several batches was exported again; a repeated ledger row counts once. Ledger
    ids without an event form one more row, whose ``event_date`` is null.
    """
    exports = ledger.groupBy("id").agg((F.min("batch_id") != F.max("batch_id")).alias("_again"))
    days = events.select("id", utc_date("timestamp").alias("event_date"), (F.col("is_attack") == 1).alias("_attack"))
    both = days.join(exports.withColumn("_exported", F.lit(True)), on=["id"], how="full")
    waiting = F.col("_attack") & F.col("_exported").isNull()
    return both.groupBy("event_date").agg(
        count_where(F.col("_attack")).alias("attacks"),
        count_where(waiting).alias("pending_attacks"),
        count_where(F.col("_exported")).alias("exported"),
        count_where(F.col("_again")).alias("exported_again"),
    )


FEED_COLUMNS = ["id", "timestamp", "client_ip", "event_type", "status_code", "threat_probability", "is_attack", "exported"]


def threat_feed(marked: DataFrame, event_types: list[str | None] | None = None) -> DataFrame:
    """The feed columns of events whose type is chosen (default: every type, null included)."""
    if event_types is None:
        chosen = marked
    else:
        named = [t for t in event_types if t is not None]
        cond = F.col("event_type").isin(*named) if named else F.lit(False)
        if any(t is None for t in event_types):
            cond = cond | F.col("event_type").isNull()
        chosen = marked.where(cond)
    return chosen.select(*FEED_COLUMNS)


def event_details(events: DataFrame, event_id: int) -> DataFrame:
    """One event's headers and flow metrics as JSON text."""
    return events.where(F.col("id") == F.lit(event_id)).select(
        "id",
        F.to_json("headers").alias("headers_json"),
        F.to_json("flow_metrics").alias("flow_metrics_json"),
    )


def metric_keys(events: DataFrame, map_col: str = "flow_metrics", max_keys: int = 10_000) -> list[str]:
    """Every key present in any row's map, in order of first appearance (by id, then map position)."""
    keys = events.select("id", F.posexplode(F.map_keys(F.col(map_col))).alias("pos", "key"))
    first = keys.groupBy("key").agg(F.min(F.struct("id", "pos")).alias("first"))
    rows = collect_small(first, max_rows=max_keys)
    return [r.key for r in sorted(rows, key=lambda r: (r.first.id, r.first.pos, r.key))]


def metric_columns(keys: list[str], prefix: str = "flow_") -> list[Column]:
    """One double column per key of the metric map, null where the row lacks it."""
    return [F.try_element_at("flow_metrics", F.lit(k)).cast("double").alias(f"{prefix}{k}") for k in keys]


def flatten_event_metrics(events: DataFrame, keys: list[str] | None = None, prefix: str = "flow_") -> DataFrame:
    """One ``flow_<key>`` double column per metric key, and the headers as JSON text.

    Columns: id, headers_text, then one column per key (null where the row lacks it).
    """
    names = keys if keys is not None else metric_keys(events)
    return events.select("id", F.to_json("headers").alias("headers_text"), *metric_columns(names, prefix))
