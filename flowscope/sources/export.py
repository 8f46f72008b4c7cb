"""Export of not-yet-exported security events as dated CSV batches, with a ledger.

A run first freezes its batch: the selected events (attacks only by default) that no ledger entry and no
other frozen batch holds are written under ``<root>/_staged/batch_id=<batch>``. Everything else follows from
these rows: CSV files in id order under ``<root>/export_date=<date>/batch_id=<batch>``, the copy in
``<root>/latest``, and at last the ledger entries. A run that dies halfway is finished by the next one, with
the same rows, date and batch id, whatever events have arrived since. So each event is exported in one batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.columns import utc_date
from flowscope.operators.events import metric_columns, metric_keys
from flowscope.sources.folders import named_parts, path_exists

EVENT_TEXT_COLUMNS = [
    "id",
    "timestamp",
    "client_ip",
    "event_type",
    "status_code",
    "threat_probability",
    "is_attack",
    "user_agent",
]
EXPORTED_AT = "_exported_at"


@dataclass
class ExportResult:
    batch_id: str
    rows: DataFrame  # the exported rows, read back from the staged batch
    count: int
    files_path: str | None


def select_for_export(events: DataFrame, ledger: DataFrame | None, attacks_only: bool = True, export_all: bool = False) -> DataFrame:
    """Events to export: attacks (null is not one) unless ``attacks_only`` is off, and
    unless ``export_all``, only ids absent from every ledger batch."""
    sel = events
    if attacks_only:
        sel = sel.where(F.coalesce(F.col("is_attack"), F.lit(0)) == 1)
    if not export_all and ledger is not None:
        sel = sel.join(ledger.select("id").distinct(), on=["id"], how="left_anti")
    return sel


def export_rows(selected: DataFrame) -> DataFrame:
    """Event columns, headers as JSON text, and one ``flow_<key>`` column per metric key."""
    return selected.select(*EVENT_TEXT_COLUMNS, F.to_json("headers").alias("headers"), *metric_columns(metric_keys(selected)))


def default_batch_id(now: datetime | None = None) -> str:
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%d-%H%M%S")


def unfinished_batch(spark: SparkSession, staged_root: str, ledger_path: str) -> str | None:
    """The first batch that was frozen but is not in the ledger."""
    recorded = named_parts(spark, ledger_path, "batch=")
    frozen = named_parts(spark, staged_root, "batch_id=")
    return next((batch for batch, done in frozen.items() if done and not recorded.get(batch)), None)


def freeze_batch(
    spark: SparkSession, events: DataFrame, ledger: DataFrame | None, staged_root: str, batch: str, now: datetime, attacks_only: bool, export_all: bool
) -> None:
    """Write the events of a batch, with the time of its export, before anything else is made from them."""
    others = [f"{staged_root}/batch_id={b}" for b, done in named_parts(spark, staged_root, "batch_id=").items() if done and b != batch]
    if others:
        # An empty batch has files as well, so that there is always a schema.
        claimed = spark.read.schema("id bigint").parquet(*others)
        ledger = claimed if ledger is None else ledger.select("id").unionByName(claimed)
    rows = export_rows(select_for_export(events, ledger, attacks_only, export_all))
    rows = rows.withColumn(EXPORTED_AT, F.lit(now).cast("timestamp"))
    rows.repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(f"{staged_root}/batch_id={batch}")


def export_attack_events(
    spark: SparkSession,
    events: DataFrame,
    ledger: DataFrame | None,
    root: str,
    ledger_path: str,
    batch_id: str | None = None,
    attacks_only: bool = True,
    export_all: bool = False,
    now: datetime | None = None,
) -> ExportResult:
    """Run one export batch; see the module docstring for the steps and their order.

    Without a ``batch_id``, a batch that an earlier run left unfinished is finished first, in place of a new one.
    A batch that is frozen already keeps its rows and its date, unless ``export_all`` asks for all events anew.
    A batch without events writes no CSV file and no ledger entry, and is selected anew when it is run again.
    """
    staged_root = os.path.join(root, "_staged")
    now = now or datetime.now(timezone.utc)
    batch = batch_id or (None if export_all else unfinished_batch(spark, staged_root, ledger_path)) or default_batch_id(now)
    staged = f"{staged_root}/batch_id={batch}"
    is_frozen = not export_all and named_parts(spark, staged_root, "batch_id=").get(batch, False)
    if not is_frozen or spark.read.parquet(staged).isEmpty():
        freeze_batch(spark, events, ledger, staged_root, batch, now, attacks_only, export_all)
    frozen = spark.read.parquet(staged)
    count, day = frozen.agg(F.count("*"), F.first(utc_date(EXPORTED_AT))).first()
    rows = frozen.drop(EXPORTED_AT)
    if count == 0:
        return ExportResult(batch, rows, 0, None)
    files = os.path.join(root, f"export_date={day}", f"batch_id={batch}")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.write.mode("overwrite").option("header", True).csv(files)
    ordered.write.mode("overwrite").option("header", True).csv(os.path.join(root, "latest"))
    entries = frozen.select("id", F.lit(batch).alias("batch_id"), F.col(EXPORTED_AT).alias("exported_at"))
    entries.write.mode("overwrite").parquet(os.path.join(ledger_path, f"batch={batch}"))
    return ExportResult(batch, rows.orderBy("id"), count, files)


def read_ledger(spark: SparkSession, ledger_path: str, seed: DataFrame | None = None) -> DataFrame | None:
    """The export ledger: a seed table plus the batches this exporter appended."""
    parts = []
    if seed is not None:
        parts.append(seed.select("id", "batch_id", F.col("exported_at").cast("timestamp")))
    if path_exists(spark, ledger_path):
        got = spark.read.option("basePath", ledger_path).parquet(ledger_path)
        parts.append(got.select("id", "batch_id", F.col("exported_at").cast("timestamp")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
