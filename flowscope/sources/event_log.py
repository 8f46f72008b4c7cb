"""The security event log: a Parquet table that only ever grows, each event once.

Layout: ``<root>/batch=<batch_id>/event_date=<yyyy-mm-dd>/part-*.parquet``. Nothing that is
written is replaced: records whose id the log already holds (in any batch, or in the seed table the
log starts from) are dropped before the rest is added. A retried or replayed batch therefore adds
only what its first run did not finish, and two different inputs may share a batch id.

Files are sorted by id. The search for known ids is limited to the range of the new ones, which
Parquet's statistics turn into skipped files and row groups: new events at the end of the id range cost
what they hold, not what the log holds. Export state is not stored here: an event counts as exported
when the export ledger holds its id.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.columns import utc_date
from flowscope.operators.detect import EVENT_COLUMNS, empty_metrics
from flowscope.sources.folders import path_exists

EVENT_SCHEMA = (
    "id bigint, timestamp timestamp, client_ip string, event_type string, status_code int, "
    "threat_probability double, is_attack int, user_agent string, headers map<string,string>, "
    "flow_metrics map<string,double>"
)


def conform_events(records: DataFrame) -> DataFrame:
    """Event columns in order with their types."""
    out = records.select(*EVENT_COLUMNS)
    typed = [f"CAST({c} AS {t})" for c, t in (x.split(" ", 1) for x in EVENT_SCHEMA.split(", "))]
    return out.selectExpr(*typed).toDF(*EVENT_COLUMNS)


class EventLog:
    """An event table: an optional read-only seed table plus appended batches under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.seed = conform_events(seed) if seed is not None else None

    def batches(self) -> DataFrame | None:
        if not path_exists(self.spark, self.root):
            return None
        # With its schema stated, a log without batches, or with an empty one, reads as no rows.
        schema = f"{EVENT_SCHEMA}, batch string, event_date date"
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(self.root)

    def table(self) -> DataFrame:
        """The current event table (seed plus batches), event columns only."""
        parts = [] if self.seed is None else [self.seed]
        batches = self.batches()
        if batches is not None:
            parts.append(conform_events(batches))
        if not parts:
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return reduce(DataFrame.unionByName, parts)

    def known_ids(self, low: int, high: int) -> DataFrame:
        """Ids that the log holds between two ids; files and row groups outside are not read."""
        return self.table().where(F.col("id").between(low, high)).select("id")

    def append(self, records: DataFrame, batch_id: str) -> None:
        """Add the records whose id the log lacks, in the folder of batch ``batch_id``.

        Offering the same records again adds nothing, under this or another batch id. Of records that share
        an id, one is kept. A missing metric map is stored as an empty one; rows already in the log never change.
        Rows keep their input partitioning; each task writes the dates it holds, so a
        busy day never lands in one task.
        """
        low, high = records.agg(F.min("id"), F.max("id")).first()
        if low is None:
            return
        fresh = conform_events(records).dropDuplicates(["id"]).join(self.known_ids(low, high), on=["id"], how="left_anti")
        fresh = fresh.withColumn("flow_metrics", F.coalesce("flow_metrics", empty_metrics()))
        fresh = fresh.withColumn("event_date", utc_date("timestamp")).sortWithinPartitions("event_date", "id")
        fresh.write.mode("append").partitionBy("event_date").parquet(os.path.join(self.root, f"batch={batch_id}"))
