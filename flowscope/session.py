"""Session settings and the shared working folder.

Jobs that write intermediate or final tables (prepared datasets, event logs, export
batches, stream checkpoints) place them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. On a cluster that setting must name shared storage; without it
these jobs stop with an error. On a local master a fresh folder is created once and
registered on the SparkContext, so later calls agree on it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"
_METHOD_CONF = "spark.sql.codegen.hugeMethodLimit"
# The JVM only interprets methods with more bytes of code than this.
_COMPILED_BYTES = "8000"


def recommended_conf() -> dict[str, str]:
    """Settings this library's jobs are written for."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str | None = None, app_name: str = "flowscope", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder that all executors share")
        # The setting is fixed once a session starts; the context remembers the folder.
        root = tempfile.mkdtemp(prefix="flowscope-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().removeprefix("file:")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, surviving executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def compiled_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Keep generated methods small enough for the JVM to compile, for steps that run inside.

    Rows of 70 columns and more otherwise give methods that are interpreted, several times slower.
    """
    before = spark.conf.get(_METHOD_CONF)
    spark.conf.set(_METHOD_CONF, _COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_METHOD_CONF, before)
