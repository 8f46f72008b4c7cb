"""The model registry as written snapshots over a stored starting table.

A change writes the whole registry, one row per version, into a new folder
``<root>/snapshot=<number>``. Readers take the newest folder whose write completed, so a run
that dies halfway leaves the registry as it was.

A snapshot may also name the folder of each version's saved pipeline (``model_path``). Version, threshold and
pipeline then change together, in one write, and a reader never mixes those of two models.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.joins import collect_small
from flowscope.sources.tables import read_table

REGISTRY_TABLE = "model_versions"
MODEL_PATH = "model_path"
_PREFIX = "snapshot="


@dataclass(frozen=True)
class DeployedModel:
    """What scoring needs to know of one registered version."""

    version: int
    algorithm: str
    threshold: float | None
    path: str | None


def deployed_model(registry: DataFrame, version: int | None = None, alias: str = "champion") -> DeployedModel:
    """A given version, or the one that holds ``alias``."""
    wanted = F.col("model_version") == version if version is not None else F.col("alias") == alias
    path = F.col(MODEL_PATH) if MODEL_PATH in registry.columns else F.lit(None).cast("string")
    rows = collect_small(registry.where(wanted).select("model_version", "algorithm", "threshold", path.alias("path")))
    if not rows:
        raise LookupError(f"no registered model for {version if version is not None else alias!r}")
    return DeployedModel(*rows[0])
