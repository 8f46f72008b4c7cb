"""Feature scalers whose statistics come from training rows only.

Means, deviations and ranges come from one aggregate over whole vectors, which tasks merge. Quartiles need
the values one by one, grouped by feature. Only the fitted numbers reach the driver. Applying a scaler is a
projection. Two forms are offered: over the ``features`` vector column of a feature
matrix, and as an MLlib ``Estimator`` over flat columns for use inside a ``Pipeline``
(saved and loaded with the pipeline).
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCols, Param, Params, TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.joins import collect_small
from flowscope.functions.ranking import exact_percentiles, log_bucket
from flowscope.functions.schema import SPLIT

MOMENTS = ("standard", "minmax")
METHODS = (*MOMENTS, "robust", "robust_approx")
APPROX_ACCURACY = 10_000  # rank error at most n / accuracy


def fit_moments(rows: DataFrame, vector: Column, method: str) -> list[tuple[float, float]]:
    """Fitted (center, spread) per position of ``vector`` (an array of doubles without nulls); a zero spread counts 1."""
    wanted = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(array_to_vector(vector))
    found = rows.where(vector.isNotNull()).select(wanted.alias("s")).first().s
    count = found["count"]
    if not count:
        return []
    if method == "standard":
        # The summary's variance is that of a sample.
        center, spread = found.mean.toArray(), np.sqrt(found.variance.toArray() * (count - 1) / count)
    else:
        center, spread = found.min.toArray(), found.max.toArray() - found.min.toArray()
    return [(float(c), float(s) or 1.0) for c, s in zip(center, spread, strict=True)]


def fit_long(long: DataFrame, key: str, method: str) -> dict:
    """Fitted (center, spread) per ``key`` from long rows (key, value); a zero spread counts 1."""
    if method == "robust":
        pct = exact_percentiles(long, [key], "value", {"q25": 25.0, "q50": 50.0, "q75": 75.0}, bucket=log_bucket("value"))
        stats = pct.select(key, F.col("q50").alias("center"), (F.col("q75") - F.col("q25")).alias("spread"))
    elif method == "robust_approx":
        q = F.percentile_approx("value", [0.25, 0.5, 0.75], APPROX_ACCURACY)
        stats = long.groupBy(key).agg(q.getItem(1).alias("center"), (q.getItem(2) - q.getItem(0)).alias("spread"))
    else:
        raise ValueError(f"unknown scaler {method!r}; expected one of {METHODS}")
    out = {}
    for r in collect_small(stats):
        spread = r.spread if r.spread not in (None, 0.0) else 1.0
        out[r[key]] = (float(r.center) if r.center is not None else 0.0, float(spread))
    return out


def fit_vector_scaler(df: DataFrame, method: str, vector_col: str = "features", train_filter: Column | None = None) -> tuple[list[float], list[float]]:
    """Per-position (centers, spreads) of ``vector_col`` over training rows."""
    rows = df.where(train_filter if train_filter is not None else F.col(SPLIT) == "train")
    if method in MOMENTS:
        stats = fit_moments(rows, F.col(vector_col).cast("array<double>"), method)
        return [center for center, _ in stats], [spread for _, spread in stats]
    long = rows.select(F.posexplode(vector_col).alias("pos", "value")).withColumn("value", F.col("value").cast("double"))
    stats = fit_long(long, "pos", method)
    width = max(stats) + 1 if stats else 0
    centers = [stats.get(i, (0.0, 1.0))[0] for i in range(width)]
    spreads = [stats.get(i, (0.0, 1.0))[1] for i in range(width)]
    return centers, spreads


def apply_vector_scaler(df: DataFrame, centers: list[float], spreads: list[float], vector_col: str = "features", out_col: str = "scaled") -> DataFrame:
    c = F.array(*[F.lit(float(v)) for v in centers])
    s = F.array(*[F.lit(float(v)) for v in spreads])
    scaled = F.transform(
        F.col(vector_col),
        lambda x, i: (x.cast("double") - F.element_at(c, i + 1)) / F.element_at(s, i + 1),
    )
    return df.withColumn(out_col, scaled)


def scale_matrix(df: DataFrame, method: str, with_stats: bool = False) -> DataFrame:
    """Fit on the train rows of a split feature matrix and scale every row.

    Columns: split, is_attack, Label, features, scaled (and center, spread when asked).
    """
    centers, spreads = fit_vector_scaler(df, method)
    out = apply_vector_scaler(df, centers, spreads)
    cols = [SPLIT, "is_attack", "Label", "features", "scaled"]
    if with_stats:
        out = out.withColumn("center", F.array(*[F.lit(float(v)) for v in centers]))
        out = out.withColumn("spread", F.array(*[F.lit(float(v)) for v in spreads]))
        cols += ["center", "spread"]
    return out.select(*cols)


class _ScalerParams(HasInputCols):
    method = Param(Params._dummy(), "method", "standard, minmax, robust or robust_approx", typeConverter=TypeConverters.toString)


class ColumnScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """MLlib estimator: per-column centering and scaling fitted on the rows it is fitted on."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, method: str = "standard"):
        super().__init__()
        self._setDefault(method="standard")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ColumnScalerModel":
        cols = self.getInputCols()
        method = self.getOrDefault(self.method)
        values = [F.col(c).cast("double").alias(c) for c in cols]
        if method in MOMENTS:
            stats = dict(zip(cols, fit_moments(dataset, F.array(*values), method), strict=False))
        else:
            stats = fit_long(dataset.select(*values).unpivot([], cols, "column", "value"), "column", method)
        centers = [stats.get(c, (0.0, 1.0))[0] for c in cols]
        spreads = [stats.get(c, (0.0, 1.0))[1] for c in cols]
        model = ColumnScalerModel(inputCols=cols, centers=centers, spreads=spreads)
        return self._copyValues(model)


class ColumnScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted scaler: replaces each input column by (x - center) / spread."""

    centers = Param(Params._dummy(), "centers", "fitted centers", typeConverter=TypeConverters.toListFloat)
    spreads = Param(Params._dummy(), "spreads", "fitted spreads", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, centers: list[float] | None = None, spreads: list[float] | None = None, method: str = "standard"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        centers = self.getOrDefault(self.centers)
        spreads = self.getOrDefault(self.spreads)
        return dataset.withColumns(
            {c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, centers, spreads)}
        )
