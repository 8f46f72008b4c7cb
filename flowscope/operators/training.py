"""Distributed training of binary flow classifiers with MLlib, and model selection.

A training frame is the engineered clean flow table with a reproducible split column
and every feature as a finite double (the feature-matrix cell rule). Each fit is an
MLlib ``Pipeline``: an optional train-only scaler, a ``VectorAssembler`` whose input
columns are the model's feature list (saved with the model), and the classifier.
Scaling and assembling do not depend on the classifier, so fits on the same rows share their vectors.
Fits are distributed by MLlib; only metric rows and fitted statistics reach the driver.
"""

from __future__ import annotations

import math
import random
import threading
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.schema import LABEL, SPLIT, TARGET
from flowscope.operators import evaluation as ev
from flowscope.operators.features import feature_columns, matrix_cell
from flowscope.operators.scaling import ColumnScaler
from flowscope.operators.splits import TRAIN, VALIDATION, TEST, stratified_split
from flowscope.session import compiled_wide_rows

VECTOR = "_features_vec"
WEIGHT = "_class_weight"
# Tree learners bin continuous features; more bins than MLlib's default 32 keep the
# heavy-tailed flow measurements apart.
MAX_BINS = 128
# Most rows that one partition of feature vectors holds.
PARTITION_ROWS = 500_000

METRIC_SCHEMA = (
    "model string, train_rows bigint, validation_rows bigint, feature_count int, accuracy double, "
    "precision double, recall double, f1 double, roc_auc double, fit_seconds double"
)


def training_frame(engineered: DataFrame, seed: int = 42, split: DataFrame | None = None) -> tuple[DataFrame, list[str]]:
    """Split engineered flows (unless ``split`` is given) and turn features into finite doubles."""
    with_split = split if split is not None else stratified_split(engineered, seed=seed)
    feats = feature_columns(with_split)
    frame = with_split.select(
        F.col(SPLIT),
        F.col(TARGET).cast("int").alias(TARGET),
        F.col(LABEL),
        *[matrix_cell(c).cast("double").alias(c) for c in feats],
    )
    return frame, feats


@dataclass
class Trainer:
    """A named classifier recipe: an MLlib estimator factory and an optional scaler."""

    name: str
    make: Callable[[dict], object]
    scaler: str | None = None
    params: dict = field(default_factory=dict)
    has_probability: bool = True
    length: int = 1  # of a fit, compared with others; long ones start first


def _dt(p: dict):
    return DecisionTreeClassifier(
        maxDepth=int(p.get("max_depth", 8)),
        minInstancesPerNode=int(p.get("min_samples_leaf", 5)),
        impurity=p.get("criterion", "gini"),
        maxBins=MAX_BINS,
        seed=int(p.get("seed", 42)),
    )


def _rf(p: dict):
    return RandomForestClassifier(
        numTrees=int(p.get("n_estimators", 100)),
        maxDepth=int(p.get("max_depth", 10)),
        minInstancesPerNode=int(p.get("min_samples_leaf", 1)),
        featureSubsetStrategy=p.get("max_features", "sqrt"),
        maxBins=MAX_BINS,
        seed=int(p.get("seed", 42)),
    )


def _gbt(p: dict):
    est = GBTClassifier(
        maxIter=int(p.get("n_estimators", 100)),
        maxDepth=int(p.get("max_depth", 6)),
        stepSize=float(p.get("learning_rate", 0.1)),
        subsamplingRate=float(p.get("subsample", 1.0)),
        featureSubsetStrategy=str(p.get("colsample", "all")),
        maxBins=MAX_BINS,
        seed=int(p.get("seed", 42)),
    )
    if p.get("scale_pos_weight") not in (None, 1, 1.0):
        est.setWeightCol(WEIGHT)
    return est


def _inverse_c(p: dict, n_train: int) -> float:
    return 1.0 / (float(p.get("C", 1.0)) * max(n_train, 1))


def _lr(p: dict):
    return LogisticRegression(regParam=_inverse_c(p, p.get("_n_train", 1)), standardization=False, maxIter=int(p.get("max_iter", 200)))


def _svm(p: dict):
    return LinearSVC(regParam=_inverse_c(p, p.get("_n_train", 1)), standardization=False, maxIter=int(p.get("max_iter", 200)))


TRAINERS: dict[str, Trainer] = {
    "decision_tree": Trainer("decision_tree", _dt),
    "random_forest": Trainer("random_forest", _rf, length=2),
    "gbt": Trainer("gbt", _gbt, length=5),
    "logistic_regression": Trainer("logistic_regression", _lr, scaler="standard", length=3),
    "linear_svm": Trainer("linear_svm", _svm, scaler="standard", has_probability=False, length=4),
}


class FeatureVectors:
    """The feature vectors of a training frame, stored once for all fits that learn from ``fit_splits``.

    A fit passes over its rows hundreds of times, so they lie evenly on all cores. They are stored on disk,
    since each classifier keeps its own form of them in memory.
    """

    def __init__(self, frame: DataFrame, features: list[str], fit_splits: tuple[str, ...] = (TRAIN,)):
        self.frame, self.features, self.fit_splits = frame, features, fit_splits
        self._made: dict[str | None, tuple[PipelineModel, DataFrame, dict[str, int]]] = {}
        self._lock = threading.Lock()

    def scaled(self, method: str | None) -> tuple[PipelineModel, DataFrame, dict[str, int]]:
        """The fitted stages that make the vectors, the rows with their vectors, and the rows of each split."""
        with self._lock:
            if method not in self._made:
                self._made[method] = self._make(method)
            return self._made[method]

    def _make(self, method: str | None) -> tuple[PipelineModel, DataFrame, dict[str, int]]:
        spark = self.frame.sparkSession
        stages = [ColumnScaler(inputCols=self.features, method=method)] if method else []
        stages.append(VectorAssembler(inputCols=self.features, outputCol=VECTOR, handleInvalid="keep"))
        with compiled_wide_rows(spark):
            sizes = {r[SPLIT]: r["count"] for r in self.frame.groupBy(SPLIT).count().collect()}
            maker = Pipeline(stages=stages).fit(self.frame.where(F.col(SPLIT).isin(*self.fit_splits)))
            cores = spark.sparkContext.defaultParallelism
            parts = cores * max(1, math.ceil(sum(sizes.values()) / (cores * PARTITION_ROWS)))
            rows = maker.transform(self.frame).select(SPLIT, TARGET, VECTOR).repartition(parts).persist(StorageLevel.DISK_ONLY)
            rows.count()
        return maker, rows, sizes

    def release(self) -> None:
        """Free the stored vectors."""
        with self._lock:
            for _, rows, _ in self._made.values():
                rows.unpersist()
            self._made.clear()


def model_features(model: PipelineModel) -> list[str]:
    """The feature list a fitted pipeline was trained on."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler) or stage.__class__.__name__ == "VectorAssembler":
            return list(stage.getInputCols())
    raise ValueError("pipeline has no feature assembler")


def positive_score(predictions: DataFrame) -> F.Column:
    """Class-1 probability, or the predicted class for models without probabilities."""
    if "probability" in predictions.columns:
        return vector_to_array(F.col("probability")).getItem(1)
    return F.col("prediction").cast("double")


@dataclass
class FitResult:
    metrics: DataFrame  # one row, METRIC_SCHEMA
    model: PipelineModel
    values: dict


def judge(predictions: DataFrame, with_auc: bool) -> dict:
    """Quality at the model's own decision, plus ROC-AUC of its scores when it has them."""
    scored = predictions.select(
        F.lit("m").alias("_g"),
        F.col(TARGET),
        F.col("prediction").cast("int").alias("predicted"),
        positive_score(predictions).alias("score"),
    ).cache()
    m = ev.confusion_metrics(scored, ["_g"]).collect()[0].asDict()
    auc = ev.roc_auc(scored, ["_g"]).collect()[0].roc_auc if with_auc else None
    scored.unpersist()
    return {"accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"], "roc_auc": auc}


def fit_classifier(
    frame: DataFrame,
    features: list[str],
    trainer: Trainer,
    params: dict | None = None,
    scaler: str | None = None,
    fit_splits: tuple[str, ...] = (TRAIN,),
    judge_split: str = VALIDATION,
    model_path: str | None = None,
    vectors: FeatureVectors | None = None,
) -> FitResult:
    """Fit on ``fit_splits`` rows only, judge on ``judge_split`` rows, optionally save.

    ``vectors``, if given, are those of the same frame, features and ``fit_splits``.
    """
    params = dict(params or {})
    start = time.time()
    own = vectors or FeatureVectors(frame, features, fit_splits)
    try:
        maker, rows, sizes = own.scaled((scaler if scaler is not None else trainer.scaler) or None)
        n_fit = params["_n_train"] = sum(sizes.get(s, 0) for s in fit_splits)
        fit_rows = rows.where(F.col(SPLIT).isin(*fit_splits))
        if params.get("scale_pos_weight") not in (None, 1, 1.0):
            w = float(params["scale_pos_weight"])
            fit_rows = fit_rows.withColumn(WEIGHT, F.when(F.col(TARGET) == 1, F.lit(w)).otherwise(F.lit(1.0)))
        classifier = trainer.make({**trainer.params, **params}).setFeaturesCol(VECTOR).setLabelCol(TARGET).fit(fit_rows)
        seconds = time.time() - start
        values = judge(classifier.transform(rows.where(F.col(SPLIT) == judge_split)), trainer.has_probability)
    finally:
        if vectors is None:
            own.release()
    model = PipelineModel([*maker.stages, classifier])
    if model_path:
        model.write().overwrite().save(model_path)
    row = {
        "model": trainer.name,
        "train_rows": n_fit,
        "validation_rows": sizes.get(judge_split, 0),
        "feature_count": len(features),
        **values,
        "fit_seconds": seconds,
    }
    spark = frame.sparkSession
    metrics = spark.createDataFrame([tuple(row[k] for k in [c.split(" ")[0] for c in METRIC_SCHEMA.split(", ")])], METRIC_SCHEMA)
    return FitResult(metrics, model, row)


def scored_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Label, target and class-1 score of every row."""
    preds = model.transform(rows)
    return preds.select(LABEL, TARGET, positive_score(preds).alias("score"))


def tuned_threshold(trainer: Trainer, scored: DataFrame, objective: str = "youden_j") -> float:
    """The lowest cut-off with the best objective on scored validation rows; 0.5 for class-only models."""
    if not trainer.has_probability:
        return ev.DEFAULT_THRESHOLD
    sweep = ev.threshold_sweep(scored.withColumn("_g", F.lit(0)), ["_g"], objective=objective)
    rows = ev.best_threshold(sweep, ["_g"]).collect()
    return rows[0].threshold if rows else ev.DEFAULT_THRESHOLD


TOURNAMENT_SCHEMA = (
    "model string, status string, rank int, recall double, f1 double, precision double, roc_auc double, shortlisted boolean"
)


def model_tournament(
    frame: DataFrame,
    features: list[str],
    candidates: list[Trainer] | None = None,
    primary: str = "recall",
    k: int = 3,
    fitted: dict[str, PipelineModel] | None = None,
    vectors: FeatureVectors | None = None,
    parallelism: int = 2,
) -> DataFrame:
    """Fit every candidate on one stored split and rank them on validation.

    Many steps of a fit are too short to fill a cluster, so ``parallelism`` candidates are fitted side by side.
    ``fitted``, if given, receives the models by name.

    Ranking: the primary metric descending, then f1, precision and roc_auc (missing
    counts 0); full ties keep candidate order. A failed fit is recorded as FAILED; if
    every candidate fails the job fails.
    """
    cands = candidates or list(TRAINERS.values())
    shared = vectors or FeatureVectors(frame, features)

    def run(i: int) -> tuple:
        t = cands[i]
        try:
            fit = fit_classifier(frame, features, t, vectors=shared)
        except Exception as exc:  # a failed fit is recorded and the others go on
            return i, t.name, "FAILED", {"error": str(exc)}
        if fitted is not None:
            fitted[t.name] = fit.model
        return i, t.name, "OK", fit.values

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = sorted(pool.map(run, sorted(range(len(cands)), key=lambda i: -cands[i].length)), key=lambda r: r[0])
    if vectors is None:
        shared.release()
    if all(s == "FAILED" for _, _, s, _ in results):
        raise RuntimeError("every candidate failed to fit")
    order = [k_ for k_ in ([primary] + [m for m in ("f1", "precision", "roc_auc") if m != primary])]
    ok = [r for r in results if r[2] == "OK"]
    ok.sort(key=lambda r: tuple(-(r[3].get(m) or 0.0) for m in order) + (r[0],))
    ranks = {r[0]: pos + 1 for pos, r in enumerate(ok)}
    rows = []
    for i, name, status, r in results:
        rank = ranks.get(i)
        rows.append(
            (
                name,
                status,
                rank,
                r.get("recall"),
                r.get("f1"),
                r.get("precision"),
                r.get("roc_auc"),
                rank is not None and rank <= k,
            )
        )
    return frame.sparkSession.createDataFrame(rows, TOURNAMENT_SCHEMA)


@dataclass
class SearchParam:
    """One entry of a search space: int, float (optional step or log scale) or categorical."""

    name: str
    kind: str
    low: float | None = None
    high: float | None = None
    step: float | None = None
    log: bool = False
    choices: list | None = None

    def draw(self, rnd: random.Random):
        if self.kind == "categorical":
            return rnd.choice(self.choices)
        lo, hi = float(self.low), float(self.high)
        if self.log:
            v = math.exp(rnd.uniform(math.log(lo), math.log(hi)))
        elif self.step:
            n = int(math.floor((hi - lo) / self.step))
            v = lo + self.step * rnd.randint(0, n)
        else:
            v = rnd.uniform(lo, hi)
        if self.kind == "int":
            return int(min(max(round(v), lo), hi))
        return min(max(v, lo), hi)


@dataclass
class Tuning:
    """A trainer's search space and the trials and seconds its search may take."""

    space: list[SearchParam]
    trials: int
    seconds: float


TUNING: dict[str, Tuning] = {
    "decision_tree": Tuning(
        [
            SearchParam("max_depth", "int", 6, 12),
            SearchParam("min_samples_leaf", "int", 2, 15),
            SearchParam("criterion", "categorical", choices=["gini", "entropy"]),
        ],
        trials=10,
        seconds=600,
    ),
    "random_forest": Tuning(
        [
            SearchParam("n_estimators", "int", 50, 100, step=25),
            SearchParam("max_depth", "int", 6, 10),
            SearchParam("min_samples_leaf", "int", 2, 10),
            SearchParam("max_features", "categorical", choices=["sqrt", "log2"]),
        ],
        trials=5,
        seconds=600,
    ),
    "gbt": Tuning(
        [
            SearchParam("n_estimators", "int", 100, 250, step=50),
            SearchParam("max_depth", "int", 5, 8),
            SearchParam("learning_rate", "float", 0.05, 0.2, log=True),
            SearchParam("subsample", "float", 0.7, 1.0),
            SearchParam("colsample", "float", 0.7, 1.0),
            SearchParam("scale_pos_weight", "float", 1.0, 4.0),
        ],
        trials=8,
        seconds=1200,
    ),
    "logistic_regression": Tuning(
        [SearchParam("C", "float", 0.01, 10, log=True), SearchParam("max_iter", "int", 200, 1000, step=100)],
        trials=20,
        seconds=3600,
    ),
    "linear_svm": Tuning(
        [SearchParam("C", "float", 0.001, 100, log=True), SearchParam("max_iter", "int", 1000, 3000, step=500)],
        trials=20,
        seconds=3600,
    ),
}


def tune_within_budget(
    frame: DataFrame,
    features: list[str],
    name: str,
    seconds: float | None = None,
    vectors: FeatureVectors | None = None,
    fitted: dict[str, PipelineModel] | None = None,
) -> DataFrame:
    """Search a trainer's own space for the highest validation recall, within its own budget.

    ``seconds`` shortens that budget; ``vectors`` and ``fitted`` are as in ``tune_classifier``.
    """
    plan = TUNING[name]
    limit = plan.seconds if seconds is None else min(seconds, plan.seconds)
    return tune_classifier(
        frame, features, TRAINERS[name], plan.space, trials=plan.trials, timeout_seconds=limit, metric="recall", vectors=vectors, fitted=fitted
    )


TUNE_SCHEMA = "trial int, params map<string,string>, value double, status string, best boolean"


def tune_classifier(
    frame: DataFrame,
    features: list[str],
    trainer: Trainer,
    space: list[SearchParam],
    base_params: dict | None = None,
    trials: int = 30,
    timeout_seconds: float | None = None,
    metric: str = "roc_auc",
    direction: str = "maximize",
    seed: int = 42,
    parallelism: int = 2,
    vectors: FeatureVectors | None = None,
    fitted: dict[str, PipelineModel] | None = None,
) -> DataFrame:
    """Seeded random search: each trial draws parameters over the base ones, fits on
    train and scores ``metric`` on validation. Stops at the trial count or the timeout;
    a failing trial is recorded and skipped, one still running at the timeout is ended and left out.

    All trials learn from the same stored ``vectors``. ``fitted``, if given, receives the best trial's model
    by the trainer's name."""
    rnd = random.Random(seed)
    draws = [{p.name: p.draw(rnd) for p in space} for _ in range(trials)]
    shared = vectors or FeatureVectors(frame, features)
    sc = frame.sparkSession.sparkContext
    tag = f"tuning-{uuid.uuid4().hex}"
    deadline = math.inf if timeout_seconds is None else time.monotonic() + timeout_seconds
    results: dict[int, tuple] = {}
    models: dict[int, PipelineModel] = {}

    def run(i: int) -> None:
        if time.monotonic() >= deadline:
            return
        sc.addJobTag(tag)
        try:
            r = fit_classifier(frame, features, trainer, {**(base_params or {}), **draws[i]}, vectors=shared)
            if fitted is not None:
                models[i] = r.model
            results[i] = ("COMPLETE", r.values.get(metric))
        except Exception:  # a failed trial is recorded and skipped
            if time.monotonic() < deadline:
                results[i] = ("FAILED", None)
        finally:
            sc.removeJobTag(tag)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        running = [pool.submit(run, i) for i in range(trials)]
        while running:
            left = deadline - time.monotonic()
            # Past the deadline, a trial's next job is cancelled until the trial gives up.
            running = list(wait(running, timeout=None if left == math.inf else max(left, 0.5)).not_done)
            if running:
                sc.cancelJobsWithTag(tag)
    if vectors is None:
        shared.release()
    done = sorted(results)
    completed = [(i, results[i][1]) for i in done if results[i][0] == "COMPLETE" and results[i][1] is not None]
    best = None
    if completed:
        sign = -1.0 if direction == "maximize" else 1.0
        best = min(completed, key=lambda t: (sign * t[1], t[0]))[0]
        if fitted is not None:
            fitted[trainer.name] = models[best]
    rows = [
        (i, {k: str(v) for k, v in draws[i].items()}, results[i][1], results[i][0], i == best)
        for i in done
    ]
    return frame.sparkSession.createDataFrame(rows, TUNE_SCHEMA)


def best_params(trials: DataFrame, space: list[SearchParam]) -> dict:
    """The best completed trial's parameters, typed back from text."""
    rows = trials.where(F.col("best")).collect()
    if not rows:
        return {}
    kinds = {p.name: p.kind for p in space}
    out = {}
    for k, v in rows[0].params.items():
        kind = kinds.get(k)
        out[k] = int(v) if kind == "int" else float(v) if kind == "float" else v
    return out


REFIT_SCHEMA = (
    "model string, fit_rows bigint, test_rows bigint, feature_count int, accuracy double, precision double, "
    "recall double, f1 double, roc_auc double, fit_seconds double"
)


def refit_final(frame: DataFrame, features: list[str], trainer: Trainer, params: dict | None = None, model_path: str | None = None) -> FitResult:
    """Fit a fresh model on train plus validation rows; judge it on the unseen test rows."""
    res = fit_classifier(frame, features, trainer, params, fit_splits=(TRAIN, VALIDATION), judge_split=TEST, model_path=model_path)
    v = res.values
    row = (v["model"], v["train_rows"], v["validation_rows"], v["feature_count"], v["accuracy"], v["precision"], v["recall"], v["f1"], v["roc_auc"], v["fit_seconds"])
    return FitResult(frame.sparkSession.createDataFrame([row], REFIT_SCHEMA), res.model, v)
