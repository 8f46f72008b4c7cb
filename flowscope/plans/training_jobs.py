"""Training jobs over the labelled flow table: one classifier, the five standard
trainers, the tournament, hyperparameter search and the final refit.

Every job cleans and engineers ``flow_records``, splits it reproducibly (seed 42),
and materialises that training frame once in the shared checkpoint folder, so the
many passes of a fit neither recompute the cleaning nor lose it with an executor.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.columns import count_where, ratio
from flowscope.functions.schema import LABEL, SPLIT
from flowscope.operators import evaluation as ev
from flowscope.operators import training as tr
from flowscope.operators.splits import family_holdout_split
from flowscope.plans.flow_reports import engineered_once
from flowscope.session import compiled_wide_rows, cut_lineage, scratch_path

# The search space tuned by default: a decision tree, cheap enough for many trials.
DEFAULT_SPACE = [
    tr.SearchParam("max_depth", "int", 3, 12),
    tr.SearchParam("min_samples_leaf", "int", 1, 20),
    tr.SearchParam("criterion", "categorical", choices=["gini", "entropy"]),
]


def frame(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """The split, finite-valued training frame, materialised once."""
    with compiled_wide_rows(spark):
        f, feats = tr.training_frame(engineered_once(spark, data_dir), seed=seed)
        return cut_lineage(f), feats


def _train(spark: SparkSession, data_dir: str, name: str, params: dict | None = None, scaler: str | None = None, model_path: str | None = None) -> DataFrame:
    f, feats = frame(spark, data_dir)
    path = model_path or scratch_path(spark, f"model-{name}")
    return tr.fit_classifier(f, feats, tr.TRAINERS[name], params, scaler=scaler, model_path=path).metrics


def train_classifier(spark: SparkSession, data_dir: str, trainer: str = "decision_tree", params: dict | None = None, scaler: str | None = None, model_path: str | None = None) -> DataFrame:
    """Fit any named trainer (optionally with a scaler) on train rows; validation quality."""
    return _train(spark, data_dir, trainer, params, scaler, model_path)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A single decision tree: depth 8, at least 5 rows per leaf, gini."""
    return _train(spark, data_dir, "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random forest: 100 trees, depth 10, sqrt features per split."""
    return _train(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees: 100 rounds, depth 6, learning rate 0.1."""
    return _train(spark, data_dir, "gbt")


def train_logistic(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Standard-scaled logistic regression with inverse regularisation C."""
    return _train(spark, data_dir, "logistic_regression", {"C": C})


def train_svm(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Standard-scaled linear support-vector classifier (classes only, no probabilities)."""
    return _train(spark, data_dir, "linear_svm", {"C": C})


def model_tournament(spark: SparkSession, data_dir: str, primary: str = "recall", k: int = 3, leaderboard_path: str | None = None) -> DataFrame:
    """Every standard trainer on one split, ranked on validation; the leaderboard is written."""
    f, feats = frame(spark, data_dir)
    board = tr.model_tournament(f, feats, primary=primary, k=k)
    board.write.mode("overwrite").parquet(leaderboard_path or scratch_path(spark, "leaderboard"))
    return board


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    trainer: str = "decision_tree",
    space: list[tr.SearchParam] | None = None,
    trials: int | None = None,
    timeout_seconds: float | None = None,
    metric: str | None = None,
    best_path: str | None = None,
) -> DataFrame:
    """Seeded random search over one trainer's parameters; the best parameters are written.

    By default 30 trials for the best ROC-AUC; for boosted trees, whose fits are long, 8 trials within
    1,200 seconds for the best recall.
    """
    boosted = trainer == "gbt"
    trials = trials or (8 if boosted else 30)
    timeout_seconds = timeout_seconds or (1200 if boosted else None)
    metric = metric or ("recall" if boosted else "roc_auc")
    f, feats = frame(spark, data_dir)
    sp = space or (tr.TUNING[trainer].space if trainer != "decision_tree" else DEFAULT_SPACE)
    trials_df = tr.tune_classifier(f, feats, tr.TRAINERS[trainer], sp, trials=trials, timeout_seconds=timeout_seconds, metric=metric).cache()
    best = tr.best_params(trials_df, sp)
    target = best_path or os.path.join(scratch_path(spark, "tuning"), "best_params.json")
    spark.createDataFrame([(json.dumps(best),)], "best string").write.mode("overwrite").text(target)
    return trials_df


def unseen_family_benchmark(
    spark: SparkSession,
    data_dir: str,
    families: list[str] | None = None,
    trainer: str = "random_forest",
    params: dict | None = None,
) -> DataFrame:
    """How much of each attack family a detector catches that never saw the family.

    The families (default Bot, PortScan and DDoS) are the whole test set. The detector and its
    threshold come from the other flows; their validation recall and false positive rate are
    repeated on every row for comparison.
    """
    split = family_holdout_split(engineered_once(spark, data_dir), families)
    f, feats = tr.training_frame(split, split=split)
    f = cut_lineage(f)
    recipe = tr.TRAINERS[trainer]
    model = tr.fit_classifier(f, feats, recipe, params).model
    validation = tr.scored_rows(model, f.where(F.col(SPLIT) == "validation"))
    threshold = tr.tuned_threshold(recipe, validation)
    known = ev.confusion_metrics(_decided(validation, threshold), ["threshold"])
    known = known.select(F.col("recall").alias("validation_recall"), F.col("false_positive_rate").alias("validation_false_positive_rate"))
    held_out = _decided(tr.scored_rows(model, f.where(F.col(SPLIT) == "test")), threshold)
    caught = held_out.groupBy(LABEL).agg(F.count(F.lit(1)).alias("flows"), count_where(F.col("predicted") == 1).alias("detected"))
    figures = known.collect()
    validation_columns = [F.lit(figures[0][c] if figures else None).cast("double").alias(c) for c in known.columns]
    return caught.select(LABEL, "flows", "detected", ratio("detected", "flows").alias("recall"), *validation_columns)


def _decided(scored: DataFrame, threshold: float) -> DataFrame:
    return ev.apply_threshold(scored.withColumn("threshold", F.lit(threshold)))


def refit_final(spark: SparkSession, data_dir: str, trainer: str = "gbt", params: dict | None = None, model_path: str | None = None) -> DataFrame:
    """Refit on train plus validation with the given (tuned or base) parameters; test quality."""
    f, feats = frame(spark, data_dir)
    path = model_path or scratch_path(spark, f"final-{trainer}")
    return tr.refit_final(f, feats, tr.TRAINERS[trainer], params, model_path=path).metrics
