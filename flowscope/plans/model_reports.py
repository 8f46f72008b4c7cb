"""Jobs over the stored scores of registered models (``flow_scores``), the registry
(``model_versions``), recorded latencies (``latency_samples``) and limits (``gate_rules``).

Each job takes a session and the folder holding those tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import assessment as am
from flowscope.operators import evaluation as ev
from flowscope.session import checkpoint_root, cut_lineage, scratch_path
from flowscope.sources.registry import read_registry, write_registry
from flowscope.sources.tables import read_table

VERSION = "model_version"


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores with the binary target derived from the label."""
    scores = read_table(spark, data_dir, "flow_scores")
    return ev.with_target(scores)


def load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def _decided(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    scores = load_scores(spark, data_dir)
    with_t = ev.attach_thresholds(scores, load_versions(spark, data_dir), threshold=threshold)
    return ev.apply_threshold(with_t)


def confusion_metrics(spark: SparkSession, data_dir: str, threshold: float | None = None, by: list[str] | None = None) -> DataFrame:
    """Hits and misses of every version's stored decisions per split, with derived rates."""
    return ev.confusion_metrics(_decided(spark, data_dir, threshold), [VERSION, "split", *(by or [])])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of every version's scores per split."""
    return ev.roc_auc(load_scores(spark, data_dir), [VERSION, "split"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of every version's scores per split."""
    return ev.average_precision(load_scores(spark, data_dir), [VERSION, "split"])


def threshold_sweep(spark: SparkSession, data_dir: str, objective: str = "youden_j", min_precision: float | None = None) -> DataFrame:
    """The objective at each of the 100 candidate cut-offs, on validation rows."""
    val = load_scores(spark, data_dir).where(F.col("split") == "validation")
    sweep = ev.threshold_sweep(val, [VERSION], objective=objective, min_precision=min_precision)
    return sweep.select(VERSION, "threshold", "objective", "value")


def best_threshold(spark: SparkSession, data_dir: str, objective: str = "youden_j", min_precision: float | None = None) -> DataFrame:
    """Each version's lowest cut-off with the best objective value on validation rows."""
    val = load_scores(spark, data_dir).where(F.col("split") == "validation")
    sweep = ev.threshold_sweep(val, [VERSION], objective=objective, min_precision=min_precision)
    return ev.best_threshold(sweep, [VERSION]).select(VERSION, "threshold", "best_value", "objective")


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Every stored score turned into a decision at its version's threshold."""
    d = _decided(spark, data_dir, threshold)
    return d.select(VERSION, "record_id", "split", "score", "threshold", "predicted")


def slice_metrics(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Test performance of every version per attack-family label."""
    d = _decided(spark, data_dir, threshold).where(F.col("split") == "test")
    return ev.slice_metrics(d, [VERSION])


def missed_attack_families(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Attack families each version misses on test rows at its stored threshold."""
    d = _decided(spark, data_dir, threshold).where(F.col("split") == "test")
    return ev.missed_attack_families(d, [VERSION])


def evaluation(spark: SparkSession, data_dir: str, objective: str = "youden_j", search: bool = True) -> am.Evaluation:
    scores = load_scores(spark, data_dir).select(VERSION, "split", "Label", "is_attack", "score")
    return am.evaluate_models(scores, load_versions(spark, data_dir), objective=objective, search=search)


def evaluate_model(
    spark: SparkSession, data_dir: str, objective: str = "youden_j", search: bool = True, report_root: str | None = None
) -> DataFrame:
    """Every version on test rows at its own decision and at its validation-tuned threshold.

    Results per attack family at the tuned threshold and the quality-gate verdicts are written
    as ``slices`` and ``gates`` under ``report_root`` (default: a new folder in the shared one).
    """
    result = evaluation(spark, data_dir, objective, search)
    root = report_root or scratch_path(spark, "evaluation")
    result.slices.write.mode("overwrite").parquet(os.path.join(root, "slices"))
    gates = _gates(spark, data_dir, _selected(result), latency_summary(spark, data_dir))
    gates.write.mode("overwrite").parquet(os.path.join(root, "gates"))
    return result.metrics


def latency_summary(spark: SparkSession, data_dir: str, by: list[str] | None = None) -> DataFrame:
    """Count, mean, median, tail percentiles and extremes of recorded latencies per version."""
    lat = read_table(spark, data_dir, "latency_samples").where(~F.col("warmup"))
    return ev.latency_summary(lat, [VERSION, *(by or [])])


def _selected(result: am.Evaluation) -> DataFrame:
    return result.metrics.where(F.col("decision") == "selected")


def _gates(spark: SparkSession, data_dir: str, selected: DataFrame, latency: DataFrame) -> DataFrame:
    gates = am.quality_gates(selected, latency, read_table(spark, data_dir, "gate_rules"))
    return gates.select(VERSION, "metric", "value", "minimum", "maximum", "passed", "overall_passed")


def quality_gates(spark: SparkSession, data_dir: str, objective: str = "youden_j") -> DataFrame:
    """Every version's selected test metrics and p95 latency against the quality-gate limits."""
    return _gates(spark, data_dir, _selected(evaluation(spark, data_dir, objective)), latency_summary(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str, objective: str = "youden_j") -> DataFrame:
    """One complete evaluation per version: both decisions, attack families, latency and gates."""
    result = evaluation(spark, data_dir, objective)
    latency = cut_lineage(latency_summary(spark, data_dir))
    return am.evaluation_report(result, latency, _gates(spark, data_dir, _selected(result), latency))


def compare_models(spark: SparkSession, data_dir: str, objective: str = "youden_j") -> DataFrame:
    """Champion against challenger, metric by metric, on the same test rows."""
    champion, challenger = am.registry_roles(load_versions(spark, data_dir))
    if challenger is None:
        raise ValueError("the registry names no challenger")
    selected = _selected(evaluation(spark, data_dir, objective))
    cmp = am.compare_models(selected, latency_summary(spark, data_dir), champion, challenger)
    return cmp.drop("challenger_present")


def promotion_decision(
    spark: SparkSession,
    data_dir: str,
    objective: str = "youden_j",
    require_challenger_better: bool = True,
    require_quality_gates: bool = True,
    decisions_path: str | None = None,
    registry_root: str | None = None,
) -> DataFrame:
    """Whether the challenger replaces the champion; the decision is appended to a
    decisions table (default: ``model_decisions`` in the shared checkpoint folder)."""
    champion, challenger = am.registry_roles(read_registry(spark, data_dir, registry_root))
    if challenger is None:
        raise ValueError("the registry names no challenger")
    rules = read_table(spark, data_dir, "gate_rules")
    latency = cut_lineage(latency_summary(spark, data_dir))
    selected = _selected(evaluation(spark, data_dir, objective))
    cmp = am.compare_models(selected, latency, champion, challenger)
    gates_passed = None
    if require_quality_gates:
        gates = am.quality_gates(selected.where(F.col(VERSION) == challenger), latency, rules)
        verdict = gates.agg(F.bool_and("overall_passed").alias("ok")).collect()[0].ok
        gates_passed = bool(verdict) if verdict is not None else True
    decision = cut_lineage(
        am.promotion_decision(
            cmp,
            rules,
            champion,
            challenger,
            gates_passed=gates_passed,
            require_challenger_better=require_challenger_better,
            require_quality_gates=require_quality_gates,
        )
    )
    target = decisions_path or os.path.join(checkpoint_root(spark), "model_decisions")
    decision.withColumn("decided_at", F.current_timestamp()).write.mode("append").parquet(target)
    return decision


def release_challenger(
    spark: SparkSession,
    data_dir: str,
    objective: str = "youden_j",
    registry_root: str | None = None,
    decisions_path: str | None = None,
) -> DataFrame:
    """Decide on the registered challenger and write the registry that results.

    A passed challenger becomes the champion and the former champion stays registered without
    an alias; a rejected one loses its alias. Without a challenger nothing is decided or written.
    Scoring jobs given the same ``registry_root`` use the new champion from then on.
    """
    root = registry_root or scratch_path(spark, "model-registry")
    registry = read_registry(spark, data_dir, root)
    champion, challenger = am.registry_roles(registry)
    if challenger is None:
        return registry
    decision = promotion_decision(spark, data_dir, objective, decisions_path=decisions_path, registry_root=root)
    return write_registry(am.apply_decision(registry, champion, challenger, decision.collect()[0].champion_after), root)


def select_candidate(spark: SparkSession, data_dir: str, objective: str = "youden_j") -> DataFrame:
    """The version with the best validation recall, each at its own tuned threshold."""
    scores = load_scores(spark, data_dir).select(VERSION, "split", "Label", "is_attack", "score")
    return am.select_candidate(scores, load_versions(spark, data_dir), objective=objective)
