"""Evaluation of stored model scores: decisions, confusion metrics, ranking quality,
threshold search, per-family slices and latency statistics.

Every operator takes a scored table (one row per scored flow, with a label and a
class-1 probability) and optional grouping columns, so one job evaluates many models,
splits or periods at once. Aggregations run map-side first; ordered statistics use the
bucketed running sums of :mod:`flowscope.functions.ranking`, so no window ever holds a
whole model's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.columns import attack_flag, count_where, ratio, round4
from flowscope.functions.joins import join_small
from flowscope.functions.ranking import cumulative_sums, exact_percentiles, log_bucket, running_sums, unit_bucket
from flowscope.functions.schema import LABEL, TARGET

SCORE = "score"
PREDICTED = "predicted"
THRESHOLD = "threshold"
DEFAULT_THRESHOLD = 0.5

# The candidate cut-offs of the threshold search: 100 evenly spaced values from 0.01
# to 0.99, each start + k * step (the step computed first, as an evenly spaced grid is).
GRID_START = 0.01
GRID_STOP = 0.99
GRID_SIZE = 100
GRID_STEP = (GRID_STOP - GRID_START) / (GRID_SIZE - 1)
CUTOFFS = [GRID_START + k * GRID_STEP for k in range(GRID_SIZE)]

OBJECTIVES = ("f1", "precision", "recall", "youden_j", "pr_auc")

CONFUSION_COLUMNS = [
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "false_positive_rate",
    "false_negative_rate",
]


def with_target(df: DataFrame, label_col: str = LABEL, target_col: str = TARGET) -> DataFrame:
    """Add the binary target: 1 unless the upper-cased label is BENIGN."""
    return df.withColumn(target_col, attack_flag(label_col))


def attach_thresholds(
    scores: DataFrame,
    versions: DataFrame,
    threshold: float | None = None,
    key: str = "model_version",
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add each row's decision threshold: the version's stored one, ``default`` when null.

    A ``threshold`` argument replaces the stored ones. The registry side is joined by
    broadcast only after its size is checked.
    """
    if threshold is not None:
        return scores.withColumn(THRESHOLD, F.lit(float(threshold)))
    reg = versions.select(key, F.coalesce(F.col(THRESHOLD), F.lit(default)).alias(THRESHOLD))
    out = join_small(scores, reg, on=[key], how="left")
    return out.withColumn(THRESHOLD, F.coalesce(F.col(THRESHOLD), F.lit(default)))


def apply_threshold(df: DataFrame, score_col: str = SCORE, threshold_col: str = THRESHOLD) -> DataFrame:
    """``predicted`` is 1 when the score reaches the threshold (a tie is an attack)."""
    return df.withColumn(PREDICTED, (F.col(score_col) >= F.col(threshold_col)).cast("int"))


def rows_where(cond: Column, count_col: str | None) -> Column:
    """Number of rows meeting ``cond``; with ``count_col``, each row stands for that many."""
    if count_col is None:
        return count_where(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(count_col))), F.lit(0)).cast("long")


def _metric_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> list[Column]:
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return [
        tn.alias("true_negatives"),
        fp.alias("false_positives"),
        fn.alias("false_negatives"),
        tp.alias("true_positives"),
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        ratio(fp, fp + tn).alias("false_positive_rate"),
        ratio(fn, fn + tp).alias("false_negative_rate"),
    ]


def confusion_metrics(
    df: DataFrame,
    by: list[str],
    predicted_col: str = PREDICTED,
    target_col: str = TARGET,
    count_col: str | None = None,
) -> DataFrame:
    """Confusion counts and the derived rates per group; zero denominators give 0."""
    y = F.col(target_col)
    p = F.col(predicted_col)
    counts = df.groupBy(*by).agg(
        rows_where((y == 0) & (p == 0), count_col).alias("tn"),
        rows_where((y == 0) & (p == 1), count_col).alias("fp"),
        rows_where((y == 1) & (p == 0), count_col).alias("fn"),
        rows_where((y == 1) & (p == 1), count_col).alias("tp"),
    )
    return counts.select(*by, *_metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")))


def score_counts(
    df: DataFrame, by: list[str], score_col: str = SCORE, target_col: str = TARGET, count_col: str | None = None
) -> DataFrame:
    """Positives and negatives per distinct score of each group (the input of the curves)."""
    y = F.col(target_col)
    return df.groupBy(*by, score_col).agg(
        rows_where(y == 1, count_col).alias("pos"),
        rows_where(y == 0, count_col).alias("neg"),
    )


def _score_bucket(score_col: str) -> Column:
    # Probabilities live in [0, 1]; anything else still gets a monotone bucket.
    s = F.col(score_col)
    return F.when((s >= 0) & (s <= 1), unit_bucket(s)).otherwise(log_bucket(s) * F.lit(1 << 20))


def roc_auc(df: DataFrame, by: list[str], score_col: str = SCORE, target_col: str = TARGET) -> DataFrame:
    """Area under the ROC curve per group: the share of (attack, benign) pairs ranked
    correctly, ties counting one half. 0 when a group lacks either class.

    Columns: ``by``, positives, negatives, roc_auc.
    """
    counts = score_counts(df, by, score_col, target_col)
    ranked = running_sums(counts, by, score_col, ["neg"], _score_bucket(score_col))
    per_group = ranked.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_wins"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    ).otherwise(F.lit(0.0))
    return per_group.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def average_precision(
    df: DataFrame, by: list[str], score_col: str = SCORE, target_col: str = TARGET
) -> DataFrame:
    """Step-wise average precision per group: sum over distinct scores, descending, of
    (recall gain) x (precision at that score). 0 when a group lacks either class.

    Columns: ``by``, average_precision.
    """
    counts = score_counts(df, by, score_col, target_col)
    ranked = running_sums(counts, by, score_col, ["pos", "neg"], _score_bucket(score_col), descending=True)
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    per_group = ranked.groupBy(*by).agg(
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
        F.sum(F.col("pos").cast("double") * tp / (tp + fp)).alias("_ap"),
    )
    ap = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_ap") / F.col("_p")).otherwise(F.lit(0.0))
    return per_group.select(*by, ap.alias("average_precision"))


def ranking_quality(df: DataFrame, by: list[str], count_col: str | None = None) -> DataFrame:
    """ROC-AUC and average precision per group from one ordering of the scores.

    Both are 0 when a group lacks either class. Columns: ``by``, roc_auc, average_precision.
    """
    counts = score_counts(df, by, count_col=count_col)
    ranked = cumulative_sums(counts, by, SCORE, ["pos", "neg"], _score_bucket(SCORE))
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    # Rows scored at this value or higher: what a cut-off here calls attacks.
    tp = F.col("pos_total") - F.col("pos_through") + F.col("pos")
    fp = F.col("neg_total") - F.col("neg_through") + F.col("neg")
    sums = ranked.groupBy(*by).agg(
        F.first("pos_total").cast("double").alias("_p"),
        F.first("neg_total").cast("double").alias("_n"),
        F.sum(pos * (F.col("neg_through") - neg / F.lit(2.0))).alias("_wins"),
        F.sum(pos * tp / (tp + fp)).alias("_ap"),
    )
    return sums.select(
        *by,
        ratio(F.col("_wins"), F.col("_p") * F.col("_n")).alias("roc_auc"),
        F.when(F.col("_n") > 0, ratio("_ap", "_p")).otherwise(F.lit(0.0)).alias("average_precision"),
    )


def _grid_index(score: Column) -> Column:
    """The largest k with CUTOFFS[k] <= score, or -1 below the grid; exact at the cut-offs."""
    cut = F.array(*[F.lit(c) for c in CUTOFFS])
    est = F.floor((score - F.lit(GRID_START)) / F.lit(GRID_STEP)).cast("int")
    est = F.least(F.greatest(est, F.lit(-1)), F.lit(GRID_SIZE - 1))
    # element_at is 1-based: cutoff k is element k + 1.
    down = F.when((est >= 0) & (F.element_at(cut, est + 1) > score), est - 1).otherwise(est)
    up = F.when(
        (down + 1 <= GRID_SIZE - 1) & (F.element_at(cut, F.least(down + 2, F.lit(GRID_SIZE))) <= score),
        down + 1,
    ).otherwise(down)
    return F.when(score.isNull() | F.isnan(score), F.lit(-1)).otherwise(up)


def threshold_sweep(
    df: DataFrame,
    by: list[str],
    objective: str = "youden_j",
    min_precision: float | None = None,
    score_col: str = SCORE,
    target_col: str = TARGET,
    count_col: str | None = None,
) -> DataFrame:
    """The objective at each of the 100 cut-offs, per group.

    Scores are placed on the grid once and counted per grid cell, so the work after the
    scan is at most 101 cells per group, whatever the data size. A row is called an
    attack at cut-off c when score >= c, compared at full precision.

    Columns: ``by``, k, threshold (rounded to 4 decimals), cutoff (unrounded), objective, value.
    """
    if objective not in OBJECTIVES:
        raise ValueError(f"unknown objective {objective!r}; expected one of {OBJECTIVES}")
    cells = (
        df.withColumn("_j", _grid_index(F.col(score_col).cast("double")))
        .groupBy(*by, "_j")
        .agg(
            rows_where(F.col(target_col) == 1, count_col).alias("_pos"),
            rows_where(F.col(target_col) == 0, count_col).alias("_neg"),
        )
    )
    # Each cell counts as predicted-attack at every cut-off k <= j.
    spread = cells.select(
        *by,
        "_j",
        "_pos",
        "_neg",
        F.explode(F.sequence(F.lit(0), F.lit(GRID_SIZE - 1))).alias("k"),
    )
    at_k = spread.groupBy(*by, "k").agg(
        F.sum(F.when(F.col("_j") >= F.col("k"), F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_j") >= F.col("k"), F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    tp = F.col("tp").cast("double")
    fp = F.col("fp").cast("double")
    fn = F.col("_P") - F.col("tp")
    tn = F.col("_N") - F.col("fp")
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    f1 = ratio(F.lit(2.0) * precision * recall, precision + recall)
    if objective in ("f1", "pr_auc"):
        value = f1
    elif objective == "precision":
        value = precision
    elif objective == "recall":
        value = recall if min_precision is None else F.when(precision < F.lit(min_precision), 0.0).otherwise(recall)
    else:
        value = recall + ratio(tn, tn + fp) - F.lit(1.0)
    cut = F.array(*[F.lit(c) for c in CUTOFFS])
    cutoff = F.element_at(cut, F.col("k") + 1)
    return at_k.select(
        *by,
        F.col("k").cast("int").alias("k"),
        round4(cutoff).alias("threshold"),
        cutoff.alias("cutoff"),
        F.lit(objective).alias("objective"),
        value.cast("double").alias("value"),
    )


def best_threshold(sweep: DataFrame, by: list[str]) -> DataFrame:
    """The lowest cut-off with the best objective value per group (values unrounded).

    If no value exceeds -1 the threshold is 0.5 and best_value -1.
    Columns: ``by``, threshold, best_value, objective, cutoff.
    """
    best = sweep.groupBy(*by).agg(
        F.min(F.struct((-F.col("value")).alias("neg"), F.col("k"), F.col("threshold"), F.col("cutoff"))).alias("b"),
        F.first("objective").alias("objective"),
    )
    found = -F.col("b.neg") > F.lit(-1.0)
    return best.select(
        *by,
        F.when(found, F.col("b.threshold")).otherwise(F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.when(found, -F.col("b.neg")).otherwise(F.lit(-1.0)).alias("best_value"),
        "objective",
        F.when(found, F.col("b.cutoff")).otherwise(F.lit(DEFAULT_THRESHOLD)).alias("cutoff"),
    )


def slice_metrics(
    df: DataFrame,
    by: list[str],
    slice_col: str = LABEL,
    predicted_col: str = PREDICTED,
    target_col: str = TARGET,
    count_col: str | None = None,
) -> DataFrame:
    """Per group and label: counts and recall, precision, F1, accuracy inside the slice."""
    y = F.col(target_col)
    p = F.col(predicted_col)
    agg = df.groupBy(*by, slice_col).agg(
        rows_where(F.lit(True), count_col).alias("sample_count"),
        rows_where(y == 1, count_col).alias("true_attacks"),
        rows_where(y == 0, count_col).alias("true_benign"),
        rows_where(p == 1, count_col).alias("predicted_attacks"),
        rows_where((y == 1) & (p == 1), count_col).alias("_tp"),
        rows_where((y == 0) & (p == 1), count_col).alias("_fp"),
        rows_where((y == 1) & (p == 0), count_col).alias("_fn"),
        rows_where((y == 0) & (p == 0), count_col).alias("_tn"),
    )
    precision = ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return agg.select(
        *by,
        slice_col,
        "sample_count",
        "true_attacks",
        "true_benign",
        "predicted_attacks",
        recall.alias("recall"),
        precision.alias("precision"),
        ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        ratio(F.col("_tp") + F.col("_tn"), F.col("sample_count")).alias("accuracy"),
    )


def missed_attack_families(
    df: DataFrame, by: list[str], slice_col: str = LABEL, predicted_col: str = PREDICTED
) -> DataFrame:
    """Per group and attack label: attack rows, rows predicted benign, and recall."""
    attacks = df.where(F.upper(F.col(slice_col)) != F.lit("BENIGN"))
    agg = attacks.groupBy(*by, slice_col).agg(
        F.count(F.lit(1)).alias("attacks"),
        count_where(F.col(predicted_col) == 0).alias("missed"),
    )
    return agg.select(
        *by,
        slice_col,
        "attacks",
        "missed",
        ratio(F.col("attacks") - F.col("missed"), F.col("attacks")).alias("recall"),
    )


def latency_summary(df: DataFrame, by: list[str], value_col: str = "latency_ms") -> DataFrame:
    """Count, mean, interpolated median, p95, p99, minimum and maximum per group, to 4 decimals."""
    vals = df.where(F.col(value_col).isNotNull())
    pct = exact_percentiles(vals, by, value_col, {"median_ms": 50.0, "p95_ms": 95.0, "p99_ms": 99.0})
    basic = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(value_col).alias("mean_ms"),
        F.min(value_col).alias("min_ms"),
        F.max(value_col).alias("max_ms"),
    )
    out = basic.join(pct.drop("n"), on=by, how="inner")
    return out.select(
        *by,
        F.col("samples").cast("long").alias("samples"),
        *[round4(c).alias(c) for c in ["mean_ms", "median_ms", "p95_ms", "p99_ms", "min_ms", "max_ms"]],
    )
