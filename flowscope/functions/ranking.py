"""Exact running sums and ranks over ordered values, without a one-task window.

A window ``partitionBy(group).orderBy(value)`` sends a whole group to one task; with
one model or one feature per group that is most of the data. Here the ordered values
are first cut into order-preserving buckets, each bucket is totalled, the few bucket
totals are prefix-summed per group, and the running sum inside a bucket runs in a
window over ``(group, bucket)``. The result equals the plain window, exactly.

Callers aggregate to one row per distinct ``(group, value)`` first (map-side partial
aggregation), so ties never split across rows and a hot value costs one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rank_bucket"


def log_bucket(value: str | Column, per_octave: int = 64) -> Column:
    """A monotone integer bucket for any double: ``per_octave`` buckets between each power of two and the next.

    NaN sorts above +Inf in Spark, so it gets the top bucket.
    """
    x = F.col(value) if isinstance(value, str) else value
    x = x.cast("double")
    # The smallest double is 2 ** -1074, so every magnitude above 0 gets a positive number.
    mag = F.when(x == 0, 0).otherwise(F.floor((F.log2(F.abs(x)) + 1075) * F.lit(per_octave)) + 1)
    big = F.lit(1 << 40)
    return (
        F.when(F.isnan(x), big + 1)
        .when(x == F.lit(float("inf")), big)
        .when(x == F.lit(float("-inf")), -big)
        .otherwise(F.signum(x).cast("long") * mag.cast("long"))
    )


def unit_bucket(value: str | Column, buckets: int = 4096) -> Column:
    """A monotone bucket for values in [0, 1] (scores, probabilities); others clamp to the ends."""
    x = F.col(value) if isinstance(value, str) else value
    b = F.floor(x.cast("double") * F.lit(buckets))
    return F.least(F.greatest(b, F.lit(-1)), F.lit(buckets)).cast("long")


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    bucket: Column,
    descending: bool = False,
    suffix: str = "_before",
) -> DataFrame:
    """Add ``<c><suffix>``: the sum of ``c`` over rows of the same group strictly before this one.

    "Before" means a smaller ``order_col`` (larger when ``descending``). ``df`` must hold
    at most one row per ``(group, order_col)`` and ``bucket`` must not decrease with
    ``order_col``.
    """
    sign = -1 if descending else 1
    b = df.withColumn(_BUCKET, bucket * F.lit(sign))
    totals = b.groupBy(*group_cols, _BUCKET).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_buckets = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        _BUCKET,
        *[F.coalesce(F.sum(f"_t_{c}").over(w_buckets), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    joined = b.join(offsets, on=[*group_cols, _BUCKET], how="inner")
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*group_cols, _BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *df.columns,
        *[
            (F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0))).alias(f"{c}{suffix}")
            for c in sum_cols
        ],
    )
    return out


def cumulative_sums(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    bucket: Column,
    suffix: str = "_through",
    total_suffix: str = "_total",
) -> DataFrame:
    """Add ``<c><suffix>``: the sum of ``c`` over rows of the same group whose ``order_col``
    is at most this row's (ties included), and ``<c><total_suffix>``: the group's sum.

    Rows need not be distinct per value: equal values share one running total, since the
    in-bucket window is a range frame. ``bucket`` must not decrease with ``order_col``.
    The group totals come from the bucket totals, so they cost no extra shuffle.
    """
    b = df.withColumn(_BUCKET, bucket)
    totals = b.groupBy(*group_cols, _BUCKET).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_buckets = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    w_group = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        _BUCKET,
        *[F.coalesce(F.sum(f"_t_{c}").over(w_buckets), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        *[F.sum(f"_t_{c}").over(w_group).alias(f"{c}{total_suffix}") for c in sum_cols],
    )
    joined = b.join(offsets, on=[*group_cols, _BUCKET], how="inner")
    w_in = (
        Window.partitionBy(*group_cols, _BUCKET)
        .orderBy(F.col(order_col).asc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{c}") + F.sum(c).over(w_in)).alias(f"{c}{suffix}") for c in sum_cols],
        *[F.col(f"{c}{total_suffix}") for c in sum_cols],
    )


def previous_value(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value: Column,
    out_col: str,
    span: int = 1 << 20,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the previous row of the group in ``order_col`` order
    (null for the group's first row), like ``lag`` over the group, without a one-task window.

    ``order_col`` is integral (a frame number). Rows are cut into ranges of ``span``
    consecutive order values: the lag runs inside ``(group, range)``, the last value of
    each range is kept in a table with one row per non-empty range, and a range's first
    row takes the last value of the group's previous non-empty range. A group holding
    most rows is spread over its ranges.
    """
    rng = F.floor(F.col(order_col) / F.lit(span)).cast("long")
    ranged = df.withColumn("_range", rng).withColumn("_value", value)
    w = Window.partitionBy(*group_cols, "_range").orderBy(order_col)
    inside = ranged.withColumn(out_col, F.lag("_value").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    ends = ranged.groupBy(*group_cols, "_range").agg(F.max_by("_value", F.col(order_col)).alias("_end"))
    w_ranges = Window.partitionBy(*group_cols).orderBy("_range")
    before = ends.select(*group_cols, "_range", F.lag("_end").over(w_ranges).alias("_before"))
    joined = inside.join(before, on=[*group_cols, "_range"], how="left")
    filled = F.when(F.col("_first"), F.col("_before")).otherwise(F.col(out_col))
    return joined.withColumn(out_col, filled).drop("_range", "_value", "_first", "_before")


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """One row per distinct ``(group, value)`` with its multiplicity ``n``."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percents: dict[str, float],
    bucket: Column | None = None,
) -> DataFrame:
    """Linearly interpolated percentiles per group, exact, with repeats counted.

    For sorted values v0..v(n-1) the p-th percentile sits at position (n-1)*p/100,
    between its two neighbours. ``percents`` maps an output column to p. Nulls are
    ignored. Returns one row per group with those columns and ``n``.
    """
    vals = df.where(F.col(value_col).isNotNull())
    counts = value_counts(vals, group_cols, value_col)
    ranked = cumulative_sums(
        counts,
        group_cols,
        value_col,
        ["n"],
        bucket if bucket is not None else log_bucket(value_col),
    ).withColumnRenamed("n_total", "_size")
    # Rows of the group's sorted list held by this distinct value: [first, last].
    first = F.col("n_through") - F.col("n")
    last = F.col("n_through") - F.lit(1)
    picks = []
    for name, p in percents.items():
        pos = (F.col("_size") - F.lit(1)).cast("double") * F.lit(p / 100.0)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        picks.append(F.when((first <= lo) & (lo <= last), F.col(value_col)).alias(f"_lo_{name}"))
        picks.append(F.when((first <= hi) & (hi <= last), F.col(value_col)).alias(f"_hi_{name}"))
        picks.append((pos - lo).alias(f"_fr_{name}"))
    sel = ranked.select(*group_cols, "_size", *picks)
    aggs = []
    for name in percents:
        aggs += [
            F.max(f"_lo_{name}").alias(f"_lo_{name}"),
            F.max(f"_hi_{name}").alias(f"_hi_{name}"),
            F.first(f"_fr_{name}").alias(f"_fr_{name}"),
        ]
    agg = sel.groupBy(*group_cols).agg(F.first("_size").alias("n"), *aggs)
    return agg.select(
        *group_cols,
        "n",
        *[
            (
                F.col(f"_lo_{name}") + (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")) * F.col(f"_fr_{name}")
            ).alias(name)
            for name in percents
        ],
    )
