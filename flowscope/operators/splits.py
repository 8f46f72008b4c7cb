"""Reproducible, exactly sized splits and samples of a flow table.

Rows are ordered inside each stratum by a seeded hash of their content, and a row's
split follows from its exact position in that order and per-stratum quotas. A histogram of hash
prefixes shows in which bucket each quota ends. All other rows know their split from their bucket alone and are
neither shuffled nor sorted; only the rows of these few buckets are ranked. The result does not depend
on partitioning.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.joins import collect_small
from flowscope.functions.schema import LABEL, SPLIT, TARGET

TRAIN, VALIDATION, TEST = "train", "validation", "test"
# Rows per bucket that the histogram aims for; buckets are hash prefixes.
ROWS_PER_BUCKET = 200_000
LEAST_BUCKET_BITS = 8


def largest_remainder(total: int, sizes: dict, grand: int) -> dict:
    """Split ``total`` over strata in proportion to ``sizes`` (largest remainder, ties by key order)."""
    if grand == 0:
        return {k: 0 for k in sizes}
    exact = {k: total * n / grand for k, n in sizes.items()}
    quota = {k: math.floor(v) for k, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - quota[k]), str(k)))
    for k in order[:left]:
        quota[k] += 1
    return quota


def passed_cuts(df: DataFrame, stratum: str, cuts: dict, seed: int, rows: int, content: list[str] | None = None) -> DataFrame:
    """Add ``_passed``: how many of its stratum's cuts lie at or before a row's position.

    Positions count from 0 in the order of a seeded hash of ``content`` (all columns by default). ``cuts`` holds
    equally many positions for each value of ``stratum``; ``rows`` is the table's row count and sizes the buckets.
    """
    cols = [F.col(c) for c in content or df.columns]
    bits = max(LEAST_BUCKET_BITS, min(24, math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET + 1))))
    keyed = df.withColumns({"_h1": F.xxhash64(F.lit(seed), *cols), "_h2": F.hash(F.lit(seed + 1), *cols)})
    # An arithmetic shift keeps the signed hash order, so buckets are hash-order prefixes.
    keyed = keyed.withColumn("_b", F.shiftright(F.col("_h1"), 64 - bits))
    totals = keyed.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_t"))
    earlier = Window.partitionBy(stratum).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.withColumn("_off", F.coalesce(F.sum("_t").over(earlier), F.lit(0)))

    def by_stratum(values: dict) -> Column:
        chosen = F.lit(None).cast("long")
        for key, value in values.items():
            chosen = F.when(F.col(stratum).eqNullSafe(F.lit(key)), F.lit(value)).otherwise(chosen)
        return chosen

    count = len(next(iter(cuts.values()), []))
    places = [by_stratum({key: own[i] for key, own in cuts.items()}) for i in range(count)]
    # The bucket with the last row before each cut, and the rows before that bucket.
    ends = before.groupBy(stratum).agg(*[F.max(F.when(F.col("_off") < p, F.struct("_b", "_off"))).alias(f"_end{i}") for i, p in enumerate(places)])
    found = {row[0]: row[1:] for row in collect_small(ends)}
    last = [by_stratum({key: own[i]["_b"] for key, own in found.items() if own[i]}) for i in range(count)]
    offsets = [by_stratum({key: own[i]["_off"] for key, own in found.items() if own[i]}) for i in range(count)]
    in_last = [F.coalesce(F.col("_b") == b, F.lit(False)) for b in last]
    near = reduce(Column.__or__, in_last)

    def passed(tests: list[Column]) -> Column:
        return reduce(Column.__add__, [t.cast("int") for t in tests])

    # Where a stratum has no row before a cut, all its rows are past it.
    far = keyed.where(~near).withColumn("_passed", passed([F.coalesce(F.col("_b") > b, F.lit(True)) for b in last]))
    number = F.row_number().over(Window.partitionBy(stratum, "_b").orderBy("_h1", "_h2")) - 1
    ranked = keyed.where(near).withColumn("_number", number)
    position = [F.coalesce(*[F.when(own, off) for own, off in zip(in_last, offsets, strict=True)]) + F.col("_number") >= p for p in places]
    ranked = ranked.withColumn("_passed", passed(position)).drop("_number")
    return far.unionByName(ranked).drop("_h1", "_h2", "_b")


def _stratum_sizes(df: DataFrame, strata: str) -> dict:
    return {r[strata]: r["n"] for r in collect_small(df.groupBy(strata).agg(F.count(F.lit(1)).alias("n")))}


def stratified_split(
    df: DataFrame,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    test_ratio: float = 0.15,
    seed: int = 42,
    stratify: str = TARGET,
) -> DataFrame:
    """Add ``split``: test and validation each take round(n * ratio) rows of the whole
    table, stratified by ``stratify``; test is drawn first and train is the rest."""
    if not math.isclose(train_ratio + val_ratio + test_ratio, 1.0):
        raise ValueError("split ratios must sum to 1")
    sizes = _stratum_sizes(df, stratify)
    n = sum(sizes.values())
    n_test = int(round(n * test_ratio))
    n_val = int(round(n * val_ratio))
    test_q = largest_remainder(n_test, sizes, n)
    rest = {k: sizes[k] - test_q[k] for k in sizes}
    val_q = largest_remainder(n_val, rest, n - n_test)
    return _assign(df, stratify, seed, test_q, val_q, n)


def _assign(df: DataFrame, stratify: str, seed: int, test_q: dict, val_q: dict, rows: int) -> DataFrame:
    if not test_q:
        return df.withColumn(SPLIT, F.lit(TRAIN))
    cuts = {k: [test_q[k], test_q[k] + val_q[k]] for k in test_q}
    names = F.array(*[F.lit(name) for name in (TEST, VALIDATION, TRAIN)])
    return passed_cuts(df, stratify, cuts, seed, rows).withColumn(SPLIT, F.get(names, F.col("_passed"))).drop("_passed")


def family_holdout_split(
    df: DataFrame,
    test_attacks: list[str] | None = None,
    validation_ratio: float = 0.20,
    seed: int = 42,
    stratify: str = TARGET,
) -> DataFrame:
    """The listed attack families (default Bot, PortScan, DDoS) are the whole test set; the
    rest splits into train and validation, stratified, validation rounded up."""
    families = test_attacks or ["Bot", "PortScan", "DDoS"]
    held = F.col(LABEL).isin(*families)
    rest = df.where(~held | F.col(LABEL).isNull())
    sizes = _stratum_sizes(rest, stratify)
    n = sum(sizes.values())
    n_val = math.ceil(n * validation_ratio)
    val_q = largest_remainder(n_val, sizes, n)
    split_rest = _assign(rest, stratify, seed, {k: 0 for k in sizes}, val_q, n)
    return split_rest.unionByName(df.where(held).withColumn(SPLIT, F.lit(TEST)))


def sample_flows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Exactly floor(n * fraction) rows chosen by seeded hash; the input when the fraction is not in (0, 1)."""
    if not 0 < fraction < 1:
        return df
    n = df.count()
    k = math.floor(n * fraction)
    placed = passed_cuts(df.withColumn("_one", F.lit(1)), "_one", {1: [k]}, seed, n, content=df.columns)
    return placed.where("_passed = 0").drop("_passed", "_one")
