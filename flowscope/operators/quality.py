"""Validation and cleaning of labelled flow tables.

Cleaning removes identifiers and known-useless columns, drops rows that carry a null
or an infinite measurement or a negative duration, derives the binary target and
collapses exact repeats. Validation and profiling are single aggregations over every
row, never a sample of the head.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.functions.columns import POS_INF, NEG_INF, attack_flag, count_where, float_columns
from flowscope.functions.schema import (
    ALLOWED_LABELS,
    CONSTANT_COLUMNS,
    DUPLICATE_COLUMNS,
    IDENTIFIER_COLUMNS,
    LABEL,
    LINEAGE_COLUMNS,
    NULL_TOKENS,
    REQUIRED_COLUMNS,
    TARGET,
    TEXT_MEASUREMENT_COLUMNS,
)


class FlowValidationError(ValueError):
    """A flow table that cannot be cleaned."""


class MissingLabelColumn(FlowValidationError):
    pass


class MissingRequiredColumns(FlowValidationError):
    pass


class UnknownLabels(FlowValidationError):
    pass


def parse_measurement(c: str | Column) -> Column:
    """Measurement cell text as a double: null tokens, blanks and unparseable text are null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.isin(*NULL_TOKENS), F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def parse_text_measurements(df: DataFrame, columns: list[str] = TEXT_MEASUREMENT_COLUMNS) -> DataFrame:
    """Turn the measurement columns a meter writes as text into doubles, in place."""
    present = [c for c in columns if c in df.columns and isinstance(df.schema[c].dataType, T.StringType)]
    if not present:
        return df
    return df.withColumns({c: parse_measurement(c) for c in present})


def validate_flows(df: DataFrame, allowed_labels: list[str] = ALLOWED_LABELS) -> DataFrame:
    """Check structure and label vocabulary over every row; raise on the first failure.

    Checks, in order: a ``Label`` column exists; the required measurement columns exist;
    no non-null label lies outside ``allowed_labels`` (exact text). On success returns one
    row per distinct label (null included): label, rows, columns_count.
    """
    if LABEL not in df.columns:
        raise MissingLabelColumn("flow table has no 'Label' column")
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise MissingRequiredColumns(f"flow table lacks required columns: {missing}")
    counts = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows")).cache()
    bad = counts.where(F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(*allowed_labels)).limit(20).collect()
    if bad:
        shown = sorted(r[LABEL] for r in bad)
        counts.unpersist()
        raise UnknownLabels(f"flow table has labels outside the allow-list: {shown}")
    return counts.select(
        F.col(LABEL).alias("label"),
        F.col("rows").cast("long").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns_count"),
    )


PROFILE_EXCLUDED = ["Flow_ID", "Source_IP", "Destination_IP", "Timestamp", LABEL, "source_file"]


def null_profile(df: DataFrame, exclude: list[str] = PROFILE_EXCLUDED) -> DataFrame:
    """Null count per numeric column (text measurements parsed first), non-zero counts only.

    NaN and infinities are values, not nulls. Columns: column, nulls, rows.
    """
    parsed = parse_text_measurements(df)
    cols = [c for c in parsed.columns if c not in exclude and isinstance(parsed.schema[c].dataType, T.NumericType)]
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "column string, nulls bigint, rows bigint")
    agg = parsed.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[count_where(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = agg.unpivot(["_rows"], cols, "column", "nulls")
    return long.where(F.col("nulls") > 0).select("column", F.col("nulls").cast("long"), F.col("_rows").cast("long").alias("rows"))


def drop_identifiers(df: DataFrame, columns: list[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Remove connection identifiers; ``Destination_Port`` stays."""
    return df.drop(*[c for c in columns if c in df.columns])


def drop_redundant(df: DataFrame) -> DataFrame:
    """Remove the known-constant and known-duplicate columns."""
    return df.drop(*[c for c in CONSTANT_COLUMNS + DUPLICATE_COLUMNS if c in df.columns])


def valid_row(df: DataFrame, duration_col: str = "Flow_Duration") -> Column:
    """True for a row that keeps no null in any column, no infinite float and a duration >= 0."""
    floats = set(float_columns(df))
    conds = []
    for c in df.columns:
        x = F.col(c)
        if c in floats:
            conds.append(x.isNotNull() & (x != F.lit(POS_INF)) & (x != F.lit(NEG_INF)))
        else:
            conds.append(x.isNotNull())
    if duration_col in df.columns:
        conds.append(F.col(duration_col) >= 0)
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def sanitize_numeric(df: DataFrame) -> DataFrame:
    """Drop rows with an infinite float, a negative duration or a null anywhere. NaN stays."""
    return df.where(valid_row(df))


def label_attacks(df: DataFrame) -> DataFrame:
    """Add ``is_attack``: 0 for BENIGN (any case), otherwise 1; ``Label`` is kept."""
    return df.withColumn(TARGET, attack_flag(LABEL))


def dedupe_flows(df: DataFrame) -> DataFrame:
    """Whole-row distinct (NaN equals NaN); one shuffle on the row content."""
    return df.dropDuplicates()


def prepare_columns(df: DataFrame) -> DataFrame:
    """Lineage and text columns handled: what the cleaning steps see for each row."""
    df = parse_text_measurements(df)
    return df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])


def clean_flows(df: DataFrame) -> DataFrame:
    """Identifiers and redundant columns dropped, invalid rows removed, target added, repeats collapsed."""
    return (
        prepare_columns(df)
        .transform(drop_identifiers)
        .transform(drop_redundant)
        .transform(sanitize_numeric)
        .transform(label_attacks)
        .transform(dedupe_flows)
    )


def cleaning_loss_by_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per export file: raw rows, rows dropped as invalid, rows kept, and kept repeats.

    Columns: source_file, raw_rows, dropped_invalid, kept_rows, duplicate_rows.
    """
    parsed = parse_text_measurements(df)
    body = drop_redundant(drop_identifiers(parsed.drop(*[c for c in LINEAGE_COLUMNS if c in parsed.columns])))
    valid = valid_row(body)
    flagged = parsed.select(F.col(file_col), *body.columns).withColumn("_valid", valid)
    totals = flagged.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_where(~F.col("_valid")).alias("dropped_invalid"),
    )
    distinct_kept = (
        flagged.where(F.col("_valid"))
        .groupBy(file_col, *body.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(file_col)
        .agg(F.count(F.lit(1)).alias("_distinct"), F.sum("_n").alias("_kept"))
    )
    out = totals.join(distinct_kept, on=[file_col], how="left")
    kept = F.col("raw_rows") - F.col("dropped_invalid")
    return out.select(
        file_col,
        F.col("raw_rows").cast("long"),
        F.col("dropped_invalid").cast("long"),
        kept.cast("long").alias("kept_rows"),
        (kept - F.coalesce(F.col("_distinct"), F.lit(0))).cast("long").alias("duplicate_rows"),
    )


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Rows, columns, attack and benign counts and their shares (half-even, 2 decimals)."""
    agg = clean.agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        count_where(F.col(TARGET) == 1).alias("attacks"),
        count_where(F.col(TARGET) == 0).alias("benign"),
    )
    total = F.col("total_records")

    def pct(c: str) -> Column:
        return F.when(total > 0, F.bround(F.lit(100.0) * F.col(c) / total, 2)).otherwise(F.lit(0.0))

    return agg.select(
        "total_records",
        F.lit(len(clean.columns)).cast("int").alias("total_features"),
        "attacks",
        "benign",
        pct("attacks").alias("attack_pct"),
        pct("benign").alias("benign_pct"),
    )
