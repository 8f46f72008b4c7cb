"""Derived flow features, the model feature vector, and alignment of scoring input.

Each derived feature is computed in double and stored as float; a feature is skipped
when one of its inputs is absent. Everything is one projection, fused by Catalyst
into the scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.functions.columns import NEG_INF, POS_INF, float_divide
from flowscope.functions.schema import DERIVED_FEATURES, LABEL, MODEL_FEATURES, SPLIT, TARGET

FWD = "Total_Fwd_Packets"
BWD = "Total_Backward_Packets"
FWD_BYTES = "Total_Length_of_Fwd_Packets"
BWD_BYTES = "Total_Length_of_Bwd_Packets"
DURATION = "Flow_Duration"

# Matrix cells that are infinite become these finite stand-ins.
INF_STANDIN = 1e9


def _has(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _clipped_duration() -> Column:
    # Clip below at 0 with a plain comparison: greatest() would turn a null into 0.
    d = _d(DURATION)
    return F.when(d < 0, F.lit(0.0)).otherwise(d)


def directional_ratios(df: DataFrame) -> DataFrame:
    """Forward/backward packet and byte ratios and the mean forward payload."""
    out = {}
    if _has(df, FWD, BWD):
        out["Fwd_to_Bwd_Packet_Ratio"] = float_divide(_d(FWD), _d(BWD) + 1.0).cast("float")
    if _has(df, FWD_BYTES, BWD_BYTES):
        out["Fwd_to_Bwd_Byte_Ratio"] = float_divide(_d(FWD_BYTES), _d(BWD_BYTES) + 1.0).cast("float")
    if _has(df, FWD_BYTES, FWD):
        out["Avg_Fwd_Packet_Payload"] = float_divide(_d(FWD_BYTES), _d(FWD) + 1e-5).cast("float")
    return df.withColumns(out) if out else df


def flag_interactions(df: DataFrame) -> DataFrame:
    """SYN-without-ACK indicator and reset density."""
    out = {}
    if _has(df, "SYN_Flag_Count", "ACK_Flag_Count"):
        out["SYN_no_ACK_Indicator"] = (_d("SYN_Flag_Count") * (F.lit(1.0) - _d("ACK_Flag_Count"))).cast("float")
    if _has(df, "RST_Flag_Count", FWD):
        out["RST_Density"] = float_divide(_d("RST_Flag_Count"), _d(FWD) + 1.0).cast("float")
    return df.withColumns(out) if out else df


def rate_features(df: DataFrame) -> DataFrame:
    """Log duration and packets per microsecond."""
    out = {}
    if _has(df, DURATION):
        out["Log_Flow_Duration"] = F.log(_clipped_duration() + 1.0).cast("float")
    if _has(df, FWD, BWD, DURATION):
        out["Flow_Packet_Density"] = float_divide(_d(FWD) + _d(BWD), _clipped_duration() + 1.0).cast("float")
    return df.withColumns(out) if out else df


def fill_missing_numbers(df: DataFrame) -> DataFrame:
    """NaN and null become 0 in every numeric column; infinities stay."""
    repl = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            zero = F.lit(0.0).cast(f.dataType)
            repl[f.name] = F.coalesce(F.nanvl(F.col(f.name), zero), zero)
        elif isinstance(f.dataType, T.NumericType):
            repl[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
    return df.withColumns(repl) if repl else df


def engineer_features(df: DataFrame) -> DataFrame:
    """The seven derived features appended, then NaN and null zeroed."""
    return df.transform(directional_ratios).transform(flag_interactions).transform(rate_features).transform(fill_missing_numbers)


def feature_columns(df: DataFrame, exclude: tuple[str, ...] = (TARGET, LABEL, SPLIT)) -> list[str]:
    """Every column but the target, label and split, in table order."""
    return [c for c in df.columns if c not in exclude]


def matrix_cell(c: str | Column) -> Column:
    """A value as a float matrix cell: NaN and null 0, +-Inf (or float overflow) +-1e9."""
    v = (F.col(c) if isinstance(c, str) else c).cast("float")
    return (
        F.when(v.isNull() | F.isnan(v), F.lit(0.0))
        .when(v == F.lit(POS_INF), F.lit(INF_STANDIN))
        .when(v == F.lit(NEG_INF), F.lit(-INF_STANDIN))
        .otherwise(v)
        .cast("float")
    )


def feature_matrix(df: DataFrame, features: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One float vector per row over ``features`` (default: all but target, label and split).

    Columns: ``keep`` (default split when present), features array<float>, is_attack, Label.
    """
    names = features or feature_columns(df)
    kept = keep if keep is not None else [c for c in [SPLIT] if c in df.columns]
    return df.select(
        *kept,
        F.array(*[matrix_cell(c) for c in names]).alias("features"),
        F.col(TARGET).cast("int").alias(TARGET),
        F.col(LABEL),
    )


def align_features(
    df: DataFrame,
    features: list[str] = MODEL_FEATURES,
    map_col: str | None = None,
    keep: list[str] | None = None,
    array_col: str | None = None,
) -> DataFrame:
    """Scoring input in the model's column order, one output row per input row.

    Input is flat columns, a ``map_col`` of feature name to value, or an ``array_col`` of values in the order of
    ``MODEL_FEATURES``. An array is taken as it is, derived features included: further values are dropped, and
    missing or null ones count 0. Otherwise ``Protocol``
    defaults to 6. Unless a row supplies ``Flow_Packet_Density``, its derived features
    are computed from its base values (NaN and null then count 0); a row that supplies
    it keeps its own derived values. Missing features are padded with 0.
    Columns: ``keep``, then ``features`` as doubles.
    """
    keep = list(keep or [])
    if array_col is not None:
        places = {c: i for i, c in enumerate(MODEL_FEATURES)}
        given = {c: F.get(array_col, places[c]).cast("double") if c in places else F.lit(None) for c in features}
        return df.select(*keep, *[F.coalesce(value, F.lit(0.0)).alias(c) for c, value in given.items()])
    derived = [c for c in features if c in DERIVED_NAMES]
    base = [c for c in features if c not in DERIVED_NAMES]
    if map_col is not None:
        m = F.col(map_col)

        def value(c: str) -> Column:
            return F.try_element_at(m, F.lit(c)).cast("double")

        supplied = F.coalesce(F.map_contains_key(m, F.lit("Flow_Packet_Density")), F.lit(False))
    else:

        def value(c: str) -> Column:
            return F.col(c).cast("double") if c in df.columns else F.lit(None).cast("double")

        supplied = F.lit("Flow_Packet_Density" in df.columns)
    flat = df.select(
        *keep,
        *[value(c).alias(c) for c in base],
        *[value(c).alias(f"_sup_{c}") for c in derived],
        supplied.alias("_supplied"),
    )
    if "Protocol" in base:
        flat = flat.withColumn("Protocol", F.coalesce(F.col("Protocol"), F.lit(6.0)))
    eng = flat.transform(directional_ratios).transform(flag_interactions).transform(rate_features)
    sup = F.col("_supplied")

    def zeroed(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))

    cols = []
    for c in features:
        if c in DERIVED_NAMES:
            computed = zeroed(c) if c in eng.columns else F.lit(0.0)
            cols.append(F.when(sup, F.coalesce(F.col(f"_sup_{c}"), F.lit(0.0))).otherwise(computed).alias(c))
        else:
            cols.append(F.when(sup, F.coalesce(F.col(c), F.lit(0.0))).otherwise(zeroed(c)).alias(c))
    return eng.select(*keep, *cols)


DERIVED_NAMES = frozenset(DERIVED_FEATURES)
