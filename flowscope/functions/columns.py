"""Column expressions shared by the operators. All of them stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.functions.schema import LABEL

POS_INF = float("inf")
NEG_INF = float("-inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null (metric convention)."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def float_divide(num: str | Column, den: str | Column) -> Column:
    """IEEE division: a zero denominator gives +Inf, -Inf or NaN instead of an error."""
    n = col(num).cast("double")
    d = col(den).cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(POS_INF))
        .when(n < 0, F.lit(NEG_INF))
        .when(n.isNotNull() & d.isNotNull(), F.lit(float("nan")))
    )


def attack_flag(label: str | Column = LABEL) -> Column:
    """1 unless the upper-cased label is ``BENIGN`` (a null label counts as an attack)."""
    return F.when(F.upper(col(label)) == F.lit("BENIGN"), F.lit(0)).otherwise(F.lit(1)).cast("int")


def is_finite(c: str | Column) -> Column:
    x = col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(POS_INF)) & (x != F.lit(NEG_INF))


def round4(c: str | Column) -> Column:
    return F.round(col(c).cast("double"), 4)


def count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def numeric_columns(df: DataFrame, exclude: list[str] | tuple[str, ...] = ()) -> list[str]:
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in skip
    ]


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str, value: str) -> DataFrame:
    """Long form of ``columns`` as ``(ids..., name, value)`` with value cast to double."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(ids, columns, name, value)
