"""Flow-meter CSV exports: header normalisation, scanning and union of files.

Exports differ per sensor and meter release: headers carry stray spaces and slashes,
a column may repeat, and columns come and go. Every measurement is read as text and
parsed explicitly, so one file's odd cell never changes another file's types.
"""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.functions.schema import LABEL, NULL_TOKENS

DEFAULT_PATTERNS = ("*.pcap_ISCX.csv", "*.csv")
# Columns that stay text after reading; every other column is a measurement.
TEXT_COLUMNS = ("Flow_ID", "Source_IP", "Destination_IP", "Timestamp", LABEL)


def normalize_name(raw: str) -> str:
    """Trim, then turn every space and '/' into '_' (runs are not collapsed; case kept)."""
    return re.sub(r"[ /]", "_", raw.strip())


def normalize_names(raw_names: list[str]) -> list[str]:
    """Normalised names, a repeat getting ``_duplicated_<i>`` (counted per name, from 0)."""
    seen: dict[str, int] = {}
    used: set[str] = set()
    out = []
    for raw in raw_names:
        name = normalize_name(raw)
        if name in used:
            i = seen.get(name, 0)
            while f"{name}_duplicated_{i}" in used:
                i += 1
            seen[name] = i + 1
            name = f"{name}_duplicated_{i}"
        used.add(name)
        out.append(name)
    return out


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its normalised name."""
    return df.toDF(*normalize_names(df.columns))


def header_table(spark: SparkSession, raw_names: list[str]) -> DataFrame:
    """One row per header: position (1-based), raw_name, name."""
    rows = [(i + 1, raw, name) for i, (raw, name) in enumerate(zip(raw_names, normalize_names(raw_names)))]
    return spark.createDataFrame(rows, "position int, raw_name string, name string")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def discover_files(spark: SparkSession, source: str | list[str], patterns: tuple[str, ...] = DEFAULT_PATTERNS) -> list[str]:
    """The export files of a file, a list or a directory tree (first pattern with matches wins)."""
    if isinstance(source, (list, tuple)):
        return list(source)
    fs, p = _hadoop_fs(spark, source)
    if not fs.exists(p):
        raise FileNotFoundError(source)
    if fs.getFileStatus(p).isFile():
        return [str(p)]
    names = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            names.append((name, str(status.getPath())))
    for pattern in patterns:
        files = sorted(path for name, path in names if fnmatch.fnmatch(name, pattern))
        if files:
            return files
    raise FileNotFoundError(f"no flow export matching {patterns} under {source}")


def read_header_line(spark: SparkSession, path: str) -> list[str]:
    """The raw header cells of one CSV file (a bounded read of its first line)."""
    fs, p = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return [cell.strip('"') for cell in line.lstrip("\ufeff").split(",")]


def _typed(df: DataFrame, text_columns: tuple[str, ...]) -> DataFrame:
    from flowscope.operators.quality import parse_measurement

    text = {c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)).alias(c) for c in text_columns}
    return df.select(*[text[c] if c in text else parse_measurement(F.col(c)).alias(c) for c in df.columns])


def read_flow_csv(
    spark: SparkSession,
    source: str | list[str],
    patterns: tuple[str, ...] = DEFAULT_PATTERNS,
    text_columns: tuple[str, ...] = TEXT_COLUMNS,
) -> DataFrame:
    """Scan flow exports into one table with normalised names.

    Files are grouped by their header line; each group is one CSV scan with an
    all-text schema named by us (so repeated headers stay distinct), measurements are
    parsed to double (null tokens and unparseable text become null), and the groups
    are unioned by name, missing columns becoming null. Adds ``source_file``.
    """
    files = discover_files(spark, source, patterns)
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        groups.setdefault(tuple(read_header_line(spark, f)), []).append(f)
    parts = []
    for header, paths in groups.items():
        names = normalize_names(list(header))
        schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
        raw = (
            spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .option("encoding", "UTF-8")
            .csv(paths)
        )
        part = _typed(raw, text_columns).withColumn("source_file", F.input_file_name())
        parts.append(part)
    return union_flow_files(parts)


def union_flow_files(parts: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from a part is null there.

    Types are widened explicitly first: numeric columns to double, anything mixed to text.
    """
    if not parts:
        raise ValueError("nothing to union")
    kinds: dict[str, set[str]] = {}
    for p in parts:
        for f in p.schema.fields:
            kinds.setdefault(f.name, set()).add(
                "numeric" if isinstance(f.dataType, T.NumericType) else f.dataType.simpleString()
            )
    target = {n: ("double" if k == {"numeric"} else (next(iter(k)) if len(k) == 1 else "string")) for n, k in kinds.items()}
    out = None
    for p in parts:
        cast = p.select(*[F.col(c).cast(target[c]).alias(c) for c in p.columns])
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    return out
