"""Jobs over the labelled flow table (``flow_records``): header names, validation,
null profile, cleaning loss, the clean table's summary and the feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions.schema import LINEAGE_COLUMNS
from flowscope.operators import features as fe
from flowscope.operators import quality as q
from flowscope.operators.scaling import scale_matrix
from flowscope.operators.splits import family_holdout_split, sample_flows, stratified_split
from flowscope.session import cut_lineage
from flowscope.sources.flow_csv import header_table
from flowscope.sources.tables import read_table


def load_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table as stored: normalised names, two text measurement columns."""
    return read_table(spark, data_dir, "flow_records")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.clean_flows(load_flows(spark, data_dir))


def engineered(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.engineer_features(clean(spark, data_dir))


def engineered_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered clean flows materialised in the shared checkpoint folder.

    Splits and samples read their input twice (stratum sizes, then the rows); reading a
    materialised copy runs the cleaning, with its whole-row repeat shuffle, only once.
    """
    return cut_lineage(engineered(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored meter column's position, stored name and canonical name."""
    names = [c for c in load_flows(spark, data_dir).columns if c not in LINEAGE_COLUMNS]
    return header_table(spark, names)


def validate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure and label check over every row; rows per distinct label on success."""
    return q.validate_flows(load_flows(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per numeric column, so broken files and meters show before cleaning."""
    return q.null_profile(load_flows(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and class balance of the clean flow table."""
    return q.dataset_summary(clean(spark, data_dir))


def cleaning_loss_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept, dropped as invalid and repeated, per export file."""
    return q.cleaning_loss_by_file(load_flows(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineered clean flows as float feature vectors with their targets."""
    return fe.feature_matrix(engineered(spark, data_dir))


def split_matrix(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The feature matrix of engineered clean flows with the reproducible split column."""
    split = stratified_split(engineered_once(spark, data_dir), seed=seed)
    return cut_lineage(fe.feature_matrix(split))


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised with the train rows' mean and population std."""
    return scale_matrix(split_matrix(spark, data_dir), "standard")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rescaled by the train rows' minimum and range."""
    return scale_matrix(split_matrix(spark, data_dir), "minmax")


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features centred on the exact train median and scaled by the train IQR."""
    return scale_matrix(split_matrix(spark, data_dir), "robust")


def scale_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling with approximate train quartiles, for very large training sets."""
    return scale_matrix(split_matrix(spark, data_dir), "robust_approx", with_stats=True)


def split_flows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Engineered clean flows with the reproducible 70/15/15 split column (stratified by target)."""
    return stratified_split(engineered_once(spark, data_dir), seed=seed)


def holdout_flows(spark: SparkSession, data_dir: str, test_attacks: list[str] | None = None) -> DataFrame:
    """Engineered clean flows split so that whole attack families are only in test."""
    return family_holdout_split(engineered_once(spark, data_dir), test_attacks)


def sampled_flows(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """An exactly sized seeded sample of the engineered clean flows."""
    return sample_flows(engineered_once(spark, data_dir), fraction, seed)
