"""Prepare a training corpus: known language, good quality, no near-duplicates, packed windows.

Each stage takes (spark, docs, data_dir), where ``docs`` has the columns of the documents table, and
works on all rows that the stage before it kept. Every stage but the last returns these columns again.
Rows with null ids, repeated rows and extra columns pass through the stages as their operators state;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.llm import byte_cnn, language_id, packing, simhash_trees
from flowscope.llm.queries import tokenizer_file
from flowscope.session import scratch_path
from flowscope.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without a letter."""
    named = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return named.where(named["lang_pred"] != language_id.UNDETERMINED).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labels table, scores below 0.3."""
    network = byte_cnn.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return byte_cnn.score_quality(docs, network).where("quality_score >= 0.3").select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash_trees.one_of_each(docs, shingle_words=3, radius=2)


def packed_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows of up to 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("known language", known_language),
    ("good quality", good_quality),
    ("near-duplicates", one_of_near_duplicates),
    ("packing", packed_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
