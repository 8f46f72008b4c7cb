"""Jobs over a folder of stored tables, one per operator: each takes (spark, data_dir)."""

from __future__ import annotations

import os
import zlib
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.llm import (
    adaptive_scan,
    best_fit,
    bpe_prefix,
    byte_cnn,
    language_id,
    packing,
    pivot_dedup,
    record_files,
    recurrent_lm,
    simhash_trees,
)
from flowscope.session import scratch_path
from flowscope.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the checksum of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.93 or more."""
    return pivot_dedup.linked_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return adaptive_scan.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), wanted=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a quality network that learns from four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    network = byte_cnn.fit_quality(documents, read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0))
    score = F.col("quality_score")
    return byte_cnn.score_quality(documents, network).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, linked where they differ in two bits or fewer."""
    found = simhash_trees.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model that learns from two thirds of them."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.fit_languages(documents.where(fold("doc_id", 3) != 1))
    return language_id.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model that learns from six sevenths of them."""
    documents = read_table(spark, data_dir, "documents")
    scored = recurrent_lm.score_texts(documents, documents.where(fold("doc_id", 7) != 2))
    return scored.withColumn("held_out", fold("doc_id", 7) == 2)


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back, and digest each record."""
    folder = scratch_path(spark, "token-records")
    documents = read_table(spark, data_dir, "documents")
    index = record_files.write_token_records(documents, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return record_files.read_token_records(
        index, folder, "n_tokens long, ids_crc32 long", lambda ids: (len(ids), zlib.crc32(ids))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training windows of up to 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def whole_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of up to 2,048 tokens as possible, cutting only longer ones."""
    documents = read_table(spark, data_dir, "documents")
    return best_fit.pack_whole_documents(documents, tokenizer_file("word_bpe_49k.json"), end_id=0)


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, with digests of ids and decoded text."""
    return bpe_prefix.encode_and_decode(
        read_table(spark, data_dir, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()),
    )
