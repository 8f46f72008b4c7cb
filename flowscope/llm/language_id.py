"""Language identification: multinomial naive Bayes over hashed character trigrams.

Characters are lower-cased and everything but letters reads as a space. Each letter with its two
neighbours is hashed into a fixed number of buckets. Training counts buckets per language over all
labelled texts; the log-probability matrix of languages and buckets is broadcast, and each text's
counts are scored against it in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.text import text_slices, whole_texts

BUCKETS = 1 << 16
UNDETERMINED = "und"
SLICE_BYTES = 2 << 20


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def hashed_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letters with their neighbours, and the bounds of each text's buckets."""
    lowered = [t.lower() for t in texts.to_pylist()]
    codes = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "replace"), "<u4")
    letter = letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint32)
    middle = np.flatnonzero(letter[1:-1]) + 1
    mixed = codes[middle - 1] * np.uint32(0x9E3779B1) ^ codes[middle] * np.uint32(0x85EBCA77)
    mixed = (mixed + codes[middle + 1]) * np.uint32(0xC2B2AE3D)
    ends = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1), np.searchsorted(middle, ends + 1)


class LanguageModel:
    """Log-probabilities of buckets and priors per language."""

    def __init__(self, languages: list[str], priors: np.ndarray, weights: np.ndarray):
        self.languages, self.priors, self.weights = languages, priors, weights

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior; ``und`` and 0 without a letter."""
        buckets, bounds = hashed_trigrams(texts)
        if not self.languages or not len(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        filled = np.flatnonzero(np.diff(bounds))
        totals = np.tile(self.priors, (len(texts), 1))
        if len(filled):
            totals[filled] += np.add.reduceat(self.weights[buckets], bounds[:-1][filled], axis=0, dtype=np.float64)
        best = totals.argmax(axis=1)
        scores = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        named = np.full(len(texts), UNDETERMINED, object)
        named[filled] = np.array(self.languages, object)[best[filled]]
        return named.tolist(), np.where(np.diff(bounds) > 0, scores, 0.0)


def fit_languages(labelled: DataFrame, smoothing: float = 0.5, max_languages: int = 2000) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) that have both; no such rows give an empty model.

    The matrix holds ``max_languages`` languages at most; more distinct values raise an error.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in text_slices(batches, limit=SLICE_BYTES):
            buckets, bounds = hashed_trigrams(whole_texts(batch))
            langs = batch.column("lang").dictionary_encode()
            owners = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(bounds))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                totals[lang] = totals.get(lang, 0) + np.bincount(buckets[owners == i], minlength=BUCKETS)
            for lang in batch.column("lang").to_pylist():
                texts[lang] = texts.get(lang, 0) + 1
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            columns = [np.append(used, -1), np.append(counts[used], texts[lang])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(columns[0])), *map(pa.array, columns)], ["lang", "bucket", "n"]
            )

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # At most one row for each language and bucket, and one for each language's texts.
    found = counted.limit(max_languages * (BUCKETS + 1) + 1).toPandas()
    languages = sorted(found["lang"].unique())
    if len(languages) > max_languages:
        raise ValueError(f"{len(languages)} languages exceed max_languages={max_languages}")
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[found["bucket"], np.searchsorted(languages, found["lang"])] = found["n"]
    smoothed = counts[:-1] + smoothing
    weights = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, np.log(counts[-1] / max(1, counts[-1].sum())), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` for each whole text; other columns stay as they are.

    Null texts and texts without a letter get ``und`` and 0. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "lang_score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            named, scores = shared.value.predict(whole_texts(batch))
            arrays = [*batch.columns, pa.array(named, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, "lang_pred", "lang_score"])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema
    return kept.mapInArrow(predict, schema)
