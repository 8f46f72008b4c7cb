"""Quality classifier: a convolutional network over the bytes of whole texts, in numpy.

Bytes are embedded, and learned filters of 16 bytes slide over them in steps of 8. Their activations
are averaged over chunks of 256 bytes that overlap by half, a hidden layer looks at each chunk, and
the largest value of each hidden unit over all chunks of the text goes into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.text import text_bytes, text_slices, whole_texts

STEP, HALF = 8, 128
"""Bytes between filter positions, and in half a chunk."""
BLOCK = 2048
"""Half-chunks computed at once."""


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each filled up with zeros to whole half-chunks, two at least; and their bounds.

    Zeros stand before each text and after the last one, so that no filter sees two texts.
    """
    flat, bounds = text_bytes(texts)
    halves = np.maximum(2, -(-(np.diff(bounds) + 2 * STEP) // HALF))
    ends = np.concatenate([[0], np.cumsum(halves)]).astype(np.int64)
    codes = np.zeros(ends[-1] * HALF + STEP, np.uint8)
    for i in range(len(texts)):
        codes[ends[i] * HALF + STEP :][: bounds[i + 1] - bounds[i]] = flat[bounds[i] : bounds[i + 1]]
    return codes, ends


class ByteNetwork:
    """The network's weights, forward and backward pass."""

    def __init__(self, filters: int = 32, hidden: int = 32, width: int = 8, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {
            "bytes": (256, width), "filters": (STEP * width, 2 * filters), "filter_bias": (filters,),
            "hidden": (filters, hidden), "hidden_bias": (hidden,), "out": (hidden,), "out_bias": (1,),
        }
        scales = {"bytes": 1, "filters": (2 * STEP * width) ** -0.5, "hidden": 4 * filters**-0.5, "out": 0.1}
        self.weights = {k: (rng.normal(0, scales.get(k, 0), s)).astype(np.float32) for k, s in shapes.items()}

    def activations(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Embedded bytes of each step, and filter activations there but for the last one."""
        w = self.weights
        embedded = w["bytes"][codes].reshape(-1, w["filters"].shape[0])
        made = embedded @ w["filters"]
        size = len(w["filter_bias"])
        active = made[:-1, :size] + made[1:, size:] + w["filter_bias"]
        return embedded, np.maximum(active, 0, out=active)

    def chunks(self, halves: np.ndarray) -> np.ndarray:
        """Hidden values of the chunk that starts at each half-chunk."""
        w = self.weights
        return np.maximum((halves[:-1] + halves[1:]) @ (w["hidden"] / 2) + w["hidden_bias"], 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text; an empty one is scored like any other."""
        codes, ends = padded(texts)
        parts = []
        for at in range(0, len(codes) - STEP, BLOCK * HALF):
            # The last filter of a block reaches into the next.
            active = self.activations(codes[at : at + BLOCK * HALF + STEP])[1]
            parts.append(active.reshape(-1, HALF // STEP, active.shape[1]).mean(axis=1))
        return self.combined(np.concatenate(parts), ends)[0]

    def combined(self, halves: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden = self.chunks(halves)
        hidden = np.concatenate([hidden, np.zeros_like(hidden[:1])])
        hidden[ends[1:] - 1] = 0  # from one text into the next
        pooled = np.maximum.reduceat(hidden, ends[:-1], axis=0)
        logits = pooled.astype(np.float64) @ self.weights["out"] + self.weights["out_bias"][0]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30))), pooled, hidden

    def gradients(self, codes: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; the largest chunk of each unit alone carries its gradient."""
        w, per = self.weights, HALF // STEP
        embedded, active = self.activations(codes)
        halves = active.reshape(-1, per, active.shape[1]).mean(axis=1)
        scores, pooled, hidden = self.combined(halves, ends)
        error = ((scores - labels) / len(labels)).astype(np.float32)
        into_hidden = np.zeros_like(hidden)
        owner = np.repeat(np.arange(len(labels)), np.diff(ends))
        largest = (hidden == pooled[owner]) & (hidden > 0)
        into_hidden[largest] = (error[:, None] * w["out"])[owner][largest]
        sums = halves + np.concatenate([halves[1:], np.zeros_like(halves[:1])])
        back = into_hidden @ (w["hidden"].T / 2)
        into_halves = back + np.concatenate([np.zeros_like(back[:1]), back[:-1]])
        into_active = np.repeat(into_halves / per, per, axis=0) * (active > 0)
        none = np.zeros_like(into_active[:1])
        into_made = np.concatenate([np.concatenate([into_active, none]), np.concatenate([none, into_active])], axis=1)
        into_bytes = (into_made @ w["filters"].T).reshape(len(codes), -1)
        return {
            "out": error @ pooled, "out_bias": error.sum(keepdims=True),
            "hidden": sums.T @ into_hidden / 2, "hidden_bias": into_hidden.sum(axis=0),
            "filters": embedded.T @ into_made, "filter_bias": into_active.sum(axis=0),
            "bytes": np.stack([np.bincount(codes, into_bytes[:, i], 256) for i in range(into_bytes.shape[1])], axis=1),
        }

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.004, seed: int = 2) -> None:
        """Train with Adam on shuffled batches of whole texts, the rate falling to zero."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.weights["out_bias"][:] = np.log(share / (1 - share))
        steps, count = 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                picked = order[at : at + batch]
                codes, ends = padded(pa.array([texts[i] for i in picked], pa.string()))
                steps += 1
                for name, slope in self.gradients(codes, ends, labels[picked]).items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope * slope - second[name])
                    move = first[name] / (1 - 0.9**steps) / (np.sqrt(second[name] / (1 - 0.99**steps)) + 1e-7)
                    self.weights[name] -= np.float32(rate * (1 - (steps - 1) / count)) * move.astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, sample_chars: int = 30_000) -> ByteNetwork:
    """Learn from a bounded sample of ``labels`` (doc_id, quality) and their texts in ``docs`` (doc_id, text).

    The sample is the ``sample_rows`` labels of 0 or 1 with the smallest hash of doc_id, without those
    whose text is null or longer than ``sample_chars`` characters. Where rows share a doc_id, one text stands for it. Without any the network stays untrained.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    picked = F.broadcast(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    texts = docs.select("doc_id", "text").where(F.length("text") <= sample_chars).join(picked, "doc_id")
    rows = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect()
    network = ByteNetwork()
    if rows:
        rows.sort()
        network.fit([r.text for r in rows], np.array([r.quality for r in rows], np.float32))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a whole text is good; other columns stay.

    A null text is scored as an empty one. An existing column of this name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=1 << 20):
            scores = pa.array(shared.value.score(whole_texts(batch)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(score, kept.select("*", F.lit(0.0).alias("quality_score")).schema)
