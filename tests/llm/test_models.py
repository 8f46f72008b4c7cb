"""Language, quality and word models: held-out accuracy, exact counts, and gradients."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from flowscope.llm import byte_cnn, language_id, queries, recurrent_lm


def test_languages_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in queries.document_languages(spark, folder).collect() if r.held_out and truth[r.doc_id]]
    assert len(held) > 200
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97


def test_odd_texts_have_a_language_or_none(spark):
    rows = [(1, "the cat and the dog", "en", 1.0), (2, "der Hund und die Katze", "de", 1.0), (3, None, "en", 1.0), (4, "12 !?", None, 1.0), (5, "", "de", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_score double")
    named = language_id.identify_languages(docs, language_id.fit_languages(docs))
    assert {r.doc_id: r.lang_pred for r in named.collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    untrained = language_id.identify_languages(docs, language_id.fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}
    with pytest.raises(ValueError, match="max_languages"):
        language_id.fit_languages(docs, max_languages=1)


def test_quality_network_gradients():
    network = byte_cnn.ByteNetwork(filters=4, hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    rng = np.random.default_rng(4)
    codes, ends = byte_cnn.padded(pa.array(["".join(map(chr, rng.integers(97, 110, n))) for n in (0, 90, 700)]))
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        halves = network.activations(codes)[1].reshape(-1, byte_cnn.HALF // byte_cnn.STEP, 4).mean(axis=1)
        scores = network.combined(halves, ends)[0]
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    slopes = network.gradients(codes, ends, labels)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = network.weights[name][at]
        network.weights[name][at] = kept + 1e-5
        up = loss()
        network.weights[name][at] = kept - 1e-5
        down = loss()
        network.weights[name][at] = kept
        assert (up - down) / 2e-5 == pytest.approx(slope[at], rel=0.02, abs=1e-6), name


def test_quality_scores_cover_long_texts_and_do_not_depend_on_company():
    network = byte_cnn.ByteNetwork()
    long = "word and more " * 60_000
    texts = ["", "short", long, "x" * 5000]
    together = network.score(pa.array(texts))
    alone = [network.score(pa.array([t]))[0] for t in texts]
    assert together == pytest.approx(alone, abs=1e-5)
    assert ((together >= 0) & (together <= 1)).all()


def test_quality_sample_has_one_text_for_each_id(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(byte_cnn.ByteNetwork, "fit", lambda self, texts, labels: learnt.extend(zip(texts, labels.tolist(), strict=True)))
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    byte_cnn.fit_quality(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert learnt == [("text 0", 1.0), ("other", 0.0)]


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in queries.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in truth]
    assert np.mean([r.predicted == truth[r.doc_id] for r in held]) > 0.96


def test_word_model_counts_and_probabilities(spark):
    rng = np.random.default_rng(2)
    # Made-up sentences in which each word mostly decides the next.
    cycle = ["ab", "cd", "ef", "gh", "ij", "kl"]
    texts = [" ".join(cycle[(s + i) % 6] for i in range(40)) + f" rare{s}" for s in rng.integers(0, 90, 300)] + [None, "", "AB\tab  new"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    training = docs.where("doc_id % 5 > 0")
    got = {r.doc_id: r for r in recurrent_lm.score_texts(docs, training, items=8, table_words=20, rounds=2, train_part=2).collect()}
    split = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [""] for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i % 5 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in enumerate(split):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(base, abs=1e-6)
    held = [r for i, r in got.items() if i % 5 == 0 and i < 300]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert recurrent_lm.score_texts(docs.limit(0), docs.limit(0)).count() == 0


def test_word_model_learns_from_every_training_text(spark):
    # Made-up sentences, few of them distinct, in which each word decides the next.
    cycle = ["ab", "cd", "ef", "gh", "ij", "kl"]
    docs = spark.createDataFrame([(i, " ".join(cycle[(i % 6 + j) % 6] for j in range(40))) for i in range(300)], "doc_id long, text string")
    got = recurrent_lm.score_texts(docs, docs, items=8).collect()
    assert sum(r.score for r in got) > 0.8 * sum(r.base_score for r in got)


def test_ends_count_where_many_words_are_more_frequent(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g h " * 3) for i in range(2)], "doc_id long, text string")
    for row in recurrent_lm.score_texts(docs, docs, items=4, table_words=5).collect():
        assert (row.n_tokens, row.n_known, row.train_tokens) == (25, 25, 50)
        assert row.base_score == pytest.approx(24 * math.log10(7 / 60) + math.log10(3 / 60), abs=1e-6)


def test_item_probabilities_sum_to_one_and_state_is_carried():
    model = recurrent_lm.RecurrentModel(np.arange(1, 12)[::-1], hidden=5, class_size=4)
    states = np.random.default_rng(1).normal(size=(3, 5)).astype(np.float32)
    chances = sum(np.exp(model.outputs(states, np.full(3, i))) for i in range(11))
    assert chances == pytest.approx(np.ones(3), abs=1e-5)
    items, bounds = np.random.default_rng(2).integers(0, 11, 300), np.array([0, 7, 7 + 200, 300])
    whole = model.score(items, bounds, lane_count=3, steps=1000)
    assert model.score(items, bounds, lane_count=2, steps=5) == pytest.approx(whole, abs=1e-4)


def test_recurrent_gradients():
    rng = np.random.default_rng(5)
    model = recurrent_lm.RecurrentModel(np.arange(1, 12)[::-1], hidden=5, class_size=4)
    window, real, begins = rng.integers(0, 11, (6, 3)), np.ones((6, 3), bool), np.zeros((6, 3), bool)
    real[4:, 1], begins[0], begins[3, 2] = False, True, True
    state = np.zeros((3, 5), np.float32)

    def total():
        return model.outputs(model.forward(window, begins, state)[0][real], window[real]).sum(dtype=np.float64)

    slopes, _ = model.gradients(window, real, begins, state)
    used, gates = slopes["gates"]
    slopes["gates"] = np.zeros_like(model.weights["gates"])
    slopes["gates"][:, used] = gates
    assert slopes.keys() == model.weights.keys()
    for name, slope in slopes.items():
        for at in np.argsort(-np.abs(slope), axis=None)[:4].tolist():
            weights, kept = model.weights[name].reshape(-1), model.weights[name].flat[at]
            weights[at] = kept + 0.02
            up = total()
            weights[at] = kept - 0.02
            down = total()
            weights[at] = kept
            assert (up - down) / 0.04 == pytest.approx(slope.flat[at], rel=0.03, abs=2e-3), name


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == docs.columns, name
    assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, small_dir).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0
