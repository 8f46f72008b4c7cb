"""Score texts with a gated recurrent language model over words, in numpy.

Words are counted over the whole training corpus. The most frequent ones are the model's items; all others
share one item, within which a word's probability follows its count, so that every text has a probability. Items
are cut into classes by frequency: the output layer first chooses a class, then an item in it. The output biases start from
the corpus counts; training adds what the recurrent state knows.

Each task trains on its own share of documents by back-propagation through windows of steps, and
the tasks' weights are averaged. Documents are laid end to end in lanes that advance together, and
the state is carried from window to window until its document ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.text import lowered_words, text_slices, whole_texts
from flowscope.session import scratch_path

END = ""
"""Stands for a text's end among the words; no word is empty."""
SLICE_BYTES = 6 << 20


def lanes(bounds: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal documents to lanes of similar length: positions of tokens by lane and step, -1 at the ends.

    Also marks the steps at which a document begins.
    """
    sizes = np.diff(bounds)
    count = max(1, min(count, len(sizes)))
    loads, members = np.zeros(count, np.int64), [[] for _ in range(count)]
    for doc in np.argsort(-sizes, kind="stable").tolist():
        lane = int(loads.argmin())
        loads[lane] += sizes[doc]
        members[lane].append(doc)
    places = np.full((count, int(loads.max(initial=0))), -1, np.int64)
    begins = np.zeros(places.shape, bool)
    for lane, docs in enumerate(members):
        at = 0
        for doc in docs:
            begins[lane, at] = True
            places[lane, at : at + sizes[doc]] = np.arange(bounds[doc], bounds[doc + 1])
            at += sizes[doc]
    return places, begins


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def exponentials(logits: np.ndarray) -> np.ndarray:
    """Take exponentials of logits (choices, rows) in place, scaled to 1 at most; returns the logarithm of their unscaled sums."""
    largest = logits.max(axis=0)
    logits -= largest
    np.exp(logits, out=logits)
    return largest + np.log(logits.sum(axis=0))


class RecurrentModel:
    """A gated recurrent network with a class-factored softmax over items.

    The first axis of ``gates`` and ``back`` stands for the update gate, the reset gate and the new state.
    """

    def __init__(self, counts: np.ndarray, hidden: int = 16, class_size: int = 160, seed: int = 3):
        rng, items = np.random.default_rng(seed), len(counts)
        # Classes hold similar sums of square roots of counts: few items where these are frequent, ``class_size`` on average.
        roots = np.sqrt(counts + 0.5)
        place = (np.cumsum(roots) - roots / 2) / roots.sum() * (items / class_size)
        # An item that is more frequent than the one before it, such as the one for all other words, begins a class.
        starts = np.flatnonzero((np.diff(np.floor(place), prepend=-1) > 0) | (np.diff(counts, prepend=counts[0]) > 0))
        self.edges = np.append(starts, items)
        self.class_of = np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))
        shares = np.log((counts + 0.5) / (counts + 0.5).sum())
        totals = np.log(np.add.reduceat(np.exp(shares), self.edges[:-1]))
        weights = {
            "gates": rng.normal(0, 0.5, (3, items, hidden)), "back": rng.normal(0, hidden**-0.5, (3, hidden, hidden)),
            "classes": rng.normal(0, 0.01, (len(totals), hidden)), "class_bias": totals,
            "items": rng.normal(0, 0.01, (items, hidden)), "item_bias": shares - totals[self.class_of],
        }
        self.weights = {k: v.astype(np.float32) for k, v in weights.items()}

    def forward(self, items: np.ndarray, begins: np.ndarray, state: np.ndarray, kept: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States before each step of a window (steps, lanes), and the last state.

        What the backward pass needs is added to ``kept``.
        """
        gates, back = self.weights["gates"], self.weights["back"]
        before = np.empty((*items.shape, state.shape[1]), np.float32)
        for step in range(len(items)):
            before[step] = state
            before[step][begins[step]] = 0
            turned = before[step] @ back
            into = gates.take(items[step], axis=1)
            into[:2] += turned[:2]
            keep, reset = sigmoid(into[:2])
            new = into[2]
            new += reset * turned[2]
            np.tanh(new, out=new)
            if kept is not None:
                kept.append((keep, reset, new, turned[2]))
            state = before[step] - new
            state *= keep
            state += new
        return before, state

    def outputs(self, states: np.ndarray, items: np.ndarray, slopes: dict | None = None) -> np.ndarray:
        """Natural log-probability of each item after each state; with ``slopes``, also gradients of their sum."""
        w = self.weights
        # Rows of one class stand together.
        order = np.argsort(self.class_of[items].astype(np.int16), kind="stable")
        states, items = states[order], items[order]
        classes, rows = self.class_of[items], np.arange(len(items))
        chances = w["classes"] @ states.T + w["class_bias"][:, None]
        logs = chances[classes, rows]
        logs -= exponentials(chances)
        if slopes is not None:
            error = chances / -chances.sum(axis=0)
            error[classes, rows] += 1
            slopes["classes"], slopes["class_bias"] = error @ states, error.sum(axis=1)
            into_states = error.T @ w["classes"]
            slopes["items"], slopes["item_bias"] = np.zeros_like(w["items"]), np.zeros_like(w["item_bias"])
        ends = np.searchsorted(classes, np.arange(len(self.edges)))
        # The only item of a class is certain within it.
        for number in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.edges) > 1)):
            own, span = slice(ends[number], ends[number + 1]), slice(self.edges[number], self.edges[number + 1])
            chances = w["items"][span] @ states[own].T + w["item_bias"][span, None]
            picks = items[own] - self.edges[number], rows[: ends[number + 1] - ends[number]]
            logs[own] += chances[picks]
            logs[own] -= exponentials(chances)
            if slopes is not None:
                error = chances / -chances.sum(axis=0)
                error[picks] += 1
                slopes["items"][span], slopes["item_bias"][span] = error @ states[own], error.sum(axis=1)
                into_states[own] += error.T @ w["items"][span]
        found = np.empty_like(logs)
        found[order] = logs
        if slopes is not None:
            slopes["states"] = np.empty_like(into_states)
            slopes["states"][order] = into_states
        return found

    def score(self, items: np.ndarray, bounds: np.ndarray, lane_count: int = 512, steps: int = 16, rows: int = 8192) -> np.ndarray:
        """Natural log-probability of each item, its document read from its start.

        The output layer works on ``rows`` states or more at once, whatever the number of lanes.
        """
        places, begins = lanes(bounds, lane_count)
        found, state = np.zeros(len(items)), np.zeros((len(places), self.weights["back"].shape[1]), np.float32)
        running, waiting, held = np.arange(len(places)), [], 0
        for at in range(0, places.shape[1], steps):
            # Lanes that have ended leave; the longest documents go on alone.
            going = places[running, at] >= 0
            if not going.all():
                running, state = running[going], state[going]
            part = places[running, at : at + steps].T
            real = part >= 0
            before, state = self.forward(np.where(real, items[part], 0), begins[running, at : at + steps].T, state)
            waiting.append((part[real], before[real]))
            held += len(waiting[-1][0])
            if held >= rows or at + steps >= places.shape[1]:
                where, states = map(np.concatenate, zip(*waiting, strict=True))
                found[where] = self.outputs(states, items[where])
                waiting, held = [], 0
        return found

    def train(self, items: np.ndarray, bounds: np.ndarray, lane_count: int = 128, steps: int = 16, rate: float = 0.3) -> None:
        """One pass of truncated back-propagation with a rate per weight that falls with its past slopes.

        The state is carried through half a lane's length at least; where a longer document is cut, it starts anew,
        so that no lane outlasts the others.
        """
        length = max(steps, len(items) // (2 * lane_count))
        cuts = [np.arange(a, b, length) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        places, begins = lanes(np.append(np.concatenate(cuts), bounds[-1]), lane_count)
        past = {k: np.full_like(v, 1e-2) for k, v in self.weights.items()}
        state = np.zeros((len(places), self.weights["back"].shape[1]), np.float32)
        for at in range(0, places.shape[1], steps):
            part = places[:, at : at + steps].T
            slopes, state = self.gradients(np.where(part < 0, 0, items[part]), part >= 0, begins[:, at : at + steps].T, state)
            used, gates = slopes.pop("gates")
            for name, slope in slopes.items():
                np.clip(slope, -5, 5, out=slope)
                past[name] += slope * slope
                self.weights[name] += np.float32(rate) * slope / np.sqrt(past[name])
            past["gates"][:, used] += gates * gates
            self.weights["gates"][:, used] += np.float32(rate) * gates / np.sqrt(past["gates"][:, used])

    def gradients(self, window: np.ndarray, real: np.ndarray, begins: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the log-probability of a window's ``real`` items (steps, lanes), and the last state.

        Those of ``gates`` are a pair: the items that occur, and their gradients.
        """
        back, kept, slopes = self.weights["back"], [], {}
        before, last = self.forward(window, begins, state, kept)
        self.outputs(before[real], window[real], slopes)
        into_before = np.zeros_like(before)
        into_before[real] = slopes.pop("states")
        keep, reset, new, turned = (np.stack(part) for part in zip(*kept, strict=True))
        # How much of a step's gradient reaches each gate; only the gradient itself has to be followed step by step.
        shares = np.stack([(before - new) * keep * (1 - keep), turned * reset * (1 - reset), 1 - new * new], axis=1)
        shares[:, 2] *= 1 - keep
        shares[:, 1] *= shares[:, 2]
        into_gates = np.empty_like(shares)
        into_turned = np.empty_like(shares)
        turning, carried = back.transpose(0, 2, 1).copy(), ~begins[..., None]
        later = np.zeros_like(last)
        for step in range(len(window) - 1, -1, -1):
            np.multiply(shares[step], later, out=into_gates[step])
            into_turned[step] = into_gates[step]
            into_turned[step, 2] *= reset[step]
            later *= keep[step]
            later += np.matmul(into_turned[step], turning).sum(axis=0)
            later += into_before[step]
            later *= carried[step]
        hidden = last.shape[1]
        slopes["back"] = before.reshape(-1, hidden).T @ into_turned.transpose(1, 0, 2, 3).reshape(3, -1, hidden)
        into_gates = into_gates.transpose(1, 0, 2, 3)
        found = window[real]
        order = np.argsort(found, kind="stable")
        used, starts = np.unique(found[order], return_index=True)
        slopes["gates"] = used, np.add.reduceat(into_gates[:, real][:, order], starts, axis=1)
        return slopes, last


class WordTable:
    """The most frequent words of the corpus with their counts, and totals over all words."""

    def __init__(self, words: list[str], counts: np.ndarray, total: int, distinct: int, items: int):
        self.words, self.counts, self.total, self.distinct = pa.array(words, pa.string()), counts, total, distinct
        self.items = min(items, len(words))
        self.other_total = total - int(counts[: self.items].sum())
        self.other_distinct = distinct - self.items

    def item_counts(self) -> np.ndarray:
        return np.append(self.counts[: self.items], self.other_total)

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """For each token, a text's end included: its place in the table or -1, and its word's number.

        Also the distinct words, and the bounds of each text's tokens.
        """
        words, bounds = lowered_words(texts)
        coded = words.dictionary_encode()
        known = pc.fill_null(pc.index_in(coded.dictionary, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        end = pc.index_in(pa.array([END]), value_set=self.words)[0].as_py()
        numbers = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds[1:], len(known))
        known = np.append(known, -1 if end is None else end).astype(np.int64)
        return known[numbers], numbers, coded.dictionary, bounds + np.arange(len(bounds))

    def as_items(self, places: np.ndarray) -> np.ndarray:
        return np.where((places < 0) | (places >= self.items), self.items, places)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs`` (text), and each text's end under an empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=2 * SLICE_BYTES):
            found = lowered_words(whole_texts(batch))[0].value_counts()
            words = pa.concat_arrays([found.field("values"), pa.array([END])])
            yield pa.RecordBatch.from_arrays([words, pa.concat_arrays([found.field("counts"), pa.array([batch.num_rows])])], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """All words above a count that up to ``limit`` words reach, found from a histogram of eighths of powers of two, and the end."""
    step = F.floor(F.log2("n") * 8)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    lowest, words = 1 << 10, 0
    for row in steps:
        words += row["count"]
        if words > limit:
            break
        lowest = row["step"]
    return counts.where((step >= lowest) | (F.col("word") == END))


def trained_model(docs: DataFrame, table: WordTable, rounds: int, train_part: int) -> RecurrentModel:
    """Average the weights of all tasks after each round; a round reads one in ``train_part`` documents."""
    model, context = RecurrentModel(table.item_counts()), docs.sparkSession.sparkContext
    part = F.pmod(F.xxhash64("text"), F.lit(train_part))
    for number in range(rounds):
        shared = context.broadcast((table, model))

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            table, model = shared.value
            tokens = 0
            for batch in text_slices(batches, limit=SLICE_BYTES):
                places, _, _, bounds = table.places(whole_texts(batch))
                model.train(table.as_items(places), bounds)
                tokens += len(places)
            if tokens:
                flat = np.concatenate([v.ravel() for v in model.weights.values()])
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()), pa.array([tokens])], ["weights", "tokens"])

        rows = docs.select("text").where(part == number).mapInArrow(train, "weights binary, tokens long")
        sums = rows.rdd.map(lambda r: (np.frombuffer(r.weights, np.float32) * np.float64(r.tokens), r.tokens))

        def add(a: tuple, b: tuple) -> tuple:
            return a[0] + b[0], a[1] + b[1]

        # With four levels, the driver merges the fourth root of the number of tasks.
        flat, tokens = sums.treeAggregate((0.0, 0), add, add, depth=4)
        at = 0
        for name, weights in model.weights.items() if tokens else ():
            model.weights[name] = (flat[at : at + weights.size] / tokens).astype(np.float32).reshape(weights.shape)
            at += weights.size
    return model


def score_texts(
    docs: DataFrame, training: DataFrame, items: int = 4000, table_words: int = 200_000, rounds: int = 2, train_part: int = 2
) -> DataFrame:
    """Log10 probabilities of each whole text of ``docs`` (doc_id, text) under a model of ``training`` (text).

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (each token by its count plus one) and score (the
    recurrent model). A null text is empty and has one token, its end. Repeated rows and null ids are
    scored like others. The ``table_words`` most frequent words are broadcast with their counts; the counts of all others
    are joined. ``items`` of them are told apart by the model. Each of the ``rounds`` of training reads another one of ``train_part``
    parts of the documents: with equal numbers, all of them once. Without training rows all scores are those of unseen words.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "word-model")
    count_words(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    top = most_frequent(counts, table_words).toPandas().sort_values(["n", "word"], ascending=[False, True])
    table = WordTable(top["word"].tolist(), top["n"].to_numpy(np.int64), totals["total"] or 0, totals["distinct"], items)
    shared = spark.sparkContext.broadcast((table, trained_model(training, table, rounds, train_part)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model = shared.value
        weights = np.append(np.log10(table.counts + 1.0), 0.0)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            places, numbers, words, bounds = table.places(whole_texts(batch))
            chosen = table.as_items(places)
            logs = model.score(chosen, bounds) / np.log(10)
            other = chosen == table.items
            logs += other * (weights[places] - np.log10(table.other_total + table.other_distinct + 1))
            rare = np.flatnonzero((places < 0) & (numbers < len(words)))
            owners = np.searchsorted(bounds, rare, side="right") - 1
            pairs, n = np.unique(owners * (len(words) + 1) + numbers[rare], return_counts=True)
            ends = pa.array(np.searchsorted(pairs // (len(words) + 1), np.arange(batch.num_rows + 1)).astype(np.int32))
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (weights[places], (places >= 0).astype(np.int64), logs)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, sums),
                    pa.ListArray.from_arrays(ends, words.take(pa.array(pairs % (len(words) + 1)))),
                    pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int64))),
                ],
                ["doc_id", "n_tokens", "counted", "n_known", "score", "words", "times"],
            )

    schema = "doc_id long, n_tokens long, counted double, n_known long, score double, words array<string>, times array<long>"
    scored = docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    # A word that was never counted adds nothing: the logarithm of its count plus one is 0.
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("rare")).select("row", F.col("rare.words").alias("word"), "rare.times")
    added = rare.join(counts, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"), F.sum("times").alias("more_known")
    )
    more = F.coalesce("more", F.lit(0.0))
    unseen = F.log10(F.lit(float(table.total + table.distinct + 1)))
    return scored.drop("words", "times").join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(table.total).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * unseen).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
