"""SimHash trees, pivot lists, components and the adaptive scan against brute force."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from flowscope.llm import adaptive_scan, groups, pivot_dedup, simhash_trees
from flowscope.llm.vectors import sampled_vectors, unit_rows


def smallest_reachable(nodes, linked):
    """Component of each node by plain search."""
    found = {}
    for start in sorted(nodes):
        waiting = [] if start in found else [start]
        while waiting:
            x = waiting.pop()
            if x not in found:
                found[x] = start
                waiting += linked.get(x, [])
    return found


def test_components_of_chains_stars_and_rings(spark):
    rng = np.random.default_rng(3)
    chain = list(rng.permutation(60))
    links = list(zip(chain, chain[1:], strict=False)) + [(1000, 1000 + i) for i in range(1, 40)]
    links += [(300, 301), (301, 302), (302, 300), (500, 500), (300, 301)]
    links += [(int(a), int(b)) for a, b in rng.integers(2000, 2200, (150, 2))]
    linked = {}
    for a, b in links:
        linked.setdefault(int(a), []).append(int(b))
        linked.setdefault(int(b), []).append(int(a))
    want = {k: v for k, v in smallest_reachable(linked, linked).items() if any(x != k for x in linked[k])}
    frame = spark.createDataFrame([(int(a), int(b)) for a, b in links], "a long, b long")
    assert {r.a: r.component for r in groups.components(frame).collect()} == want
    assert groups.components(frame.limit(0)).count() == 0


def plain_fingerprint(text, size=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(5)
    words = ["thon", "er", "Inge", "ÉTÉ", "re", "st,", "wh", "nd.", "ouble", " x"]
    rows = [None, "", " \n", "one", "One two", "a b c", "A  b\tC", "d\x0be\x0cf g"]
    for _ in range(25):
        base = list(rng.choice(words, 300))
        for edit in range(5):
            changed = base.copy()
            if edit > 1:
                changed[int(rng.integers(300))] = "other"
            rows.append(" ".join(changed))
    rows.append(" ".join(rng.choice(words, 200_000)))  # a very long text takes several blocks of shingles
    return rows


@pytest.mark.parametrize("tree_size", [4096, 7])
def test_simhash_components_equal_brute_force(spark, texts, tree_size):
    docs = spark.createDataFrame([(i + 10, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash_trees.near_duplicates(docs, tree_size=tree_size).collect()}
    want = {i + 10: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint % (1 << 64) for k, r in rows.items()} == want
    linked = {a: [b for b in want if (want[a] ^ want[b]).bit_count() <= 2] for a in want}
    assert {k: r.component_id for k, r in rows.items()} == smallest_reachable(want, linked)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "en"), (2, "a b c d", "en"), (2, "a b c d", "en"), (9, "x y z w", None), (None, "p q r s", "en"), (None, None, "en")]
    rows += [(9, "k l m n o", "en"), (None, "a b c d", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = simhash_trees.one_of_each(docs)
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), str(r.text)) for r in kept.collect())
    assert found == [("2", "a b c d"), ("9", "k l m n o"), ("9", "x y z w"), ("None", "None"), ("None", "p q r s")]
    assert simhash_trees.one_of_each(docs.limit(0)).count() == 0


def test_distance_tree_finds_all_within_radius():
    rng = np.random.default_rng(1)
    values = list({int(x) ^ (1 << int(b)) for x in rng.integers(0, 1 << 62, 40) for b in rng.integers(0, 62, 20)})
    tree = simhash_trees.DistanceTree(values)
    for value in values[:100]:
        assert sorted(tree.within(value, 2)) == sorted(v for v in values if (v ^ value).bit_count() <= 2)


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors made up for the test: loose groups around the limit, copies, and rows that cannot be compared."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 32))
    rows = [(i, (centres[i % 60] + 0.17 * rng.normal(size=32)).astype("f4").tolist(), i % 60 % 3) for i in range(600)]
    rows += [(1000 + i, rows[i % 4][1], rows[i % 4][2]) for i in range(200)]
    odd = [None, [0.0] * 32, [1.0, None] * 16, [float("nan")] * 32, [float("inf")] + [0.0] * 31, [], [1.0, 2.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, [1.0, 2.0], 1)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)


def cosines(rows):
    good = [r for r in rows if r[1] and len(r[1]) == 32 and None not in r[1] and 0 < np.linalg.norm(r[1]) < np.inf]
    held = np.array([r[1] for r in good], np.float64)
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    return good, held @ held.T


@pytest.mark.parametrize("block_rows", [2048, 20])
def test_pivot_lists_find_links_and_components(vectors, block_rows):
    rows, frame = vectors
    got = {r.vec_id: r for r in pivot_dedup.linked_vectors(frame, pivots=64, block_rows=block_rows).collect()}
    good, near = cosines(rows)
    good = [(r[0], r[2]) for r in good]
    linked = {
        a: [b for j, (b, other) in enumerate(good) if b != a and label is not None and other == label and near[i, j] >= 0.93]
        for i, (a, label) in enumerate(good)
    }
    linked |= {2006: [3001], 3001: [2006]}
    found, all_links = sum(r.n_links for r in got.values()), sum(map(len, linked.values()))
    assert len(got) == len(rows)
    assert all(got[k].n_links <= len(linked.get(k, [])) for k in got)
    assert found >= 0.97 * all_links
    want = smallest_reachable([r[0] for r in rows], linked)
    assert np.mean([got[k].component_id == want[k] for k in got]) > 0.97
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_pivot_lists_find_links_in_a_group_of_a_third(spark):
    rng = np.random.default_rng(11)
    held = rng.normal(size=(1500, 64))
    held[::3] = rng.normal(size=64) + 0.22 * held[::3]
    held = held.astype("f4").astype(np.float64)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(held)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in pivot_dedup.linked_vectors(frame).collect()}
    held /= np.linalg.norm(held, axis=1, keepdims=True)
    links = (held @ held.T >= 0.93).sum(axis=1) - 1
    assert links.sum() > 100_000
    assert sum(r.n_links for r in got.values()) >= 0.99 * links.sum()
    assert all(got[i].n_links <= n for i, n in enumerate(links))


def test_adaptive_scan_finds_the_nearest(vectors):
    rows, frame = vectors
    queries = frame.where("vec_id % 20 = 0")
    found = {}
    for r in adaptive_scan.nearest_vectors(frame, queries, list_rows=50, block_rows=64).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    good, near = cosines(rows)
    hits = total = 0
    for i, row in enumerate(good):
        if row[0] % 20 == 0:
            best = sorted((-near[i, j], other[0]) for j, other in enumerate(good) if j != i)[:5]
            got = found[row[0]]
            assert sorted(got) == [1, 2, 3, 4, 5]
            scores = [got[k][1] for k in sorted(got)]
            assert scores == sorted(scores, reverse=True)
            hits += sum(s >= -best[-1][0] - 1e-9 for s in scores)
            total += 5
    assert hits >= 0.95 * total
    few = frame.where("vec_id < 3")
    assert adaptive_scan.nearest_vectors(few, few).count() == 6
    assert adaptive_scan.nearest_vectors(few.limit(0), few.limit(0)).count() == 0


def test_adaptive_scan_never_broadcasts_vectors(vectors, spark):
    _, frame = vectors
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = adaptive_scan.nearest_vectors(frame, frame.where("vec_id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)
    assert plan.count("BuildRight") >= 2
    assert "BuildLeft" not in plan


def test_sample_has_the_rows_with_the_smallest_hashes(spark):
    rows = [([float(i), 1.0] if i % 5 else [1.0, float(i), 2.0],) for i in range(300)] + [([7.0, 1.0],)] * 200
    frame = spark.createDataFrame(rows, "v array<float>").repartition(4)
    for count in (1, 40, 250, 1000):
        want = [r.v for r in frame.orderBy(F.xxhash64("v"), "v").limit(count).collect()]
        got = sampled_vectors(frame, "v", count)
        assert sum(map(len, got.values())) == len(want)
        for width, found in got.items():
            np.testing.assert_array_equal(found, unit_rows(np.array([v for v in want if len(v) == width])))


def test_repeated_rows_do_not_push_out_neighbours(spark):
    rng = np.random.default_rng(13)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 16)).astype("f4"))]
    schema = "vec_id long, embedding array<float>"
    plain, repeated = (spark.createDataFrame(r, schema).coalesce(1) for r in (rows, rows[:2] * 7 + rows))
    want = adaptive_scan.nearest_vectors(plain, plain.where("vec_id < 6"), doubt=20.0).collect()
    got = adaptive_scan.nearest_vectors(repeated, repeated.where("vec_id < 6"), doubt=20.0).collect()
    assert len(got) == 30
    assert {(r.query_id, r.rank): r.vec_id for r in got} == {(r.query_id, r.rank): r.vec_id for r in want}
    several = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 3.0])], schema)
    found = adaptive_scan.nearest_vectors(several, several.where("vec_id = 1"), wanted=2).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 3)) for r in found] == [(2, 0.707), (3, 0.316)]


@pytest.mark.parametrize("block_rows", [2048, 100])
def test_pivot_lists_find_links_among_vectors_that_lean_one_way(spark, block_rows):
    rng = np.random.default_rng(5)
    held = unit_rows(2 * unit_rows(rng.normal(size=(1, 64))) + unit_rows(rng.normal(size=(3000, 64))))
    held[:600] = unit_rows(held[600:1200] + 0.33 * unit_rows(rng.normal(size=(600, 64))))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(held)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in pivot_dedup.linked_vectors(frame, block_rows=block_rows).collect()}
    near = held @ held.T
    want = (near >= 0.93).sum(axis=1) - 1
    assert near.mean() > 0.78 and want.sum() > 1000
    assert all(got[i] <= n for i, n in enumerate(want))
    assert sum(got.values()) >= 0.97 * want.sum()


def test_pivot_candidates_are_a_shrinking_share_of_all_pairs():
    rng = np.random.default_rng(6)
    held = unit_rows(2 * unit_rows(rng.normal(size=(1, 128))) + unit_rows(rng.normal(size=(9000, 128))))
    shares = []
    for pivots in (512, 1024):
        orders = pivot_dedup.fitted_index(held[: 4 * pivots], pivots, 0.93).describe(held[-2000:])
        marks = np.zeros((2000, pivots), np.float32)
        np.put_along_axis(marks, orders, 1, 1)
        shares.append(((marks @ marks.T) >= 2).mean())
    assert shares[0] < 0.15 and shares[1] < 0.6 * shares[0]
