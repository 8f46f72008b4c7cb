"""Merkle manifests against a tree that is built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from flowscope.llm import merkle

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in FIELDS)])


def plain_tree(nodes):
    """The root, and for each leaf its siblings from the leaf up."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for m in members[i]:
                siblings[m].append(nodes[i + 1])
            for m in members[i + 1]:
                siblings[m].append(nodes[i])
        members = [sum(members[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("count", [1, 2, 5, 8, 9, 17, 33])
def test_growing_tree(count):
    leaves = [digest(str(i)) for i in range(count)]
    root, siblings = plain_tree(leaves)
    tree = merkle.GrowingTree(count, 6)
    for leaf in leaves:
        tree.append(leaf)
    assert tree.close() == root
    for i, leaf in enumerate(leaves):
        witness = tree.steps[i, : tree.open[0][0]].tobytes()
        assert merkle.fold(leaf, witness) == root
        assert merkle.siblings_digest(witness) == digest(*siblings[i])


@pytest.mark.parametrize("levels", [3, 12])
def test_manifest_matches_a_plain_tree(spark, levels):
    # Made up: null and repeated ids, equal rows, a null group, scripts, a long text, and clashing column names.
    rows = [(i, "en", f"text {i}", 1) for i in range(37)] + [(i, "de", "é" * i, 2) for i in range(5)]
    rows += [(None, "en", "x", 3), (3, "en", "other", 4), (3, "en", "text 3", 1), (70, None, None, 5), (71, "zh", "好" * 5000, 6)]
    data = spark.createDataFrame(rows, "doc_id long, lang string, text string, place int").repartition(4)
    records = data.withColumn("leaf", merkle.record_digest(*FIELDS)).withColumnRenamed("place", "size")
    presented = F.when(F.col("doc_id") == 7, F.lit("00" * 32)).otherwise(F.col("leaf"))
    manifest = merkle.dataset_manifest(records.withColumn("presented", presented), "lang", ["doc_id"], levels=levels)
    got = merkle.verified(manifest, "presented").collect()

    groups = {}
    for row in data.collect():
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf_of(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    want = [
        (leaf, trees[g][0], root, digest(*siblings, *top))
        for g, top in zip(order, tops, strict=True)
        for (*_, leaf), siblings in zip(sorted(groups[g]), trees[g][1], strict=True)
    ]
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == sorted(want)
    assert all(r.verified == (r.doc_id != 7) and r.verified == (r.folded_root == root) for r in got)
    assert sorted(r["size"] for r in got) == sorted(r[3] for r in rows)


def test_no_records_give_no_manifest(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.verified(merkle.dataset_manifest(empty, "lang", ["doc_id"]), "leaf").count() == 0
