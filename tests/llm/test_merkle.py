"""Manifests of documents against trees that are built one level at a time."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skytraffic.llm import merkle
from skytraffic.llm.queries import document_proofs


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    """All levels of a tree, from the leaves to its root."""
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, place):
    steps = []
    for level in tree[:-1]:
        run = place // 8 * 8
        steps.append(("".join(level[run:place]), "".join(level[place + 1:run + 8])))
        place //= 8
    return steps


def manifest(rows):
    """Subroot, root and witness per (tree, key, leaf)."""
    groups = {}
    for tree, key, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(tree, []).append((key, leaf))
    trees = [levels([leaf for _, leaf in own]) for own in groups.values()]
    top = levels([t[-1][0] for t in trees])
    found = []
    for number, (tree, own) in enumerate(groups.items()):
        for place, (key, leaf) in enumerate(own):
            steps = siblings(trees[number], place) + siblings(top, number)
            found.append((tree, key, leaf, trees[number][-1][0], top[-1][0], steps))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"a": 512, "b": 513, "é": 64, "": 1},
                                   {"big": 4200, None: 7, **{f"t{i}": 1 for i in range(9)}}])
def test_witnesses_match_whole_trees(spark, sizes):
    rows = [(tree, i // 2 if i % 50 == 1 else i, digest(f"{tree}{i // 3}"), "mine") for tree, n in sizes.items() for i in range(n)]
    rows[0] = (rows[0][0], None, *rows[0][2:])
    frame = spark.createDataFrame(rows, "tree string, key bigint, leaf string, root string").repartition(5)
    found = merkle.add_witnesses(frame, "leaf", tree="tree", order=["key"])
    assert found.columns == ["tree", "key", "leaf", "subroot", "root", "witness"]
    got = [(r.tree, r.key, r.leaf, r.subroot, r.root, [tuple(s) for s in r.witness]) for r in found.collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, manifest([r[:3] for r in rows])))


def test_changed_rows_lead_to_another_root(spark):
    rows = spark.range(700).select("id", F.lit("t").alias("t"), merkle.leaf_digest("id").alias("leaf"))
    found = merkle.add_witnesses(rows, "leaf", tree="t", order=["id"])
    assert found.where(merkle.root_of("leaf") == F.col("root")).count() == 700
    assert not found.where(merkle.root_of(merkle.leaf_digest(F.col("id") + 1)) == F.col("root")).count()
    assert merkle.add_witnesses(rows.limit(0), "leaf", tree="t", order=["id"]).collect() == []


def test_document_proofs(spark, data_root):
    folder = os.path.join(data_root, "odd")

    def leaf(*values):
        texts = [None if v is None else str(v) for v in values]
        return digest("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))

    import zlib
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows, checked = [], {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        own = leaf(r.doc_id, r.source, r.lang, r.n_chars, r.text)
        text = r.text and r.text.translate(str.maketrans(upper, upper.lower()))
        changed = r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        checked[own] = leaf(r.doc_id, r.source, r.lang, r.n_chars, text) if changed else own
        rows.append((r.lang, r.doc_id, own))
    want = []
    for _, key, own, subroot, root, steps in manifest(rows):
        folded = checked[own]
        for left, right in steps:
            folded = digest(left + folded + right)
        want.append((key, own, subroot, root, digest("".join(a + b for a, b in steps)), folded, folded == root))
    got = [tuple(r) for r in document_proofs(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
