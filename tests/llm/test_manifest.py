"""Merkle manifests against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stovetop.llm import merkle

GROUPS = {None: 1, "": 2, "b": 70, "a": 17, "é": 16, "z": 5, "B": 1}
FIELDS = ("doc_id", "source", "text", "root")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(leaves, fanout):
    """The root, and for each leaf the digests before and behind its ancestors, level by level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        runs = [leaves[i : i + fanout] for i in range(0, len(leaves), fanout)]
        for i, path in enumerate(paths):
            run, slot = runs[at[i] // fanout], at[i] % fanout
            path.append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            at[i] //= fanout
        leaves = [digest(*run) for run in runs]
    return leaves[0], paths


def rows():
    """Made-up rows: groups of many sizes, a null group, null and repeated texts and a column named like a result."""
    found = [(i * 10 + k, name, [None, "", "Text É", "text"][i % 4], "x") for k, (name, n) in enumerate(GROUPS.items()) for i in range(n)]
    return [*found, found[-1], (None, "b", "no id", None)]


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_roots_and_paths(spark, fanout):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string, root string")
    signed = merkle.manifest(docs.withColumn("leaf", merkle.leaf_digest(*map(F.col, FIELDS))), "source", "doc_id", "leaf", fanout)
    signed = signed.withColumn("folded", merkle.folded(F.col("leaf"), F.col("path"))).withColumn("proof", merkle.proof(F.col("path")))
    assert signed.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "path", "folded", "proof"]
    want, groups = [], {}
    for name in sorted(GROUPS, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows() if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0))
        groups[name] = own, *tree([leaf(r) for r in own], fanout)
    root, above = tree([g[1] for g in groups.values()], fanout)
    for (own, subroot, paths), up in zip(groups.values(), above, strict=True):
        for r, path in zip(own, paths, strict=True):
            want.append((leaf(r), subroot, root, root, "".join(a + b for a, b in path + up)))
    got = [(r.leaf, r.subroot, r.root, r.folded, r.proof) for r in signed.collect()]
    assert sorted(got) == sorted(want)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", f"Text {i}") for i in range(40)], "doc_id long, source string, text string")
    leaves = docs.withColumns({"leaf": merkle.leaf_digest(F.col("text")), "other": merkle.leaf_digest(F.lower("text"))})
    signed = merkle.manifest(leaves, "source", "doc_id", "leaf")
    assert signed.where(merkle.folded(F.col("other"), F.col("path")) == F.col("root")).count() == 0


def test_few_rows(spark):
    one = spark.createDataFrame([(1, "a", "ab" * 32)], "doc_id long, source string, leaf string")
    r = merkle.manifest(one, "source", "doc_id", "leaf").first()
    assert (r.subroot, r.root, r.path) == ("ab" * 32, "ab" * 32, [])
    assert merkle.manifest(one.limit(0), "source", "doc_id", "leaf").count() == 0
