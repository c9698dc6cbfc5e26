"""Merkle proofs against a plain tree over all leaves. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tagflow.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, path string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], row[4])))


def climb(nodes):
    """The root over `nodes`, and the siblings of each on the way."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf_at, k in enumerate(at):
            start = k // 8 * 8
            siblings[leaf_at] += [(nodes[start:k], nodes[k + 1 : start + 8])]
        nodes, at = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], siblings


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], leaf(row)))
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for tree in trees.values():
        tree.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    subs = [climb([digest for _, digest in trees[lang]]) for lang in langs]
    root, above = climb([sub for sub, _ in subs])
    found = []
    for k, lang in enumerate(langs):
        for (doc_id, digest), own in zip(trees[lang], subs[k][1]):
            proof = "".join(h for left, right in own + above[k] for h in left + right)
            found.append((doc_id, digest, subs[k][0], root, proof))
    return found


@pytest.mark.parametrize("sizes", [{}, {"en": 1}, {"en": 9}, {"en": 700, None: 8, "é": 64, "z": 1, "": 65, "a": 2, "b": 3, "c": 1, "d": 1, "e": 1}])
def test_proofs(spark, sizes):
    rows = [(i * 7 % 1009, None if i % 5 == 0 else "web", lang, i, f"Text {i} é", "x", "y") for lang, n in sizes.items() for i in range(n)]
    rows += [(None, None, "en", None, None, None, None), (3, "s", "en", 1, "", "x", "y"), (3, "s", "en", 1, "", "x", "y")] if len(sizes) > 1 else []
    docs = spark.createDataFrame(rows, COLUMNS)
    got = merkle.prove_documents(docs, F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))).collect()
    by = lambda r: tuple(map(repr, r))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got), key=by) == sorted(expected(rows) if rows else [], key=by)
    for r in got:
        assert r.verified == (r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 2 == 1 or r.leaf == leaf((3, "s", "en", 1, "")))
