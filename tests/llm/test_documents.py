"""Mixing, near-copies, repetition and the quality model. All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tagflow.llm import mixing, near_copies, quality_model, repetition

rng = random.Random(5)
VOCABULARY = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(3000)]


def text(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def test_mix(spark):
    rows = [(i, s, i % 50) for s, n in (("a", 500), ("b", 60), ("c", 300), (None, 5)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    once, again = (sorted(map(tuple, mixing.mix_sources(docs, F.col("size")).collect()), key=repr) for _ in range(2))
    assert once == again and len(once) == len(rows)
    total = sum(n for *_, n in rows)
    targets = {}
    for _, source, size, source_size, target, taken in once:
        t = targets.setdefault(source, [source_size, target, 0])
        t[2] += taken
        assert 0 <= taken <= 3 * size
    assert abs(sum(t[1] for t in targets.values()) - total) < 1e-6
    assert all(t[2] == round(t[1]) and t[1] <= 3 * t[0] + 1e-6 for t in targets.values())
    assert targets["b"][1] == 3 * targets["b"][0] and abs(targets["c"][1] - 3 * targets["a"][1]) < 1e-6
    assert mixing.mix_sources(docs.limit(0), F.col("size")).count() == 0


def test_near_copies(documents):
    base = [text(200) for _ in range(40)]
    changed = lambda t: " ".join(w if k != 90 else "changed" for k, w in enumerate(t.split()))
    rows = list(enumerate(base)) + [(100 + k, changed(t)) for k, t in enumerate(base)] + [(200 + k, base[0]) for k in range(30)]
    rows += [(300, None), (301, ""), (302, "two words"), (303, "two  words"), (None, base[0]), (0, base[0])]
    got = {r.doc_id: r.class_id for r in near_copies.group_near_copies(documents(rows)).collect()}
    want = {i: i for i, _ in rows} | {100 + k: k for k in range(40)} | {200 + k: 0 for k in range(30)} | {303: 302}
    assert got == want
    assert near_copies.group_near_copies(documents([])).count() == 0


def test_copies_that_differ_in_different_places(documents):
    """Each copy is near the original only: about 0.86 similar to it, and 0.73 to other copies."""
    original = text(200).split()
    rows = [(5000, " ".join(original))]
    for k in range(1000):
        places = {(7 * k + p * 61 + k // 200) % 190 + 5 for p in range(3)}
        rows.append((k, " ".join(f"new{k}x{i}" if i in places else w for i, w in enumerate(original))))
    assert {r.class_id for r in near_copies.group_near_copies(documents(rows)).collect()} == {0}


def test_near_copies_by_brute_force(documents, monkeypatch):
    """Groups of a family of texts at all distances agree with the similarity of every pair; blocks are small here."""
    monkeypatch.setattr(near_copies, "BLOCK", 2000)
    families = [text(120).split() for _ in range(4)]
    rows = []
    for i in range(160):
        words = list(families[i % 4])
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = f"w{i}"
        rows.append((i, " ".join(words)))
    docs = documents(rows)
    weights = near_copies.shingle_weights(docs)
    own, root = {}, {i: i for i, _ in rows}
    for i, t in rows:
        found = near_copies.shingles(pa.RecordBatch.from_pydict({"text": [t]}))
        own[i] = {h: c * weights[int(h) >> 48] for h, c in zip(found[1].tolist(), found[2])}
    close = []
    for i in own:
        for j in range(i):
            shared = sum(min(w, own[j].get(h, 0)) for h, w in own[i].items())
            near = shared / (sum(own[i].values()) + sum(own[j].values()) - shared)
            close.append(near)
            if near >= 0.8 and root[i] != root[j]:
                root = {k: min(root[i], root[j]) if r in (root[i], root[j]) else r for k, r in root.items()}
    assert sum(x >= 0.8 for x in close) > 50 and len(set(root.values())) > 4
    assert {r.doc_id: r.class_id for r in near_copies.group_near_copies(docs).collect()} == root


def test_regular_texts_differ(documents):
    """Sequences that agree in a plain polynomial hash although they differ in every place."""
    ones = [bin(i).count("1") % 2 for i in range(4096)]
    pairs = [("".join("ab"[x ^ flip] for x in ones) for flip in (0, 1)), (" ".join(("yes", "no")[x ^ flip] for x in ones) for flip in (0, 1))]
    for one, two in pairs:
        rows, found, _, whole = near_copies.shingles(pa.RecordBatch.from_pydict({"text": [one, two]}))
        assert whole[0] != whole[1]
    one, two = ("".join("ab"[x ^ flip] for x in ones) for flip in (0, 1))
    got = repetition.measure_repetition(documents([(1, f"{one}\n{two}"), (2, f"{one}\n{one}")])).collect()
    assert {r.doc_id: r.n_dup_lines for r in got} == {1: 0, 2: 1}


def test_longest_repeats():
    for _ in range(30):
        docs = [[rng.randint(1, 4) for _ in range(rng.randint(0, 40))] for _ in range(6)] + [[1] * 33]
        first = np.concatenate(([0], np.cumsum([len(d) for d in docs])))
        got = repetition.longest_repeats(np.array([x for d in docs for x in d], np.uint64), first).tolist()
        common = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert got == [max([0, *(common(d[i:], d[j:]) for j in range(len(d)) if j != i)]) for d in docs for i in range(len(d))]


def test_repetition_rules(documents):
    fresh, line = text(120), text(20)
    rows = [(1, fresh), (2, " ".join([line] * 8)), (3, None), (4, ""), (5, "a\na\n\n \na b"), (6, fresh + "\n" + text(60) + "\n" + fresh)]
    got = {r.doc_id: r for r in repetition.measure_repetition(documents(rows)).collect()}
    assert {i: r.kept for i, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    assert (got[5].n_words, got[5].n_dup_lines, got[3].n_words) == (4, 1, 0)
    assert not got[1].n_covered and got[6].n_longest == 120 and not repetition.measure_repetition(documents([])).count()


def test_quality_model(spark, data_root):
    data = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    held = F.xxhash64("doc_id", F.lit(1)) % 4 == 0
    weights = quality_model.fit(docs, labels.where(~held))
    judged = quality_model.score_documents(docs, weights).join(labels.where(held), "doc_id")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    caught, wronged = judged.agg(F.avg(F.when(bad, F.col("rejected").cast("int"))), F.avg(F.when(~bad, F.col("rejected").cast("int")))).first()
    assert caught > 0.9 and wronged < 0.02
    assert not quality_model.fit(docs.limit(0), labels).any()
