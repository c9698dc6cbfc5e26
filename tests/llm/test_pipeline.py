"""All stages of the pipeline on small tables with odd rows. All texts are made up for the tests."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline

rng = random.Random(11)
VOCABULARY = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(2000)]


def text(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def run(spark, folder, rows):
    # The columns stand in another order than usual, and three are named as columns of the operators.
    schema = "size string, text string, lang string, kept int, source string, n_chars long, rejected string, doc_id long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        found = spark.read.parquet(f"{folder}/{name}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert found.columns == docs.columns
        docs = found
        seen.append(found.collect())
    return seen


def test_stages(spark, tmp_dir):
    texts = [text(150) for _ in range(30)]
    shared = text(60)
    row = lambda i, t, source="web": (f"size {i}", t, "en", i, source, len(t or ""), "no", i)
    rows = [row(i, t) for i, t in enumerate(texts)] + [row(100, texts[0]), row(100, texts[0]), row(101, texts[1] + " more")]
    rows += [row(200, f"{text(80)} {shared} {text(80)}"), row(201, f"{text(80)} {shared} {text(80)}"), row(300, None), row(301, "", None), (None,) * 8]
    fit, once, cut, mixed, encoded = run(spark, tmp_dir, rows)
    assert len(fit) == len(rows)
    ids = {r.doc_id for r in once}
    assert not ids & {100, 101} and set(range(30)) | {200, 201, None} <= ids
    by = {r.doc_id: r for r in cut}
    assert shared in by[200].text and shared not in by[201].text and by[201].n_chars == len(by[201].text)
    assert all(r.size == f"size {r.doc_id}" and r.kept == r.doc_id and r.rejected == "no" for r in mixed if r.doc_id is not None)
    assert len(encoded) == len(mixed) and all(r.n_tokens == len(r.ids) for r in encoded)


def test_empty(spark, tmp_dir):
    assert run(spark, tmp_dir, []) == [[]] * 5


@pytest.mark.parametrize("stage", ["quality_classifier", "near_dedup", "suffix_dedup", "encode"])
def test_long_texts_come_in_small_batches(spark, tmp_dir, stage):
    """Python workers get long texts a few at a time, whatever stage a session begins with."""
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.createDataFrame([(1, "a b", 3)], "doc_id long, text string, n_chars long")
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    try:
        dict(corpus_pipeline.STAGES)[stage](spark, docs, tmp_dir)
        texts = spark.range(0, 24, 1, 1).selectExpr("repeat('x', 1000000) as text")
        sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long").collect()
    finally:
        spark.conf.set(key, before)
    assert sum(r.n for r in sizes) >= 24_000_000 and max(r.n for r in sizes) < 12_000_000
