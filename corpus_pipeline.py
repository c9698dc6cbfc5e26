"""From raw documents to an encoded training mix, in five stages that each work on all that the last one kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import bpe_chunks, mixing, near_copies, quality_model, suffix_dedup
from tagflow.session import new_run_dir


def _small_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python 8 MB at a time instead of 64, as each task holds several such batches on either side."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def keep_fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, takes for junk or abuse."""
    _small_batches(spark)
    weights = quality_model.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_model.score_rows(docs, weights).where(F.col("bad") <= quality_model.THRESHOLD).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, keep the document with the least id. Documents without an id stay."""
    _small_batches(spark)
    groups = near_copies.group_near_copies(docs)
    first = groups.where("doc_id = class_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what an earlier text has already; a character that is cut in two goes as well, and so do texts left blank."""
    _small_batches(spark)
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("others"))
    found = suffix_dedup.remove_repeated_bytes(packed)
    # What is left of a cut character is no valid UTF-8 and reads as U+FFFD.
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    found = found.withColumn("text", F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string")))
    found = found.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    A document is taken whole as often as the mix reads most of it.
    """
    words, key = mixing.word_count("text"), F.xxhash64("doc_id", "text")
    packed = docs.select(F.struct(*docs.columns).alias("row"), "source", words.alias("words"), key.alias("key"))
    mixed = mixing.mix_sources(packed, F.col("words"), key=F.col("key"))
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.withColumn("time", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, their number, and the text that they decode to."""
    _small_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe_chunks.encode_documents(docs.select("doc_id", "text"), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality_classifier", keep_fit_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_dedup", remove_repeated_text),
    ("mix_sources", mix_by_weight),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
