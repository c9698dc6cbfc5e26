"""Tell documents that are fit for training from junk and abuse, with labellers of unknown accuracy.

Several labellers judge a bounded sample of documents: people, where `labels` has them, and simple
rules. Expectation-maximisation estimates how often each is right; the resulting probabilities
train a linear scorer over hashed words, word beginnings and shape features, which judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tagflow.llm import arrays

#: Labelled documents that the model learns from, at most.
SAMPLE = 12_000
BUCKETS = 1 << 18
#: Documents are rejected above this probability of being junk or abuse.
THRESHOLD = 0.4
#: Bytes of text whose features are found at once; that takes many times as much memory.
SLICE_BYTES = 512 << 10
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_LOWER = (np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A)
#: Bytes of a word that count as its beginning.
_BEGINNINGS = (5, 7)


def _lower(data: np.ndarray) -> np.ndarray:
    """Letters of ASCII and Latin-1 in lower case, in UTF-8."""
    after_c3 = np.zeros(len(data), bool)
    after_c3[1:] = data[:-1] == 0xC3
    upper = _UPPER[data] | (after_c3 & (data >= 0x80) & (data <= 0x9E) & (data != 0x97))
    return data + np.uint8(0x20) * upper


def _sums(mask: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(mask)))[at])


def _shapes(data: np.ndarray, at: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shares from 0 to 1 per document: upper case, symbols a word, words like the one before, words seen before."""
    n, rows = np.maximum(np.diff(first), 1), np.repeat(np.arange(len(at) - 1), np.diff(first))
    upper, lower = _sums(_UPPER[data], at), _sums(_LOWER[data], at)
    same = np.zeros(len(values), bool)
    same[1:] = values[1:] == values[:-1]
    own = np.sort(arrays.mix(values ^ arrays.mix(rows.astype(np.uint64))))
    distinct = np.bincount(rows[np.unique(arrays.mix(values ^ arrays.mix(rows.astype(np.uint64))), return_index=True)[1]], minlength=len(n)) if len(own) else np.zeros(len(n))
    return np.stack([
        upper / np.maximum(upper + lower, 1), np.minimum(_sums(_SYMBOLS[data], at) / n, 1), _sums(same, first) / n, 1 - distinct / n,
    ], axis=1)


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed features of each document, as rows and buckets, and the documents' shapes."""
    starts, ends, first = arrays.words(data, at)
    h = arrays.Hashes(arrays.byte_values(_lower(data)))
    words = h.of(starts, ends)
    shapes = _shapes(data, at, arrays.word_values(data, starts, ends), first)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(first))
    long = [ends - starts > size for size in _BEGINNINGS]
    found = [words, *(arrays.mix(h.of(starts[m], starts[m] + size)) for m, size in zip(long, _BEGINNINGS))]
    tenths = np.minimum((shapes * 10).astype(np.uint64), 9) + np.arange(shapes.shape[1], dtype=np.uint64) * 10
    found.append(arrays.mix(tenths.ravel() + np.uint64(1)))
    of = [rows, *(rows[m] for m in long), np.repeat(np.arange(len(at) - 1), shapes.shape[1])]
    pairs = np.unique(np.concatenate(of).astype(np.int64) * BUCKETS + np.concatenate([(x >> np.uint64(40)).astype(np.int64) % BUCKETS for x in found]))
    return pairs // BUCKETS, pairs % BUCKETS, shapes


def agree(votes: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each row is bad, and how often each labeller is right when it votes.

    `votes` has a row per document and a column per labeller: 1 bad, 0 good, -1 no vote. The
    labellers start out as right nine times in ten, and are taken to err apart from one another.
    """
    voted, right = votes >= 0, np.full(votes.shape[1], 0.9)
    prior = 0.5
    for _ in range(rounds):
        weight = np.log(right / (1 - right))
        odds = np.log(prior / (1 - prior)) + (np.where(voted, 2 * votes - 1, 0) * weight).sum(axis=1)
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        agreed = np.where(votes == 1, bad[:, None], 1 - bad[:, None]) * voted
        right = np.clip((agreed.sum(0) + 0.9) / (voted.sum(0) + 1), 0.05, 0.995)
        prior = np.clip(bad.mean(), 0.01, 0.99)
    return bad, right


def train(rows: np.ndarray, buckets: np.ndarray, target: np.ndarray, rounds: int = 150, rate: float = 0.3,
          decay: float = 1e-6, least: float = 4) -> np.ndarray:
    """Weights of a logistic scorer, the last one constant.

    Only buckets that go with good or bad documents get one: those whose share of bad documents is
    `least` standard errors from that of the sample. The rest would only learn its accidents.
    """
    share, seen = np.clip(target.mean(), 0.01, 0.99), np.bincount(buckets, minlength=BUCKETS)
    off = np.bincount(buckets, target[rows] - share, minlength=BUCKETS) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    keep = np.abs(off)[buckets] >= least
    rows, buckets, n = rows[keep], buckets[keep], max(len(target), 1)
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        score = weights[-1] + np.bincount(rows, weights[buckets], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(buckets, error[rows], minlength=BUCKETS), error.sum()) / n + decay * weights
        squares += slope * slope
        weights -= rate * slope / np.sqrt(squares)
    return weights


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Train the scorer on at most `sample` labelled documents, chosen by a hash of their id."""
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 0)).alias("said")
    ).where("said is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(judged), "doc_id").select("text", "said")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text", SLICE_BYTES):
            rows, buckets, shapes = features(*arrays.utf8(batch["text"]))
            ends = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.astype(np.int32)))
            shapes = pa.FixedSizeListArray.from_arrays(pa.array(shapes.ravel()), shapes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict({"said": batch["said"], "buckets": lists, "shapes": shapes})

    found = chosen.mapInArrow(run, "said int, buckets array<int>, shapes array<double>").toArrow()
    if not found.num_rows:
        return np.zeros(BUCKETS + 1)
    lists = found["buckets"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    shapes = np.array(found["shapes"].to_pylist())
    # The rules see faults but never merit: they vote on what is shouted, strewn with symbols,
    # stuck on one word or made of few words, and else leave it to people.
    rules = np.where(shapes > (0.5, 0.4, 0.3, 0.8), 1, -1)
    votes = np.column_stack([found["said"].to_numpy(), rules]).astype(int)
    return train(rows, lists.flatten().to_numpy(), agree(votes)[0])


def score_rows(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every row of `docs` as `row`, with `bad`: its probability of being junk or abuse. A null text is scored as an empty one."""
    found = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            # The texts stay in their rows; they are not sent a second time.
            for part in arrays.slices([pa.RecordBatch.from_struct_array(batch["row"])], "text", SLICE_BYTES):
                rows, buckets, _ = features(*arrays.utf8(part["text"]))
                score = weights[-1] + np.bincount(rows, weights[buckets], minlength=len(part))
                yield pa.RecordBatch.from_pydict({"row": part.to_struct_array(), "bad": 1 / (1 + np.exp(-np.clip(score, -30, 30)))})

    schema = StructType([found.schema["row"], StructField("bad", DoubleType())])
    return found.mapInArrow(run, schema)


def score_documents(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` with `bad` and `rejected` (`bad` above `threshold`), which replace columns of these names."""
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in ("bad", "rejected")]
    return score_rows(docs, weights).select(*kept, "bad", (F.col("bad") > threshold).alias("rejected"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being junk or abuse, and whether it is rejected."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    weights = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs, weights).select("doc_id", "bad", "rejected")
