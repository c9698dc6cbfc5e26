"""Group near-copies of documents by consistent weighted sampling over TF-IDF shingles.

Shingles are runs of five words, weighted by how often the document has them and, mildly, by how
rare they are in the corpus. Improved consistent weighted sampling draws signatures that two
documents share with a chance equal to their weighted Jaccard similarity; documents that share a
band of them are compared by that similarity unless links to others already put them in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import arrays
from tagflow.session import ensure_checkpoint_dir

SHINGLE = 5
BANDS, ROWS = 12, 3
#: Counters for document frequencies; shingles that share one count together.
COUNTERS = 1 << 16
#: Weight of the shingles of a bucket's members that one task compares with as many others.
BLOCK = 300_000
#: Up to so many keys are sent to all executors to pick the rows that have them.
FEW_KEYS = 2_000_000
_RANDOM = np.random.default_rng(7)
_PICKS = _RANDOM.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
# What the sampling draws for each shingle, by 16 bits of its hash: r and c from Gamma(2, 1), beta from 0 to 1.
_R, _C = (_RANDOM.gamma(2, 1, 1 << 16).astype(np.float32) for _ in range(2))
_BETA, _LOG_C = _RANDOM.random(1 << 16, np.float32), np.log(_C)


def shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, hashes and counts of the distinct shingles of a slice, and a hash of each row's words.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    data, at = arrays.utf8(batch["text"])
    starts, ends, first = arrays.words(data, at)
    h, n = arrays.Hashes(arrays.word_values(data, starts, ends)), np.diff(first)
    whole = h.whole(first[:-1], first[1:]) ^ n.astype(np.uint64)
    rows = np.repeat(np.arange(len(n)), np.maximum(n - SHINGLE + 1, n > 0))
    begin = np.arange(len(rows)) - np.searchsorted(rows, rows) + first[:-1][rows]
    found = h.of(begin, np.minimum(begin + SHINGLE, first[1:][rows]))
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    edges = np.append(np.flatnonzero(new), len(rows))
    return rows[new], found[new], np.diff(edges), whole


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The weight of each counter's shingles, from 1 up: 1 + ln(documents / documents with it) / 20.

    The slope is low on purpose. A group of near-copies makes its own text common, and steep weights
    would then make its members' few differences outweigh all that they share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(COUNTERS, np.int64), 0
        for batch in arrays.slices(batches, "text"):
            rows, found, _, _ = shingles(batch)
            counter = (found >> np.uint64(48)).astype(np.int64)
            counts += np.bincount(np.unique(rows * COUNTERS + counter) % COUNTERS, minlength=COUNTERS)
            n += len(batch)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"counter": np.append(some, -1), "n": np.append(counts[some], n)})

    # One row per counter, however large the corpus.
    found = docs.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counter, n = found["counter"].to_numpy(), found["n"].to_numpy()
    total, counts = n[counter == -1].sum(), np.zeros(COUNTERS)
    counts[counter[counter >= 0]] = n[counter >= 0]
    return 1 + np.log((total + 1) / (counts + 1)) / 20


def _signatures(weights) -> callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            rows, found, counts, whole = shingles(batch)
            some = np.unique(rows)
            first = np.searchsorted(rows, some)
            place = np.searchsorted(some, rows)
            weight = counts * weights.value[found >> np.uint64(48)]
            log_s = np.log(weight).astype(np.float32)
            bands = np.zeros((len(some), BANDS), np.uint64)
            for k, pick in enumerate(_PICKS if len(some) else ()):
                drawn = (found * pick) >> np.uint64(48)
                r, beta = _R[drawn], _BETA[drawn]
                t = np.floor(log_s / r + beta)
                value = _LOG_C[drawn] - r * (t - beta + 1)
                least = np.flatnonzero(value == np.minimum.reduceat(value, first)[place])
                # Ties go to the least hash, so that the choice does not depend on the order.
                sample = arrays.mix(found[least] ^ arrays.mix(t[least].astype(np.int64).astype(np.uint64)))
                own = np.minimum.reduceat(sample, np.searchsorted(place[least], np.arange(len(some))))
                bands[:, k // ROWS] = arrays.mix(bands[:, k // ROWS] ^ own) + np.uint64(k)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({
                "doc": batch["doc"].take(pa.array(some)), "key": batch["key"].take(pa.array(some)), "node": whole[some].view(np.int64), "bands": lists,
                "total": np.bincount(place, weight, minlength=len(some)),
            })

    return run


def _similar(weights, threshold: float) -> callable:
    """Pairs whose weighted Jaccard similarity reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            both = []
            for text in ("text", "other"):
                rows, found, counts, _ = shingles(pa.RecordBatch.from_pydict({"text": batch[text]}))
                both.append((rows, found, counts * weights.value[found >> np.uint64(48)]))
            rows, found, weight = (np.concatenate(x) for x in zip(*both))
            order = np.lexsort((found, rows))
            rows, found, weight = rows[order], found[order], weight[order]
            twice = np.flatnonzero((rows[1:] == rows[:-1]) & (found[1:] == found[:-1]))
            shared = np.bincount(rows[twice], np.minimum(weight[twice], weight[twice + 1]), minlength=len(batch))
            total = np.bincount(rows, weight, minlength=len(batch)) - shared
            yield batch.select(["x", "y"]).filter(pa.array(shared >= threshold * np.maximum(total, 1e-9)))

    return run


def components(edges: DataFrame) -> DataFrame:
    """The least node (`root`) of each node's group, from links `a`, `b`.

    Each round links every node's neighbours to the least of them, first those above it, then
    those below, until nothing changes. No round sends more rows than there are links, and each
    ends in a checkpoint.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = small.where("a > b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def _joining(weights, threshold: float) -> callable:
    """Links between similar members of a bucket that join two groups: fewer than there are members."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("node")
        node, slot = block["node"].to_numpy(), block["slot"].to_numpy()
        group, links = np.unique(block["root"].to_numpy(), return_inverse=True)[1], []
        one, two = block["one"][0].as_py(), block["two"][0].as_py()
        rows, found, counts, _ = shingles(pa.RecordBatch.from_pydict({"text": block["text"].combine_chunks()}))
        weight = counts * weights.value[found >> np.uint64(48)]
        first, total = np.searchsorted(rows, np.arange(len(node) + 1)), np.bincount(rows, weight, minlength=len(node))
        kinds, found = np.unique(found, return_inverse=True)
        own, others = np.zeros(len(kinds)), slot == two
        there = others[rows]
        at, what, most = rows[there], found[there], weight[there]
        for k in np.flatnonzero(slot == one):
            if not (others & (group != group[k])).any():
                continue
            mine = slice(first[k], first[k + 1])
            own[found[mine]] = weight[mine]
            shared = np.bincount(at, np.minimum(own[what], most), minlength=len(node))
            own[found[mine]] = 0
            near = others & (group != group[k]) & (shared >= threshold * np.maximum(total + total[k] - shared, 1e-9))
            for other in np.flatnonzero(near):
                if group[other] != group[k]:
                    links.append((node[k], node[other]))
                    group[group == group[other]] = group[k]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose `key` is among the keys, which are sent to the rows if they are few."""
    keys = keys.distinct().checkpoint()
    return rows.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, "key", "left_semi")


def _links(texts: DataFrame, keys: DataFrame, pairs: DataFrame, similar: callable) -> DataFrame:
    """Those of the pairs of nodes `x`, `y` whose texts are similar, as links `a`, `b`."""
    pairs = pairs.join(keys.toDF("x", "a"), "x").join(keys.toDF("y", "b"), "y").checkpoint()
    # The same input to both joins is shuffled once.
    texts = _with_keys(texts, pairs.select(F.explode(F.array("a", "b")).alias("key")))
    pairs = pairs.join(texts.toDF("a", "text"), "a").select("x", "y", "b", "text")
    pairs = pairs.join(texts.toDF("b", "other"), "b").select("x", "y", "text", "other")
    return pairs.mapInArrow(similar, "x long, y long").toDF("a", "b")


def _connect(signed: DataFrame, texts: DataFrame, weights, threshold: float) -> DataFrame:
    """The least node (`root`) of each `node` that is linked to a lesser one.

    First each bucket's members are compared with its lead, the one that shares most with others:
    the original, if its copies differ in different places. Buckets whose members are then not all in
    one group are compared in full, and only links that join two groups leave a task.
    """
    similar = _similar(weights, threshold)
    keys = signed.groupBy("node").agg(F.min("key").alias("key"), F.first("total").alias("total")).checkpoint()
    banded = signed.select("node", F.explode("bands").alias("band")).distinct()
    shared = banded.join(banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")
    reach = shared.groupBy("node").agg(F.sum("n").alias("reach"))
    shared = shared.join(reach, "node").checkpoint()
    leads = shared.groupBy("band").agg(F.max(F.struct("reach", "node"))["node"].alias("lead"))
    met = shared.join(leads, "band").where("node != lead").select(F.least("node", "lead").alias("x"), F.greatest("node", "lead").alias("y"))
    roots = components(_links(texts, keys.drop("total"), met.distinct(), similar))

    left = shared.where("n > 2").join(roots, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    left = left.join(keys, "node")
    several = left.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.sum("total").alias("all")).where("least < most")
    # A large bucket is cut into slots, and each pair of slots is a block of its own.
    several = several.select("band", F.ceil(F.col("all") / BLOCK).cast("int").alias("slots"))
    left = left.join(several, "band").withColumn("slot", F.pmod(F.xxhash64("node"), "slots").cast("int")).checkpoint()
    left = left.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    left = left.select("band", "node", "root", "key", "slot", F.least("slot", "with").alias("one"), F.greatest("slot", "with").alias("two"))
    blocks = left.join(_with_keys(texts, left.select("key")), "key").groupBy("band", "one", "two")
    links = blocks.applyInArrow(_joining(weights, threshold), "a long, b long")
    return components(links.union(roots))


def group_near_copies(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """`id_column` and `class_id` (the least id of its group) for each row of `docs`.

    Two documents are linked if the weighted Jaccard similarity of their shingles reaches
    `threshold`; groups are what links connect. No two documents that share a band stay apart
    without being compared. A pair at the threshold shares a band with a chance of
    99.97 %. Texts without words (null ones too) and null ids are groups of their own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text).cast("string").alias("text")).where("doc is not null")
    weights = spark.sparkContext.broadcast(shingle_weights(texts))
    # Rows that share an id are told apart by their text.
    texts = texts.withColumn("key", F.xxhash64("doc", "text"))
    signed = texts.mapInArrow(_signatures(weights), "doc long, key long, node long, bands array<long>, total double").checkpoint()
    # Documents of the same words are one node from here on.
    roots = _connect(signed, texts.select("key", "text"), weights, threshold)
    found = signed.join(roots, "node", "left").select("doc", "key", F.coalesce("root", "node").alias("root"))
    found = found.join(found.groupBy("root").agg(F.min("doc").alias("class_id")), "root").select("key", "class_id").distinct()
    rows = docs.select(F.col(id_column), F.xxhash64(F.col(id_column).cast("long"), F.col(text).cast("string")).alias("_key"))
    return rows.join(found, F.col("_key") == F.col("key"), "left").select(
        id_column, F.coalesce("class_id", F.col(id_column).cast("long")).alias("class_id")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the least id of its group of near-copies."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
