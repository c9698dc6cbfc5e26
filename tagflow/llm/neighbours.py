"""Nearest neighbours by cosine with a hierarchical k-means tree, searched best bin first.

The tree is trained on a bounded sample; every row is then put into its leaf. A query descends
through a priority queue of tree nodes, nearest centre first, and lists the leaves it would visit.
How many it visits is set by queries whose true neighbours are known: as many as these need to
find the wanted share of them. A task compares a bounded part of a leaf's rows with a bounded part
of the queries, so that neither a large leaf nor many queries make a long task.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that the tree is trained on: one in a hundred, but no fewer (if there are as many) and no more than these.
SAMPLE = 20_000, 100_000
#: Queries that set the number of visits, at most, and children of a tree node.
CALIBRATION, BRANCHES = 256, 16
#: Vectors of the sample in a leaf: as many as stand for `LEAF_ROWS` rows, within these bounds. Smaller
#: leaves hardly lower the share of rows that a search compares, but send a query to many more of them.
LEAF, LEAF_ROWS = (20, 200), 20_000
#: Rows and queries in a block, and blocks of each that may meet in one task.
ROW_BLOCK, QUERY_BLOCK, ROW_BLOCKS, QUERY_BLOCKS = 4096, 1024, 8, 64


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Tree:
    """Centres of a hierarchical k-means tree over unit vectors; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, leaf: int, seed: int = 1):
        """A leaf holds `leaf` vectors of the sample at most, unless they are equal."""
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # of each node; a leaf is -1 - its number
        self.leaves = 0
        self._leaf = leaf
        self._random = np.random.default_rng(seed)
        self._grow(sample)

    def _grow(self, x: np.ndarray) -> int:
        centres, own = self._cluster(x) if len(x) > self._leaf else (None, None)
        if centres is None or len(centres) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._grow(x[own == k]) for k in range(len(centres))]
        return node

    def _cluster(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centres = np.unique(x[self._random.permutation(len(x))[:BRANCHES]], axis=0)
        for _ in range(12):
            own = (x @ centres.T).argmax(axis=1)
            used = np.unique(own)
            sums = np.stack([x[own == k].sum(axis=0) for k in used])
            norms = np.linalg.norm(sums, axis=1)
            centres = sums[norms > 1e-9] / norms[norms > 1e-9, None]
            if not len(centres):
                return x[:1], np.zeros(len(x), int)
        own = (x @ centres.T).argmax(axis=1)
        used, own = np.unique(own, return_inverse=True)
        return centres[used], own

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into, by the nearest centre at each level."""
        out, open_ = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))] if self.centres else []
        while open_:
            node, rows = open_.pop()
            own = (x[rows] @ self.centres[node].T).argmax(axis=1)
            for k, child in enumerate(self.children[node]):
                if len(some := rows[own == k]):
                    if child < 0:
                        out[some] = -1 - child
                    else:
                        open_.append((child, some))
        return out

    def visits(self, q: np.ndarray) -> Iterator[int]:
        """All leaves, in the order in which a best-bin-first search for `q` comes to them."""
        queue = [(0.0, 0)] if self.centres else [(0.0, -1)]
        while queue:
            _, node = heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for far, child in zip((-(self.centres[node] @ q)).tolist(), self.children[node]):
                heappush(queue, (far, child))


def _nearest(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Places of the queries, ids and exact cosines of the `k` nearest rows to each, ties to smaller ids."""
    norms, q_norms = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
    near = (x / norms[:, None]) @ (q / q_norms[:, None]).T
    near[ids[:, None] == query_ids[None, :]] = -2
    found = []
    for j in range(len(q)):
        column = near[:, j]
        least = np.partition(column, len(column) - k)[len(column) - k] if len(column) > k else -1.5
        # The product's last digits depend on its shape, so that all near the cut are measured again.
        rows = np.flatnonzero(column >= max(least - 1e-9, -1.5))
        score = (x[rows] * q[j]).sum(axis=1) / (norms[rows] * q_norms[j])
        best = np.lexsort((ids[rows], -score))[:k]
        found.append((np.full(len(best), j), ids[rows[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def usable(vector: str) -> Column:
    """Vectors that have a direction: not null or zero, and without null or non-finite components."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(~bad & F.exists(x, lambda v: v != 0), F.lit(False))


def _calibrated(rows: DataFrame, tree: Tree, queries: pa.Table, k: int, recall: float) -> int:
    """Leaves to visit so that the given queries find the wanted share of their true neighbours."""
    ids, q = queries["id"].to_numpy(), _matrix(queries["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                place, found, score = _nearest(batch["id"].to_numpy(), x, ids, q, k)
                leaf = dict(zip(batch["id"].to_pylist(), tree.leaf_of(_unit(x)).tolist()))
                yield pa.RecordBatch.from_pydict({
                    "place": place, "id": found, "score": score, "leaf": np.array([leaf[i] for i in found.tolist()], np.int64),
                })

    found = rows.select("id", "vector").mapInArrow(run, "place long, id long, score double, leaf long")
    best = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    true = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("place", "leaf").toArrow()
    order = [{leaf: n for n, leaf in enumerate(tree.visits(v))} for v in _unit(q)] if len(q) else []
    needed = sorted(order[p][leaf] + 1 for p, leaf in zip(true["place"].to_pylist(), true["leaf"].to_pylist()))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, id_column: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The `k` nearest rows to each row where `is_query` holds: `query_id`, `rank` from 1, `vec_id` and `score`.

    Nearness is the cosine in double precision; ties go to the smaller id. Rows with a query's own
    id are not among its neighbours. Vectors that are null, zero or hold null or non-finite
    components, and rows without an id, take no part; all others must be equally long. `recall` is the share of true
    neighbours that the visits are set to find, measured on up to `CALIBRATION` queries.
    """
    spark = vectors.sparkSession
    rows = vectors.withColumn("_query", is_query).where(usable(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), "_query"
    )
    by_chance = (F.xxhash64("id", F.lit(1)), F.col("id"))
    total, asking = rows.agg(F.count("*"), F.count_if("_query")).first()
    size = min(max(SAMPLE[0], total // 100), SAMPLE[1])
    # Rows above a hash that leaves somewhat more than the sample stay where they are.
    share = min(1.0, 1.2 * size / max(1, total))
    some = F.shiftrightunsigned(F.xxhash64("vector"), 1) <= int(share * ((1 << 63) - 1024))
    sample = _matrix(rows.select("vector").where(some).orderBy(F.xxhash64("vector")).limit(size).toArrow()["vector"])
    leaf_size = min(max(LEAF[0], LEAF_ROWS * size // max(1, total)), LEAF[1])
    tree = Tree(_unit(sample) if len(sample) else sample, leaf_size)
    queries = rows.where("_query").groupBy("id").agg(F.min("vector").alias("vector"))
    visits = _calibrated(rows, tree, queries.orderBy(*by_chance).limit(CALIBRATION).toArrow(), k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.leaf_of(_unit(_matrix(batch["vector"])))
                yield pa.RecordBatch.from_pydict({"leaf": leaf, "id": batch["id"], "vector": batch["vector"]})

    leaves = rows.select("id", "vector").mapInArrow(placed, "leaf long, id long, vector array<double>")
    sizes = {r["leaf"]: r["count"] for r in leaves.groupBy("leaf").count().collect()}  # a row for each leaf of the tree

    def sought(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the leaves that it visits."""
        for batch in batches:
            if batch.num_rows:
                visited = []
                for q in _unit(_matrix(batch["vector"])):
                    some, seen = [], 0
                    for leaf in shared.value.visits(q):
                        if len(some) >= visits and seen > k:
                            break
                        some.append(leaf)
                        seen += sizes.get(leaf, 0)
                    visited.append(some)
                yield pa.RecordBatch.from_pydict({
                    "leaves": pa.array(visited, pa.list_(pa.int64())), "id": batch["id"], "vector": batch["vector"],
                })

    # Blocks of rows in each leaf, as one literal.
    blocks_of = [-(-sizes.get(leaf, 0) // ROW_BLOCK) for leaf in range(tree.leaves)]
    row_blocks = F.get(F.split(F.lit(",".join(map(str, blocks_of))), ",").cast("array<int>"), F.col("leaf").cast("int"))
    query_blocks = max(1, -(-asking // QUERY_BLOCK))
    row_parts = F.ceil(row_blocks / ROW_BLOCKS).cast("int")
    query_parts = -(-query_blocks // QUERY_BLOCKS)
    meeting = ["leaf", "row_part", "query_part"]

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        """One row for each block, in the partition of those that it meets."""
        return frame.repartition(*meeting).groupBy(*meeting, "block").agg(
            F.collect_list("id").alias(f"{name}_ids"), F.collect_list("vector").alias(f"{name}_vectors")
        ).drop("block")

    def parts(count: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))

    held = leaves.withColumn("block", F.pmod(F.xxhash64("id", "vector"), row_blocks).cast("int"))
    held = held.withColumn("row_part", F.floor(F.col("block") / ROW_BLOCKS).cast("int")).withColumn("query_part", parts(query_parts))
    asked = queries.select("id", "vector").repartition("id").mapInArrow(sought, "leaves array<long>, id long, vector array<double>")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
    asked = asked.withColumn("query_part", F.floor(F.col("block") / QUERY_BLOCKS).cast("int"))
    asked = asked.withColumn("leaf", F.explode("leaves")).where(row_blocks > 0).withColumn("row_part", parts(row_parts))
    # Spark takes lists of vectors for far smaller than they are and would broadcast them.
    pairs = blocks(held, "row").hint("merge").join(blocks(asked, "query"), meeting)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                ids, query_ids = (batch[c][n].values.to_numpy() for c in ("row_ids", "query_ids"))
                x, q = (_matrix(batch[c][n].values) for c in ("row_vectors", "query_vectors"))
                place, found, score = _nearest(ids, x, query_ids, q, k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[place], "vec_id": found, "score": score})

    found = pairs.select("row_ids", "row_vectors", "query_ids", "query_vectors").mapInArrow(
        compared, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows to each vector whose id is divisible by 50."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
