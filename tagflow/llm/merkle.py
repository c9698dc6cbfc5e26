"""A Merkle manifest of a dataset: one root digest, and short proofs that a document is in it unchanged.

Every language has a tree over its documents, eight nodes to a parent, and the roots of these trees are the
leaves of one more tree. The manifest keeps the leaves and every third level above them. A proof works out
the levels between again, from the 512 stored nodes at most that lie under one stored node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.session import ensure_checkpoint_dir, new_run_dir

#: A parent has 2**BITS children, and every STEP-th level is stored.
BITS, STEP = 3, 3
ARITY, SUBTREE = 1 << BITS, 1 << BITS * STEP


def digest(*values: Column) -> Column:
    """SHA-256 of the values in turn, each with its length in bytes before it, or `-` for null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _in_order(leaves: DataFrame) -> DataFrame:
    """`leaves` with their `place` in their tree by key, from 0, and the number of `nodes` in the tree."""
    ensure_checkpoint_dir(leaves.sparkSession)
    by = ["tree", "key", "hash"]
    # The upper bits of the id are the range, the lower 33 the place within it.
    rows = leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    runs = rows.groupBy(F.col("tree").alias("_tree"), F.shiftright("_at", 33).alias("_range"))
    runs = runs.agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    runs = runs.select(
        "_tree", "_range", F.sum("_n").over(tree).alias("nodes"),
        (F.sum("_n").over(tree.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
    )
    same = (F.col("tree") == F.col("_tree")) & (F.shiftright("_at", 33) == F.col("_range"))
    return rows.join(runs, same).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_shift", "_tree", "_range")


def _parents(nodes: str) -> Column:
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY))
    return F.transform(starts, lambda s: F.sha2(F.array_join(F.slice(nodes, s, ARITY), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """A row per stored parent: the stored nodes under it, and the levels between (`level0` to `level3`).

    A tree ends where one node is left; from there on, the levels repeat that node.
    """
    row = F.struct("place", *[c for c in level.columns if c not in ("tree", "nodes", "place")])
    found = level.groupBy("tree", F.shiftright("place", BITS * STEP).alias("parent")).agg(
        F.array_sort(F.collect_list(row)).alias("rows"), F.first("nodes").alias("nodes")
    )
    found = found.withColumn("level0", F.col("rows.hash"))
    for k in range(STEP):
        more = F.col("nodes") > 1 << BITS * k
        found = found.withColumn(f"level{k + 1}", F.when(more, _parents(f"level{k}")).otherwise(F.col(f"level{k}")))
    return found


def write_manifest(leaves: DataFrame, folder: str) -> int:
    """Write the trees over `leaves` (`tree`, `key`, `hash`, others are kept) to `folder`; return the number of stored levels."""
    spark, nodes, stored = leaves.sparkSession, _in_order(leaves), 0
    while True:
        nodes.write.parquet(f"{folder}/{stored}")
        nodes, stored = spark.read.parquet(f"{folder}/{stored}"), stored + 1
        if nodes.where("nodes > 1").isEmpty():
            return stored
        nodes = _subtrees(nodes).select(
            "tree", F.col("parent").alias("place"), F.element_at(f"level{STEP}", 1).alias("hash"),
            F.ceil(F.col("nodes") / SUBTREE).alias("nodes"),
        )


def _siblings(nodes: str, at: Column) -> Column:
    """The text of a node's siblings before it and after it."""
    within = at % ARITY
    return F.struct(
        F.array_join(F.slice(nodes, at - within + 1, within), "").alias("left"),
        F.array_join(F.slice(nodes, at + 2, ARITY - 1 - within), "").alias("right"),
    )


def read_proofs(spark: SparkSession, folder: str, stored: int, above: DataFrame | None = None) -> DataFrame:
    """The leaves in `folder` with `subroot`, `root` and `path`: the siblings on each level up to the root.

    `above` has `tree`, `root` and `path` for trees whose own root is a leaf of another tree.
    """
    over = spark.read.parquet(f"{folder}/{stored - 1}").withColumn("subroot", F.col("hash"))
    if above is None:
        nothing = F.expr("cast(array() as array<struct<left: string, right: string>>)")
        over = over.withColumns({"root": F.col("hash"), "path": nothing})
    else:
        over = over.join(above, "tree")
    for level in reversed(range(stored - 1)):
        over = over.select("tree", F.col("place").alias("parent"), "subroot", "root", F.col("path").alias("above"))
        # `over` has a row for each row of blocks, and much the smaller one.
        blocks = _subtrees(spark.read.parquet(f"{folder}/{level}")).join(over.hint("shuffle_hash"), ["tree", "parent"])

        def proof(row: Column, at: Column) -> Column:
            own = [F.when(F.col("nodes") > 1 << BITS * k, _siblings(f"level{k}", F.shiftright(at, BITS * k))) for k in range(STEP)]
            return F.struct(row.alias("row"), F.concat(F.array_compact(F.array(*own)), F.col("above")).alias("path"))

        rows = blocks.select("tree", "subroot", "root", F.explode(F.transform("rows", proof)).alias("_"))
        over = rows.select("tree", "subroot", "root", "_.path", "_.row.*")
    return over


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of `path`."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def prove_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """One proof per row of `docs` (`doc_id, source, lang, n_chars, text`), checked against the text as `received`.

    `leaf` is the document's own digest, `subroot` its language's and `root` that of the dataset;
    `proof` is the text of all siblings on the way, `folded_root` the root that the received text
    leads to, and `verified` says whether it is the true one. Without `received`, all texts are
    checked as they are. Documents stand by id, null first, and equal ids by digest. Equal rows
    are leaves of their own. A null language has a tree of its own. Other columns of `docs` are ignored.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    own = digest(*fields, F.col("text"))
    other = F.lit(None).cast("string") if received is None else F.when(~received.eqNullSafe(F.col("text")), digest(*fields, received))
    # Names of trees are never null, and sort as the languages do, null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), own.alias("hash"), other.alias("other"))
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "manifest")
    ensure_checkpoint_dir(spark)
    # The digests are kept, so that sorting them does not read the texts again.
    stored = write_manifest(leaves.checkpoint(), f"{folder}/documents")
    roots = spark.read.parquet(f"{folder}/documents/{stored - 1}").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash")
    above = read_proofs(spark, f"{folder}/languages", write_manifest(roots, f"{folder}/languages"))
    found = read_proofs(spark, f"{folder}/documents", stored, above.select(F.col("key").alias("tree"), "root", "path"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    found = found.withColumn("folded_root", fold(F.coalesce("other", "hash"), F.col("path")))
    return found.select(
        F.col("key").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root", siblings.alias("proof"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
