"""Mix sources to target weights: how much of each document a training mix takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.session import ensure_checkpoint_dir

#: Documents that one task sorts at a time.
ROWS_PER_RANGE = 100_000


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_epochs: float = 3) -> DataFrame:
    """`sizes` (source, source_size) with `target`: the share of all words that each source gets.

    Sources take `weights` in turn, by code point with null last. A target stops at `most_epochs`
    times its source, and the excess goes to the others by weight until none is above.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    order = (F.col("source").isNull(), F.col("source"))
    # Ranks without bringing all sources into one task: places within ranges, and the ranges' sizes.
    ranges = sizes.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = ranges.groupBy("range").count().select(
        "range", (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1 + F.col("before")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ranked = ranges.join(before, "range").select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most_epochs)).alias("most")
    ).checkpoint()
    total, per_weight, capped = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * per_weight
        n, taken, free = ranked.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        capped, per_weight = n, (total - (taken or 0)) / free
    return ranked.select("source", "source_size", F.least("most", F.col("weight") * per_weight).alias("target"))


def mix_sources(docs: DataFrame, size: Column, source: str = "source", key: Column | None = None,
                weights: Sequence[float] = (1, 2, 3), most_epochs: float = 3) -> DataFrame:
    """The rows of `docs` with `size`, `source_size`, `target` and `taken`: the words that the mix takes.

    Within a source, documents stand in the order of a hash of `key` (all columns by default), and
    the mix reads them from the start, again and again if need be, until it has its target, rounded
    to whole words; it takes part of the document at the cut. So reruns agree. Rows that are equal
    in all columns may swap what they get. A null source is a source of its own. Documents without
    words get 0. The four new names replace columns of `docs` that have them.
    """
    hashed = F.xxhash64(*docs.columns) if key is None else key
    rows = docs.withColumns({"size": size, "_key": hashed, "_source": F.col(source).cast("string")})
    totals = rows.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ensure_checkpoint_dir(docs.sparkSession)
    totals = totals.checkpoint()
    ranges = (totals.agg(F.sum("n")).first()[0] or 0) // ROWS_PER_RANGE + 1
    # Hashes are spread evenly, so equal ranges of them hold about equally many rows of any source.
    part = F.shiftrightunsigned("_key", 33) * ranges / (1 << 31)
    rows = rows.withColumn("_range", F.floor(part))
    sums = rows.groupBy("_source", "_range").agg(F.sum("size").alias("_sum"))
    by_range = Window.partitionBy("_source").orderBy("_range")
    before = sums.select("_source", "_range", (F.sum("_sum").over(by_range) - F.col("_sum")).alias("_before"))
    found = before.join(source_targets(totals.drop("n"), weights, most_epochs), F.col("_source").eqNullSafe(F.col("source"))).select(
        F.col("_source").alias("_s"), F.col("_range").alias("_r"), "_before", "source_size", "target"
    )
    in_range = Window.partitionBy("_source", "_range").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.drop("source_size", "target", "taken").withColumn("_upto", F.sum("size").over(in_range))
    rows = rows.join(found, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    budget = F.round("target").cast("long")
    rest = F.coalesce(budget % F.nullif("source_size", F.lit(0)), F.lit(0))
    epochs = F.coalesce(F.expr("cast(round(target) as long) div nullif(source_size, 0)"), F.lit(0))
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before") - F.col("_upto") + F.col("size")))
    rows = rows.withColumn("taken", (epochs * F.col("size") + cut).cast("long"))
    return rows.drop("_key", "_source", "_range", "_upto", "_s", "_r", "_before")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, at weights 1, 2, 3 and three epochs at most."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    narrow = docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("key"))
    return mix_sources(narrow, F.col("size"), key=F.col("key")).select("doc_id", "size", "source_size", "target", "taken")
