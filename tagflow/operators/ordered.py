"""Previous and next record of the same key, with hot keys split across tasks.

A window partitioned by key puts all records of a key in one task. To keep one key holding
a large share of a log from becoming one long serial task, one aggregate pass first finds
the *hot* keys (more records than ``per_task``). Only their records are cut into ranges of
``order`` ("buckets") of about ``per_task`` records; every other key keeps bucket 0. The
window then runs per (key, bucket), and the first (last) record of a bucket takes its
previous (next) record from the last (first) record of the neighbouring non-empty bucket,
carried over through a table with one row per bucket of a hot key.

The hot-key table stays a DataFrame of at most about ``records / per_task`` rows; adaptive
execution decides how to join it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagflow.session import ensure_checkpoint_dir

# Records of one key a single task may take in a window before the key is split.
DEFAULT_PER_TASK = 2_000_000
# Hot keys are found on a sample holding about this many records of a key at the budget.
SAMPLED_RECORDS_AT_BUDGET = 10_000


def hot_keys(log: DataFrame, key: str, order: str = "seq",
             per_task: int = DEFAULT_PER_TASK) -> DataFrame | None:
    """Keys with more than ``per_task`` records (estimated on a sample), with their bucket
    width; None when none.

    Columns: ``key, _lo, _w, _nb`` (first order value, bucket width, bucket count).
    """
    # A key at the budget keeps about SAMPLED_RECORDS_AT_BUDGET records in the sample, so it
    # is found reliably while the statistics shuffle stays a small fraction of the log.
    # Buckets only split work: an estimate that is off changes how a key is split, never
    # the result.
    fraction = min(1.0, SAMPLED_RECORDS_AT_BUDGET / per_task)
    sampled = log.sample(False, fraction, seed=17) if fraction < 1.0 else log
    ensure_checkpoint_dir(log.sparkSession)
    hot = (sampled.groupBy(key)
           .agg((F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("_n"),
                F.min(order).alias("_lo"), F.max(order).alias("_hi"))
           .where(F.col("_n") > per_task)
           .withColumn("_nb", F.ceil(F.col("_n") / per_task))
           .select(key, "_lo", F.expr("(_hi - _lo) div _nb + 1").alias("_w"), "_nb")
           .checkpoint())
    return None if hot.isEmpty() else hot


def _carry_join(x: DataFrame, carry: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Join the carry table, which has a row per bucket of a hot key."""
    return x.join(carry, [key, "_b"], "left")


def _bucketed(log: DataFrame, key: str, order: str, hot: DataFrame) -> DataFrame:
    b = F.coalesce(F.floor((F.col(order) - F.col("_lo")) / F.col("_w")).cast("long"), F.lit(0).cast("long"))
    return (log.join(hot, key, "left").withColumn("_b", b).drop("_lo", "_w", "_nb"))


def distinct_in_buckets(log: DataFrame, key: str, order: str, hot: DataFrame | None) -> DataFrame:
    """Records partitioned by (key, bucket) once, copies (rows sharing ``order``) dropped.

    Without hot keys there are no buckets: the log is partitioned by key alone, and the
    de-duplication and the window reuse that one exchange.
    """
    if hot is None:
        return log.repartition(key).dropDuplicates([key, order])
    return (_bucketed(log, key, order, hot)
            .repartition(key, "_b")
            .dropDuplicates([key, "_b", order]))


def _window(key: str, order: str, hot: DataFrame | None) -> Window:
    parts = [key] if hot is None else [key, "_b"]
    return Window.partitionBy(*parts).orderBy(order)


def with_previous(log: DataFrame, key: str, fields: list[str], order: str = "seq",
                  name: str = "prev", per_task: int = DEFAULT_PER_TASK) -> DataFrame:
    """Each distinct record with its key's previous record as struct ``name`` (null first)."""
    hot = hot_keys(log, key, order, per_task)
    parts = distinct_in_buckets(log, key, order, hot)
    row = F.struct(*[F.col(f) for f in fields])
    x = parts.withColumn(name, F.lag(row).over(_window(key, order, hot)))
    if hot is None:
        return x
    tails = (parts.join(hot.select(key), key, "left_semi")
             .groupBy(key, "_b").agg(F.max_by(row, F.col(order)).alias("_tail")))
    carry = (tails.withColumn("_carry", F.lag("_tail").over(Window.partitionBy(key).orderBy("_b")))
             .select(key, "_b", "_carry"))
    return (_carry_join(x, carry, key, hot)
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_carry", "_b"))


def with_next_order(log: DataFrame, key: str, order: str = "seq", name: str = "next",
                    per_task: int = DEFAULT_PER_TASK) -> DataFrame:
    """Each distinct record with the ``order`` value of its key's next record (null last)."""
    hot = hot_keys(log, key, order, per_task)
    parts = distinct_in_buckets(log, key, order, hot)
    x = parts.withColumn(name, F.lead(order).over(_window(key, order, hot)))
    if hot is None:
        return x
    heads = (parts.join(hot.select(key), key, "left_semi")
             .groupBy(key, "_b").agg(F.min(order).alias("_head")))
    carry = (heads.withColumn("_carry", F.lead("_head").over(Window.partitionBy(key).orderBy("_b")))
             .select(key, "_b", "_carry"))
    return (_carry_join(x, carry, key, hot)
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_carry", "_b"))


def with_position(log: DataFrame, key: str, order: str = "seq", name: str = "position",
                  per_task: int = DEFAULT_PER_TASK) -> DataFrame:
    """Each distinct record with its place among its key's records, from 1 without gaps."""
    hot = hot_keys(log, key, order, per_task)
    parts = distinct_in_buckets(log, key, order, hot)
    x = parts.withColumn(name, F.row_number().over(_window(key, order, hot)).cast("long"))
    if hot is None:
        return x
    sizes = parts.join(hot.select(key), key, "left_semi").groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = sizes.select(key, "_b", F.sum("_n").over(earlier).alias("_carry"))
    return (_carry_join(x, carry, key, hot)
            .withColumn(name, F.col(name) + F.coalesce(F.col("_carry"), F.lit(0)))
            .drop("_carry", "_b"))
