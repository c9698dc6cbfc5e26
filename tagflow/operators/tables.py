"""Log-to-table reductions and aggregates per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(log: DataFrame, key: str, order: str = "seq",
                  cols: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the whole record with the greatest ``order``.

    Runs as a partial aggregate on each input partition before the shuffle, so a key with
    very many records sends one row per partition, not all of its records. Rows that share
    ``order`` are copies of one record, so ties cannot change the result.
    """
    cols = [c for c in (cols or log.columns) if c != key]
    if order not in cols:
        cols = [order] + cols
    packed = F.max_by(F.struct(*cols), F.col(order)).alias("_r")
    return log.groupBy(key).agg(packed).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_by_offset(log: DataFrame, key: str, cols: list[str], order: str = "seq") -> DataFrame:
    """Per ``key`` and per column, the value from the latest record where it is not null.

    Columns may come from different records; a column that is never set stays null.
    """
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols
    ]
    return log.groupBy(key).agg(*aggs)


def filter_table(log: DataFrame, key: str, predicate: Column, order: str = "seq",
                 cols: list[str] | None = None) -> DataFrame:
    """Keys whose *current* row passes ``predicate``: reduce first, then filter."""
    return latest_by_key(log, key, order, cols).where(predicate)


def regroup_table(table: DataFrame, new_key: str, order: str = "seq") -> DataFrame:
    """Re-key a table (one row per old key) by ``new_key``; the latest row wins.

    A value of ``new_key`` that no current row holds any more simply does not appear.
    """
    return latest_by_key(table, new_key, order)


def count_records(log: DataFrame, key: str, order: str = "seq", name: str = "count") -> DataFrame:
    """Records per key, where rows sharing ``order`` are one record."""
    return (log.select(key, order).distinct()
            .groupBy(key).agg(F.count(F.lit(1)).alias(name)))


def collect_by_key(log: DataFrame, key: str, fields: list[str], order: str = "seq",
                   name: str = "Ecs") -> DataFrame:
    """Per key, the records as an array of ``struct(fields)`` in ``order``.

    The array is built from partial lists on every input partition and sorted once per key.
    """
    item = F.struct(F.col(order).alias("_o"), F.struct(*fields).alias("_v"))
    return (log.groupBy(key)
            .agg(F.sort_array(F.collect_list(item)).alias("_items"))
            .select(key, F.transform("_items", lambda x: x["_v"]).alias(name)))
