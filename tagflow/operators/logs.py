"""Record-by-record log operators: re-keying, filtering, de-duplication and versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rekey(log: DataFrame, key_from: str, name: str = "key") -> DataFrame:
    """Put a field of the record in front as the key; rows and values are unchanged.

    No data moves: the key is an ordinary column until a later step needs partitioning.
    """
    return log.select(F.col(key_from).alias(name), *log.columns)


def filter_log(log: DataFrame, predicate: Column) -> DataFrame:
    """Keep every record that passes, one by one; nothing is retracted later."""
    return log.where(predicate)


def versions(log: DataFrame, key: str, order: str = "seq",
             start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Validity range of every record: from its ``order`` to the next record's of the key.

    The current record of a key has a null end. Ranges of one key chain with no gap. Keys
    with very many records are split across tasks (see :mod:`tagflow.operators.ordered`).
    """
    from tagflow.operators.ordered import with_next_order

    return with_next_order(log, key, order, end).withColumnRenamed(order, start)


def with_previous(log: DataFrame, key: str, fields: list[str], order: str = "seq",
                  name: str = "prev") -> DataFrame:
    """Each distinct record with the previous record of its key as struct ``name``.

    ``name`` is null for the first record of a key. Keys with very many records are split
    across tasks (see :mod:`tagflow.operators.ordered`).
    """
    from tagflow.operators.ordered import with_previous as previous

    return previous(log, key, fields, order, name)


def collapse_repeats(log: DataFrame, key: str, fields: list[str], order: str = "seq") -> DataFrame:
    """Drop records whose ``fields`` equal those of the key's previous record.

    The first record of a key is kept. Comparison is exact and null-safe, so each key's
    latest state is unchanged.
    """
    prev = with_previous(log, key, fields, order, "_prev")
    same = F.col("_prev").isNotNull()
    for f in fields:
        same = same & F.col(f).eqNullSafe(F.col(f"_prev.{f}"))
    return prev.where(~same).drop("_prev")
