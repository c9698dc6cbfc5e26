"""Tables as change logs: upserts and deletes, and merging changes into a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.operators.logs import with_previous

UPSERT = "upsert"
DELETE = "delete"


def change_rows(new: Column, prev: Column, new_in: Column, prev_in: Column, route: str,
                order_value: Column, fields: list[str]) -> Column:
    """Array of the changes one record causes, as structs ``(seq, op, fields...)``.

    ``new_in``/``prev_in`` say whether the new and previous rows belong to the table
    (``prev_in`` must be false when there is no previous row). A row that enters is an
    upsert; one that stays is an upsert; one that stays but changes ``route`` is a delete
    under the old route and an upsert under the new; one that leaves is a delete carrying
    the previous row. Both carry the new record's order value.
    """
    def row(op: str, src: Column) -> Column:
        return F.struct(order_value.alias("seq"), F.lit(op).alias("op"),
                        *[src[f].alias(f) for f in fields])

    moved = prev[route] != new[route]
    delete = F.when(prev_in & (~new_in | moved), row(DELETE, prev))
    upsert = F.when(new_in, row(UPSERT, new))
    return F.filter(F.array(delete, upsert), lambda x: x.isNotNull())


def table_changes(log: DataFrame, key: str, member: Column, route: str, fields: list[str],
                  order: str = "seq") -> DataFrame:
    """The change log of the table ``{latest row per key, kept when member}``.

    ``member`` is a predicate on the record's own fields (for example the enabled flag);
    ``route`` is the field the changes are delivered under (for example the group). One
    row per change, columns ``seq, op`` then ``fields``. Applying the changes in order by
    ``(route, key)`` gives the table.
    """
    fields = list(dict.fromkeys([key, route] + fields))
    flagged = log.withColumn("_in", member)
    prev = with_previous(flagged, key, fields + ["_in"], order, "_prev")
    new = F.struct(*[F.col(f) for f in fields])
    prev_in = F.coalesce(F.col("_prev._in"), F.lit(False))
    changes = change_rows(new, F.col("_prev"), F.col("_in"), prev_in, route, F.col(order), fields)
    return prev.select(F.inline(changes))


def apply_changes(table: DataFrame, changes: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Merge changes into a table keyed by ``key``: upserts insert or replace, deletes remove.

    Per key only the last change counts (greatest ``order``, a delete before an upsert of
    the same order), so merging the same batch twice gives the same table. Rows of the
    table that no change touches stay as they are.
    """
    rank = F.when(F.col("op") == UPSERT, 1).otherwise(0)
    last = (changes.withColumn("_rank", rank)
            .groupBy(key)
            .agg(F.max_by(F.struct(*[c for c in changes.columns if c != key]),
                          F.struct(F.col(order), F.col("_rank"))).alias("_c")))
    touched = last.select(key, "_c.*")
    kept = table.join(touched.select(key), key, "left_anti")
    upserts = touched.where(F.col("op") == UPSERT).select(*table.columns)
    return kept.unionByName(upserts)
