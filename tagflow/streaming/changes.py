"""Streaming change feed of enabled establishments: one upsert or delete per change.

Each establishment id keeps its last valid record in the state store. Within a micro-batch
an id's records are sorted by ``seq``; records at or below the last ``seq`` in state
(copies, or records already processed) are ignored. Every remaining record is compared with
the one before it, exactly as the batch change feed does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from tagflow.operators.changes import DELETE, UPSERT
from tagflow.plans.establishments import CHANGE_COLS
from tagflow.sources.keyed_log import read_keyed_log
from tagflow.functions.records import estab_valid
from tagflow.schemas import ESTAB_COLS, ESTAB_LOG
from tagflow.sources.logs import ESTAB_LOG_TABLE, read_log, table_path
from tagflow.streaming.runner import run_dirs, run_until_done, start

RECORD_FIELDS = ["CodEc", "tipoEC", "liberadoOperacao", "codGrupoEc"]
STATE_SCHEMA = "seq long, CodEc long, tipoEC string, liberadoOperacao int, codGrupoEc long"
CHANGES_SCHEMA = ("seq long, op string, codGrupoEc long, id long, CodEc long, tipoEC string, "
                  "liberadoOperacao int")


def changes_function(passthrough: tuple[str, ...] = ()):
    """The per-id state function; ``passthrough`` columns of the new record ride along."""
    cols = ["seq"] + RECORD_FIELDS

    def changes_for_key(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.drop_duplicates("seq").sort_values("seq", kind="stable")
        last = state.get if state.exists else None
        if last is not None:
            pdf = pdf[pdf["seq"] > last[0]]
        if pdf.empty:
            return
        prev = dict(zip(cols, last)) if last is not None else None
        out = []
        for new in pdf[cols + list(passthrough)].to_dict("records"):
            extra = tuple(new[c] for c in passthrough)
            new_in = new["liberadoOperacao"] == 1
            prev_in = prev is not None and prev["liberadoOperacao"] == 1
            if prev_in and (not new_in or prev["codGrupoEc"] != new["codGrupoEc"]):
                out.append((new["seq"], DELETE, prev["codGrupoEc"], key[0], prev["CodEc"],
                            prev["tipoEC"], prev["liberadoOperacao"]) + extra)
            if new_in:
                out.append((new["seq"], UPSERT, new["codGrupoEc"], key[0], new["CodEc"],
                            new["tipoEC"], new["liberadoOperacao"]) + extra)
            prev = new
        state.update(tuple(prev[c] for c in cols))
        if out:
            yield pd.DataFrame(out, columns=CHANGE_COLS + list(passthrough))

    return changes_for_key


def enabled_changes_stream(estab_stream: DataFrame, passthrough: tuple[str, ...] = (),
                           passthrough_ddl: str = "") -> DataFrame:
    """Streaming DataFrame of enabled-establishment changes (append only).

    ``estab_stream`` holds valid or invalid records with ``seq`` and the record fields;
    ``passthrough`` columns (declared by ``passthrough_ddl``) are copied from the record
    that causes each change.
    """
    valid = estab_stream.where(estab_valid()).select("seq", *ESTAB_COLS, *passthrough)
    out_schema = CHANGES_SCHEMA + (", " + passthrough_ddl if passthrough_ddl else "")
    return valid.groupBy("id").applyInPandasWithState(
        changes_function(passthrough), out_schema, STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def start_enabled_changes(estab_stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Append every change to a Parquet log at ``out``; exactly once through the checkpoint."""
    changes = enabled_changes_stream(estab_stream)
    return start(changes.writeStream.format("parquet").outputMode("append"), checkpoint, once,
                 path=out)


def stream_enabled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled changes emitted continuously from the establishment stream (final result)."""
    dirs = run_dirs(spark, "stream-enabled-changes")
    stream = read_log(spark, table_path(data_dir, ESTAB_LOG_TABLE), ESTAB_LOG, streaming=True)
    run_until_done(start_enabled_changes(stream, dirs.out, dirs.checkpoint))
    return spark.read.schema(CHANGES_SCHEMA).parquet(dirs.out)


def _write_feed_batch(out: str):
    from tagflow.sources.keyed_log import write_keyed_log

    def write(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, rewritten whole if the batch runs again.
        write_keyed_log(batch, f"{out}/batch={batch_id:012d}", "codGrupoEc", "seq")

    return write


def start_enabled_by_group_feed(estab_stream: DataFrame, out: str, checkpoint: str,
                                once: bool = True):
    """Publish changes keyed by group: each micro-batch is a keyed-log segment in seq order."""
    changes = enabled_changes_stream(estab_stream)
    return start(changes.writeStream.foreachBatch(_write_feed_batch(out)), checkpoint, once)


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """All published changes (segments are read in batch order, keys in seq order)."""
    return read_keyed_log(spark, out).select(*CHANGE_COLS)


def stream_enabled_by_group_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live establishment job: changes keyed by group, published continuously."""
    dirs = run_dirs(spark, "stream-enabled-feed")
    stream = read_log(spark, table_path(data_dir, ESTAB_LOG_TABLE), ESTAB_LOG, streaming=True)
    run_until_done(start_enabled_by_group_feed(stream, dirs.out, dirs.checkpoint))
    return read_feed(spark, dirs.out)

