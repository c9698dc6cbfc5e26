"""Streaming replays and keyed sinks: logs copied once, in order, with checkpoints.

Copies of a landed record (rows sharing ``seq``) are removed with streaming
de-duplication on ``seq``, whose state lives in the (RocksDB) state store. Keyed outputs
are written by ``foreachBatch`` as one keyed-log segment per micro-batch, named by the
batch id, so a replayed batch rewrites its own segment and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators.logs import rekey
from tagflow.schemas import ESTAB_LOG, TAG_LOG
from tagflow.sources.keyed_log import read_keyed_log, write_keyed_log
from tagflow.sources.logs import ESTAB_LOG_TABLE, TAG_LOG_TABLE, read_log, table_path, valid_tags
from tagflow.streaming.runner import run_dirs, run_until_done, start


def keyed_segments(out: str, key: str, order: str = "seq"):
    """``foreachBatch`` writing each micro-batch as a keyed-log segment under ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_keyed_log(batch, f"{out}/batch={batch_id:012d}", key, order)

    return write


def start_log_replay(log_stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Copy a log from its start, one row per record, to a Parquet log at ``out``."""
    records = log_stream.dropDuplicates(["seq"])
    return start(records.writeStream.format("parquet").outputMode("append"), checkpoint, once,
                 path=out)


def stream_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag log replayed continuously from its earliest record (final copy)."""
    dirs = run_dirs(spark, "stream-log-replay")
    stream = read_log(spark, table_path(data_dir, TAG_LOG_TABLE), TAG_LOG, streaming=True)
    run_until_done(start_log_replay(stream, dirs.out, dirs.checkpoint))
    return spark.read.schema(TAG_LOG).parquet(dirs.out)


def start_keyed_sink(estab_stream: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Append the establishment stream keyed by id, each key's records in seq order."""
    keyed = rekey(estab_stream.dropDuplicates(["seq"]), "id")
    return start(keyed.writeStream.foreachBatch(keyed_segments(out, "key")), checkpoint, once)


def stream_keyed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment stream appended to a keyed log (read back whole)."""
    dirs = run_dirs(spark, "stream-keyed-sink")
    stream = read_log(spark, table_path(data_dir, ESTAB_LOG_TABLE), ESTAB_LOG, streaming=True)
    run_until_done(start_keyed_sink(stream, dirs.out, dirs.checkpoint))
    return read_keyed_log(spark, dirs.out).select("key", *ESTAB_LOG.fieldNames())


def start_identifiers_by_group_feed(tag_stream: DataFrame, out: str, checkpoint: str,
                                    once: bool = True):
    """The live tag job: valid tag records, once each, republished keyed by group."""
    keyed = rekey(valid_tags(tag_stream).dropDuplicates(["seq"]), "codGrupoEc")
    return start(keyed.writeStream.foreachBatch(keyed_segments(out, "key")), checkpoint, once)


def stream_identifiers_by_group_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tag records republished keyed by group from the tag stream."""
    from tagflow.schemas import TAG_COLS

    dirs = run_dirs(spark, "stream-tag-feed")
    stream = read_log(spark, table_path(data_dir, TAG_LOG_TABLE), TAG_LOG, streaming=True)
    run_until_done(start_identifiers_by_group_feed(stream, dirs.out, dirs.checkpoint))
    return read_keyed_log(spark, dirs.out).select("key", "seq", *TAG_COLS)
