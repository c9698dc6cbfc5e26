"""Published feeds: logs re-keyed for their consumers and written as keyed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators.logs import rekey
from tagflow.plans.establishments import CHANGE_COLS, estab_changes
from tagflow.schemas import TAG_COLS
from tagflow.session import new_run_dir
from tagflow.sources.keyed_log import read_keyed_log, write_keyed_log
from tagflow.sources.logs import estab_log, valid_tags


def keyed_estab_log(log: DataFrame) -> DataFrame:
    """The establishment log keyed by id, one row per record, no other validation."""
    return rekey(log.dropDuplicates(["seq"]), "id")


def keyed_sink_roundtrip_at(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the establishment log as a keyed log at ``out`` and read it back."""
    log = estab_log(spark, data_dir)
    keyed = keyed_estab_log(log)
    write_keyed_log(keyed, out, "key", "seq")
    return read_keyed_log(spark, out, keyed.schema)


def keyed_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishment log written keyed by id into a fresh folder and read back."""
    return keyed_sink_roundtrip_at(spark, data_dir, new_run_dir(spark, "keyed-sink"))


KEYED_SINK_ROUNDTRIP_SQL = "SELECT DISTINCT id AS key, * FROM estab_log"


def enabled_feed(log: DataFrame) -> DataFrame:
    """Enabled-establishment changes keyed by group (the live establishment job)."""
    return estab_changes(log).select(*CHANGE_COLS)


def run_enabled_by_group_feed(spark: SparkSession, estab_path: str, out: str) -> DataFrame:
    """Read an establishment log, publish its enabled changes keyed by group at ``out``."""
    from tagflow.schemas import ESTAB_LOG
    from tagflow.sources.logs import read_log

    feed = enabled_feed(read_log(spark, estab_path, ESTAB_LOG))
    write_keyed_log(feed, out, "codGrupoEc", "seq")
    return read_keyed_log(spark, out, feed.schema)


def enabled_by_group_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enabled-establishment change feed published as a log keyed by group."""
    from tagflow.sources.logs import ESTAB_LOG_TABLE, table_path

    return run_enabled_by_group_feed(spark, table_path(data_dir, ESTAB_LOG_TABLE),
                                     new_run_dir(spark, "enabled-feed"))


def identifiers_feed(log: DataFrame) -> DataFrame:
    """Valid tag records keyed by group, records unchanged (the live tag job)."""
    return rekey(valid_tags(log).dropDuplicates(["seq"]), "codGrupoEc")


def run_identifiers_by_group_feed(spark: SparkSession, tag_path: str, out: str) -> DataFrame:
    """Read a tag log, publish its valid records keyed by group at ``out``."""
    from tagflow.schemas import TAG_LOG
    from tagflow.sources.logs import read_log

    feed = identifiers_feed(read_log(spark, tag_path, TAG_LOG))
    write_keyed_log(feed, out, "key", "seq")
    return read_keyed_log(spark, out, feed.schema)


def identifiers_by_group_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tag records republished as a log keyed by group."""
    from tagflow.sources.logs import TAG_LOG_TABLE, table_path

    return run_identifiers_by_group_feed(spark, table_path(data_dir, TAG_LOG_TABLE),
                                         new_run_dir(spark, "tag-feed"))


IDENTIFIERS_BY_GROUP_FEED_SQL = """
SELECT DISTINCT codGrupoEc AS key, seq, """ + ", ".join(TAG_COLS) + """
FROM tag_log
WHERE id IS NOT NULL AND tipoIdent IS NOT NULL AND dataAlteracao IS NOT NULL
  AND placa IS NOT NULL AND ativo IS NOT NULL AND bloqueioTemp IS NOT NULL
  AND bloqueioSaldo IS NOT NULL AND codGrupoEc IS NOT NULL"""
