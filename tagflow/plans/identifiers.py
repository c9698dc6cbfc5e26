"""Jobs over the tag log: current table, per-group views, versions and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.operators.logs import collapse_repeats as collapse
from tagflow.operators.logs import rekey, versions
from tagflow.operators.tables import latest_by_key
from tagflow.plans.sql import CURRENT_TAGS, VALID_TAGS, with_ctes
from tagflow.schemas import TAG_COLS
from tagflow.sources.logs import tag_log, valid_tags

TABLE_COLS = ["seq"] + TAG_COLS


def current_tags(log: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Latest valid record per tag id (only the listed columns are carried)."""
    cols = cols or TABLE_COLS
    return latest_by_key(valid_tags(log), "id", "seq", cols).select(*cols)


def latest_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag table: the latest valid record of every tag, whatever its change time."""
    return current_tags(tag_log(spark, data_dir))


LATEST_IDENTIFIER_SQL = with_ctes(VALID_TAGS, CURRENT_TAGS) + """
SELECT * FROM current_tags"""


def latest_identifier_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags keyed by group: the latest valid tag record of each group survives."""
    log = valid_tags(tag_log(spark, data_dir))
    return latest_by_key(log, "codGrupoEc", "seq", TABLE_COLS).select(*TABLE_COLS)


LATEST_IDENTIFIER_PER_GROUP_SQL = with_ctes(VALID_TAGS) + """
SELECT seq, id, tipoIdent, dataAlteracao, placa, ativo, bloqueioTemp, bloqueioSaldo, codGrupoEc
FROM (SELECT *, row_number() OVER (PARTITION BY codGrupoEc ORDER BY seq DESC) AS rn
      FROM valid_tags) WHERE rn = 1"""


def identifier_count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags whose current record is in each group, and how many of them are active."""
    cur = current_tags(tag_log(spark, data_dir), ["seq", "id", "ativo", "codGrupoEc"])
    return cur.groupBy("codGrupoEc").agg(
        F.count(F.lit(1)).alias("tags"),
        F.count(F.when(F.col("ativo"), 1)).alias("active"),
    )


IDENTIFIER_COUNT_BY_GROUP_SQL = with_ctes(VALID_TAGS, CURRENT_TAGS) + """
SELECT codGrupoEc, count(*) AS tags, count(*) FILTER (WHERE ativo) AS active
FROM current_tags GROUP BY codGrupoEc"""


def identifier_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity range of every valid tag record in arrival order (change time ignored)."""
    v = versions(valid_tags(tag_log(spark, data_dir)), "id", "seq")
    return v.select("id", "valid_from", "valid_to", *TAG_COLS[1:])


IDENTIFIER_VERSIONS_SQL = with_ctes(VALID_TAGS) + """
SELECT id, seq AS valid_from, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS valid_to,
       tipoIdent, dataAlteracao, placa, ativo, bloqueioTemp, bloqueioSaldo, codGrupoEc
FROM valid_tags"""


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag log without records that repeat the tag's previous record unchanged."""
    kept = collapse(valid_tags(tag_log(spark, data_dir)), "id", TAG_COLS[1:], "seq")
    return kept.select(*TABLE_COLS)


COLLAPSE_REPEATS_SQL = with_ctes(VALID_TAGS) + """,
pairs AS (
  SELECT *, lag(struct_pack(tipoIdent, dataAlteracao, placa, ativo, bloqueioTemp,
                            bloqueioSaldo, codGrupoEc)) OVER (PARTITION BY id ORDER BY seq) AS p
  FROM valid_tags
)
SELECT seq, id, tipoIdent, dataAlteracao, placa, ativo, bloqueioTemp, bloqueioSaldo, codGrupoEc
FROM pairs
WHERE p IS NULL OR p <> struct_pack(tipoIdent, dataAlteracao, placa, ativo, bloqueioTemp,
                                    bloqueioSaldo, codGrupoEc)"""


def rekey_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored tag row keyed by its establishment group, unchanged."""
    return rekey(tag_log(spark, data_dir), "codGrupoEc")


REKEY_BY_GROUP_SQL = "SELECT codGrupoEc AS key, * FROM tag_log"


def log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag log read from its start with the declared schema, one row per record."""
    return tag_log(spark, data_dir).dropDuplicates(["seq"])


LOG_REPLAY_SQL = "SELECT DISTINCT * FROM tag_log"


def plate_key(col: str = "placa"):
    """A plate as one vehicle: upper case, without white space or hyphens.

    Plates arrive in varying case and spacing and sometimes with a hyphen; both plate
    formats keep their own letters and digits, so they stay distinct.
    """
    return F.upper(F.regexp_replace(F.col(col), r"[\s\-]", ""))


def plate_moves_of(log: DataFrame) -> DataFrame:
    """Valid tag records whose plate was last seen (in arrival order) on another tag.

    One row per such record: ``seq, plate, from_id, to_id, placa`` (the record's raw plate).
    The previous record of each plate is found per plate in arrival order; a plate carried by
    very many records is split across tasks.
    """
    from tagflow.operators.logs import with_previous

    tags = valid_tags(log).select("seq", "id", "placa").withColumn("plate", plate_key())
    prev = with_previous(tags, "plate", ["id"], "seq", "_prev")
    moved = prev.where(F.col("_prev").isNotNull() & (F.col("_prev.id") != F.col("id")))
    return moved.select("seq", "plate", F.col("_prev.id").alias("from_id"),
                        F.col("id").alias("to_id"), "placa")


def plate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plates that moved to another tag, record by record (for audits of plate reuse)."""
    return plate_moves_of(tag_log(spark, data_dir))


PLATE_MOVES_SQL = with_ctes(VALID_TAGS) + """,
plates AS (
  SELECT seq, id, placa, upper(regexp_replace(placa, '[\\s\\-]', '', 'g')) AS plate
  FROM valid_tags
),
pairs AS (
  SELECT *, lag(id) OVER (PARTITION BY plate ORDER BY seq) AS from_id FROM plates
)
SELECT seq, plate, from_id, id AS to_id, placa FROM pairs
WHERE from_id IS NOT NULL AND from_id <> id"""
