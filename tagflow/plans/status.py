"""The flagship: status of each tag at every enabled establishment of its group.

Current form (latest tag x current enabled establishments, joined on the group), nested
form (tag with its group's establishment array), as-of form (each tag record against the
establishments enabled when it arrived), at a cut of the logs, and the difference between
a cut and now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.records import enabled, estab_valid, tag_valid
from tagflow.operators.joins import join_group_members, status_columns, status_rows
from tagflow.operators.logs import versions
from tagflow.plans.establishments import current_estabs, enabled_estabs, members_by_group
from tagflow.plans.identifiers import current_tags
from tagflow.plans.sql import (
    CURRENT_ESTABS,
    CURRENT_TAGS,
    ENABLED_ESTABS,
    STATUS_SELECT,
    VALID_ESTABS,
    VALID_TAGS,
    with_ctes,
)
from tagflow.schemas import STATUS_COLS
from tagflow.sources.logs import estab_log, tag_log, valid_estabs, valid_tags

# Tag columns the status needs (validity is checked on all fields before pruning).
STATUS_TAG_COLS = ["seq", "id", "tipoIdent", "dataAlteracao", "placa", "ativo",
                   "bloqueioSaldo", "codGrupoEc"]


def status_of(estabs_log: DataFrame, tags_log: DataFrame) -> DataFrame:
    """Status rows of the current tags at the current enabled establishments (a bag)."""
    tags = current_tags(tags_log, STATUS_TAG_COLS)
    estabs = enabled_estabs(estabs_log, ["CodEc", "codGrupoEc"]).select("codGrupoEc", "CodEc")
    return status_rows(tags, estabs)


def identifier_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: status of each current tag at every enabled establishment of its group."""
    return status_of(estab_log(spark, data_dir), tag_log(spark, data_dir))


IDENTIFIER_STATUS_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS, VALID_TAGS,
                                  CURRENT_TAGS) + STATUS_SELECT


def status_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship rows keyed by establishment code, each code's rows together by tag id."""
    rows = identifier_status(spark, data_dir)
    keyed = rows.select(F.col("CodEc").alias("key"), *STATUS_COLS)
    # Range partitioning on (code, tag id) keeps each code's rows in one ordered run while a
    # code of a hot group (a large share of all tags) spreads over several partitions.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartitionByRange(n, "key", "id").sortWithinPartitions("key", "id")


STATUS_BY_CODE_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS, VALID_TAGS,
                               CURRENT_TAGS) + """
SELECT CodEc AS key, * FROM (""" + STATUS_SELECT + ")"


def tag_with_ecs(estabs_log: DataFrame, tags_log: DataFrame) -> DataFrame:
    """Each current tag with its group's enabled establishments as a nested record."""
    groups = members_by_group(enabled_estabs(estabs_log))
    tags = current_tags(tags_log)
    return join_group_members(tags, groups)


def identifier_group_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current tag joined to its group's current enabled establishments, nested."""
    return tag_with_ecs(estab_log(spark, data_dir), tag_log(spark, data_dir))


IDENTIFIER_GROUP_JOIN_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS, VALID_TAGS,
                                      CURRENT_TAGS) + """,
groups AS (
  SELECT codGrupoEc,
    list({'id': id, 'CodEc': CodEc, 'tipoEC': tipoEC, 'liberadoOperacao': liberadoOperacao,
          'codGrupoEc': codGrupoEc} ORDER BY seq) AS Ecs
  FROM enabled_estabs GROUP BY codGrupoEc
)
SELECT t.id,
  {'id': t.id, 'tipoIdent': t.tipoIdent, 'dataAlteracao': t.dataAlteracao, 'placa': t.placa,
   'ativo': t.ativo, 'bloqueioTemp': t.bloqueioTemp, 'bloqueioSaldo': t.bloqueioSaldo,
   'codGrupoEc': t.codGrupoEc} AS Identificador,
  g.Ecs
FROM current_tags t JOIN groups g ON t.codGrupoEc = g.codGrupoEc"""


def status_fanout_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: current tags, enabled establishments and the status rows they give."""
    tags = (current_tags(tag_log(spark, data_dir), ["seq", "id", "codGrupoEc"])
            .groupBy("codGrupoEc").agg(F.count(F.lit(1)).alias("tags")))
    estabs = (enabled_estabs(estab_log(spark, data_dir))
              .groupBy("codGrupoEc").agg(F.count(F.lit(1)).alias("establishments")))
    return (tags.join(estabs, "codGrupoEc")
            .withColumn("status_rows", F.col("tags") * F.col("establishments")))


STATUS_FANOUT_BY_GROUP_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS, VALID_TAGS,
                                       CURRENT_TAGS) + """
SELECT t.codGrupoEc, t.tags, e.establishments, t.tags * e.establishments AS status_rows
FROM (SELECT codGrupoEc, count(*) AS tags FROM current_tags GROUP BY codGrupoEc) t
JOIN (SELECT codGrupoEc, count(*) AS establishments FROM enabled_estabs GROUP BY codGrupoEc) e
  ON t.codGrupoEc = e.codGrupoEc"""


def unserved_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tags whose group has no enabled establishment, so that none accepts them.

    ``establishments`` counts those that name the group at present, enabled or not.
    """
    tags = current_tags(tag_log(spark, data_dir), ["seq", "id", "codGrupoEc", "ativo"])
    groups = (current_estabs(estab_log(spark, data_dir)).groupBy("codGrupoEc")
              .agg(F.count(F.lit(1)).alias("establishments"), F.count_if(enabled()).alias("_open")))
    return (tags.join(groups, "codGrupoEc", "left").where(F.coalesce("_open", F.lit(0)) == 0)
            .select("id", "codGrupoEc", "ativo", F.coalesce("establishments", F.lit(0)).alias("establishments")))


UNSERVED_TAGS_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS, VALID_TAGS, CURRENT_TAGS) + """
SELECT id, codGrupoEc, ativo,
       (SELECT count(*) FROM current_estabs e WHERE e.codGrupoEc = t.codGrupoEc) AS establishments
FROM current_tags t WHERE codGrupoEc NOT IN (SELECT codGrupoEc FROM enabled_estabs)"""


# ---- as-of ---------------------------------------------------------------------------------

def status_as_of(estabs_log: DataFrame, tags_log: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each valid tag record with its status at the establishments enabled when it arrived.

    An establishment counts for tag record R when its latest valid record before R is
    enabled and in R's group. Establishment versions are turned into ranges of ``seq``;
    only enabled versions can match. The range join is bucketed on ``seq`` (see
    :func:`band_join_buckets`) so a group's tag records never meet all of the group's
    versions, only those near them.
    """
    estabs = valid_estabs(estabs_log)
    # One pass over the (small) establishment log sizes the buckets.
    stats = estabs.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                       F.count(F.lit(1)).alias("n"),
                       F.approx_count_distinct("id").alias("ids")).first()
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    ranges = (versions(estabs, "id", "seq")
              .where(enabled())
              .select("codGrupoEc", "CodEc", "valid_from", "valid_to"))
    tags = valid_tags(tags_log).select(*STATUS_TAG_COLS).dropDuplicates(["seq"])
    if lo is None:
        # No valid establishment record: no tag record has an enabled establishment.
        return (tags.where(F.lit(False)).withColumn("CodEc", F.lit(None).cast("long"))
                .select("seq", *status_columns()))
    nb = buckets or band_join_buckets(n, stats["ids"])
    width = max(1, (hi - lo) // nb + 1)
    last = (hi - lo) // width + 1  # bucket that collects every tag record after the last version

    def bucket(c):
        return F.least(F.floor((c - F.lit(lo)) / F.lit(width)).cast("long"), F.lit(last))

    r = ranges.select(
        F.col("codGrupoEc").alias("_g"), "CodEc", "valid_from", "valid_to",
        F.explode(F.sequence(bucket(F.col("valid_from")),
                             F.coalesce(bucket(F.col("valid_to")), F.lit(last)))).alias("_b"))
    t = tags.withColumn("_b", bucket(F.col("seq")))
    cond = ((t["codGrupoEc"] == r["_g"]) & (t["_b"] == r["_b"])
            & (r["valid_from"] < t["seq"])
            & (r["valid_to"].isNull() | (r["valid_to"] > t["seq"])))
    return t.join(r, cond, "inner").select("seq", *status_columns())


def band_join_buckets(records: int, keys: int) -> int:
    """Number of ``seq`` buckets for the as-of join.

    With B buckets the range side grows to about ``records + keys * B`` rows and a tag
    record meets about ``versions_in_group / B`` extra candidates. B near the mean number
    of versions per establishment keeps both linear in the input.
    """
    return int(max(1, records // max(1, keys)))


def identifier_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each tag record at the establishments enabled when it arrived."""
    return status_as_of(estab_log(spark, data_dir), tag_log(spark, data_dir))


IDENTIFIER_STATUS_AS_OF_SQL = with_ctes(VALID_ESTABS, VALID_TAGS) + """,
ranges AS (
  SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM valid_estabs
)
SELECT t.seq, t.id, r.CodEc, t.id AS idIdent, t.tipoIdent, t.dataAlteracao, t.placa, t.ativo,
       t.bloqueioSaldo AS bloqueado
FROM valid_tags t JOIN ranges r
  ON r.codGrupoEc = t.codGrupoEc AND r.seq < t.seq AND (r.valid_to IS NULL OR r.valid_to > t.seq)
WHERE r.liberadoOperacao = 1"""


# ---- at a cut ------------------------------------------------------------------------------

def status_at(estabs_log: DataFrame, tags_log: DataFrame, cut: int) -> DataFrame:
    """The flagship status over the records with ``seq <= cut`` only."""
    return status_of(estabs_log.where(F.col("seq") <= cut), tags_log.where(F.col("seq") <= cut))


def _states(log: DataFrame, cols: list[str], past: Column) -> DataFrame:
    """Per id, its latest record among the ``past`` ones (``b``) and of all (``a``), in one aggregation."""
    row = F.struct(*[F.col(c) for c in cols])
    return log.groupBy("id").agg(
        F.max_by(row, F.when(past, F.col("seq"))).alias("b"),
        F.max_by(row, F.col("seq")).alias("a"))


def _enabled_codes(estabs_log: DataFrame, past: Column) -> DataFrame:
    """Enabled establishments per group and business code: how many in the past, how many now."""
    def counted(side: str, at_cut: int) -> Column:
        return F.struct(F.col(f"{side}.codGrupoEc").alias("_g"), F.col(f"{side}.CodEc").alias("CodEc"),
                        F.col(f"{side}.liberadoOperacao").alias("_on"),
                        F.lit(at_cut).alias("_b"), F.lit(1 - at_cut).alias("_a"))

    states = _states(estabs_log.where(estab_valid()), ["CodEc", "liberadoOperacao", "codGrupoEc"], past)
    return (states.select(F.inline(F.array(counted("b", 1), counted("a", 0))))
            .where(F.col("_on") == 1)
            .groupBy("_g", "CodEc").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a")))


def status_changes_between(estabs_log: DataFrame, tags_log: DataFrame, cut: int) -> DataFrame:
    """Status rows whose number of copies differs between the cut and now, with both counts."""
    return status_changes_since(estabs_log, tags_log, F.col("seq") <= cut)


def status_changes_since(estabs_log: DataFrame, tags_log: DataFrame, past: Column,
                         of_tags: dict[str, Column] | None = None,
                         of_codes: dict[str, Column] | None = None) -> DataFrame:
    """Status rows whose number of copies differs between the ``past`` records and all of them.

    A tag that is the same at both points meets only the business codes of its group whose
    number of establishments changed. A tag that changed meets all codes of its old group
    as it was and all codes of its new group as it is. Rows that cannot differ are never built.

    Only a tag that moved to another group and is otherwise the same can give one row twice, if
    the groups share a code. So only rows of such tags are summed up; all others leave the join
    as they are, and no task has to hold them.

    ``of_tags`` and ``of_codes`` are further columns, worked out once for each tag (from its status
    columns) and for each code of a group instead of once for each row.
    """
    codes = _enabled_codes(estabs_log, past).withColumns(of_codes or {})
    cols = ["tipoIdent", "dataAlteracao", "placa", "ativo", "bloqueioSaldo", "codGrupoEc"]
    more = [*(of_tags or {}), *(of_codes or {})]

    def version(side: str, was: bool, now: bool) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in cols],
                        F.lit(was).alias("_was"), F.lit(now).alias("_is"))

    versions = (F.when(F.col("b").eqNullSafe(F.col("a")), F.array(version("a", True, True)))
                .otherwise(F.array(version("b", True, False), version("a", False, True))))
    moved = F.col("b.codGrupoEc") != F.col("a.codGrupoEc")
    for c in cols[:-1]:
        moved = moved & (F.col(f"b.{c}") == F.col(f"a.{c}"))
    tags = (_states(tags_log.where(tag_valid()), cols, past)
            .select("id", F.coalesce(moved, F.lit(False)).alias("_moved"), F.inline(versions))
            .withColumns({"idIdent": F.col("id"), "bloqueado": F.col("bloqueioSaldo")}))
    if of_tags:
        # A one-element generator keeps Spark from working them out behind the join, for each row.
        tags = tags.withColumns(of_tags)
        tags = tags.select(F.inline(F.array(F.struct(*tags.columns))))
    differs = ~(F.col("_was") & F.col("_is")) | (F.col("_b") != F.col("_a"))

    def rows(of: DataFrame) -> DataFrame:
        return of.join(codes, (F.col("codGrupoEc") == F.col("_g")) & differs).select(
            *STATUS_COLS, *more,
            F.when(F.col("_was"), F.col("_b")).otherwise(0).alias("before"),
            F.when(F.col("_is"), F.col("_a")).otherwise(0).alias("after"))

    summed = (rows(tags.where("_moved")).groupBy(*STATUS_COLS, *more)
              .agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    return rows(tags.where("not _moved")).unionByName(summed).where(F.col("before") != F.col("after"))


def status_at_sql(cut: int) -> str:
    """Reference SQL for the status over records with ``seq <= cut``."""
    return (STATUS_AT_SQL_TEMPLATE.replace("estab_log", "(SELECT * FROM estab_log WHERE seq <= {cut})")
            .replace("tag_log", "(SELECT * FROM tag_log WHERE seq <= {cut})").format(cut=int(cut)))


STATUS_AT_SQL_TEMPLATE = IDENTIFIER_STATUS_SQL


def status_changes_sql(cut: int) -> str:
    """Reference SQL for the differences between the status at ``cut`` and now."""
    cols = ", ".join(STATUS_COLS)
    return f"""
WITH b AS (SELECT {cols}, count(*) AS before FROM ({status_at_sql(cut)}) GROUP BY ALL),
     a AS (SELECT {cols}, count(*) AS after FROM ({IDENTIFIER_STATUS_SQL}) GROUP BY ALL)
SELECT {", ".join(f"coalesce(b.{c}, a.{c}) AS {c}" for c in STATUS_COLS)},
       coalesce(b.before, 0) AS before, coalesce(a.after, 0) AS after
FROM b FULL OUTER JOIN a ON {" AND ".join(f"b.{c} = a.{c}" for c in STATUS_COLS)}
WHERE coalesce(b.before, 0) <> coalesce(a.after, 0)"""

