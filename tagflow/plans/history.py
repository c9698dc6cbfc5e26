"""The logs through time: status periods, numbered group histories and log compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.records import enabled, estab_valid, tag_valid
from tagflow.operators.logs import collapse_repeats, versions
from tagflow.operators.ordered import with_position
from tagflow.plans.sql import VALID_ESTABS, VALID_TAGS, with_ctes
from tagflow.plans.status import band_join_buckets
from tagflow.schemas import ESTAB_COLS
from tagflow.sources.logs import ESTAB_LOG_TABLE, TAG_LOG_TABLE, estab_log, tag_log, valid_estabs, valid_tags

PERIOD_COLS = ["id", "estab_id", "valid_from", "valid_to", "CodEc", "idIdent", "tipoIdent", "dataAlteracao", "placa",
               "ativo", "bloqueado"]


def periods(log: DataFrame, fields: list[str]) -> DataFrame:
    """Ranges of ``seq`` in which an id's ``fields`` stay the same; resends split nothing."""
    return versions(collapse_repeats(log.select("seq", "id", *fields), "id", fields), "id")


def status_periods(estabs_log: DataFrame, tags_log: DataFrame, buckets: int | None = None) -> DataFrame:
    """From when until when each tag had which status at which establishment.

    Both logs become ranges of unchanged state, and ranges that overlap within a group are
    joined. Ranges are dealt into buckets of ``seq``, so that a group's long history is compared
    only with what held at about the same time; a pair is kept in the bucket where it begins.
    The logs share no ``seq``, so two ranges of a pair never meet without a gap.
    """
    estabs = valid_estabs(estabs_log).withColumn("open", enabled())
    tags = valid_tags(tags_log)
    size = [F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n"),
            F.approx_count_distinct("id").alias("ids")]
    e, t = estabs.agg(*size).first(), tags.agg(*size).first()
    lo, hi = min(e["lo"] or 0, t["lo"] or 0), max(e["hi"] or 0, t["hi"] or 0)
    count = buckets or min(band_join_buckets(x["n"], x["ids"]) for x in (e, t))
    width = (hi - lo) // count + 1

    def dealt(ranges: DataFrame) -> DataFrame:
        first, last = (F.expr(f"({c} - {lo}L) div {width}L") for c in ("valid_from", f"coalesce(valid_to, {hi}L)"))
        return ranges.withColumn("bucket", F.explode(F.sequence(first, last)))

    e = dealt(periods(estabs, ["CodEc", "open", "codGrupoEc"]).where("open")).select(
        "codGrupoEc", "bucket", "CodEc", F.col("id").alias("estab_id"), F.col("valid_from").alias("e_from"),
        F.col("valid_to").alias("e_to"))
    t = dealt(periods(tags, ["tipoIdent", "dataAlteracao", "placa", "ativo", "bloqueioSaldo", "codGrupoEc"]))
    start = F.greatest("valid_from", "e_from")
    # greatest and least pass over nulls: an open end gives way to a known one.
    end = F.least("valid_to", "e_to")
    both = t.join(e, ["codGrupoEc", "bucket"]).where(
        (end.isNull() | (start < end)) & (F.expr(f"(greatest(valid_from, e_from) - {lo}L) div {width}L") == F.col("bucket")))
    return both.select("id", "estab_id", start.alias("valid_from"), end.alias("valid_to"), "CodEc", F.col("id").alias("idIdent"),
                       "tipoIdent", "dataAlteracao", "placa", "ativo", F.col("bloqueioSaldo").alias("bloqueado"))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of every tag at every establishment through time, to settle disputed passages."""
    return status_periods(estab_log(spark, data_dir), tag_log(spark, data_dir))


# Each pair's state after every record of either side; a period begins where it changes.
STATUS_HISTORY_SQL = with_ctes(VALID_ESTABS, VALID_TAGS) + """,
e AS (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS until FROM valid_estabs),
t AS (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS until FROM valid_tags),
pieces AS (
  SELECT t.id, e.id AS estab_id, greatest(t.seq, e.seq) AS a, least(t.until, e.until) AS b, e.CodEc, t.tipoIdent,
         t.dataAlteracao, t.placa, t.ativo, t.bloqueioSaldo AS bloqueado
  FROM t JOIN e ON t.codGrupoEc = e.codGrupoEc AND e.liberadoOperacao = 1
   AND t.seq < coalesce(e.until, 9223372036854775807) AND e.seq < coalesce(t.until, 9223372036854775807)
),
marked AS (
  SELECT *, CASE WHEN lag(b) OVER w = a AND lag((CodEc, tipoIdent, dataAlteracao, placa, ativo, bloqueado)) OVER w
    = (CodEc, tipoIdent, dataAlteracao, placa, ativo, bloqueado) THEN 0 ELSE 1 END AS begins
  FROM pieces WINDOW w AS (PARTITION BY id, estab_id ORDER BY a)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY id, estab_id ORDER BY a) AS period FROM marked)
SELECT id, estab_id, min(a) AS valid_from, CASE WHEN count(b) = count(*) THEN max(b) END AS valid_to, CodEc,
       id AS idIdent, tipoIdent, dataAlteracao, placa, ativo, bloqueado
FROM numbered GROUP BY id, estab_id, period, CodEc, tipoIdent, dataAlteracao, placa, ativo, bloqueado"""


def group_history_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that names a group, numbered from 1 in arrival order, to read long histories in pages."""
    log = valid_estabs(estab_log(spark, data_dir))
    return with_position(log, "codGrupoEc").select("codGrupoEc", "position", "seq", *[c for c in ESTAB_COLS if c != "codGrupoEc"])


GROUP_HISTORY_PAGED_SQL = with_ctes(VALID_ESTABS) + """
SELECT codGrupoEc, row_number() OVER (PARTITION BY codGrupoEc ORDER BY seq) AS position, seq, id, CodEc, tipoEC,
       liberadoOperacao
FROM valid_estabs"""


def compacted(log: DataFrame, cut: int) -> DataFrame:
    """The records after ``cut``, and each id's last one up to it, whole and unchanged.

    Every state at ``cut`` or later is the same as from the full log. The log holds valid
    records; rows that share ``seq`` are copies of one record.
    """
    row = F.struct(*log.columns)
    last = log.where(F.col("seq") <= cut).groupBy("id").agg(F.max_by(row, "seq").alias("r")).select("r.*")
    return log.where(F.col("seq") > cut).dropDuplicates(["seq"]).unionByName(last)


def write_compacted_logs(spark: SparkSession, data_dir: str, out: str, cut: int) -> DataFrame:
    """Write both logs without the records replaced by ``cut``; returns ``log, seq, id`` of those kept."""
    kept = []
    for name, log, valid in ((ESTAB_LOG_TABLE, estab_log(spark, data_dir), estab_valid()),
                             (TAG_LOG_TABLE, tag_log(spark, data_dir), tag_valid())):
        compacted(log.where(valid), cut).write.parquet(f"{out}/{name}.parquet")
        kept.append(spark.read.schema(log.schema).parquet(f"{out}/{name}.parquet").select(F.lit(name).alias("log"), "seq", "id"))
    return kept[0].unionByName(kept[1])
