"""Change feed of enabled establishments that corrects itself when records arrive late.

Each record's changes are published as soon as it lands, compared with the record before it
among those landed so far. A late record also alters what the next record of its establishment
meant, so that record's changes are published again. A publication replaces earlier ones of the
same ``seq``; an empty one voids them. Records are accepted however late they are: the valid
records stay on disk, and a micro-batch reads those of the establishments that it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagflow.functions.records import enabled
from tagflow.operators.changes import change_rows
from tagflow.operators.logs import with_previous
from tagflow.plans.establishments import CHANGE_COLS
from tagflow.schemas import ESTAB_COLS, ESTAB_LOG
from tagflow.sources.logs import read_log, table_path, valid_estabs
from tagflow.streaming.landed import BATCH, first_landed, land, landed
from tagflow.streaming.runner import run_dirs, run_until_done, start

RECORDS = T.StructType([ESTAB_LOG[c] for c in ["seq", *ESTAB_COLS]])
FIELDS = ["id", "codGrupoEc", "CodEc", "tipoEC", "liberadoOperacao"]
PUBLISHED = T.StructType([ESTAB_LOG["seq"], T.StructField("changes", T.ArrayType(T.StructType(
    [ESTAB_LOG["seq"], T.StructField("op", T.StringType()), *[ESTAB_LOG[c] for c in FIELDS]])))])
#: Establishment records with the time at which each landed.
ARRIVALS = T.StructType([*RECORDS.fields, T.StructField("landed", T.TimestampType())])


def correcting_batches(root: str):
    """``foreachBatch`` that publishes the changes which a micro-batch adds, alters or voids."""

    def run(batch: DataFrame, batch_id: int) -> None:
        land(valid_estabs(batch), f"{root}/records", batch_id)
        records = landed(batch.sparkSession, RECORDS, f"{root}/records", batch_id)
        ids = records.where(F.col(BATCH) == batch_id).select("id").distinct()
        known = first_landed(records.join(ids, "id", "left_semi"), ["id", "seq"])
        flagged = known.withColumn("_in", enabled()).withColumn("_new", F.col(BATCH) == batch_id)
        rows = with_previous(flagged, "id", [*FIELDS, "_in", "_new"], "seq", "_prev")
        rows = rows.where(F.col("_new") | F.coalesce("_prev._new", F.lit(False)))
        changes = change_rows(F.struct(*FIELDS), F.col("_prev"), F.col("_in"), F.coalesce("_prev._in", F.lit(False)),
                              "codGrupoEc", F.col("seq"), FIELDS)
        land(rows.select("seq", changes.alias("changes")), f"{root}/published", batch_id)

    return run


def start_corrected_changes(arrivals: DataFrame, root: str, checkpoint: str, once: bool = True):
    """Publish changes under ``root`` as records land, in any order of ``seq``."""
    return start(arrivals.writeStream.foreachBatch(correcting_batches(root)), checkpoint, once)


def corrected_changes(spark: SparkSession, root: str) -> DataFrame:
    """The published feed after its own corrections, one row per change."""
    published = landed(spark, PUBLISHED, f"{root}/published")
    last = published.groupBy("seq").agg(F.max_by("changes", BATCH).alias("changes"))
    return last.select(F.inline("changes")).select(*CHANGE_COLS)


def stream_enabled_changes_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of enabled establishments from records that land out of order."""
    dirs = run_dirs(spark, "corrected-changes")
    arrivals = read_log(spark, table_path(data_dir, "estab_arrivals"), ARRIVALS, streaming=True)
    run_until_done(start_corrected_changes(arrivals, dirs.root, dirs.checkpoint))
    return corrected_changes(spark, dirs.root)


ENABLED_CHANGES_OF_ARRIVALS_SQL = """
WITH records AS (
  SELECT DISTINCT seq, id, CodEc, tipoEC, liberadoOperacao AS lib, codGrupoEc AS grp FROM estab_arrivals
  WHERE id IS NOT NULL AND CodEc IS NOT NULL AND tipoEC IS NOT NULL AND liberadoOperacao IS NOT NULL
    AND codGrupoEc IS NOT NULL
),
pairs AS (
  SELECT *, lag(lib) OVER w AS p_lib, lag(grp) OVER w AS p_grp, lag(CodEc) OVER w AS p_cod, lag(tipoEC) OVER w AS p_tipo
  FROM records WINDOW w AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, 'upsert' AS op, grp AS codGrupoEc, id, CodEc, tipoEC, lib AS liberadoOperacao FROM pairs WHERE lib = 1
UNION ALL
SELECT seq, 'delete', p_grp, id, p_cod, p_tipo, p_lib FROM pairs WHERE p_lib = 1 AND (lib <> 1 OR p_grp <> grp)"""
