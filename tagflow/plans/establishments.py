"""Jobs over the establishment log: current table, enabled set, change feed and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.records import enabled
from tagflow.operators.changes import DELETE, UPSERT, apply_changes, table_changes
from tagflow.operators.joins import fan_out
from tagflow.operators.logs import filter_log, rekey, versions
from tagflow.operators.tables import (
    collect_by_key,
    count_records,
    filter_table,
    latest_by_key,
    latest_by_offset,
    regroup_table,
)
from tagflow.plans.sql import (
    CURRENT_ESTABS,
    ENABLED_ESTABS,
    ESTAB_CHANGES,
    VALID_ESTABS,
    with_ctes,
)
from tagflow.schemas import ESTAB_COLS
from tagflow.sources.logs import estab_log, valid_estabs

TABLE_COLS = ["seq"] + ESTAB_COLS
CHANGE_COLS = ["seq", "op", "codGrupoEc", "id", "CodEc", "tipoEC", "liberadoOperacao"]


# ---- reusable steps over DataFrames -------------------------------------------------------

def current_estabs(log: DataFrame) -> DataFrame:
    """Latest valid record per establishment id, enabled or not."""
    return latest_by_key(valid_estabs(log), "id", "seq", TABLE_COLS).select(*TABLE_COLS)


def enabled_estabs(log: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Establishments whose current record is enabled (reduce first, then filter).

    ``cols`` narrows the carried columns (``seq``, ``id`` and the flag are always kept).
    """
    cols = list(dict.fromkeys(["seq", "id", "liberadoOperacao"] + cols)) if cols else TABLE_COLS
    return filter_table(valid_estabs(log), "id", enabled(), "seq", cols).select(*cols)


def estab_changes(log: DataFrame) -> DataFrame:
    """Upserts and deletes of the enabled-establishment table, routed by group."""
    changes = table_changes(valid_estabs(log), "id", enabled(), "codGrupoEc",
                            ["CodEc", "tipoEC", "liberadoOperacao"])
    return changes.select(*CHANGE_COLS)


def members_by_group(enabled: DataFrame) -> DataFrame:
    """Per group, its current enabled establishments as an array ordered by seq."""
    return collect_by_key(enabled, "codGrupoEc", ESTAB_COLS, "seq", "Ecs")


# ---- jobs ---------------------------------------------------------------------------------

def latest_establishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The establishment table: the latest valid record of every establishment."""
    return current_estabs(estab_log(spark, data_dir))


LATEST_ESTABLISHMENT_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS) + """
SELECT seq, id, CodEc, tipoEC, liberadoOperacao, codGrupoEc FROM current_estabs"""


def enabled_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Establishments whose current record is cleared to operate."""
    return enabled_estabs(estab_log(spark, data_dir))


ENABLED_ESTABLISHMENTS_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS) + """
SELECT seq, id, CodEc, tipoEC, liberadoOperacao, codGrupoEc FROM enabled_estabs"""


def enabled_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record that is cleared to operate, one by one, nothing retracted."""
    log = valid_estabs(estab_log(spark, data_dir))
    return filter_log(log, enabled()).dropDuplicates(["seq"]).select(*TABLE_COLS)


ENABLED_LOG_RECORDS_SQL = with_ctes(VALID_ESTABS) + """
SELECT seq, id, CodEc, tipoEC, liberadoOperacao, codGrupoEc FROM valid_estabs
WHERE liberadoOperacao = 1"""


def enabled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enabled-establishment table as a change log of upserts and deletes."""
    return estab_changes(estab_log(spark, data_dir))


ENABLED_CHANGES_SQL = with_ctes(VALID_ESTABS, ESTAB_CHANGES) + """
SELECT seq, op, codGrupoEc, id, CodEc, tipoEC, liberadoOperacao FROM estab_changes"""


def change_counts_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, how many upserts and deletes the change feed sends to it."""
    changes = enabled_changes(spark, data_dir)
    return changes.groupBy("codGrupoEc").agg(
        F.count(F.when(F.col("op") == UPSERT, 1)).alias("upserts"),
        F.count(F.when(F.col("op") == DELETE, 1)).alias("deletes"),
    )


CHANGE_COUNTS_BY_GROUP_SQL = with_ctes(VALID_ESTABS, ESTAB_CHANGES) + """
SELECT codGrupoEc, count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM estab_changes GROUP BY codGrupoEc"""


def regroup_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current establishment table re-keyed by business code; latest writer wins."""
    table = latest_establishment(spark, data_dir)
    return regroup_table(table, "CodEc", "seq").select(
        "CodEc", "id", "seq", "tipoEC", "liberadoOperacao", "codGrupoEc")


REGROUP_BY_CODE_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS) + """
SELECT CodEc, id, seq, tipoEC, liberadoOperacao, codGrupoEc FROM (
  SELECT *, row_number() OVER (PARTITION BY CodEc ORDER BY seq DESC) AS rn FROM current_estabs
) WHERE rn = 1"""


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records per establishment id; resends count, copies count once."""
    return count_records(valid_estabs(estab_log(spark, data_dir)), "id", "seq", "count")


COUNT_BY_KEY_SQL = with_ctes(VALID_ESTABS) + """
SELECT id, count(*) AS count FROM valid_estabs GROUP BY id"""


def group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, every valid establishment record that named it, in arrival order."""
    log = valid_estabs(estab_log(spark, data_dir)).dropDuplicates(["seq"])
    return collect_by_key(log, "codGrupoEc", ESTAB_COLS, "seq", "Ecs")


GROUP_HISTORY_SQL = with_ctes(VALID_ESTABS) + """
SELECT codGrupoEc,
  list({'id': id, 'CodEc': CodEc, 'tipoEC': tipoEC, 'liberadoOperacao': liberadoOperacao,
        'codGrupoEc': codGrupoEc} ORDER BY seq) AS Ecs
FROM valid_estabs GROUP BY codGrupoEc"""


def group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, its current enabled establishments as the nested group record."""
    return members_by_group(enabled_establishments(spark, data_dir))


GROUP_MEMBERS_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS) + """
SELECT codGrupoEc,
  list({'id': id, 'CodEc': CodEc, 'tipoEC': tipoEC, 'liberadoOperacao': liberadoOperacao,
        'codGrupoEc': codGrupoEc} ORDER BY seq) AS Ecs
FROM enabled_estabs GROUP BY codGrupoEc"""


def enabled_count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of currently enabled establishments per group."""
    return (enabled_establishments(spark, data_dir)
            .groupBy("codGrupoEc").agg(F.count(F.lit(1)).alias("establishments")))


ENABLED_COUNT_BY_GROUP_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS) + """
SELECT codGrupoEc, count(*) AS establishments FROM enabled_estabs GROUP BY codGrupoEc"""


def latest_by_offset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per establishment, the latest non-null value of each column over the whole log."""
    log = estab_log(spark, data_dir)
    return latest_by_offset(log, "id", ["CodEc", "tipoEC", "liberadoOperacao", "codGrupoEc"])


LATEST_BY_OFFSET_SQL = """
SELECT id,
  arg_max(CodEc, seq) FILTER (WHERE CodEc IS NOT NULL) AS CodEc,
  arg_max(tipoEC, seq) FILTER (WHERE tipoEC IS NOT NULL) AS tipoEC,
  arg_max(liberadoOperacao, seq) FILTER (WHERE liberadoOperacao IS NOT NULL) AS liberadoOperacao,
  arg_max(codGrupoEc, seq) FILTER (WHERE codGrupoEc IS NOT NULL) AS codGrupoEc
FROM estab_log GROUP BY id"""


def constant_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two template status rows per valid establishment record, a fixed test feed for consumers."""
    log = valid_estabs(estab_log(spark, data_dir)).dropDuplicates(["seq"])
    return fan_out(log)


CONSTANT_FAN_OUT_SQL = with_ctes(VALID_ESTABS) + """
SELECT seq, id, CodEc, 0::BIGINT AS idIdent, 'tag' AS tipoIdent,
       '2020-10-10 10:10:00' AS dataAlteracao, 'AAA1234' AS placa, true AS ativo,
       false AS bloqueado FROM valid_estabs
UNION ALL
SELECT seq, id, CodEc, 1::BIGINT, 'tag', '2020-10-10 10:10:01', 'AAA1234', true,
       liberadoOperacao <> 0 FROM valid_estabs"""


def establishment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity range of every valid establishment record, in arrival order."""
    v = versions(valid_estabs(estab_log(spark, data_dir)), "id", "seq")
    return v.select("id", "valid_from", "valid_to", "CodEc", "tipoEC", "liberadoOperacao",
                    "codGrupoEc")


ESTABLISHMENT_VERSIONS_SQL = with_ctes(VALID_ESTABS) + """
SELECT id, seq AS valid_from, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS valid_to,
       CodEc, tipoEC, liberadoOperacao, codGrupoEc FROM valid_estabs"""


def shared_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business codes held by two or more establishments' current records."""
    table = latest_establishment(spark, data_dir)
    return (table.groupBy("CodEc")
            .agg(F.count(F.lit(1)).alias("establishments"),
                 F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("establishments") >= 2))


SHARED_CODES_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS) + """
SELECT CodEc, count(*) AS establishments, list(id ORDER BY id) AS ids
FROM current_estabs GROUP BY CodEc HAVING count(*) >= 2"""


def rekey_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored establishment row keyed by its id, unchanged."""
    return rekey(estab_log(spark, data_dir), "id")


REKEY_BY_ID_SQL = "SELECT id AS key, * FROM estab_log"


def rekey_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored establishment row keyed by its business code, unchanged."""
    return rekey(estab_log(spark, data_dir), "CodEc")


REKEY_BY_CODE_SQL = "SELECT CodEc AS key, * FROM estab_log"


def sql_stream_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The establishment log registered under a SQL name and selected back whole."""
    from tagflow.sources.logs import register_log

    register_log(estab_log(spark, data_dir), "EstabComercialStream")
    return spark.sql("SELECT * FROM EstabComercialStream")


SQL_STREAM_VIEW_SQL = "SELECT * FROM estab_log"


# ---- merging a batch of changes into a maintained table -----------------------------------

MERGED_COLS = ["id", "codGrupoEc", "seq", "CodEc", "tipoEC", "liberadoOperacao"]


def enabled_as_of(log: DataFrame, cut: int) -> DataFrame:
    """Establishments whose latest valid record with ``seq <= cut`` is enabled."""
    return enabled_estabs(log.where(F.col("seq") <= cut))


def changes_after(log: DataFrame, cut: int) -> DataFrame:
    """Changes caused by records with ``seq > cut`` (each against its previous valid record)."""
    return estab_changes(log).where(F.col("seq") > cut)


def merge_enabled_changes_into(spark: SparkSession, table_root: str, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the enabled-establishment table kept at ``table_root``.

    Changes are appended, and the last one of each id decides when the table is read: upserts
    insert or replace and deletes remove, so merging the same batch again gives the same table.
    """
    changes.select("op", *MERGED_COLS).write.mode("append").parquet(table_root)
    return read_enabled_table(spark, table_root)


MERGED_SCHEMA = "id long, codGrupoEc long, seq long, CodEc long, tipoEC string, liberadoOperacao int"


def read_enabled_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The enabled establishments that all changes merged so far leave."""
    changes = spark.read.schema(f"op string, {MERGED_SCHEMA}").parquet(table_root)
    return apply_changes(spark.createDataFrame([], MERGED_SCHEMA), changes, "id")


def create_enabled_table(spark: SparkSession, table_root: str, enabled: DataFrame) -> None:
    """Start a maintained enabled-establishment table from a DataFrame of current records."""
    enabled.select(F.lit(UPSERT).alias("op"), *MERGED_COLS).write.parquet(table_root)
