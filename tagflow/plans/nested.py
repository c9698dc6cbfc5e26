"""Nested records as topic values: each group with its establishments, and each tag with those of its group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.functions.binary import avro_body, avro_value, framed
from tagflow.functions.records import enabled
from tagflow.plans.establishments import current_estabs, members_by_group
from tagflow.plans.identifiers import current_tags
from tagflow.plans.sql import CURRENT_ESTABS, CURRENT_TAGS, ENABLED_ESTABS, VALID_ESTABS, VALID_TAGS, with_ctes
from tagflow.schemas import RECORDS, TAG_COLS, subject_of
from tagflow.session import new_run_dir
from tagflow.sources.avro import Schemas, decode_records, load_schemas
from tagflow.sources.logs import estab_log, registry, tag_log

GROUP_TOPIC, TAG_WITH_ECS_TOPIC = "GrupoEcAggr", "IdentificadorEcResult"


def nested_records(estabs_log: DataFrame, tags_log: DataFrame) -> dict[str, DataFrame]:
    """By topic, the nested records of all groups and current tags; groups without members have an empty array.

    `ecs_binary` is the array in Avro binary. It is worked out once for each group, not for each of its tags.
    """
    estabs, tags = current_estabs(estabs_log), current_tags(tags_log)
    groups = estabs.select("codGrupoEc").union(tags.select("codGrupoEc")).distinct()
    none = F.array().cast(RECORDS[GROUP_TOPIC]["Ecs"].dataType)
    groups = groups.join(members_by_group(estabs.where(enabled())), "codGrupoEc", "left").withColumn("Ecs", F.coalesce("Ecs", none))
    groups = groups.withColumn("ecs_binary", avro_value(F.col("Ecs"), RECORDS[GROUP_TOPIC]["Ecs"].dataType))
    tags = tags.join(groups, "codGrupoEc").select("id", F.struct(*TAG_COLS).alias("Identificador"), "Ecs", "ecs_binary")
    return {GROUP_TOPIC: groups, TAG_WITH_ECS_TOPIC: tags}


def publish_nested(estabs_log: DataFrame, tags_log: DataFrame, schemas: Schemas, out: str) -> None:
    """Write the nested records' topics under `out`, a folder each: `id` and `value`, under their newest schemas."""
    for topic, rows in nested_records(estabs_log, tags_log).items():
        first, *others = [(f.name, f.dataType) for f in RECORDS[topic].fields if f.name != "Ecs"]
        body = F.concat(avro_body([first, *others]), "ecs_binary")
        value = framed(schemas.newest[subject_of(topic)][0], body)
        rows.select(F.col(first[0]).alias("id"), value.alias("value")).write.parquet(f"{out}/{topic}")


def read_nested(spark: SparkSession, schemas: Schemas, out: str) -> DataFrame:
    """The published values of both topics with the records that they hold; groups have no tag."""
    found = []
    for topic in (GROUP_TOPIC, TAG_WITH_ECS_TOPIC):
        tag = F.col("record.Identificador") if topic == TAG_WITH_ECS_TOPIC else F.lit(None).cast(RECORDS[TAG_WITH_ECS_TOPIC]["Identificador"].dataType)
        rows = decode_records(spark.read.parquet(f"{out}/{topic}"), schemas, topic)
        found.append(rows.select(F.lit(topic).alias("topic"), "id", "value", tag.alias("Identificador"), F.col("record.Ecs").alias("Ecs")))
    return reduce(DataFrame.unionByName, found)


def nested_wire_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nested records of the current state and read them back."""
    schemas, out = load_schemas(registry(spark, data_dir)), new_run_dir(spark, "nested-topics")
    publish_nested(estab_log(spark, data_dir), tag_log(spark, data_dir), schemas, out)
    return read_nested(spark, schemas, out)


#: What the published values hold, without the values themselves.
NESTED_RECORDS_SQL = with_ctes(VALID_ESTABS, CURRENT_ESTABS, ENABLED_ESTABS, VALID_TAGS, CURRENT_TAGS) + """,
groups AS (SELECT codGrupoEc FROM current_estabs UNION SELECT codGrupoEc FROM current_tags),
members AS (
  SELECT g.codGrupoEc,
    coalesce(list({'id': e.id, 'CodEc': e.CodEc, 'tipoEC': e.tipoEC, 'liberadoOperacao': e.liberadoOperacao,
          'codGrupoEc': e.codGrupoEc} ORDER BY e.seq) FILTER (e.id IS NOT NULL), []) AS Ecs
  FROM groups g LEFT JOIN enabled_estabs e ON e.codGrupoEc = g.codGrupoEc GROUP BY g.codGrupoEc
)
SELECT 'GrupoEcAggr' AS topic, codGrupoEc AS id, NULL AS Identificador, Ecs FROM members
UNION ALL
SELECT 'IdentificadorEcResult', t.id,
  {'id': t.id, 'tipoIdent': t.tipoIdent, 'dataAlteracao': t.dataAlteracao, 'placa': t.placa, 'ativo': t.ativo,
   'bloqueioTemp': t.bloqueioTemp, 'bloqueioSaldo': t.bloqueioSaldo, 'codGrupoEc': t.codGrupoEc}, m.Ecs
FROM current_tags t JOIN members m ON m.codGrupoEc = t.codGrupoEc"""
