"""Record and log schemas.

The five records are the establishment (``EstabComercial``), the vehicle tag
(``Identificador``), a group with its establishments (``GrupoEcAggr``), a tag with its
group's establishments (``IdentificadorEcResult``) and the status of one tag at one
establishment (``SituacaoIdentificador``). Every field of a record is required.

Landed logs add ``seq`` (arrival order, unique per record across both logs) and ``ts``
(producer time, never used for order).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names and types of the establishment record, in schema order.
ESTAB_FIELDS = [
    ("id", T.LongType()),
    ("CodEc", T.LongType()),
    ("tipoEC", T.StringType()),
    ("liberadoOperacao", T.IntegerType()),
    ("codGrupoEc", T.LongType()),
]

# Field names and types of the tag record, in schema order.
TAG_FIELDS = [
    ("id", T.LongType()),
    ("tipoIdent", T.StringType()),
    ("dataAlteracao", T.StringType()),
    ("placa", T.StringType()),
    ("ativo", T.BooleanType()),
    ("bloqueioTemp", T.BooleanType()),
    ("bloqueioSaldo", T.BooleanType()),
    ("codGrupoEc", T.LongType()),
]

# Field names and types of the status record, in schema order.
STATUS_FIELDS = [
    ("id", T.LongType()),
    ("CodEc", T.LongType()),
    ("idIdent", T.LongType()),
    ("tipoIdent", T.StringType()),
    ("dataAlteracao", T.StringType()),
    ("placa", T.StringType()),
    ("ativo", T.BooleanType()),
    ("bloqueado", T.BooleanType()),
]

ESTAB_COLS = [n for n, _ in ESTAB_FIELDS]
TAG_COLS = [n for n, _ in TAG_FIELDS]
STATUS_COLS = [n for n, _ in STATUS_FIELDS]


def _struct(fields, nullable=False) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


ESTAB_RECORD = _struct(ESTAB_FIELDS)
TAG_RECORD = _struct(TAG_FIELDS)
STATUS_RECORD = _struct(STATUS_FIELDS)
GROUP_RECORD = T.StructType([
    T.StructField("codGrupoEc", T.LongType(), False),
    T.StructField("Ecs", T.ArrayType(ESTAB_RECORD, containsNull=False), False),
])
TAG_WITH_ECS_RECORD = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("Identificador", TAG_RECORD, False),
    T.StructField("Ecs", T.ArrayType(ESTAB_RECORD, containsNull=False), False),
])

RECORDS = {
    "EstabComercial": ESTAB_RECORD,
    "Identificador": TAG_RECORD,
    "GrupoEcAggr": GROUP_RECORD,
    "IdentificadorEcResult": TAG_WITH_ECS_RECORD,
    "SituacaoIdentificador": STATUS_RECORD,
}

# Landed logs: nullable columns, as they arrive.
ESTAB_LOG = T.StructType(
    [T.StructField("seq", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in ESTAB_FIELDS]
    + [T.StructField("ts", T.TimestampType(), True)]
)
TAG_LOG = T.StructType(
    [T.StructField("seq", T.LongType(), True)]
    + [T.StructField(n, t, True) for n, t in TAG_FIELDS]
    + [T.StructField("ts", T.TimestampType(), True)]
)

# Topic names and the record each carries.
ESTAB_TOPIC = "EstabComercial"
TAG_TOPIC = "Identificador"
STATUS_TOPIC = "SituacaoIdentificador"
TOPIC_FIELDS = {ESTAB_TOPIC: ESTAB_FIELDS, TAG_TOPIC: TAG_FIELDS, STATUS_TOPIC: STATUS_FIELDS}


def subject_of(topic: str) -> str:
    """Registry subject holding the value schemas of a topic."""
    return f"{topic}-value"


JSON_LINES = T.StructType([
    T.StructField("line_no", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])

WIRE_RECORDS = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

REGISTRY = T.StructType([
    T.StructField("schema_id", T.LongType(), True),
    T.StructField("subject", T.StringType(), True),
    T.StructField("version", T.IntegerType(), True),
    T.StructField("schema", T.StringType(), True),
])
