"""Small logs built by the tests: a nine-record establishment sample with two tags, and edge cases.

All values are made up for the tests.
"""

from datetime import datetime, timezone

from tagflow.schemas import ESTAB_LOG, TAG_LOG

TS = datetime(2024, 1, 1, tzinfo=timezone.utc)


def estab_rows(rows, tipo="ARTESP"):
    """(seq, id, CodEc, liberadoOperacao, codGrupoEc) -> full estab_log rows."""
    return [(s, i, c, tipo, lib, g, TS) for s, i, c, lib, g in rows]


def tag_rows(rows):
    """(seq, id, dataAlteracao, placa, ativo, bloqueioTemp, bloqueioSaldo, codGrupoEc)."""
    return [(s, i, "TAG", d, p, a, bt, bs, g, TS) for s, i, d, p, a, bt, bs, g in rows]


SAMPLE_ESTABS = estab_rows([
    (1, 1, 121, 1, 0), (2, 2, 122, 1, 0), (3, 1, 121, 0, 0), (4, 3, 123, 1, 0),
    (5, 4, 124, 1, 0), (6, 5, 125, 1, 0), (7, 5, 125, 1, 0), (8, 6, 126, 1, 0),
    (9, 7, 127, 1, 0),
])
SAMPLE_TAGS = tag_rows([
    (10, 1, "2020-10-10 10:10:00", "AAA1234", True, False, False, 0),
    (11, 2, "2020-10-10 10:10:01", "AAA1235", True, False, False, 0),
])

EDGE_ESTABS = estab_rows([
    (1, 1, 501, 1, 10), (2, 2, 502, 1, 10), (3, 3, 503, 0, 10), (5, 1, 501, 1, 20),
    (6, 2, 502, 2, 10), (8, 2, 504, 1, 10), (9, 4, 504, 1, 10),
], tipo="X")
EDGE_TAGS = tag_rows([
    (4, 7, "2024-01-01 00:00:00", "BBB0007", True, True, False, 10),
    (7, 8, "2024-01-02 00:00:00", "BBB0008", False, False, True, 20),
    (10, 9, "2024-01-04 00:00:00", "BBB0009", True, False, False, 10),
    (11, 9, "2024-01-03 00:00:00", "BBB0009", True, False, False, 30),
])


def write_logs(spark, folder, estabs, tags):
    """Write the two logs as ``estab_log.parquet`` and ``tag_log.parquet`` under ``folder``."""
    spark.createDataFrame(estabs, ESTAB_LOG).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/estab_log.parquet")
    spark.createDataFrame(tags, TAG_LOG).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/tag_log.parquet")
    return folder
