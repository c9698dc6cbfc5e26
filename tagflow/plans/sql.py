"""Shared fragments of the reference SQL (DuckDB dialect) used to test the jobs.

The fragments use ``row_number`` for "latest record", so they share no code path with the
Spark operators they check.
"""

# Valid establishment records, one row per record (copies share seq).
VALID_ESTABS = """
valid_estabs AS (
  SELECT DISTINCT seq, id, CodEc, tipoEC, liberadoOperacao, codGrupoEc
  FROM estab_log
  WHERE id IS NOT NULL AND CodEc IS NOT NULL AND tipoEC IS NOT NULL
    AND liberadoOperacao IS NOT NULL AND codGrupoEc IS NOT NULL
)"""

# Valid tag records, one row per record.
VALID_TAGS = """
valid_tags AS (
  SELECT DISTINCT seq, id, tipoIdent, dataAlteracao, placa, ativo, bloqueioTemp,
         bloqueioSaldo, codGrupoEc
  FROM tag_log
  WHERE id IS NOT NULL AND tipoIdent IS NOT NULL AND dataAlteracao IS NOT NULL
    AND placa IS NOT NULL AND ativo IS NOT NULL AND bloqueioTemp IS NOT NULL
    AND bloqueioSaldo IS NOT NULL AND codGrupoEc IS NOT NULL
)"""

# Current establishment record per id.
CURRENT_ESTABS = """
current_estabs AS (
  SELECT seq, id, CodEc, tipoEC, liberadoOperacao, codGrupoEc FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM valid_estabs
  ) WHERE rn = 1
)"""

# Current tag record per id.
CURRENT_TAGS = """
current_tags AS (
  SELECT seq, id, tipoIdent, dataAlteracao, placa, ativo, bloqueioTemp, bloqueioSaldo,
         codGrupoEc FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM valid_tags
  ) WHERE rn = 1
)"""

ENABLED_ESTABS = """
enabled_estabs AS (
  SELECT * FROM current_estabs WHERE liberadoOperacao = 1
)"""

# Establishment changes: each valid record against the id's previous one.
ESTAB_CHANGES = """
estab_pairs AS (
  SELECT *,
    lag(liberadoOperacao) OVER w AS p_lib, lag(codGrupoEc) OVER w AS p_grp,
    lag(CodEc) OVER w AS p_cod, lag(tipoEC) OVER w AS p_tipo
  FROM valid_estabs WINDOW w AS (PARTITION BY id ORDER BY seq)
),
estab_changes AS (
  SELECT seq, 'upsert' AS op, codGrupoEc, id, CodEc, tipoEC, liberadoOperacao
  FROM estab_pairs WHERE liberadoOperacao = 1
  UNION ALL
  SELECT seq, 'delete' AS op, p_grp, id, p_cod, p_tipo, p_lib
  FROM estab_pairs
  WHERE p_lib = 1 AND (liberadoOperacao <> 1 OR p_grp <> codGrupoEc)
)"""

# Status rows of the current tags at the current enabled establishments.
STATUS_SELECT = """
SELECT t.id AS id, e.CodEc AS CodEc, t.id AS idIdent, t.tipoIdent, t.dataAlteracao,
       t.placa, t.ativo, t.bloqueioSaldo AS bloqueado
FROM current_tags t JOIN enabled_estabs e ON t.codGrupoEc = e.codGrupoEc"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given fragments."""
    return "WITH " + ",".join(ctes)
