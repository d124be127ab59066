"""Plain SQL of results about past states, keys, cases and kept alerts, for DuckDB.

Like `duckdb_sql`, these state each result in the most direct way, for example by judging
every month anew, and serve to check the Spark plans.
"""

from __future__ import annotations

from vialtrust.plans import duckdb_sql as Q
from vialtrust.plans.integrity import DIMENSIONS, FOREIGN_KEYS, PRIMARY_KEYS

_ALL_TYPES = " AND ".join(f"bool_or(coalesce(tipo_examen_norm = '{t}', false))" for t in ("medico", "psicologico", "coordinacion"))
_EXAMS_DONE = f"{_ALL_TYPES} AND bool_and(resultado_aprobado)"
_CLASSES_DONE = "bool_or(coalesce(contains(clase_norm, 'teoric'), false)) AND bool_or(es_practica)"
_TIER = """CASE WHEN coalesce(crc, false) AND coalesce(cea, false) THEN CASE WHEN coalesce(act, false) THEN 'BAJO' ELSE 'ALTO' END
  WHEN coalesce(act, false) THEN 'CRITICO' ELSE 'MEDIO' END"""

COMPLIANCE_TREND_MONTHLY_SQL = f"""WITH c AS MATERIALIZED ({Q.SILVER_CLASSES_SQL}), e AS MATERIALIZED ({Q.SILVER_EXAMS_SQL}),
l AS MATERIALIZED ({Q.LICENSE_DAY_VERSIONS_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS mes FROM (
        SELECT fecha_date AS d FROM c UNION ALL SELECT fecha_date FROM e UNION ALL SELECT fecha_actualizacion_date FROM l) x),
cc AS (SELECT mes, ID_ciudadano, {_CLASSES_DONE} AS cea FROM m JOIN c ON c.fecha_date < m.mes + INTERVAL 1 MONTH GROUP BY 1, 2),
ee AS (SELECT mes, ID_ciudadano, {_EXAMS_DONE} AS crc FROM m JOIN e ON e.fecha_date < m.mes + INTERVAL 1 MONTH GROUP BY 1, 2),
ll AS (SELECT mes, ID_ciudadano, arg_max(coalesce(estado_licencia_norm = 'activa', false), fecha_actualizacion_date) AS act
       FROM m JOIN l ON l.fecha_actualizacion_date < m.mes + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT mes, {_TIER} AS nivel_riesgo, count(*) AS ciudadanos
FROM cc FULL JOIN ee USING (mes, ID_ciudadano) FULL JOIN ll USING (mes, ID_ciudadano) GROUP BY 1, 2"""

LICENSE_BEFORE_TRAINING_SQL = f"""WITH a AS (SELECT ID_ciudadano, min(valido_desde) AS dia FROM ({Q.LICENSE_HISTORY_SCD2_SQL}) h
             WHERE estado_licencia_norm = 'activa' GROUP BY 1),
e AS (SELECT s.ID_ciudadano, {_EXAMS_DONE} AS crc FROM ({Q.SILVER_EXAMS_SQL}) s JOIN a USING (ID_ciudadano) WHERE fecha_date <= dia GROUP BY 1),
c AS (SELECT s.ID_ciudadano, {_CLASSES_DONE} AS cea FROM ({Q.SILVER_CLASSES_SQL}) s JOIN a USING (ID_ciudadano) WHERE fecha_date <= dia GROUP BY 1)
SELECT a.ID_ciudadano, dia AS fecha_activacion, coalesce(crc, false) AS crc_completo, coalesce(cea, false) AS cea_completo, p.proceso_completo
FROM a LEFT JOIN e USING (ID_ciudadano) LEFT JOIN c USING (ID_ciudadano) JOIN ({Q.COMPLIANCE_SQL}) p USING (ID_ciudadano)
WHERE NOT (coalesce(crc, false) AND coalesce(cea, false))"""

# The earlier state is the compliance table over views that end before the given time.
_EARLIER = ", ".join(
    f"{t} AS (SELECT * FROM main.{t} WHERE _ingested_at < TIMESTAMP '2026-03-01 00:00:00')" for t in ("cea_clases", "crc_examenes", "runt_registros")
)
RISK_TIER_CHANGES_SQL = f"""SELECT n.ID_ciudadano, b.nivel_riesgo AS nivel_antes, n.nivel_riesgo AS nivel_ahora
FROM ({Q.COMPLIANCE_SQL}) n LEFT JOIN (WITH {_EARLIER} SELECT ID_ciudadano, nivel_riesgo FROM ({Q.COMPLIANCE_SQL}) x) b USING (ID_ciudadano)
WHERE b.nivel_riesgo IS DISTINCT FROM n.nivel_riesgo"""


def _recovered(tagged: str, day: str, kind: str | None) -> str:
    digits = f"regexp_extract_all(regexp_replace({Q.strip('ID_ciudadano')}, '\\.0$', ''), '[0-9]+')"
    norm = f"lower({Q.strip(kind)})" if kind else "NULL::VARCHAR"
    return f"""SELECT r._source, r._row_seq, r.id_crudo, r.id AS ID_ciudadano, r.d AS fecha_date, r.d IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM (SELECT _id_num, {Q.parse_date(day)} AS d, {norm} AS k FROM {tagged} WHERE _error_reason IS NULL) b
  WHERE b._id_num = r.id AND b.d = r.d AND b.k IS NOT DISTINCT FROM r.k) AS aporta
FROM (SELECT _source, _row_seq, ID_ciudadano AS id_crudo, {Q.parse_date(day)} AS d, {norm} AS k,
             CASE WHEN len({digits}) = 1 THEN try_cast({digits}[1] AS BIGINT) END AS id FROM {tagged} WHERE NOT _valid) r
WHERE r.id IN (SELECT ID_ciudadano FROM known)"""


QUARANTINE_RECOVERY_SQL = f"WITH known AS MATERIALIZED (SELECT ID_ciudadano FROM ({Q.DIM_CITIZEN_SQL}) d) " + " UNION ALL ".join(
    [
        _recovered(Q.TAGGED_CLASSES, "fecha", "clase"),
        _recovered(Q.TAGGED_EXAMS, "fecha", "tipo_examen"),
        _recovered(Q.TAGGED_LICENSES, "fecha_actualizacion", None),
    ]
)

_LISTS = {
    "alertas": ("a", "tipo_alerta, severidad, detalle", "sk_alerta"),
    "clases": (f"({Q.SILVER_CLASSES_SQL})", "fecha_date, clase_norm, horas, instructor_norm", "fecha_date, clase_norm NULLS LAST"),
    "examenes": (f"({Q.SILVER_EXAMS_SQL})", "fecha_date, tipo_examen_norm, resultado_aprobado", "fecha_date, tipo_examen_norm NULLS LAST"),
    "licencias": (f"({Q.LICENSE_HISTORY_SCD2_SQL})", "valido_desde, valido_hasta, estado_licencia_norm", "version"),
}
CITIZEN_CASE_FILE_SQL = f"""WITH a AS MATERIALIZED ({Q.FRAUD_ALERTS_SQL})
SELECT p.ID_ciudadano, nivel_riesgo, proceso_completo, {', '.join(f'coalesce({n}, []) AS {n}' for n in _LISTS)}
FROM ({Q.COMPLIANCE_SQL}) p """ + " ".join(
    f"LEFT JOIN (SELECT ID_ciudadano, list(row({fields}) ORDER BY {order}) AS {name} FROM {rows} s GROUP BY 1) t_{name} USING (ID_ciudadano)"
    for name, (rows, fields, order) in _LISTS.items()
) + " WHERE p.ID_ciudadano IN (SELECT ID_ciudadano FROM a)"

_BUILT = {
    "dim_ciudadano": Q.DIM_CITIZEN_SQL, "dim_fecha": Q.DIM_DATE_SQL, "dim_instructor": Q.DIM_INSTRUCTOR_SQL, "dim_runt": Q.DIM_LICENSE_SQL,
    "fact_cea_clases": Q.FACT_CLASSES_SQL, "fact_crc_examenes": Q.FACT_EXAMS_SQL, "tabla_cumplimiento": Q.COMPLIANCE_SQL,
    "alertas_fraude": Q.FRAUD_ALERTS_SQL,
}


def _measured(table: str, column: str, dimension: str | None) -> str:
    orphans = f"count(*) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {dimension}))" if dimension else "NULL::BIGINT"
    return f"""SELECT '{table}' AS tabla, '{column}' AS columna, '{'FK' if dimension else 'PK'}' AS tipo, count(*) AS filas,
  count(*) - count({column}) AS nulas, count(DISTINCT {column}) AS distintas, max({column}) AS maximo, {orphans} AS huerfanas FROM {table}"""


GOLD_KEY_INTEGRITY_SQL = "WITH " + ", ".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in _BUILT.items()) + " " + " UNION ALL ".join(
    [_measured(t, c, None) for t, c in PRIMARY_KEYS.items()]
    + [_measured(t, c, DIMENSIONS[c]) for t, columns in FOREIGN_KEYS.items() for c in columns]
)

_ALERTS = "dense_rank() OVER (ORDER BY tipo_alerta, severidad, ID_ciudadano, detalle) AS alerta"
ALERT_DIGEST_DAILY_SQL = f"""SELECT dia, severidad, count(DISTINCT alerta) AS alertas, count(DISTINCT alerta) FILTER (WHERE dia = primero) AS nuevas,
  count(DISTINCT ID_ciudadano) AS ciudadanos
FROM (SELECT *, min(dia) OVER (PARTITION BY alerta) AS primero FROM (SELECT *, CAST(detectado_en AS DATE) AS dia, {_ALERTS} FROM alertas_historico) a) b
GROUP BY 1, 2"""

ALERT_CASE_OUTCOMES_SQL = f"""WITH a AS (SELECT *, {_ALERTS} FROM alertas_historico),
r AS (SELECT DISTINCT alerta, review_id, revisado_en, veredicto FROM a JOIN revisiones_alertas USING (alerta_id) JOIN revisiones_fraude USING (review_id)),
v AS (SELECT alerta, veredicto, min(revisado_en) OVER (PARTITION BY alerta) AS primera FROM r
      QUALIFY row_number() OVER (PARTITION BY alerta ORDER BY revisado_en DESC, review_id DESC) = 1),
d AS (SELECT alerta, tipo_alerta, min(detectado_en) AS hallada FROM a GROUP BY 1, 2)
SELECT tipo_alerta, count(*) AS alertas, count(v.alerta) AS revisadas, count(*) FILTER (WHERE veredicto = 'FRAUDE') AS confirmadas,
  count(*) FILTER (WHERE veredicto = 'DESCARTADO') AS descartadas,
  CASE WHEN count(veredicto) > 0 THEN count(*) FILTER (WHERE veredicto = 'FRAUDE') / count(veredicto) END AS precision,
  median((epoch_us(primera) - epoch_us(hallada)) / 86400000000) AS dias_mediana
FROM d LEFT JOIN v USING (alerta) GROUP BY 1"""

ALERT_TICKETS_SQL = f"""WITH r AS (SELECT t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT detectado_en AS t FROM alertas_historico) x),
f AS (SELECT DISTINCT alerta, tipo_alerta, severidad, ID_ciudadano, detalle, n FROM (SELECT *, {_ALERTS} FROM alertas_historico) a JOIN r ON t = detectado_en),
o AS (SELECT *, NOT EXISTS (SELECT 1 FROM f p WHERE p.alerta = f.alerta AND p.n = f.n - 1) AS first FROM f),
g AS (SELECT *, CAST(sum(CAST(first AS INT)) OVER (PARTITION BY alerta ORDER BY n) AS INT) AS apertura FROM o)
SELECT tipo_alerta, severidad, ID_ciudadano, detalle, apertura, (SELECT t FROM r WHERE r.n = min(g.n)) AS abierto_en,
  (SELECT t FROM r WHERE r.n = max(g.n) + 1) AS cerrado_en, count(*) AS corridas FROM g GROUP BY alerta, 1, 2, 3, 4, 5"""
