"""Plain SQL statements of the workload's rules, for DuckDB over the landed tables.

They state each result the simplest way (global windows, no skew handling) and serve to
check the Spark plans, which compute the same rows in a way that scales. Every statement
reads the tables as views named after them: cea_clases, crc_examenes, runt_registros,
revisiones_fraude, feed_lines.
"""

from __future__ import annotations

from vialtrust.functions.text import NA_TOKENS, WHITESPACE


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# Unicode white space as a DuckDB character-set expression.
WS = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"
NA_LIST = ", ".join(_sql_str(t) for t in NA_TOKENS)


def na(c: str) -> str:
    return f"(CASE WHEN {c} IN ({NA_LIST}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def id_num(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({strip(c)}, '[0-9]+') THEN try_cast({strip(c)} AS BIGINT) END)"


def whole(c: str) -> str:
    t = strip(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') THEN try_cast(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)"


ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
YMD = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def parse_date(c: str) -> str:
    t = strip(c)

    def part(i: int, j: int, k: int) -> str:
        return (
            f"(CASE WHEN regexp_matches({t}, '{ISO}') THEN regexp_extract({t}, '{ISO}', {i}) "
            f"WHEN regexp_matches({t}, '{YMD}') THEN regexp_extract({t}, '{YMD}', {j}) "
            f"WHEN regexp_matches({t}, '{MDY}') THEN regexp_extract({t}, '{MDY}', {k}) END)"
        )

    y, m, d = part(1, 1, 3), part(2, 2, 1), part(3, 3, 2)
    hh = f"regexp_extract({t}, '{ISO}', 4)"
    mi = f"regexp_extract({t}, '{ISO}', 5)"
    ss = f"regexp_extract({t}, '{ISO}', 6)"
    time_ok = (
        f"(NOT regexp_matches({t}, '{ISO}') OR {hh} = '' OR "
        f"(CAST({hh} AS INT) <= 23 AND CAST({mi} AS INT) <= 59 AND CAST({ss} AS INT) <= 59))"
    )
    return (
        f"(CASE WHEN {time_ok} THEN CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), "
        f"'%Y-%m-%d') AS DATE) END)"
    )


def title(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all(lower({strip(c)}), "
        f"'(\\p{{L}}+|\\P{{L}}+)'), lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || r[2:] ELSE r END), '') END)"
    )


def pct(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN CAST(floor((20000 * ({n}) + ({d})) / (2 * ({d}))) AS DOUBLE) / 100.0 END)"


def _tagged(table: str, required: list[str], extras: list[str]) -> str:
    cols = ", ".join(f"{na(c)} AS {c}" for c in required)
    rec = " || '|' || ".join(f"coalesce({c}, 'nan')" for c in required)
    part = ", ".join(required)
    return f"""(
  SELECT *, CASE WHEN NOT _valid THEN 'ID_ciudadano inválido o nulo'
                 WHEN _row_seq <> max(_row_seq) OVER (PARTITION BY _valid, {part}) THEN 'Duplicado exacto – descartado' END AS _error_reason,
         max(_row_seq) OVER (PARTITION BY _valid, {part}) AS _row_seq_kept
  FROM (SELECT *, {rec} AS _registro, md5({rec}) AS _row_hash, {id_num('ID_ciudadano')} AS _id_num,
               {id_num('ID_ciudadano')} IS NOT NULL AS _valid
        FROM (SELECT _row_seq, _ingested_at, _source_file, _line_no, {cols}{''.join(', ' + e for e in extras)},
                     '{table}' AS _source FROM {table}) r) t)"""


TAGGED_CLASSES = _tagged("cea_clases", ["ID_ciudadano", "clase", "horas", "instructor", "fecha"], ["observaciones"])
TAGGED_EXAMS = _tagged("crc_examenes", ["ID_ciudadano", "tipo_examen", "resultado", "fecha"], ["centro"])
TAGGED_LICENSES = _tagged("runt_registros", ["ID_ciudadano", "estado_licencia", "fecha_actualizacion"], ["categoria"])

BRONZE_CLASSES_SQL = f"""SELECT _row_seq, _ingested_at, _source_file, _line_no, _source, _row_hash, _id_num AS ID_ciudadano,
  clase, {whole('horas')} AS horas, instructor, fecha, observaciones FROM {TAGGED_CLASSES} WHERE _error_reason IS NULL"""
BRONZE_EXAMS_SQL = f"""SELECT _row_seq, _ingested_at, _source_file, _line_no, _source, _row_hash, _id_num AS ID_ciudadano,
  tipo_examen, resultado, fecha, centro FROM {TAGGED_EXAMS} WHERE _error_reason IS NULL"""
BRONZE_LICENSES_SQL = f"""SELECT _row_seq, _ingested_at, _source_file, _line_no, _source, _row_hash, _id_num AS ID_ciudadano,
  estado_licencia, fecha_actualizacion, categoria FROM {TAGGED_LICENSES} WHERE _error_reason IS NULL"""

_Q_COLS = "_source, _row_seq, _ingested_at, _source_file, _line_no, ID_ciudadano, _registro AS registro, _row_hash, _error_reason"
QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT {_Q_COLS} FROM {t} WHERE _error_reason IS NOT NULL" for t in (TAGGED_CLASSES, TAGGED_EXAMS, TAGGED_LICENSES)
)
INGEST_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS _source, count(*) AS total_raw_rows, count(*) FILTER (WHERE _error_reason IS NULL) AS valid_rows,
  count(*) FILTER (WHERE _error_reason IS NOT NULL) AS error_rows,
  count(*) FILTER (WHERE _error_reason = 'Duplicado exacto – descartado') AS duplicates_found FROM {t}"""
    for name, t in (("cea_clases", TAGGED_CLASSES), ("crc_examenes", TAGGED_EXAMS), ("runt_registros", TAGGED_LICENSES))
)
EXACT_DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT _source, _row_seq, _row_seq_kept AS _row_seq_conservado, _row_hash FROM {t} "
    "WHERE _error_reason = 'Duplicado exacto – descartado'"
    for t in (TAGGED_CLASSES, TAGGED_EXAMS, TAGGED_LICENSES)
)

SILVER_CLASSES_SQL = f"""SELECT *, coalesce(clase_norm IN ('practica', 'práctica'), false) AS es_practica,
  CAST(CASE WHEN horas IS NOT NULL THEN sum(horas) OVER (PARTITION BY ID_ciudadano ORDER BY fecha_date, clase_norm NULLS LAST
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS BIGINT) AS horas_acum_ciudadano
FROM (SELECT * FROM (SELECT *, lower({strip('clase')}) AS clase_norm, {title('instructor')} AS instructor_norm,
                             {parse_date('fecha')} AS fecha_date FROM ({BRONZE_CLASSES_SQL}) b) n
      WHERE fecha_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ID_ciudadano, clase_norm, fecha_date ORDER BY _ingested_at DESC, _row_seq DESC) = 1) l"""

NORMALIZED_EXAMS_SQL = f"""SELECT *, coalesce(resultado_norm IN ('aprobado', 'aprobada'), false) AS resultado_aprobado
FROM (SELECT *, lower({strip('tipo_examen')}) AS tipo_examen_norm, lower({strip('resultado')}) AS resultado_norm,
             {parse_date('fecha')} AS fecha_date FROM ({BRONZE_EXAMS_SQL}) b) n WHERE fecha_date IS NOT NULL"""

SILVER_EXAMS_SQL = f"""SELECT *, CAST(sum(CAST(resultado_aprobado AS BIGINT)) OVER (PARTITION BY ID_ciudadano
       ORDER BY fecha_date, tipo_examen_norm NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS examenes_aprobados_acum
FROM (SELECT * FROM ({NORMALIZED_EXAMS_SQL}) n
      QUALIFY row_number() OVER (PARTITION BY ID_ciudadano, tipo_examen_norm, fecha_date ORDER BY _ingested_at DESC, _row_seq DESC) = 1) l"""

LICENSE_DAY_VERSIONS_SQL = f"""SELECT * FROM (SELECT *, lower({strip('estado_licencia')}) AS estado_licencia_norm,
       {parse_date('fecha_actualizacion')} AS fecha_actualizacion_date FROM ({BRONZE_LICENSES_SQL}) b) n
WHERE fecha_actualizacion_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ID_ciudadano, fecha_actualizacion_date ORDER BY _ingested_at DESC, _row_seq DESC) = 1"""

SILVER_LICENSES_SQL = f"""SELECT *, coalesce(estado_licencia_norm = 'activa', false) AS licencia_activa,
  CAST(DATE '2026-04-03' - fecha_actualizacion_date AS INT) AS dias_desde_actualizacion
FROM ({LICENSE_DAY_VERSIONS_SQL}) d
QUALIFY row_number() OVER (PARTITION BY ID_ciudadano ORDER BY fecha_actualizacion_date DESC) = 1"""

EXAM_SUMMARY_SQL = f"""SELECT *, crc_tipos_completos AND crc_todos_aprobados AS crc_completo FROM (
  SELECT *, examen_medico AND examen_psicologico AND examen_coordinacion AS crc_tipos_completos,
         examenes_reprobados = 0 AND examenes_aprobados > 0 AS crc_todos_aprobados FROM (
    SELECT ID_ciudadano, bool_or(coalesce(tipo_examen_norm = 'medico', false)) AS examen_medico,
           bool_or(coalesce(tipo_examen_norm = 'psicologico', false)) AS examen_psicologico,
           bool_or(coalesce(tipo_examen_norm = 'coordinacion', false)) AS examen_coordinacion,
           count(*) AS total_examenes, count(*) FILTER (WHERE resultado_aprobado) AS examenes_aprobados,
           count(*) FILTER (WHERE NOT resultado_aprobado) AS examenes_reprobados, max(fecha_date) AS ultimo_examen_fecha
    FROM ({SILVER_EXAMS_SQL}) s GROUP BY ID_ciudadano) a) b"""

CLASS_SUMMARY_SQL = f"""SELECT *, clases_teoricas > 0 AND clases_practicas > 0 AS cea_completo FROM (
  SELECT ID_ciudadano, count(*) FILTER (WHERE coalesce(contains(clase_norm, 'teoric'), false)) AS clases_teoricas,
         count(*) FILTER (WHERE es_practica) AS clases_practicas, CAST(coalesce(sum(horas), 0) AS BIGINT) AS total_horas_cea,
         max(fecha_date) AS ultima_clase_fecha
  FROM ({SILVER_CLASSES_SQL}) s GROUP BY ID_ciudadano) a"""

DIM_CITIZEN_SQL = f"""SELECT ID_ciudadano, row_number() OVER (ORDER BY g, nd, ID_ciudadano) AS sk_ciudadano,
  '20260403000000' AS _gold_run_id, TIMESTAMP '2026-04-03 00:00:00' AS _created_at
FROM (SELECT ID_ciudadano, min(g) AS g, CASE WHEN min(g) = 3 THEN min(nd) END AS nd FROM (
        SELECT ID_ciudadano, 1 AS g, NULL::INT AS nd FROM ({SILVER_CLASSES_SQL}) c
        UNION ALL SELECT ID_ciudadano, 2, NULL FROM ({SILVER_EXAMS_SQL}) e
        UNION ALL SELECT ID_ciudadano, 3, -(fecha_actualizacion_date - DATE '1970-01-01') FROM ({SILVER_LICENSES_SQL}) l) u
      GROUP BY ID_ciudadano) f"""

COMPLIANCE_SQL = f"""SELECT d.sk_ciudadano, d.ID_ciudadano, examen_medico, examen_psicologico, examen_coordinacion, total_examenes,
  examenes_aprobados, examenes_reprobados, ultimo_examen_fecha, crc_tipos_completos, crc_todos_aprobados,
  coalesce(crc_completo, false) AS crc_completo, clases_teoricas, clases_practicas, total_horas_cea, ultima_clase_fecha,
  coalesce(cea_completo, false) AS cea_completo, estado_licencia_norm, licencia_activa, dias_desde_actualizacion,
  coalesce(crc_completo, false) AND coalesce(cea_completo, false) AS proceso_completo,
  (coalesce(crc_completo, false) AND coalesce(cea_completo, false)) <> coalesce(licencia_activa, false) AS inconsistencia_runt,
  CASE WHEN coalesce(crc_completo, false) AND coalesce(cea_completo, false) AND coalesce(licencia_activa, false) THEN 'BAJO'
       WHEN coalesce(crc_completo, false) AND coalesce(cea_completo, false) THEN 'ALTO'
       WHEN coalesce(licencia_activa, false) THEN 'CRITICO' ELSE 'MEDIO' END AS nivel_riesgo
FROM ({DIM_CITIZEN_SQL}) d
LEFT JOIN ({EXAM_SUMMARY_SQL}) e ON e.ID_ciudadano = d.ID_ciudadano
LEFT JOIN ({CLASS_SUMMARY_SQL}) c ON c.ID_ciudadano = d.ID_ciudadano
LEFT JOIN ({SILVER_LICENSES_SQL}) l ON l.ID_ciudadano = d.ID_ciudadano"""

RISK_DISTRIBUTION_SQL = f"SELECT nivel_riesgo, count(*) AS ciudadanos FROM ({COMPLIANCE_SQL}) c GROUP BY nivel_riesgo"

REGISTRY_INCONSISTENCIES_SQL = f"""SELECT ID_ciudadano, proceso_completo, licencia_activa, estado_licencia_norm, nivel_riesgo
FROM ({COMPLIANCE_SQL}) c WHERE inconsistencia_runt"""

FRAUD_FAST_COMPLETION_SQL = f"""SELECT ID_ciudadano, 'F2_CEA_MUY_RAPIDO' AS tipo_alerta, 'CEA completado en ' || span || ' días' AS detalle,
  'ALTA' AS severidad, span AS dias_proceso_cea
FROM (SELECT ID_ciudadano, CAST(max(fecha_date) - min(fecha_date) AS INT) AS span FROM ({SILVER_CLASSES_SQL}) s GROUP BY ID_ciudadano) a
WHERE span < 3"""

FRAUD_LICENSE_WITHOUT_EXAM_SQL = f"""SELECT ID_ciudadano, sk_ciudadano, 'F3_LICENCIA_SIN_CRC' AS tipo_alerta,
  'Licencia RUNT activa pero sin ningún examen CRC registrado' AS detalle, 'CRITICA' AS severidad
FROM ({COMPLIANCE_SQL}) c WHERE licencia_activa AND ID_ciudadano NOT IN (SELECT ID_ciudadano FROM ({SILVER_EXAMS_SQL}) e)"""

FRAUD_CONTRADICTORY_RESULTS_SQL = f"""SELECT ID_ciudadano, tipo_examen_norm, fecha_date, 'F4_RESULTADO_CONTRADICTORIO' AS tipo_alerta,
  'Examen ' || tipo_examen_norm || ' con resultados contradictorios el ' || strftime(fecha_date, '%Y-%m-%d') AS detalle,
  'CRITICA' AS severidad
FROM ({NORMALIZED_EXAMS_SQL}) n WHERE tipo_examen_norm IS NOT NULL
GROUP BY ID_ciudadano, tipo_examen_norm, fecha_date HAVING bool_or(resultado_aprobado) AND bool_or(NOT resultado_aprobado)"""

FRAUD_INSTRUCTOR_OVERLOAD_SQL = f"""SELECT instructor_norm, fecha_date, count(*) AS clases_dia, NULL::BIGINT AS ID_ciudadano,
  'F5_INSTRUCTOR_SOBRECARGADO' AS tipo_alerta,
  'Instructor ' || instructor_norm || ' con ' || count(*) || ' clases el ' || strftime(fecha_date, '%Y-%m-%d') AS detalle,
  'MEDIA' AS severidad
FROM ({SILVER_CLASSES_SQL}) s WHERE instructor_norm IS NOT NULL GROUP BY instructor_norm, fecha_date HAVING count(*) > 10"""

FRAUD_ALERTS_SQL = f"""SELECT row_number() OVER (ORDER BY r, k1, k2, k3) AS sk_alerta, ID_ciudadano, tipo_alerta, detalle, severidad,
  TIMESTAMP '2026-04-03 00:00:00' AS detectado_en FROM (
  SELECT ID_ciudadano, tipo_alerta, detalle, severidad, 1 AS r, ID_ciudadano AS k1, NULL AS k2, NULL::DATE AS k3 FROM ({FRAUD_FAST_COMPLETION_SQL}) a
  UNION ALL SELECT ID_ciudadano, tipo_alerta, detalle, severidad, 2, sk_ciudadano, NULL, NULL FROM ({FRAUD_LICENSE_WITHOUT_EXAM_SQL}) b
  UNION ALL SELECT ID_ciudadano, tipo_alerta, detalle, severidad, 3, ID_ciudadano, tipo_examen_norm, fecha_date FROM ({FRAUD_CONTRADICTORY_RESULTS_SQL}) c
  UNION ALL SELECT ID_ciudadano, tipo_alerta, detalle, severidad, 4, NULL, instructor_norm, fecha_date FROM ({FRAUD_INSTRUCTOR_OVERLOAD_SQL}) d) u"""

ROW_FINGERPRINT_SQL = " UNION ALL ".join(
    f"SELECT _source, _row_seq, _row_hash FROM {t}" for t in (TAGGED_CLASSES, TAGGED_EXAMS, TAGGED_LICENSES)
)

DIM_DATE_SQL = f"""SELECT fecha, row_number() OVER (ORDER BY fecha) AS sk_fecha, CAST(year(fecha) AS INT) AS anio,
  CAST(month(fecha) AS INT) AS mes, CAST(day(fecha) AS INT) AS dia, CAST(quarter(fecha) AS INT) AS trimestre,
  monthname(fecha) AS nombre_mes, dayofweek(fecha) IN (0, 6) AS es_fin_semana
FROM (SELECT fecha_date AS fecha FROM ({SILVER_CLASSES_SQL}) a UNION SELECT fecha_date FROM ({SILVER_EXAMS_SQL}) b
      UNION SELECT fecha_actualizacion_date FROM ({SILVER_LICENSES_SQL}) c) u WHERE fecha IS NOT NULL"""

DIM_INSTRUCTOR_SQL = f"""SELECT instructor_norm, row_number() OVER (ORDER BY i, d, kn, k, instructor_norm) AS sk_instructor
FROM (SELECT instructor_norm, arg_min(ID_ciudadano, (ID_ciudadano, fecha_date, clase_norm IS NULL, clase_norm)) AS i,
             arg_min(fecha_date, (ID_ciudadano, fecha_date, clase_norm IS NULL, clase_norm)) AS d,
             arg_min(clase_norm IS NULL, (ID_ciudadano, fecha_date, clase_norm IS NULL, clase_norm)) AS kn,
             arg_min(clase_norm, (ID_ciudadano, fecha_date, clase_norm IS NULL, clase_norm)) AS k
      FROM ({SILVER_CLASSES_SQL}) s WHERE instructor_norm IS NOT NULL GROUP BY instructor_norm) f"""

FACT_CLASSES_SQL = f"""SELECT row_number() OVER (ORDER BY s.ID_ciudadano, s.fecha_date, s.clase_norm NULLS LAST) AS sk_fact_cea,
  c.sk_ciudadano, d.sk_fecha, i.sk_instructor, s.clase_norm, s.horas, s.es_practica, s.horas_acum_ciudadano, s.fecha_date
FROM ({SILVER_CLASSES_SQL}) s LEFT JOIN ({DIM_CITIZEN_SQL}) c ON c.ID_ciudadano = s.ID_ciudadano
LEFT JOIN ({DIM_DATE_SQL}) d ON d.fecha = s.fecha_date LEFT JOIN ({DIM_INSTRUCTOR_SQL}) i ON i.instructor_norm = s.instructor_norm"""

FACT_EXAMS_SQL = f"""SELECT row_number() OVER (ORDER BY s.ID_ciudadano, s.fecha_date, s.tipo_examen_norm NULLS LAST) AS sk_fact_crc,
  c.sk_ciudadano, d.sk_fecha, s.tipo_examen_norm, s.resultado_aprobado, s.examenes_aprobados_acum, s.fecha_date
FROM ({SILVER_EXAMS_SQL}) s LEFT JOIN ({DIM_CITIZEN_SQL}) c ON c.ID_ciudadano = s.ID_ciudadano
LEFT JOIN ({DIM_DATE_SQL}) d ON d.fecha = s.fecha_date"""

DIM_LICENSE_SQL = f"""SELECT row_number() OVER (ORDER BY s.fecha_actualizacion_date DESC, s.ID_ciudadano) AS sk_runt,
  c.sk_ciudadano, d.sk_fecha, s.estado_licencia_norm, s.licencia_activa, s.dias_desde_actualizacion
FROM ({SILVER_LICENSES_SQL}) s LEFT JOIN ({DIM_CITIZEN_SQL}) c ON c.ID_ciudadano = s.ID_ciudadano
LEFT JOIN ({DIM_DATE_SQL}) d ON d.fecha = s.fecha_actualizacion_date"""

GOLD_STAR_SCHEMA_SQL = f"""SELECT 'dim_ciudadano' AS tabla, count(*) AS filas FROM ({DIM_CITIZEN_SQL}) a
UNION ALL SELECT 'dim_fecha', count(*) FROM ({DIM_DATE_SQL}) b
UNION ALL SELECT 'dim_instructor', count(*) FROM ({DIM_INSTRUCTOR_SQL}) c
UNION ALL SELECT 'dim_runt', count(*) FROM ({SILVER_LICENSES_SQL}) d
UNION ALL SELECT 'fact_cea_clases', count(*) FROM ({SILVER_CLASSES_SQL}) e
UNION ALL SELECT 'fact_crc_examenes', count(*) FROM ({SILVER_EXAMS_SQL}) f"""

KPIS_SQL = f"""SELECT c.n AS total_ciudadanos, {pct('c.p', 'c.n')} AS pct_proceso_completo, {pct('c.crc', 'c.n')} AS pct_crc_completo,
  {pct('c.cea', 'c.n')} AS pct_cea_completo, c.inc AS ciudadanos_inconsistencia_runt, {pct('c.inc', 'c.n')} AS pct_inconsistencia_runt,
  c.rc AS riesgo_critico, c.ra AS riesgo_alto, c.rm AS riesgo_medio, c.rb AS riesgo_bajo, a.n AS total_alertas_fraude,
  a.crit AS alertas_criticas, TIMESTAMP '2026-04-03 00:00:00' AS calculado_en
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE proceso_completo) AS p, count(*) FILTER (WHERE crc_completo) AS crc,
             count(*) FILTER (WHERE cea_completo) AS cea, count(*) FILTER (WHERE inconsistencia_runt) AS inc,
             count(*) FILTER (WHERE nivel_riesgo = 'CRITICO') AS rc, count(*) FILTER (WHERE nivel_riesgo = 'ALTO') AS ra,
             count(*) FILTER (WHERE nivel_riesgo = 'MEDIO') AS rm, count(*) FILTER (WHERE nivel_riesgo = 'BAJO') AS rb
      FROM ({COMPLIANCE_SQL}) x) c,
     (SELECT count(*) AS n, count(*) FILTER (WHERE severidad = 'CRITICA') AS crit FROM ({FRAUD_ALERTS_SQL}) y) a"""

EXPORT_COMPLIANCE_SQL = f"""SELECT sk_ciudadano, ID_ciudadano, examen_medico, examen_psicologico, examen_coordinacion, total_examenes,
  examenes_aprobados, examenes_reprobados, ultimo_examen_fecha, crc_completo, clases_teoricas, clases_practicas, total_horas_cea,
  ultima_clase_fecha, cea_completo, estado_licencia_norm, licencia_activa, dias_desde_actualizacion, proceso_completo,
  inconsistencia_runt, nivel_riesgo FROM ({COMPLIANCE_SQL}) c"""

EXPORT_ALERTS_SQL = FRAUD_ALERTS_SQL


def _ratio(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / ({d}) END)"


MEASURES_GENERAL_SQL = f"""SELECT n AS ciudadanos, p AS completos, {_ratio('p', 'n')} AS ratio_completos, rb AS riesgo_bajo,
  rm AS riesgo_medio, ra AS riesgo_alto, rc AS riesgo_critico
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE proceso_completo) AS p, count(*) FILTER (WHERE nivel_riesgo = 'BAJO') AS rb,
             count(*) FILTER (WHERE nivel_riesgo = 'MEDIO') AS rm, count(*) FILTER (WHERE nivel_riesgo = 'ALTO') AS ra,
             count(*) FILTER (WHERE nivel_riesgo = 'CRITICO') AS rc FROM ({COMPLIANCE_SQL}) c) a"""

MEASURES_EXAMS_SQL = f"""SELECT c.k AS crc_completos, {_ratio('c.k', 'c.n')} AS ratio_crc_completos, f.e AS examenes, f.a AS aprobados,
  {_ratio('f.a', 'f.e')} AS ratio_aprobados
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE crc_completo) AS k FROM ({COMPLIANCE_SQL}) x) c,
     (SELECT count(*) AS e, count(*) FILTER (WHERE resultado_aprobado) AS a FROM ({SILVER_EXAMS_SQL}) y) f"""

MEASURES_CLASSES_SQL = f"""SELECT c.k AS cea_completos, {_ratio('c.k', 'c.n')} AS ratio_cea_completos, f.cl AS clases, f.h AS horas,
  f.p AS practicas, f.t AS teoricas
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE cea_completo) AS k FROM ({COMPLIANCE_SQL}) x) c,
     (SELECT count(*) AS cl, CAST(coalesce(sum(horas), 0) AS BIGINT) AS h, count(*) FILTER (WHERE es_practica) AS p,
             count(*) FILTER (WHERE coalesce(contains(clase_norm, 'teoric'), false)) AS t FROM ({SILVER_CLASSES_SQL}) y) f"""

MEASURES_LICENSES_SQL = f"""SELECT c.k AS inconsistencias, {_ratio('c.k', 'c.n')} AS ratio_inconsistencias, l.a AS licencias_activas,
  l.d AS dias_promedio
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE inconsistencia_runt) AS k FROM ({COMPLIANCE_SQL}) x) c,
     (SELECT count(*) FILTER (WHERE licencia_activa) AS a, avg(dias_desde_actualizacion) AS d FROM ({SILVER_LICENSES_SQL}) y) l"""

MEASURES_FRAUD_SQL = f"""SELECT count(*) AS alertas, count(*) FILTER (WHERE severidad = 'ALTA') AS alertas_altas,
  count(*) FILTER (WHERE severidad = 'CRITICA') AS alertas_criticas FROM ({FRAUD_ALERTS_SQL}) a"""

STAR_SLICE_CALENDAR_SQL = f"""SELECT CAST(year(fecha_date) AS INT) AS anio, CAST(quarter(fecha_date) AS INT) AS trimestre,
  CAST(month(fecha_date) AS INT) AS mes, count(*) AS clases, CAST(coalesce(sum(horas), 0) AS BIGINT) AS horas,
  count(*) FILTER (WHERE es_practica) AS practicas, count(*) FILTER (WHERE dayofweek(fecha_date) IN (0, 6)) AS fin_semana,
  count(DISTINCT ID_ciudadano) AS ciudadanos
FROM ({SILVER_CLASSES_SQL}) s GROUP BY 1, 2, 3"""

STAR_SLICE_INSTRUCTOR_SQL = f"""SELECT i.instructor_norm, i.sk_instructor, count(*) AS clases, CAST(coalesce(sum(horas), 0) AS BIGINT) AS horas,
  count(DISTINCT s.ID_ciudadano) AS ciudadanos, count(DISTINCT s.fecha_date) AS dias,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM ({SILVER_CLASSES_SQL}) z WHERE z.instructor_norm = i.instructor_norm GROUP BY z.fecha_date) q) AS max_clases_dia
FROM ({SILVER_CLASSES_SQL}) s JOIN ({DIM_INSTRUCTOR_SQL}) i ON i.instructor_norm = s.instructor_norm
GROUP BY i.instructor_norm, i.sk_instructor"""

EXAM_SLICE_MONTHLY_SQL = f"""SELECT CAST(year(fecha_date) AS INT) AS anio, CAST(month(fecha_date) AS INT) AS mes, count(*) AS examenes,
  count(*) FILTER (WHERE resultado_aprobado) AS aprobados, count(DISTINCT ID_ciudadano) AS ciudadanos,
  CAST(count(*) FILTER (WHERE resultado_aprobado) AS DOUBLE) / count(*) AS ratio_aprobados
FROM ({SILVER_EXAMS_SQL}) s GROUP BY 1, 2"""

ALERT_DIGEST_SQL = f"""SELECT tipo_alerta, severidad, count(*) AS alertas, count(DISTINCT ID_ciudadano) AS ciudadanos
FROM ({FRAUD_ALERTS_SQL}) a GROUP BY 1, 2"""

ALERT_TIMELINE_WEEKLY_SQL = f"""SELECT CAST(date_trunc('week', d) AS DATE) AS semana, severidad, count(*) AS alertas,
  count(DISTINCT ID_ciudadano) AS ciudadanos FROM (
  SELECT f.ID_ciudadano, f.severidad, c.ultima_clase_fecha AS d FROM ({FRAUD_FAST_COMPLETION_SQL}) f
    LEFT JOIN ({CLASS_SUMMARY_SQL}) c ON c.ID_ciudadano = f.ID_ciudadano
  UNION ALL SELECT f.ID_ciudadano, f.severidad, l.fecha_actualizacion_date FROM ({FRAUD_LICENSE_WITHOUT_EXAM_SQL}) f
    LEFT JOIN ({SILVER_LICENSES_SQL}) l ON l.ID_ciudadano = f.ID_ciudadano
  UNION ALL SELECT ID_ciudadano, severidad, fecha_date FROM ({FRAUD_CONTRADICTORY_RESULTS_SQL}) g
  UNION ALL SELECT ID_ciudadano, severidad, fecha_date FROM ({FRAUD_INSTRUCTOR_OVERLOAD_SQL}) h) e
GROUP BY 1, 2"""

INVALID_DATES_SQL = f"""SELECT 'cea_clases' AS _source, count(*) AS filas, count(*) FILTER (WHERE {parse_date('fecha')} IS NULL) AS fechas_invalidas FROM ({BRONZE_CLASSES_SQL}) a
UNION ALL SELECT 'crc_examenes', count(*), count(*) FILTER (WHERE {parse_date('fecha')} IS NULL) FROM ({BRONZE_EXAMS_SQL}) b
UNION ALL SELECT 'runt_registros', count(*), count(*) FILTER (WHERE {parse_date('fecha_actualizacion')} IS NULL) FROM ({BRONZE_LICENSES_SQL}) c"""

CLASS_METRICS_SQL = f"""SELECT count(*) AS total_registros, count(DISTINCT ID_ciudadano) AS ciudadanos_unicos,
  count(*) FILTER (WHERE fecha_date IS NULL) AS nulos_fecha,
  (SELECT fechas_invalidas FROM ({INVALID_DATES_SQL}) v WHERE _source = 'cea_clases') AS fechas_descartadas,
  {pct("count(*) FILTER (WHERE es_practica)", "count(*)")} AS pct_practica,
  (CASE WHEN count(horas) > 0 THEN CAST(floor((200 * sum(horas) + count(horas)) / (2 * count(horas))) AS DOUBLE) / 100.0 END) AS horas_promedio
FROM ({SILVER_CLASSES_SQL}) s"""

EXAM_METRICS_SQL = f"""SELECT count(*) AS total_registros, count(DISTINCT ID_ciudadano) AS ciudadanos_unicos,
  {pct("count(*) FILTER (WHERE resultado_aprobado)", "count(*)")} AS pct_aprobados,
  count(*) FILTER (WHERE NOT coalesce(tipo_examen_norm IN ('medico', 'psicologico', 'coordinacion'), false)) AS tipos_invalidos
FROM ({SILVER_EXAMS_SQL}) s"""

LICENSE_METRICS_SQL = f"""SELECT count(*) AS total_registros, count(DISTINCT ID_ciudadano) AS ciudadanos_unicos,
  {pct("count(*) FILTER (WHERE licencia_activa)", "count(*)")} AS pct_licencias_activas FROM ({SILVER_LICENSES_SQL}) s"""

VALUE_COUNTS_SQL = f"""SELECT 'crc_curated' AS tabla, 'tipo_examen_norm' AS columna, tipo_examen_norm AS valor, count(*) AS filas
FROM ({SILVER_EXAMS_SQL}) e WHERE tipo_examen_norm IS NOT NULL GROUP BY 3
UNION ALL SELECT 'runt_curated', 'estado_licencia_norm', estado_licencia_norm, count(*)
FROM ({SILVER_LICENSES_SQL}) l WHERE estado_licencia_norm IS NOT NULL GROUP BY 3"""

DOMAIN_VIOLATIONS_SQL = f"""SELECT tipo_examen_norm, count(*) AS filas FROM ({SILVER_EXAMS_SQL}) e
WHERE NOT coalesce(tipo_examen_norm IN ('medico', 'psicologico', 'coordinacion'), false) GROUP BY 1"""

PARSE_DATES_SQL = f"""SELECT v AS valor_crudo, {parse_date('v')} AS fecha_date, count(*) AS filas FROM (
  SELECT fecha AS v FROM ({BRONZE_CLASSES_SQL}) a UNION ALL SELECT fecha FROM ({BRONZE_EXAMS_SQL}) b
  UNION ALL SELECT fecha_actualizacion FROM ({BRONZE_LICENSES_SQL}) c) u WHERE v IS NOT NULL GROUP BY v"""

HOURS_CAST_SQL = f"""SELECT h AS horas_crudo, {whole('h')} AS horas, count(*) AS filas
FROM (SELECT {na('horas')} AS h FROM cea_clases) r GROUP BY h"""

ID_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS _source, v AS id_crudo, {id_num('v')} IS NOT NULL AS valido, {id_num('v')} AS ID_ciudadano, count(*) AS filas
FROM (SELECT {na('ID_ciudadano')} AS v FROM {t}) r GROUP BY v"""
    for t in ("cea_clases", "crc_examenes", "runt_registros")
)

ID_VARIANT_GROUPS_SQL = f"""SELECT {id_num('v')} AS ID_ciudadano, count(DISTINCT v) AS variantes, count(*) AS filas FROM (
  SELECT {na('ID_ciudadano')} AS v FROM cea_clases UNION ALL SELECT {na('ID_ciudadano')} FROM crc_examenes
  UNION ALL SELECT {na('ID_ciudadano')} FROM runt_registros) r
WHERE {id_num('v')} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT v) >= 2"""

NORMALIZE_INSTRUCTOR_SQL = f"""SELECT instructor AS instructor_crudo, {title('instructor')} AS instructor_norm, count(*) AS filas
FROM ({BRONZE_CLASSES_SQL}) b WHERE instructor IS NOT NULL GROUP BY instructor"""

DEDUP_LATEST_SQL = f"""SELECT _row_seq, _row_seq_ganador, ID_ciudadano, clase_norm, fecha_date FROM (
  SELECT *, first_value(_row_seq) OVER (PARTITION BY ID_ciudadano, clase_norm, fecha_date ORDER BY _ingested_at DESC, _row_seq DESC) AS _row_seq_ganador,
         row_number() OVER (PARTITION BY ID_ciudadano, clase_norm, fecha_date ORDER BY _ingested_at DESC, _row_seq DESC) AS rn
  FROM (SELECT *, lower({strip('clase')}) AS clase_norm, {parse_date('fecha')} AS fecha_date FROM ({BRONZE_CLASSES_SQL}) b) n
  WHERE fecha_date IS NOT NULL) r WHERE rn > 1"""

RUNNING_HOURS_SQL = f"SELECT _row_seq, ID_ciudadano, fecha_date, clase_norm, horas, horas_acum_ciudadano FROM ({SILVER_CLASSES_SQL}) s"
RUNNING_PASSES_SQL = f"""SELECT _row_seq, ID_ciudadano, fecha_date, tipo_examen_norm, resultado_aprobado, examenes_aprobados_acum
FROM ({SILVER_EXAMS_SQL}) s"""

HEAVY_CITIZENS_SQL = f"""SELECT ID_ciudadano, count(*) AS clases, count(DISTINCT fecha_date) AS dias, count(DISTINCT instructor_norm) AS instructores
FROM ({SILVER_CLASSES_SQL}) s GROUP BY 1 HAVING count(*) > 100"""

LATE_ARRIVALS_SQL = " UNION ALL ".join(
    f"""SELECT '{src}' AS _source, CAST(date_trunc('month', _ingested_at) AS DATE) AS mes_carga, count(*) AS filas,
  count(*) FILTER (WHERE CAST(_ingested_at AS DATE) - d > 7) AS tardias, CAST(max(CAST(_ingested_at AS DATE) - d) AS INT) AS max_retraso_dias
FROM (SELECT _ingested_at, {parse_date(col)} AS d FROM ({sql}) b) x WHERE d IS NOT NULL GROUP BY 2"""
    for src, col, sql in (
        ("cea_clases", "fecha", BRONZE_CLASSES_SQL),
        ("crc_examenes", "fecha", BRONZE_EXAMS_SQL),
        ("runt_registros", "fecha_actualizacion", BRONZE_LICENSES_SQL),
    )
)

DATA_CONTRACT_CHECKS_SQL = f"""
SELECT 'cea_clases' AS _source, 'id_valido' AS regla, count(*) AS filas, count(*) FILTER (WHERE {id_num(na('ID_ciudadano'))} IS NULL) AS violaciones FROM cea_clases
UNION ALL SELECT 'crc_examenes', 'id_valido', count(*), count(*) FILTER (WHERE {id_num(na('ID_ciudadano'))} IS NULL) FROM crc_examenes
UNION ALL SELECT 'runt_registros', 'id_valido', count(*), count(*) FILTER (WHERE {id_num(na('ID_ciudadano'))} IS NULL) FROM runt_registros
UNION ALL SELECT 'cea_clases', 'fecha_valida', count(*), count(*) FILTER (WHERE {parse_date('fecha')} IS NULL) FROM ({BRONZE_CLASSES_SQL}) a
UNION ALL SELECT 'cea_clases', 'valor_conocido', count(*), count(*) FILTER (WHERE NOT coalesce(lower({strip('clase')}) IN ('teorica', 'practica', 'práctica'), false)) FROM ({BRONZE_CLASSES_SQL}) a
UNION ALL SELECT 'cea_clases', 'horas_en_rango', count(*), count(*) FILTER (WHERE NOT coalesce(horas BETWEEN 1 AND 6, false)) FROM ({BRONZE_CLASSES_SQL}) a
UNION ALL SELECT 'crc_examenes', 'fecha_valida', count(*), count(*) FILTER (WHERE {parse_date('fecha')} IS NULL) FROM ({BRONZE_EXAMS_SQL}) b
UNION ALL SELECT 'crc_examenes', 'valor_conocido', count(*), count(*) FILTER (WHERE NOT coalesce(lower({strip('tipo_examen')}) IN ('medico', 'psicologico', 'coordinacion'), false)) FROM ({BRONZE_EXAMS_SQL}) b
UNION ALL SELECT 'crc_examenes', 'resultado_conocido', count(*), count(*) FILTER (WHERE NOT coalesce(lower({strip('resultado')}) IN ('aprobado', 'aprobada', 'reprobado', 'reprobada'), false)) FROM ({BRONZE_EXAMS_SQL}) b
UNION ALL SELECT 'runt_registros', 'fecha_valida', count(*), count(*) FILTER (WHERE {parse_date('fecha_actualizacion')} IS NULL) FROM ({BRONZE_LICENSES_SQL}) c
UNION ALL SELECT 'runt_registros', 'valor_conocido', count(*), count(*) FILTER (WHERE NOT coalesce(lower({strip('estado_licencia')}) IN ('activa', 'suspendida', 'cancelada'), false)) FROM ({BRONZE_LICENSES_SQL}) c"""

CHANGE_DETECTION_SQL = f"""WITH r AS ({ROW_FINGERPRINT_SQL.replace('SELECT _source, _row_seq, _row_hash FROM', 'SELECT _source, _source_file, _ingested_at, _row_hash FROM')}),
first_seen AS (SELECT _source, _row_hash, min(_ingested_at) AS f FROM r GROUP BY 1, 2),
d AS (SELECT _source, _source_file, _ingested_at, count(*) AS filas FROM r GROUP BY 1, 2, 3),
n AS (SELECT x._source, x._source_file, x._ingested_at, count(*) FILTER (WHERE fs.f = x._ingested_at) AS nuevas
      FROM (SELECT DISTINCT _source, _source_file, _ingested_at, _row_hash FROM r) x JOIN first_seen fs USING (_source, _row_hash)
      GROUP BY 1, 2, 3)
SELECT d._source, d._source_file, d._ingested_at, filas, nuevas, filas - nuevas AS vistas FROM d JOIN n USING (_source, _source_file, _ingested_at)"""

LICENSE_HISTORY_SCD2_SQL = f"""WITH s AS (SELECT ID_ciudadano, fecha_actualizacion_date AS d, estado_licencia_norm AS e,
    CASE WHEN row_number() OVER (PARTITION BY ID_ciudadano ORDER BY fecha_actualizacion_date) = 1 THEN true
         ELSE estado_licencia_norm IS DISTINCT FROM lag(estado_licencia_norm) OVER (PARTITION BY ID_ciudadano ORDER BY fecha_actualizacion_date) END AS st
  FROM ({LICENSE_DAY_VERSIONS_SQL}) x),
v AS (SELECT ID_ciudadano, d, e, st, CAST(sum(CAST(st AS INT)) OVER (PARTITION BY ID_ciudadano ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS version FROM s)
SELECT ID_ciudadano, version, e AS estado_licencia_norm, d AS valido_desde,
  lead(d) OVER (PARTITION BY ID_ciudadano ORDER BY version) AS valido_hasta,
  lead(d) OVER (PARTITION BY ID_ciudadano ORDER BY version) IS NULL AS es_actual
FROM v WHERE st"""

LICENSE_STATUS_TRANSITIONS_SQL = f"""SELECT desde AS estado_desde, hacia AS estado_hacia, count(*) AS cambios, count(DISTINCT ID_ciudadano) AS ciudadanos
FROM (SELECT ID_ciudadano, version, lag(estado_licencia_norm) OVER (PARTITION BY ID_ciudadano ORDER BY version) AS desde,
             estado_licencia_norm AS hacia FROM ({LICENSE_HISTORY_SCD2_SQL}) h) p
WHERE version > 1 GROUP BY 1, 2"""

REVIEW_VERDICTS_CURRENT_SQL = f"""SELECT id AS ID_ciudadano, review_id, revisado_en, veredicto, count(*) OVER (PARTITION BY id) AS revisiones
FROM (SELECT *, {id_num('ID_ciudadano')} AS id FROM revisiones_fraude) r
WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY revisado_en DESC, review_id DESC) = 1"""

ALERT_REVIEW_PRECISION_SQL = f"""SELECT tipo_alerta, count(*) AS alertas, count(v.veredicto) AS revisadas,
  count(*) FILTER (WHERE v.veredicto = 'FRAUDE') AS confirmadas,
  {_ratio("count(*) FILTER (WHERE v.veredicto = 'FRAUDE')", 'count(v.veredicto)')} AS precision
FROM ({FRAUD_ALERTS_SQL}) a LEFT JOIN ({REVIEW_VERDICTS_CURRENT_SQL}) v ON v.ID_ciudadano = a.ID_ciudadano GROUP BY 1"""

CITIZEN_FEED_COVERAGE_SQL = f"""SELECT c.ID_ciudadano IS NOT NULL AS con_clases, e.ID_ciudadano IS NOT NULL AS con_examenes,
  l.ID_ciudadano IS NOT NULL AS con_licencia, count(*) AS ciudadanos
FROM ({DIM_CITIZEN_SQL}) d
LEFT JOIN (SELECT DISTINCT ID_ciudadano FROM ({SILVER_CLASSES_SQL}) x) c ON c.ID_ciudadano = d.ID_ciudadano
LEFT JOIN (SELECT DISTINCT ID_ciudadano FROM ({SILVER_EXAMS_SQL}) y) e ON e.ID_ciudadano = d.ID_ciudadano
LEFT JOIN (SELECT DISTINCT ID_ciudadano FROM ({SILVER_LICENSES_SQL}) z) l ON l.ID_ciudadano = d.ID_ciudadano
GROUP BY 1, 2, 3"""

FILE_CHECKSUMS_SQL = """SELECT file_name, landed_at, count(*) AS lineas,
  sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256 FROM feed_lines GROUP BY 1, 2"""

REDELIVERED_FILES_SQL = f"""SELECT file_name, count(*) AS entregas, min(landed_at) AS primera, max(landed_at) AS ultima,
  count(DISTINCT sha256) = 1 AS identicas FROM ({FILE_CHECKSUMS_SQL}) c GROUP BY 1 HAVING count(*) >= 2"""

REQUIRED_COLUMNS_CHECK_SQL = """SELECT file_name, landed_at, src AS _source, faltantes FROM (
  SELECT file_name, landed_at, src, list_filter(req, lambda c: NOT list_contains(hdr, c)) AS faltantes FROM (
    SELECT file_name, landed_at, regexp_extract(file_name, '^(cea_clases|crc_examenes|runt_registros)_', 1) AS src,
           list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','), lambda h: trim(h)) AS hdr,
           CASE regexp_extract(file_name, '^(cea_clases|crc_examenes|runt_registros)_', 1)
             WHEN 'cea_clases' THEN ['ID_ciudadano', 'clase', 'horas', 'instructor', 'fecha']
             WHEN 'crc_examenes' THEN ['ID_ciudadano', 'tipo_examen', 'resultado', 'fecha']
             WHEN 'runt_registros' THEN ['ID_ciudadano', 'estado_licencia', 'fecha_actualizacion'] END AS req
    FROM feed_lines WHERE line_no = 1) h WHERE src <> '') m
WHERE len(faltantes) > 0"""

_NUMERIC_PROFILE_COLUMNS = {
    "cea_curated": (SILVER_CLASSES_SQL, ["_row_seq", "_line_no", "ID_ciudadano", "horas", "horas_acum_ciudadano"]),
    "crc_curated": (SILVER_EXAMS_SQL, ["_row_seq", "_line_no", "ID_ciudadano", "examenes_aprobados_acum"]),
    "runt_curated": (SILVER_LICENSES_SQL, ["_row_seq", "_line_no", "ID_ciudadano", "dias_desde_actualizacion"]),
    "fact_cea": (FACT_CLASSES_SQL, ["sk_fact_cea", "sk_ciudadano", "sk_fecha", "sk_instructor", "horas", "horas_acum_ciudadano"]),
    "fact_crc": (FACT_EXAMS_SQL, ["sk_fact_crc", "sk_ciudadano", "sk_fecha", "examenes_aprobados_acum"]),
}

PROFILE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS tabla, '{c}' AS columna, count({c}) AS n, round(avg({c}), 2) AS media, round(stddev_samp({c}), 2) AS desviacion,
  round(CAST(min({c}) AS DOUBLE), 2) AS minimo, round(quantile_cont({c}, 0.25), 2) AS p25, round(quantile_cont({c}, 0.5), 2) AS p50,
  round(quantile_cont({c}, 0.75), 2) AS p75, round(CAST(max({c}) AS DOUBLE), 2) AS maximo FROM ({sql}) s"""
    for t, (sql, cols) in _NUMERIC_PROFILE_COLUMNS.items()
    for c in cols
)

PROFILE_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS tabla, count(*) AS filas, CASE WHEN count(*) > 0 THEN count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}) d) z) END AS duplicados,
  {pct(f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}) d2) z2)", 'count(*)')} AS pct_duplicados FROM ({sql}) s"""
    for t, (sql, _) in _NUMERIC_PROFILE_COLUMNS.items()
)

CITIZEN_ANOMALY_SCORES_SQL = f"""WITH f AS (SELECT ID_ciudadano, CAST(coalesce(total_horas_cea, 0) AS DOUBLE) AS horas,
    CAST(coalesce(clases_teoricas, 0) + coalesce(clases_practicas, 0) AS DOUBLE) AS clases,
    CAST(coalesce(total_examenes, 0) AS DOUBLE) AS examenes, CAST(coalesce(examenes_reprobados, 0) AS DOUBLE) AS reprobados
  FROM ({COMPLIANCE_SQL}) c),
m AS (SELECT median(horas) AS mh, median(clases) AS mc, median(examenes) AS me, median(reprobados) AS mr FROM f),
d AS (SELECT median(abs(horas - mh)) AS dh, median(abs(clases - mc)) AS dc, median(abs(examenes - me)) AS de,
             median(abs(reprobados - mr)) AS dr FROM f, m),
z AS (SELECT ID_ciudadano,
    CASE WHEN dh <> 0 THEN (horas - mh) / (1.4826 * dh) END AS z_horas, CASE WHEN dc <> 0 THEN (clases - mc) / (1.4826 * dc) END AS z_clases,
    CASE WHEN de <> 0 THEN (examenes - me) / (1.4826 * de) END AS z_examenes,
    CASE WHEN dr <> 0 THEN (reprobados - mr) / (1.4826 * dr) END AS z_reprobados FROM f, m, d)
SELECT *, greatest(abs(z_horas), abs(z_clases), abs(z_examenes), abs(z_reprobados)) AS puntaje FROM z"""
