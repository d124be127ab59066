"""The end-to-end job: raw feeds to bronze, silver, gold, compliance, alerts, reports and
exports, layer by layer.

Every layer reads the stored layer before it (the newest committed version), so each can
run alone, and rerunning a failed layer gives the same outputs as a clean run. Tables are
published as new versions (see `sources.sinks`); logs are appended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrust.config import CLASSES, DEFAULT_PARAMS, EXAMS, FEEDS, LICENSES, RunParams
from vialtrust.plans import bronze as B
from vialtrust.plans import cases as CS
from vialtrust.plans import csv_load as CL
from vialtrust.plans import fraud as FR
from vialtrust.plans import model as M
from vialtrust.plans import quality as QL
from vialtrust.plans import reporting as R
from vialtrust.plans.integrity import check_keys
from vialtrust.plans.workload import Workload
from vialtrust.sources import csv_lines as CSV
from vialtrust.sources import sinks
from vialtrust.sources.tables import read_feed, spread

BRONZE_NAMES = {CLASSES.name: "bronze_cea_clases", EXAMS.name: "bronze_crc_examenes", LICENSES.name: "bronze_runt_registros"}
CSV_BRONZE_NAMES = {feed: f"{name}_csv" for feed, name in BRONZE_NAMES.items()}
QUARANTINE_NAMES = {s.name: f"quarantine_{s.name}" for s in FEEDS}
SILVER_NAMES = {"silver_classes": "cea_curated", "silver_exams": "crc_curated", "silver_licenses": "runt_curated"}
GOLD_NAMES = {
    "dim_citizen": "dim_ciudadano", "dim_date": "dim_fecha", "dim_instructor": "dim_instructor",
    "dim_license": "dim_runt", "fact_classes": "fact_cea_clases", "fact_exams": "fact_crc_examenes",
}


@dataclass
class JobRun:
    """Where one run writes, its clock, and what it produced."""

    spark: SparkSession
    out_root: str
    params: RunParams = DEFAULT_PARAMS
    version: str = field(default_factory=sinks.new_version)
    written: dict = field(default_factory=dict)

    def publish(self, df: DataFrame, name: str, fmt: str = "parquet", **options) -> str:
        path = sinks.publish(df, self.out_root, name, self.version, fmt, **options)
        self.written[name] = path
        return path

    def read(self, name: str) -> DataFrame:
        return sinks.read_current(self.spark, self.out_root, name)

    def log(self, df: DataFrame, log_name: str) -> None:
        sinks.append_json_lines(df, f"{self.out_root.rstrip('/')}/logs/{log_name}")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def run_bronze(job: JobRun, source_dir: str) -> DataFrame:
    """Land the three feeds: bronze tables, quarantine and one audit line per feed."""
    started = _now()
    audits = []
    for spec in FEEDS:
        raw = spread(read_feed(job.spark, source_dir, spec), "_row_seq")
        tagged = job.spark.read.parquet(job.publish(B.tag_rows(raw, spec), f"_tagged_{spec.name}"))
        job.publish(B.bronze_from_tagged(tagged, spec), BRONZE_NAMES[spec.name])
        job.publish(B.quarantine_from_tagged(tagged), QUARANTINE_NAMES[spec.name])
        audits.append(B.audit_from_tagged(tagged, spec.name))
    audit = audits[0].unionByName(audits[1]).unionByName(audits[2])
    return _log_audit(job, audit, "ingest_audit", started)


def run_csv_load(job: JobRun, lines: DataFrame) -> DataFrame:
    """Load delivered CSV files, held as text lines: a bronze table for each feed, rejected
    lines with their reason, the deliveries left out with the columns they lack, and one
    audit line for each delivery. Returns the audit."""
    started = _now()

    def stored(df: DataFrame, name: str) -> DataFrame:
        return job.spark.read.parquet(job.publish(df, name))

    checksums = stored(CSV.file_checksums(lines), "_csv_checksums")
    tagged = stored(CL.tag_lines(lines), "_csv_tagged")
    bronze = stored(CL.bronze_lines(tagged, checksums), "_csv_bronze")
    for spec in FEEDS:
        own = [c for c in CL.LOADED_COLUMNS if c.startswith("_") or c in (*CL.LINE, CL.REMARK, *spec.required)]
        job.publish(bronze.filter(F.col("_source") == spec.name).select(*own), CSV_BRONZE_NAMES[spec.name])
    job.publish(CL.rejected_lines(tagged, bronze), "quarantine_csv")
    job.publish(CSV.required_columns_check(lines), "entregas_omitidas", "json", **sinks.json_report_options())
    audit = CL.load_audit(lines, tagged, bronze, checksums)
    return _log_audit(job, audit, "csv_load_audit", started)


def _log_audit(job: JobRun, audit: DataFrame, log_name: str, started: dt.datetime) -> DataFrame:
    """Append audit lines with the times of the load; returns them as counted."""
    times = {"_ingest_inicio": started, "_ingest_fin": _now()}
    stamps = {name: F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz") for name, at in times.items()}
    audit = job.spark.read.parquet(job.publish(audit.withColumns({**stamps, "_run_version": F.lit(job.version)}), f"_{log_name}"))
    job.log(audit, log_name)
    return audit


def _stored_workload(job: JobRun, layers: dict[str, str]) -> Workload:
    """A workload whose given layers are read from the stored tables."""
    w = Workload(job.spark, None, job.params)
    for attr, name in layers.items():
        w.__dict__[attr] = job.read(name)
    return w


def run_silver(job: JobRun) -> None:
    """Curate the stored bronze feeds and append one metrics line per curated table."""
    w = _stored_workload(
        job, {"bronze_classes": BRONZE_NAMES[CLASSES.name], "bronze_exams": BRONZE_NAMES[EXAMS.name],
              "bronze_licenses": BRONZE_NAMES[LICENSES.name]}
    )
    for attr, name in SILVER_NAMES.items():
        job.publish(getattr(w, attr), name)
    stored = _stored_workload(job, {**{a: n for a, n in SILVER_NAMES.items()},
                                    "bronze_classes": BRONZE_NAMES[CLASSES.name], "bronze_exams": BRONZE_NAMES[EXAMS.name],
                                    "bronze_licenses": BRONZE_NAMES[LICENSES.name]})
    stamp = {"_tabla": None, "_run_version": F.lit(job.version)}
    job.log(stored.class_metrics.withColumns({**stamp, "_tabla": F.lit("cea_curated")}), "quality")
    exam_freq = QL.value_counts(stored.silver_exams, stored.silver_licenses)
    job.log(
        stored.exam_metrics.withColumns({**stamp, "_tabla": F.lit("crc_curated")}).join(
            exam_freq.filter("tabla = 'crc_curated'").agg(F.map_from_entries(F.collect_list(F.struct("valor", "filas"))).alias("tipos_examen"))
        ),
        "quality",
    )
    job.log(
        stored.license_metrics.withColumns({**stamp, "_tabla": F.lit("runt_curated")}).join(
            exam_freq.filter("tabla = 'runt_curated'").agg(F.map_from_entries(F.collect_list(F.struct("valor", "filas"))).alias("estados_licencia"))
        ),
        "quality",
    )
    job.log(QL.domain_violations(stored.silver_exams).withColumn("_run_version", F.lit(job.version)), "domain_violations")


def run_gold(job: JobRun) -> DataFrame:
    """Build the star schema from stored silver and return its row counts. Raises
    BrokenKeysError, naming the keys, where one of the written tables has gaps, repeats or
    orphans."""
    w = _stored_workload(job, SILVER_NAMES)
    for attr in ("dim_citizen", "dim_date", "dim_instructor"):
        job.publish(getattr(w, attr), GOLD_NAMES[attr])
    g = _stored_workload(job, {**SILVER_NAMES, **{a: GOLD_NAMES[a] for a in ("dim_citizen", "dim_date", "dim_instructor")}})
    for attr in ("fact_classes", "fact_exams", "dim_license"):
        job.publish(getattr(g, attr), GOLD_NAMES[attr])
    report = check_keys({name: job.read(name) for name in GOLD_NAMES.values()})
    return report.filter(F.col("tipo") == "PK").select("tabla", "filas")


def run_quality(job: JobRun) -> DataFrame:
    """Compliance, alerts, quality report and KPIs from the stored silver and gold."""
    w = _stored_workload(job, {**SILVER_NAMES, **GOLD_NAMES, "bronze_exams": BRONZE_NAMES[EXAMS.name]})
    job.publish(w.compliance, "tabla_cumplimiento")
    hits = w.alert_hits
    w.__dict__["compliance"] = w.__dict__["citizen_status"] = job.read("tabla_cumplimiento")
    job.publish(FR.fraud_alerts(hits, job.params.run_ts), "alertas_fraude")
    w.__dict__["fraud_alerts"] = w.__dict__["alert_hits"] = job.read("alertas_fraude")
    check_keys({name: job.read(name) for name in (*GOLD_NAMES.values(), "tabla_cumplimiento", "alertas_fraude")})
    path = job.publish(w.quality_report, "reporte_calidad", "json", **sinks.json_report_options())
    report = job.spark.read.schema(w.quality_report.schema).json(path)
    for name in w.profiled_tables:
        job.publish(report.filter(F.col("tabla") == name).coalesce(1), f"reporte_calidad_{name}", "json", **sinks.json_report_options())
    job.publish(w.kpis.coalesce(1), "kpis", "json", **sinks.json_report_options())
    return w.kpis


def run_model(job: JobRun, source_dir: str) -> float | None:
    """Fit the fraud-likelihood model on current verdicts, store it with its training
    date and out-of-sample AUC, and publish the scores."""
    w = _stored_workload(job, {**SILVER_NAMES, "compliance": "tabla_cumplimiento", "fraud_alerts": "alertas_fraude"})
    w.base_dir = source_dir
    feats = M.citizen_features(w.compliance, w.silver_classes, w.silver_exams, w.fraud_alerts)
    result = M.fraud_scores(feats, w.review_verdicts_current)
    job.publish(result.scores, "puntaje_fraude")
    if result.model is not None:
        result.model.write().save(f"{job.out_root.rstrip('/')}/modelo_fraude/v={job.version}")
    meta = job.spark.createDataFrame(
        [(job.version, result.trained_at, result.auc, result.labelled)],
        "version string, entrenado_en timestamp_ntz, auc_fuera_de_muestra double, etiquetados bigint",
    )
    job.log(meta, "modelo_fraude")
    return result.auc


def write_compliance_dataset(job: JobRun, comp: DataFrame) -> str:
    """Export the compliance table as CSV; returns the folder."""
    return job.publish(R.export_compliance(comp), R.EXPORT_COMPLIANCE_NAME, "csv", **sinks.csv_options())


def run_exposure(job: JobRun) -> str:
    """CSV exports of compliance and alerts, a JSON case document for each citizen with
    alerts, and the executive summary."""
    comp = job.read("tabla_cumplimiento")
    alerts = job.read("alertas_fraude")
    dataset = write_compliance_dataset(job, comp)
    job.publish(alerts, R.EXPORT_ALERTS_NAME, "csv", **sinks.csv_options())
    w = _stored_workload(job, {**SILVER_NAMES, "bronze_licenses": BRONZE_NAMES[LICENSES.name]})
    files = CS.case_files(alerts, comp, w.silver_classes, w.silver_exams, w.license_history)
    job.publish(files, "exports/expedientes", "json", **sinks.json_report_options())
    kpis = R.kpis(comp, alerts, job.params.run_ts)
    job.publish(R.executive_summary(kpis, job.params.run_ts, dataset).coalesce(1), "resumen_ejecutivo", "json",
                **sinks.json_report_options())
    return dataset


def run_pipeline(spark: SparkSession, source_dir: str, out_root: str, params: RunParams = DEFAULT_PARAMS,
                 with_model: bool = True) -> DataFrame:
    """Run every layer in order and publish a one-row run summary."""
    started = _now()
    job = JobRun(spark, out_root, params)
    audit = run_bronze(job, source_dir)
    run_silver(job)
    run_gold(job)
    run_quality(job)
    if with_model:
        run_model(job, source_dir)
    run_exposure(job)
    kpis = R.kpis(job.read("tabla_cumplimiento"), job.read("alertas_fraude"), params.run_ts)
    finished = _now()
    totals = audit.agg(F.sum("valid_rows").alias("filas_validas"), F.sum("error_rows").alias("filas_rechazadas"))
    both = QL.one_row(totals, kpis.select("total_ciudadanos", "pct_proceso_completo", "riesgo_critico", "riesgo_alto",
                                          "riesgo_medio", "riesgo_bajo", "total_alertas_fraude", "alertas_criticas"))
    summary = both.select(
        F.col("filas_validas").cast("bigint"), F.col("filas_rechazadas").cast("bigint"), "total_ciudadanos",
        "pct_proceso_completo", "riesgo_critico", "riesgo_alto", "riesgo_medio", "riesgo_bajo", "total_alertas_fraude",
        "alertas_criticas",
        F.lit(started.isoformat(sep=" ")).cast("timestamp_ntz").alias("inicio"),
        F.lit(finished.isoformat(sep=" ")).cast("timestamp_ntz").alias("fin"),
        F.lit((finished - started).total_seconds()).alias("duracion_segundos"),
    )
    path = job.publish(summary.coalesce(1), "resumen_ejecucion", "json", **sinks.json_report_options())
    return spark.read.schema(summary.schema).options(**sinks.json_report_options()).json(path)
