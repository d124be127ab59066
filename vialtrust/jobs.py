"""Named jobs of the licensing workload, each a function of (spark, base_dir).

`base_dir` holds the landed tables as `<name>.parquet`. Each job returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vialtrust.config import ALERT_HISTORY_TABLE, ALERT_REVIEWS_TABLE, CLASSES, EXAMS, LICENSES
from vialtrust.functions import na_to_null, row_hash
from vialtrust.plans import approx as AP
from vialtrust.plans import bronze as B
from vialtrust.plans import cases as CS
from vialtrust.plans import compliance as C
from vialtrust.plans import csv_load as CL
from vialtrust.plans import fraud as FR
from vialtrust.plans import model as M
from vialtrust.plans import pipeline as PL
from vialtrust.plans import history as H
from vialtrust.plans import quality as QL
from vialtrust.plans import recovery as RC
from vialtrust.plans import reporting as R
from vialtrust.plans import reviews as RV
from vialtrust.plans import silver as S
from vialtrust.plans import timeline as TL
from vialtrust.plans.integrity import key_integrity
from vialtrust.plans.workload import Workload
from vialtrust.session import checkpoint_dir, store
from vialtrust.sources import csv_lines as CSV


def _w(spark: SparkSession, base_dir: str) -> Workload:
    return Workload(spark, base_dir)


def bronze_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed bronze class rows: valid IDs, exact duplicates removed, fingerprints."""
    return _w(spark, base_dir).bronze_classes


def bronze_exams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze exam rows."""
    return _w(spark, base_dir).bronze_exams


def bronze_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze licence-registry rows."""
    return _w(spark, base_dir).bronze_licenses


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row rejected at ingest, with its reason."""
    return _w(spark, base_dir).quarantine


def ingest_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw, valid, rejected and duplicate counts per feed."""
    return _w(spark, base_dir).ingest_audit


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows dropped as exact copies, with the copy kept in their place."""
    w = _w(spark, base_dir)
    parts = [B.exact_duplicates_from_tagged(w.tagged(s)) for s in (CLASSES, EXAMS, LICENSES)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def row_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """MD5 fingerprint of every raw feed row."""
    w = _w(spark, base_dir)
    parts = [B.fingerprints(w.raw(s), s) for s in (CLASSES, EXAMS, LICENSES)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def silver_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated classes with practice flag and running hours."""
    return _w(spark, base_dir).silver_classes


def silver_exams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated exams with pass flag and running passes."""
    return _w(spark, base_dir).silver_exams


def silver_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current licence per citizen."""
    return _w(spark, base_dir).silver_licenses


def exam_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-citizen exam summary."""
    return _w(spark, base_dir).exam_summary


def class_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-citizen class summary."""
    return _w(spark, base_dir).class_summary


def dim_citizen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citizen dimension."""
    return _w(spark, base_dir).dim_citizen


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension of observed dates."""
    return _w(spark, base_dir).dim_date


def dim_instructor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instructor dimension."""
    return _w(spark, base_dir).dim_instructor


def fact_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class fact table."""
    return _w(spark, base_dir).store_curated().fact_classes


def fact_exams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exam fact table."""
    return _w(spark, base_dir).store_curated().fact_exams


def dim_license(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-licence dimension."""
    return _w(spark, base_dir).store_curated().dim_license


def compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compliance table, one row per citizen."""
    return _w(spark, base_dir).compliance


def risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citizens per risk tier: the headline answer of the workload."""
    return C.risk_distribution(_w(spark, base_dir).citizen_status)


def registry_inconsistencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citizens whose licence status disagrees with their training."""
    return C.registry_inconsistencies(_w(spark, base_dir).citizen_status)


def citizen_feed_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citizens per combination of feeds they appear in."""
    w = _w(spark, base_dir)
    return C.citizen_feed_coverage(w.dim_citizen, w.silver_classes, w.silver_exams, w.silver_licenses)


def fraud_fast_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule F2."""
    return _w(spark, base_dir).fraud_fast_completion


def fraud_license_without_exam(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule F3."""
    return _w(spark, base_dir).fraud_license_without_exam


def fraud_contradictory_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule F4."""
    return _w(spark, base_dir).fraud_contradictory_results


def fraud_instructor_overload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule F5."""
    return _w(spark, base_dir).fraud_instructor_overload


def fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed table of all rule hits."""
    return _w(spark, base_dir).fraud_alerts


def fraud_instructor_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule F1: instructors whose students pass exams at a suspicious rate on one date."""
    w = _w(spark, base_dir)
    return FR.instructor_pass_rate(
        w.silver_classes, w.silver_exams, w.params.pass_rate_min_students, w.params.pass_rate
    )


def gold_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the six gold tables."""
    w = _w(spark, base_dir).store_curated()
    tables = {
        "dim_ciudadano": w.dim_citizen,
        "dim_fecha": w.dim_date,
        "dim_instructor": w.dim_instructor,
        "dim_runt": w.dim_license,
        "fact_cea_clases": w.fact_classes,
        "fact_crc_examenes": w.fact_exams,
    }
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(n).alias("tabla"), "filas") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline KPIs as one row."""
    return _w(spark, base_dir).kpis


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs for management with the nested risk distribution, and the folder of the exported
    compliance dataset, which is written first."""
    w = _w(spark, base_dir)
    job = PL.JobRun(spark, output_root(spark), w.params)
    comp = store(w.compliance, "compliance")
    return R.executive_summary(R.kpis(comp, w.alert_hits, w.params.run_ts), w.params.run_ts, PL.write_compliance_dataset(job, comp))


def export_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 21 exported compliance columns."""
    return R.export_compliance(_w(spark, base_dir).compliance)


def export_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert table as exported for investigators."""
    return _w(spark, base_dir).fraud_alerts


def measures_general(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.measures_general(_w(spark, base_dir).citizen_status)


def measures_exams(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return R.measures_exams(w.citizen_status, w.silver_exams)


def measures_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return R.measures_classes(w.citizen_status, w.silver_classes)


def measures_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return R.measures_licenses(w.citizen_status, w.silver_licenses)


def measures_fraud(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.measures_fraud(_w(spark, base_dir).alert_hits)


def star_slice_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir).store_curated()
    return R.star_slice_calendar(w.fact_classes, w.dim_date)


def star_slice_instructor(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir).store_curated()
    return R.star_slice_instructor(w.fact_classes, w.dim_instructor)


def exam_slice_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir).store_curated()
    return R.exam_slice_monthly(w.fact_exams, w.dim_date)


def alert_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.alert_digest(_w(spark, base_dir).alert_hits)


def alert_timeline_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return R.alert_timeline_weekly(
        w.fraud_fast_completion,
        w.fraud_license_without_exam,
        w.fraud_contradictory_results,
        w.fraud_instructor_overload,
        w.class_summary,
        w.silver_licenses,
    )


def class_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).class_metrics


def exam_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).exam_metrics


def license_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).license_metrics


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).value_counts


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return QL.domain_violations(_w(spark, base_dir).silver_exams)


def invalid_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).invalid_dates


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return QL.parse_dates(_w(spark, base_dir).bronze_by_feed)


def hours_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    return QL.hours_cast(_w(spark, base_dir).raw(CLASSES))


def id_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return QL.id_validation(_w(spark, base_dir).raw_by_feed)


def id_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return QL.id_variant_groups(_w(spark, base_dir).raw_by_feed)


def normalize_instructor(spark: SparkSession, base_dir: str) -> DataFrame:
    return QL.normalize_instructor(_w(spark, base_dir).bronze_classes)


def dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return QL.dedup_latest(S.normalized_classes(_w(spark, base_dir).bronze_classes))


def running_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).silver_classes.select(
        "_row_seq", "ID_ciudadano", "fecha_date", "clase_norm", "horas", "horas_acum_ciudadano"
    )


def running_passes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).silver_exams.select(
        "_row_seq", "ID_ciudadano", "fecha_date", "tipo_examen_norm", "resultado_aprobado", "examenes_aprobados_acum"
    )


def heavy_citizens(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return QL.heavy_citizens(w.silver_classes, w.params.heavy_citizen_min_classes)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return QL.late_arrivals(w.bronze_by_feed, w.params.late_days)


def data_contract_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return QL.data_contract_checks(w.raw_by_feed, w.bronze_by_feed)


def change_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery, rows with a fingerprint new to the feed versus seen before."""
    w = _w(spark, base_dir)
    return QL.change_detection({s.name: _fingerprinted_rows(w, s) for s in (CLASSES, EXAMS, LICENSES)})


def _fingerprinted_rows(w: Workload, spec) -> DataFrame:
    raw = w.raw(spec)
    return raw.select(
        F.lit(spec.name).alias("_source"),
        "_source_file",
        "_ingested_at",
        row_hash([na_to_null(F.col(c)) for c in spec.required]).alias("_row_hash"),
    )


def profile_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).profile_duplicates


def profile_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).profile_nulls


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).profile_numeric


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).quality_report


def license_history_scd2(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).license_history


def license_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.status_transitions(_w(spark, base_dir).license_history)


def review_verdicts_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).review_verdicts_current


def alert_review_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)
    return RV.alert_review_precision(w.fraud_alerts, w.review_verdicts_current)


def citizen_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return RV.citizen_anomaly_scores(_w(spark, base_dir).citizen_status)


def approx_citizens_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _w(spark, base_dir)  # copies don't change a distinct count
    return AP.citizens_per_source({s.name: w.curable(s) for s in (CLASSES, EXAMS, LICENSES)})


def approx_hours_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.hours_quartiles(_w(spark, base_dir).silver_classes)


def approx_top_instructors(spark: SparkSession, base_dir: str) -> DataFrame:
    return AP.top_instructors(_w(spark, base_dir).silver_classes)


def csv_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw feed records parsed from delivered CSV lines."""
    return CSV.feed_records(_w(spark, base_dir).feed_lines)


def required_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return CSV.required_columns_check(_w(spark, base_dir).feed_lines)


def csv_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return CSV.malformed_lines(_w(spark, base_dir).feed_lines)


def file_checksums(spark: SparkSession, base_dir: str) -> DataFrame:
    return _w(spark, base_dir).file_checksums


def redelivered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return CSV.redelivered_files(_w(spark, base_dir).file_checksums)


def fraud_review_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud likelihood per citizen from a model learned on analysts' verdicts; labelled
    citizens get out-of-fold scores."""
    w = _w(spark, base_dir)
    feats = M.citizen_features(w.compliance, w.silver_classes, w.silver_exams, w.fraud_alerts)
    return M.fraud_scores(feats, w.review_verdicts_current).scores


def output_root(spark: SparkSession) -> str:
    """Where a job run writes when no folder is given: a new folder under the cluster's
    shared checkpoint folder, or the configured output folder."""
    shared = checkpoint_dir(spark)
    base = shared if shared else Workload(spark).params.output_dir
    return f"{base.rstrip('/')}/vialtrust-run-{PL.sinks.new_version()}"


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole job from the landed feeds to the exports and report the run."""
    return PL.run_pipeline(spark, base_dir, output_root(spark))


def csv_bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered CSV lines that reach bronze, each with its file's checksum."""
    return _w(spark, base_dir).csv_bronze


def csv_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, rejected and repeated lines of every delivered CSV file."""
    return _w(spark, base_dir).csv_load_audit


def gold_key_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps, repeats and orphans among the keys of the written gold tables."""
    w = _w(spark, base_dir).store_curated()
    built = {
        "dim_ciudadano": w.dim_citizen, "dim_fecha": w.dim_date, "dim_instructor": w.dim_instructor, "dim_runt": w.dim_license,
        "fact_cea_clases": w.fact_classes, "fact_crc_examenes": w.fact_exams, "tabla_cumplimiento": w.compliance,
        "alertas_fraude": w.fraud_alerts,
    }
    return key_integrity({name: store(df, name) for name, df in built.items()})


def compliance_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citizens in each risk tier at the end of every month."""
    w = _w(spark, base_dir)
    return TL.compliance_trend(S.normalized_classes(w.curable(CLASSES)), w.silver_exams, w.license_days)


def license_before_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that became active before their holder had finished exams and classes."""
    w = _w(spark, base_dir)
    return TL.license_before_training(S.normalized_classes(w.curable(CLASSES)), w.silver_exams, w.license_days)


def risk_tier_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Citizens whose risk tier changed since the configured earlier state of the data."""
    w = _w(spark, base_dir)
    return TL.risk_tier_changes(
        S.normalized_classes(w.curable(CLASSES)), S.normalized_exams(w.curable(EXAMS)),
        S.normalized_licenses(w.curable(LICENSES)), w.params.compared_with,
    )


def quarantine_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows rejected for a mistyped citizen ID that can be repaired."""
    w = _w(spark, base_dir)
    citizens = store(w.known_citizens, "citizens")
    parts = [RC.recovered_rows(B.invalid_rows(w.raw(s), s), w.curable(s), citizens, s) for s in (CLASSES, EXAMS, LICENSES)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def citizen_case_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """One document per citizen with alerts, holding their whole history."""
    w = _w(spark, base_dir).store_curated()
    return CS.case_files(store(w.fraud_alerts, "alerts"), w.citizen_status, w.silver_classes, w.silver_exams, w.license_history)


def alert_digest_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of all detection runs by day and severity, new ones told apart."""
    return CS.daily_digest(_w(spark, base_dir).table(ALERT_HISTORY_TABLE))


def alert_case_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts and waiting times of the cases that each rule's alerts opened."""
    w = _w(spark, base_dir)
    return CS.case_outcomes(w.table(ALERT_HISTORY_TABLE), w.table(ALERT_REVIEWS_TABLE), w.reviews)


def alert_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each alert was opened and closed over all detection runs."""
    return CS.tickets(_w(spark, base_dir).table(ALERT_HISTORY_TABLE))


def csv_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compliance with delivered CSV lines on top of the landed feeds, and each citizen's
    risk tier without them."""
    w = _w(spark, base_dir)
    return CL.tiers_before_and_after(w.citizen_status, w.with_csv_lines().citizen_status)
