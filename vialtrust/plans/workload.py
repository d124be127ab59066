"""The licensing workload as one object of lazily built layers.

Each property is a lazy DataFrame plan; nothing runs until a sink or an action. Building
several results from one Workload shares the plan fragments (and, within one query, Spark
reuses identical shuffles).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from vialtrust.config import CLASSES, DEFAULT_PARAMS, EXAMS, FEED_LINES_TABLE, FEEDS, LICENSES, REVIEWS_TABLE, FeedSpec, RunParams
from vialtrust.operators import profile as P
from vialtrust.plans import bronze as B
from vialtrust.plans import compliance as C
from vialtrust.plans import csv_load as CL
from vialtrust.plans import fraud as FR
from vialtrust.plans import gold as G
from vialtrust.plans import history as H
from vialtrust.plans import quality as QL
from vialtrust.plans import reporting as R
from vialtrust.plans import reviews as RV
from vialtrust.plans import silver as S
from vialtrust.sources import csv_lines as CSV
from vialtrust.session import materialize, store
from vialtrust.sources.tables import read_table, spread

BRONZE_LAYERS = {CLASSES.name: "bronze_classes", EXAMS.name: "bronze_exams", LICENSES.name: "bronze_licenses"}
# Curated columns that dimensions, facts, compliance and alerts are built from.
GOLD_INPUTS = {
    "silver_classes": ("ID_ciudadano", "fecha_date", "clase_norm", "instructor_norm", "horas", "es_practica", "horas_acum_ciudadano"),
    "silver_exams": ("ID_ciudadano", "fecha_date", "tipo_examen_norm", "resultado_aprobado", "examenes_aprobados_acum"),
    "silver_licenses": ("ID_ciudadano", "fecha_actualizacion_date", "estado_licencia_norm", "licencia_activa", "dias_desde_actualizacion"),
}


class Workload:
    """Layers of the job over one set of landed tables.

    `tables` maps table names to DataFrames and takes precedence over `base_dir`, so that
    tests and callers can feed frames they built themselves.

    Layers stay lazy by default, so each result computes only the columns it needs.
    `materialize` (True, or a set of layer names) writes chosen layers to the session's
    shared checkpoint folder when one is configured; the end-to-end job uses it because
    it builds every table from the same layers. Operators that scan their own input
    several times (profiles, anomaly scores) cut its lineage themselves.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        params: RunParams = DEFAULT_PARAMS,
        tables: dict[str, DataFrame] | None = None,
        materialize: bool | frozenset[str] = False,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self.params = params
        self._tables = dict(tables or {})
        self._materialize = materialize

    def _layer(self, df: DataFrame, name: str) -> DataFrame:
        wanted = self._materialize if isinstance(self._materialize, bool) else name in self._materialize
        return materialize(df, name) if wanted else df

    # ---- landed tables -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.base_dir is None:
                raise KeyError(f"no table {name!r} and no base directory")
            self._tables[name] = read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    def raw(self, spec: FeedSpec) -> DataFrame:
        return self.table(spec.name)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table(REVIEWS_TABLE)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.table(FEED_LINES_TABLE)

    # ---- bronze ----------------------------------------------------------------------
    def tagged(self, spec: FeedSpec) -> DataFrame:
        """Raw rows of a feed tagged with their ingest fate (see `bronze.tag_rows`)."""
        key = f"_tagged_{spec.name}"
        if key not in self.__dict__:
            self.__dict__[key] = B.tag_rows(self.raw(spec), spec)
        return self.__dict__[key]

    def bronze(self, spec: FeedSpec) -> DataFrame:
        return B.bronze_rows(spread(self.raw(spec), "_row_seq"), spec)

    @cached_property
    def bronze_classes(self) -> DataFrame:
        return self.bronze(CLASSES)

    @cached_property
    def bronze_exams(self) -> DataFrame:
        return self.bronze(EXAMS)

    @cached_property
    def bronze_licenses(self) -> DataFrame:
        return self.bronze(LICENSES)

    def bronze_of(self, spec: FeedSpec) -> DataFrame:
        return {CLASSES.name: self.bronze_classes, EXAMS.name: self.bronze_exams, LICENSES.name: self.bronze_licenses}[
            spec.name
        ]

    @cached_property
    def quarantine(self) -> DataFrame:
        parts = [B.quarantine_from_tagged(self.tagged(spec)) for spec in FEEDS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def ingest_audit(self) -> DataFrame:
        parts = [B.audit(self.raw(spec), spec) for spec in FEEDS]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])

    def curable(self, spec: FeedSpec) -> DataFrame:
        """The rows that curation starts from: stored bronze where there is one, else valid
        rows with their exact copies. Curation keeps the latest row of each business key,
        and the copy that bronze keeps is the latest too, so both give the same rows."""
        stored = self.__dict__.get(BRONZE_LAYERS[spec.name])
        return B.rows_with_copies(spread(self.raw(spec), "_row_seq"), spec) if stored is None else stored

    # ---- silver ----------------------------------------------------------------------
    @cached_property
    def silver_classes(self) -> DataFrame:
        return self._layer(S.silver_classes(self.curable(CLASSES)), "silver_classes")

    @cached_property
    def silver_exams(self) -> DataFrame:
        return self._layer(S.silver_exams(self.curable(EXAMS)), "silver_exams")

    @cached_property
    def silver_licenses(self) -> DataFrame:
        return self._layer(S.silver_licenses(self.curable(LICENSES), self.params.as_of), "silver_licenses")

    def store_curated(self) -> Workload:
        """Write the curated columns that the gold layer needs, once, for results that build
        several of its tables from them."""
        for name, columns in GOLD_INPUTS.items():
            self.__dict__[name] = store(getattr(self, name).select(*columns), name)
        return self

    # ---- gold ------------------------------------------------------------------------
    @cached_property
    def dim_citizen(self) -> DataFrame:
        return self._layer(G.dim_citizen(self.silver_classes, self.silver_exams, self.silver_licenses, self.params.run_ts), "dim_citizen")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._layer(G.dim_date(self.silver_classes, self.silver_exams, self.silver_licenses), "dim_date")

    @cached_property
    def dim_instructor(self) -> DataFrame:
        return self._layer(G.dim_instructor(self.silver_classes), "dim_instructor")

    @cached_property
    def fact_classes(self) -> DataFrame:
        return self._layer(G.fact_classes(self.silver_classes, self.dim_citizen, self.dim_date, self.dim_instructor), "fact_classes")

    @cached_property
    def fact_exams(self) -> DataFrame:
        return self._layer(G.fact_exams(self.silver_exams, self.dim_citizen, self.dim_date), "fact_exams")

    @cached_property
    def dim_license(self) -> DataFrame:
        return self._layer(G.dim_license(self.silver_licenses, self.dim_citizen, self.dim_date), "dim_license")

    # ---- compliance ------------------------------------------------------------------
    @cached_property
    def exam_summary(self) -> DataFrame:
        return C.exam_summary(self.silver_exams)

    @cached_property
    def class_summary(self) -> DataFrame:
        return C.class_summary(self.silver_classes)

    @cached_property
    def compliance(self) -> DataFrame:
        return self._layer(C.compliance(self.citizen_status), "compliance")

    @cached_property
    def citizen_status(self) -> DataFrame:
        """Compliance without its key, for results that don't show one."""
        return C.citizen_status(self.exam_summary, self.class_summary, self.silver_licenses)

    # ---- fraud -----------------------------------------------------------------------
    @cached_property
    def fraud_fast_completion(self) -> DataFrame:
        return FR.fast_completion(self.silver_classes, self.params.fast_completion_days)

    @cached_property
    def fraud_license_without_exam(self) -> DataFrame:
        return FR.license_without_exam(self.compliance)

    @cached_property
    def fraud_contradictory_results(self) -> DataFrame:
        return FR.contradictory_results(S.normalized_exams(self.curable(EXAMS)))

    @cached_property
    def fraud_instructor_overload(self) -> DataFrame:
        return FR.instructor_overload(self.silver_classes, self.params.max_classes_per_day)

    @cached_property
    def fraud_alerts(self) -> DataFrame:
        return self._layer(FR.fraud_alerts(self.alert_hits, self.params.run_ts), "fraud_alerts")

    @cached_property
    def alert_hits(self) -> DataFrame:
        """The alerts without key and run time, for results that only count them."""
        return FR.alert_hits(
            self.fraud_fast_completion,
            FR.license_without_exam(self.citizen_status, ("_grp", "_neg_day")),
            self.fraud_contradictory_results,
            self.fraud_instructor_overload,
        )

    # ---- reports ---------------------------------------------------------------------
    @cached_property
    def kpis(self) -> DataFrame:
        return R.kpis(self.citizen_status, self.alert_hits, self.params.run_ts)

    @cached_property
    def invalid_dates(self) -> DataFrame:
        return QL.invalid_dates(self.bronze_by_feed)

    @property
    def bronze_by_feed(self) -> dict[str, DataFrame]:
        return {CLASSES.name: self.bronze_classes, EXAMS.name: self.bronze_exams, LICENSES.name: self.bronze_licenses}

    @property
    def raw_by_feed(self) -> dict[str, DataFrame]:
        return {spec.name: self.raw(spec) for spec in FEEDS}

    @cached_property
    def class_metrics(self) -> DataFrame:
        dropped = self.invalid_dates.filter(f"_source = '{CLASSES.name}'")
        return QL.class_metrics(self.silver_classes, dropped)

    @cached_property
    def exam_metrics(self) -> DataFrame:
        return QL.exam_metrics(self.silver_exams)

    @cached_property
    def license_metrics(self) -> DataFrame:
        return QL.license_metrics(self.silver_licenses)

    @cached_property
    def value_counts(self) -> DataFrame:
        return QL.value_counts(self.silver_exams, self.silver_licenses)

    @cached_property
    def profiled_tables(self) -> dict[str, DataFrame]:
        """Curated and fact tables covered by the quality profiles, by report name. Each
        is scanned by three profiles, so its lineage is cut once here."""
        for attr in ("silver_classes", "silver_exams", "silver_licenses"):
            self.__dict__[attr] = materialize(getattr(self, attr), attr)
        return {
            "cea_curated": self.silver_classes,
            "crc_curated": self.silver_exams,
            "runt_curated": self.silver_licenses,
            "fact_cea": materialize(self.fact_classes, "fact_classes"),
            "fact_crc": materialize(self.fact_exams, "fact_exams"),
        }

    def _profiles(self, fn) -> DataFrame:
        parts = [fn(df, name) for name, df in self.profiled_tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def profile_duplicates(self) -> DataFrame:
        return self._profiles(P.duplicate_profile)

    @cached_property
    def profile_nulls(self) -> DataFrame:
        return self._profiles(P.null_profile)

    @cached_property
    def profile_numeric(self) -> DataFrame:
        return P.numeric_profiles(self.profiled_tables)

    @cached_property
    def quality_report(self) -> DataFrame:
        return QL.quality_report(self.profile_duplicates, self.profile_nulls, self.profile_numeric)

    # ---- history and reviews -----------------------------------------------------------
    @cached_property
    def license_history(self) -> DataFrame:
        return H.license_history(self.license_days)

    @cached_property
    def license_days(self) -> DataFrame:
        """One licence row per citizen and update day."""
        return S.license_day_versions(self.curable(LICENSES))

    @property
    def known_citizens(self) -> DataFrame:
        """IDs of the citizen dimension, without numbering them."""
        classes, exams = S.normalized_classes(self.curable(CLASSES)), S.normalized_exams(self.curable(EXAMS))
        licenses = S.normalized_licenses(self.curable(LICENSES))
        ids = [df.select("ID_ciudadano") for df in (classes, exams, licenses)]
        return ids[0].union(ids[1]).union(ids[2]).distinct()

    @cached_property
    def review_verdicts_current(self) -> DataFrame:
        return RV.current_verdicts(self.reviews)

    # ---- delivered CSV files -------------------------------------------------------------
    @cached_property
    def file_checksums(self) -> DataFrame:
        return CSV.file_checksums(self.feed_lines)

    @cached_property
    def csv_lines_tagged(self) -> DataFrame:
        return CL.tag_lines(self.feed_lines)

    @cached_property
    def csv_bronze(self) -> DataFrame:
        return CL.bronze_lines(self.csv_lines_tagged, self.file_checksums)

    @cached_property
    def csv_load_audit(self) -> DataFrame:
        return CL.load_audit(self.feed_lines, self.csv_lines_tagged, self.csv_bronze, self.file_checksums)

    def with_csv_lines(self) -> Workload:
        """The same layers over the landed feeds with delivered CSV lines on top. Loading a
        delivery again changes nothing, because equal lines count once."""
        both = Workload(self.spark, self.base_dir, self.params, self._tables)
        lines = store(self.csv_bronze, "csv-bronze")
        for spec in FEEDS:
            rows = self.curable(spec).unionByName(CL.as_feed_rows(lines, spec), allowMissingColumns=True)
            both.__dict__[BRONZE_LAYERS[spec.name]] = rows
        return both
