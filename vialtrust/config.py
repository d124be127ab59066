"""Feed specifications, run parameters and rule thresholds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Lineage columns carried by every landed feed row, in landing order.
LINEAGE_COLUMNS = ("_row_seq", "_ingested_at", "_source_file", "_line_no")


@dataclass(frozen=True)
class FeedSpec:
    """What the job needs to know about one raw feed."""

    name: str
    required: tuple[str, ...]
    extras: tuple[str, ...]
    date_column: str

    @property
    def id_column(self) -> str:
        return "ID_ciudadano"


CLASSES = FeedSpec(
    name="cea_clases",
    required=("ID_ciudadano", "clase", "horas", "instructor", "fecha"),
    extras=("observaciones",),
    date_column="fecha",
)
EXAMS = FeedSpec(
    name="crc_examenes",
    required=("ID_ciudadano", "tipo_examen", "resultado", "fecha"),
    extras=("centro",),
    date_column="fecha",
)
LICENSES = FeedSpec(
    name="runt_registros",
    required=("ID_ciudadano", "estado_licencia", "fecha_actualizacion"),
    extras=("categoria",),
    date_column="fecha_actualizacion",
)
FEEDS = (CLASSES, EXAMS, LICENSES)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

# Name of the reviews table holding analysts' verdicts on fraud cases.
REVIEWS_TABLE = "revisiones_fraude"
# Names of the tables holding alerts of past detection runs, and the reviews they opened.
ALERT_HISTORY_TABLE, ALERT_REVIEWS_TABLE = "alertas_historico", "revisiones_alertas"
# Name of the table holding raw text lines of delivered CSV files.
FEED_LINES_TABLE = "feed_lines"


@dataclass(frozen=True)
class RunParams:
    """Clock and thresholds of one run, injected so that results are reproducible."""

    run_ts: dt.datetime = dt.datetime(2026, 4, 3, 0, 0, 0)
    as_of: dt.date = dt.date(2026, 4, 3)
    # a class span (last minus first class day) below this many days raises an alert.
    fast_completion_days: int = 3
    # more than this many classes for one instructor on one day raises an alert.
    max_classes_per_day: int = 10
    # Citizens with more classes than this are reported as implausibly heavy.
    heavy_citizen_min_classes: int = 100
    # Risk tiers are compared with those of the rows loaded before this time.
    compared_with: dt.datetime = dt.datetime(2026, 3, 1, 0, 0, 0)
    # Rows landed more than this many days after their business date are late.
    late_days: int = 7
    # an instructor's students passing above this rate on one date, with at least
    # `pass_rate_min_students` students examined, raises an alert.
    pass_rate: float = 0.5
    pass_rate_min_students: int = 5
    # Root folder of the job's outputs (layers, logs, reports, exports).
    output_dir: str = "vialtrust_output"
    extra: dict = field(default_factory=dict)


DEFAULT_PARAMS = RunParams()
