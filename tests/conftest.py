import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from vialtrust.config import LINEAGE_COLUMNS, FeedSpec


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("vialtrust-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vialtrust-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


LOAD_TS = dt.datetime(2026, 4, 1, 0, 0, 0)


def make_feed(spark, spec: FeedSpec, rows, ingested_at=None, start_seq: int = 1):
    """A landed feed built from business-field tuples in `spec.required` (+ extras) order.

    Lineage is filled in: increasing _row_seq, one delivery file per ingest time.
    A row may be a dict with an '_ingested_at' key to land it in a later delivery.
    """
    cols = list(spec.required) + list(spec.extras)
    out = []
    for i, r in enumerate(rows):
        if isinstance(r, dict):
            ts = r.get("_ingested_at", ingested_at or LOAD_TS)
            values = [r.get(c) for c in cols]
        else:
            ts = ingested_at or LOAD_TS
            values = list(r) + [None] * (len(cols) - len(r))
        out.append((start_seq + i, ts, f"{spec.name}_{ts:%Y%m%d}_o0000.csv", i + 2, *values))
    schema = ", ".join(
        ["_row_seq bigint", "_ingested_at timestamp_ntz", "_source_file string", "_line_no bigint"]
        + [f"{c} string" for c in cols]
    )
    assert tuple(schema.split(", ")[i].split()[0] for i in range(4)) == LINEAGE_COLUMNS
    return spark.createDataFrame(out, schema)
