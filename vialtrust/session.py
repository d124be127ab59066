"""Session helpers: where reliable checkpoints go, and cutting lineage at layer boundaries."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, or None when unset."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    return None


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's checkpoint folder.

    Where none is configured, a local session gets a temporary folder. A cluster must
    configure `spark.checkpoint.dir`, because its executors share no local disk.
    """
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vialtrust-"))
        root = checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str, **options: int | str) -> DataFrame:
    """Write `df` as Parquet into the shared folder and read it back: for results that
    later steps must all see in the same state, or that would be computed several times.
    `options` go to the Parquet writer."""
    path = shared_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str = "layer") -> DataFrame:
    """Cut the lineage of a layer used by several later steps: write it as Parquet into
    the configured shared checkpoint folder and read it back. Without such a folder the
    plan is returned unchanged (lazy).

    The written table survives the loss of executors (a local checkpoint would not),
    keeps later plans small (a layer reused by several tables would otherwise be copied
    into each of their plans), and gives later scans column pruning and filter pushdown.
    One write job, where a reliable RDD checkpoint recomputes its last stage to save it.
    """
    root = checkpoint_dir(df.sparkSession)
    if root is None:
        return df
    path = f"{root.rstrip('/')}/vialtrust-{uuid.uuid4().hex}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
