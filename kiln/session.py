"""Session helpers: a local session for command-line runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "kiln") -> SparkSession:
    """A local session with the settings the jobs are written for (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(os.cpu_count() or 8))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need to write intermediate or target tables without being given a
    location put them below this folder. When the setting is absent and the
    session runs in local mode, a fresh folder is made and registered; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            # Register the configured folder, so DataFrame.checkpoint writes there.
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="kiln-")
    sc.setCheckpointDir(made)
    return made


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    For results that several later steps read: they are computed once, and a lost executor doesn't cost them again.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
