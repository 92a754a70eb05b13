"""Where jobs keep the tables they write.

Every written table lives under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder so concurrent or
repeated runs never touch each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Only a local-mode session without one gets a private temporary folder;
    a cluster session must name a shared folder itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, below the shared root."""
    return f"{shared_root(spark).rstrip('/')}/meterline-runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as Parquet in the shared folder, lineage cut.

    Used before a DataFrame is scanned several times (e.g. by a suite of
    checks): each later scan reads only the columns it needs.
    """
    path = new_run_dir(spark, "computed")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
