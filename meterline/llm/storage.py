"""Keeping a step's rows in the cluster's shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterline.workspace import new_run_dir

#: With this setting Spark drops a query's shuffle files when it ends, not when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder and read back; its lineage and its shuffle files end there."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
