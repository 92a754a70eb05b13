"""Sinks: replace, truncate-and-reload, partitioned and clustered layouts, and relational databases over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_replace(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    ``df`` must not read ``path`` itself; write to a new folder instead.
    """
    df.write.mode("overwrite").parquet(path)


def truncate_reload(spark: SparkSession, batch: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Empty the staging table at ``path``, keep its schema, and refill it with ``batch``."""
    batch.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def write_partitioned_clustered(df: DataFrame, path: str, partition_col: str, cluster_cols: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_col``, rows sorted by ``cluster_cols`` inside each file.

    The rows are rebalanced on the partition column first: adaptive execution
    gives each partition tasks of about the advisory size, splitting a
    partition that holds a large share of the rows and merging small ones, so
    file counts and sizes stay even without a sampling pass.
    """
    (df.hint("rebalance", partition_col)
     .sortWithinPartitions(partition_col, *cluster_cols)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None) -> None:
    """Write ``df`` to a relational table; ``overwrite`` replaces it, keeping no index column."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})
