"""Reading the landed trip tables and lookups from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
PAYMENTS = "payment_types"


def table_path(folder: str, name: str) -> str:
    """Path of a table's Parquet file in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table; Parquet keeps its own schema and pushes filters down."""
    return spark.read.parquet(table_path(folder, name))


def yellow(spark: SparkSession, folder: str) -> DataFrame:
    """The landed yellow trips."""
    return read_table(spark, folder, YELLOW)


def green(spark: SparkSession, folder: str) -> DataFrame:
    """The landed green trips."""
    return read_table(spark, folder, GREEN)


def fhv(spark: SparkSession, folder: str) -> DataFrame:
    """The landed for-hire trips."""
    return read_table(spark, folder, FHV)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup."""
    return read_table(spark, folder, ZONES)


def payments(spark: SparkSession, folder: str) -> DataFrame:
    """The payment type lookup."""
    return read_table(spark, folder, PAYMENTS)
