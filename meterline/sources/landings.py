"""What has landed: an inventory of every landing and an audit against the expected files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.timeparts import file_month, file_service
from meterline.sources.files import month_manifest

PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
EXTENSIONS = {"yellow": ".csv", "green": ".csv", "fhv": ".csv.gz"}


def landed_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three landed trip tables, by service."""
    return {"yellow": tables.yellow(spark, folder), "green": tables.green(spark, folder),
            "fhv": tables.fhv(spark, folder)}


def inventory(landed: dict[str, DataFrame]) -> DataFrame:
    """One row per landing (source_file, landed_at): service, file month, landing number,
    row count and pickup range.

    Rows are aggregated per landing first (a partial aggregate per task); the
    landing number is then a window over one row per landing.
    """
    parts = []
    for service, df in landed.items():
        parts.append(df.groupBy("source_file", "landed_at").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(PICKUP_COLUMN[service]).alias("min_pickup"),
            F.max(PICKUP_COLUMN[service]).alias("max_pickup")))
    per_landing = parts[0]
    for p in parts[1:]:
        per_landing = per_landing.unionByName(p)
    nth = F.row_number().over(Window.partitionBy("source_file").orderBy("landed_at"))
    return per_landing.select(
        file_service("source_file").alias("service"), "source_file", "landed_at",
        file_month("source_file").alias("file_month"), nth.cast("int").alias("landing_number"),
        "row_count", "min_pickup", "max_pickup")


def landed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landing of every yellow, green and for-hire file."""
    return inventory(landed_tables(spark, folder))


def audit(spark: SparkSession, landed: dict[str, DataFrame], start: str, end: str) -> DataFrame:
    """Each expected monthly file as 'loaded' or 'missing', with its landing count and latest landing.

    Landed files outside the expected list are not reported.
    """
    expected = month_manifest(spark, list(landed), start, end, EXTENSIONS)
    parts = [df.groupBy("source_file").agg(F.count_distinct("landed_at").alias("landings"),
                                           F.max("landed_at").alias("last_landed_at"))
             .select(F.lit(service).alias("service"), "source_file", "landings", "last_landed_at")
             for service, df in landed.items()]
    seen = parts[0]
    for p in parts[1:]:
        seen = seen.unionByName(p)
    joined = expected.join(seen, (expected["service"] == seen["service"])
                           & (expected["file_name"] == seen["source_file"]), "left")
    return joined.select(
        expected["service"], "month_start", "file_name",
        F.when(seen["source_file"].isNull(), "missing").otherwise("loaded").alias("status"),
        F.coalesce(F.col("landings"), F.lit(0)).cast("bigint").alias("landings"),
        "last_landed_at")


def pending_files(audited: DataFrame) -> DataFrame:
    """The expected files that have not landed yet (what a loader still has to fetch)."""
    return audited.where(F.col("status") == "missing").select("service", "month_start", "file_name")


def load_audit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each expected 2019-2020 monthly file as loaded or missing."""
    return audit(spark, landed_tables(spark, folder), "2019-01-01", "2020-12-01")


def pending_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Expected 2019-2020 monthly files of the three services that have not landed yet."""
    return pending_files(load_audit_status(spark, folder))
