"""Storage layouts of the yellow trips: external table, managed copy, and a
copy partitioned by dropoff date and clustered by vendor, with the scan
questions asked of them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.operators.clustering import files_to_read, write_interleaved
from meterline.operators.writes import write_partitioned_clustered, write_replace
from meterline.plans import questions as qs
from meterline.plans import star_schema as ss
from meterline.workspace import materialize, new_run_dir


def external_table(spark: SparkSession, name: str, location: str, glob: str | None = None) -> DataFrame:
    """Name a set of Parquet files as a table of this session without copying them.

    The name replaces no stored table, and ends with the session; the files stay.
    """
    options = f"path '{location}'" + (f", pathGlobFilter '{glob}'" if glob else "")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING parquet OPTIONS ({options})")
    return spark.table(name)


@dataclass
class YellowLayouts:
    external: DataFrame
    managed: DataFrame
    partitioned: DataFrame
    partitioned_path: str


def build_layouts(spark: SparkSession, folder: str, root: str) -> YellowLayouts:
    """External table over the landed yellow file, a managed copy, and the partitioned copy."""
    external = external_table(spark, "yellow_trips_external", tables.table_path(folder, tables.YELLOW))
    write_replace(external, f"{root}/yellow_trips_managed")
    managed = spark.read.parquet(f"{root}/yellow_trips_managed")
    dated = external.withColumn("dropoff_date", F.to_date("tpep_dropoff_datetime"))
    write_partitioned_clustered(dated, f"{root}/yellow_trips_partitioned", "dropoff_date", ["VendorID"])
    partitioned = spark.read.parquet(f"{root}/yellow_trips_partitioned").select(*dated.columns)
    return YellowLayouts(external, managed, partitioned, f"{root}/yellow_trips_partitioned")


def trip_storage_layout_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three layouts and return the partitioned copy's rows."""
    return build_layouts(spark, folder, new_run_dir(spark, "yellow-layouts")).partitioned


def clustered_layout_reads(spark: SparkSession, folder: str, rows_per_file: int = 20_000) -> DataFrame:
    """Store the yellow trips clustered by zone and vendor alike, and tell how many files a filter on either reads."""
    trips = materialize(spark, ss.stg_yellow_trips(tables.yellow(spark, folder)))
    clustered = write_interleaved(trips, f"{new_run_dir(spark, 'clustered')}/yellow_trips", ["pickup_location_id", "vendor_id"], rows_per_file)
    return files_to_read(clustered, "pickup_location_id").unionByName(files_to_read(clustered, "vendor_id"))


def vendors_on_partitioned(partitioned: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct vendors dropped off in ``[first, last]``, read from the date-partitioned copy.

    The filter is on the partition column, so only folders in the range are listed and read.
    """
    rows = partitioned.where(F.col("dropoff_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return rows.select(qs.whole_number("VendorID").alias("vendor_id")).distinct()


def trip_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the yellow files read through an external table."""
    external = external_table(spark, "yellow_trips_external", tables.table_path(folder, tables.YELLOW))
    return qs.record_count(external)


def distinct_pickup_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct pickup locations in the yellow files, read as an external table."""
    external = external_table(spark, "yellow_trips_external", tables.table_path(folder, tables.YELLOW))
    return qs.distinct_locations(external)


def zero_fare_count(spark: SparkSession, folder: str) -> DataFrame:
    """Yellow records whose fare is exactly zero, every landing counted."""
    return qs.zero_fares(tables.yellow(spark, folder))


def vendors_in_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendors with yellow trips dropped off from 2019-11-01 to 2019-11-15."""
    return qs.vendors_dropping_off(tables.yellow(spark, folder), "tpep_dropoff_datetime", "2019-11-01", "2019-11-15")
