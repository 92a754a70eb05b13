"""Reusable trip expressions registered as SQL functions of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterline.functions.codes import vendor_name_sql
from meterline.functions.timeparts import duration_minutes_sql


def register_trip_macros(spark: SparkSession) -> None:
    """Register ``get_trip_duration_minutes(pickup, dropoff)`` and ``get_vendor_data(code)``.

    Both are SQL functions whose bodies are plain expressions, so queries that
    call them still compile to whole-stage generated code.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_trip_duration_minutes("
        "pickup TIMESTAMP_NTZ, dropoff TIMESTAMP_NTZ) RETURNS BIGINT RETURN "
        + duration_minutes_sql("pickup", "dropoff")
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION get_vendor_data(code INT) RETURNS STRING RETURN "
        + vendor_name_sql("code")
    )
