"""Small lookups (zones, payment types) loaded from seed files with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.schemas import struct

ZONES_SEED = "locationid bigint, borough string, zone string, service_zone string"
PAYMENTS_SEED = "payment_type bigint, description string"
# The payment lookup as the windowed run names its columns.
PAYMENT_NAMES_SEED = "payment_type_id int, payment_type_name string"


def read_seed(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A seed CSV with a header, bound by position to declared types; malformed fields fail."""
    return (spark.read.schema(struct(ddl)).option("header", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
