"""Declared layouts of the raw files and of the modelled tables (Spark DDL)."""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,3)"

# Yellow monthly CSV, 18 columns in file order.
YELLOW_CSV = (
    "VendorID string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID string, store_and_fwd_flag string, "
    "PULocationID string, DOLocationID string, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

# Green monthly CSV, 20 columns in file order.
GREEN_CSV = (
    "VendorID string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID string, PULocationID string, DOLocationID string, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

# For-hire monthly CSV.
FHV_CSV = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pulocationid bigint, dolocationid bigint, sr_flag string, affiliated_base_number string"
)

# Conformed raw trips appended by the windowed ingest, 23 columns.
RAW_CONFORMED = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, taxi_type string, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, extracted_at timestamp_ntz"
)

# The trip fact's enforced 27-column contract.
FACT_TRIPS = (
    "trip_id string, vendor_id int, service_type string, rate_code_id int, pickup_location_id int, "
    "pickup_borough string, pickup_zone string, dropoff_location_id int, dropoff_borough string, "
    "dropoff_zone string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, passenger_count int, trip_distance decimal(18,3), trip_type int, "
    "trip_duration_minutes bigint, fare_amount decimal(18,3), extra decimal(18,3), mta_tax decimal(18,3), "
    "tip_amount decimal(18,3), tolls_amount decimal(18,3), ehail_fee decimal(18,3), "
    "improvement_surcharge decimal(18,3), total_amount decimal(18,3), payment_type int, "
    "payment_type_description string"
)

# Fingerprinted load tables: key and file name before the raw columns.
LOADED_PREFIX = "unique_row_id string, filename string, "


def struct(ddl: str) -> StructType:
    """A ``StructType`` from a DDL string (needs an active session)."""
    return StructType.fromDDL(ddl)


def names(ddl: str) -> list[str]:
    """Column names of a DDL string, without needing a session."""
    out, depth, field = [], 0, ""
    for ch in ddl + ",":
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(field.strip().split()[0])
            field = ""
        else:
            field += ch
    return out
