"""Plain SQL statements of the windowed run (conform, stage, report), used to test the DataFrame jobs."""

from meterline.plans.star_schema_sql import _whole


def _whole_double(col: str) -> str:
    return _whole(col).replace("AS INTEGER", "AS DOUBLE")


def _conform(table: str, service: str, pickup: str, dropoff: str, first: str, last: str) -> str:
    month = ("CAST(strptime(regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d')"
             " AS DATE)")
    return f"""
SELECT {_whole('VendorID')} AS VendorID, {pickup} AS tpep_pickup_datetime, {dropoff} AS tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
       {_whole_double('RatecodeID')} AS RatecodeID, store_and_fwd_flag,
       {_whole('PULocationID')} AS PULocationID, {_whole('DOLocationID')} AS DOLocationID,
       CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, CAST(NULL AS DOUBLE) AS Airport_fee,
       '{service}' AS taxi_type, {pickup} AS pickup_datetime, {dropoff} AS dropoff_datetime,
       landed_at AS extracted_at
FROM {table}
WHERE regexp_matches(source_file, '_tripdata_[0-9]{{4}}-[0-9]{{2}}')
  AND {month} BETWEEN DATE '{first}' AND DATE '{last}'
"""


RAW_TRIP_CONFORM_SQL = (
    _conform("yellow_trips", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "2019-01-01", "2020-12-01")
    + " UNION ALL "
    + _conform("green_trips", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime", "2019-01-01", "2020-12-01")
)


def _staging(raw_sql: str, start: str, end: str) -> str:
    return f"""
WITH r AS (
  SELECT pickup_datetime, dropoff_datetime, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         fare_amount, taxi_type, passenger_count, trip_distance, payment_type, tip_amount, total_amount,
         VendorID AS vendor_id, RatecodeID AS ratecode_id, store_and_fwd_flag, extra, mta_tax, tolls_amount,
         improvement_surcharge, congestion_surcharge, extracted_at
  FROM ({raw_sql})
  WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
    AND dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type
    ORDER BY extracted_at DESC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
             payment_type ASC NULLS LAST, tip_amount ASC NULLS LAST, total_amount ASC NULLS LAST,
             vendor_id ASC NULLS LAST, ratecode_id ASC NULLS LAST, store_and_fwd_flag ASC NULLS LAST,
             extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tolls_amount ASC NULLS LAST,
             improvement_surcharge ASC NULLS LAST, congestion_surcharge ASC NULLS LAST) AS rn
  FROM r
)
SELECT k.pickup_datetime, k.dropoff_datetime, k.pu_location_id, k.do_location_id, k.fare_amount, k.taxi_type,
       k.passenger_count, k.trip_distance, k.payment_type, p.description AS payment_type_name, k.tip_amount,
       k.total_amount, k.vendor_id, k.ratecode_id, k.store_and_fwd_flag, k.extra, k.mta_tax, k.tolls_amount,
       k.improvement_surcharge, k.congestion_surcharge, k.extracted_at
FROM ranked k LEFT JOIN payment_types p ON k.payment_type = p.payment_type
WHERE k.rn = 1
"""


STAGING_TRIPS_WINDOW_SQL = _staging(RAW_TRIP_CONFORM_SQL, "2019-01-01 00:00:00", "2021-01-01 00:00:00")


def _report(staged_sql: str, start: str, end: str, day: bool = False) -> str:
    key = "CAST(pickup_datetime AS DATE) AS pickup_date" if day else "pickup_datetime"
    return f"""
SELECT {key}, taxi_type, coalesce(payment_type_name, 'unknown') AS payment_type_name,
       count(*) AS trip_count, CAST(sum(passenger_count) AS DOUBLE) AS total_passengers,
       avg(trip_distance) AS avg_trip_distance, sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips,
       sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM ({staged_sql})
WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
GROUP BY 1, 2, 3
"""


TRIPS_REPORT_SQL = _report(STAGING_TRIPS_WINDOW_SQL, "2020-03-01 00:00:00", "2020-07-01 00:00:00")

TRIPS_REPORT_DAILY_SQL = _report(STAGING_TRIPS_WINDOW_SQL, "2019-01-01 00:00:00", "2021-01-01 00:00:00", day=True)

WINDOWED_TRIP_REPORT_RUN_SQL = _report(
    _staging(_conform("yellow_trips", "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "2019-01-01",
                      "2021-01-01")
             + " UNION ALL "
             + _conform("green_trips", "green", "lpep_pickup_datetime", "lpep_dropoff_datetime", "2019-01-01",
                        "2021-01-01"),
             "2019-01-01 00:00:00", "2021-01-01 00:00:00"),
    "2019-01-01 00:00:00", "2021-01-01 00:00:00")

DUPLICATE_STAGING_KEYS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
       fare_amount, taxi_type, count(*) AS copies, count(DISTINCT extracted_at) AS extractions
FROM ({RAW_TRIP_CONFORM_SQL})
WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01'
  AND dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) > 1
"""

NEGATIVE_DISTANCE_ROWS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type, trip_distance,
       extracted_at
FROM ({STAGING_TRIPS_WINDOW_SQL}) WHERE trip_distance < 0
"""


def _suite(relation_sql: str, checks: list[tuple]) -> str:
    from meterline.plans.star_schema_sql import check_sql

    parts = [check_sql("r", kind, column, *rest) for kind, column, *rest in checks]
    return f"WITH r AS ({relation_sql}) " + " UNION ALL ".join(parts)


STAGING_TRIPS_QUALITY_SUITE_SQL = _suite(STAGING_TRIPS_WINDOW_SQL, [
    ("not_null", "pickup_datetime"), ("not_null", "dropoff_datetime"), ("not_null", "pu_location_id"),
    ("not_null", "do_location_id"), ("not_null", "fare_amount"), ("not_null", "taxi_type"),
    ("accepted_values", "taxi_type", ("yellow", "green")), ("non_negative", "trip_distance"),
    ("row_count_positive", None),
])

TRIPS_REPORT_QUALITY_SUITE_SQL = _suite(TRIPS_REPORT_SQL, [
    ("not_null", "pickup_datetime"), ("not_null", "taxi_type"), ("positive", "trip_count"),
    ("row_count_positive", None),
])

TRIP_QUARANTINE_RUN_SQL = f"""
SELECT * FROM (
  SELECT taxi_type, pickup_datetime, dropoff_datetime, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         fare_amount, trip_distance, total_amount, extracted_at,
         concat_ws(',', CASE WHEN dropoff_datetime IS NULL THEN 'not_null:dropoff_datetime' END,
                   CASE WHEN PULocationID IS NULL THEN 'not_null:pu_location_id' END,
                   CASE WHEN DOLocationID IS NULL THEN 'not_null:do_location_id' END,
                   CASE WHEN fare_amount IS NULL THEN 'not_null:fare_amount' END,
                   CASE WHEN trip_distance < 0 THEN 'non_negative:trip_distance' END) AS failed_checks
  FROM ({RAW_TRIP_CONFORM_SQL})
  WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2021-01-01')
WHERE failed_checks <> ''
"""
