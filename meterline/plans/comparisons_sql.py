"""Plain SQL statements of the comparisons, used to test the DataFrame jobs."""

from meterline.plans.increments_sql import INCREMENTAL_FCT_REPLAY_SQL
from meterline.plans.star_schema_sql import FCT_TRIPS_SQL, FHV_TRIP_STAGING_SQL, TRIPS_DEDUPLICATED_SQL, stg_green_sql, stg_yellow_sql

MONTHLY_ZONE_DEMAND_SQL = f"""
WITH t AS (SELECT pickup_location_id, pickup_datetime, service_type FROM ({TRIPS_DEDUPLICATED_SQL})
           UNION ALL
           SELECT pickup_location_id, pickup_datetime, 'fhv' FROM (SELECT DISTINCT * FROM ({FHV_TRIP_STAGING_SQL}))),
g AS (SELECT pickup_location_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
             count(*) FILTER (service_type = 'Yellow') AS yellow_trips,
             count(*) FILTER (service_type = 'Green') AS green_trips,
             count(*) FILTER (service_type = 'fhv') AS fhv_trips
      FROM t GROUP BY ALL)
SELECT pickup_location_id, pickup_month, borough, zone, yellow_trips, green_trips, fhv_trips
FROM g LEFT JOIN taxi_zones ON pickup_location_id = locationid
"""

INCREMENTAL_FCT_GAPS_SQL = f"""
WITH f AS ({FCT_TRIPS_SQL}), i AS ({INCREMENTAL_FCT_REPLAY_SQL})
SELECT f.service_type, CAST(date_trunc('month', f.pickup_datetime) AS DATE) AS pickup_month, count(*) AS full_trips,
       count(*) FILTER (i.trip_id IS NULL) AS missing_trips,
       count(*) FILTER (i.trip_id IS NOT NULL AND f IS DISTINCT FROM i) AS outdated_trips,
       CAST(coalesce(sum(f.total_amount) FILTER (i.trip_id IS NULL), 0) AS DECIMAL(38, 3)) AS missing_amount
FROM f LEFT JOIN i ON f.trip_id = i.trip_id
GROUP BY 1, 2
"""

_LANDED = ("source_file", "landed_at")
TRIP_ROW_ACCOUNTING_SQL = f"""
WITH u AS (
  SELECT *, 'Green' AS service_type FROM ({stg_green_sql(extra=_LANDED)})
  UNION ALL BY NAME
  SELECT *, CAST(1 AS INTEGER) AS trip_type, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, 'Yellow' AS service_type FROM ({stg_yellow_sql(extra=_LANDED)})
), r AS (
  SELECT *, row_number() OVER w AS rn, first_value(dropoff_datetime) OVER w AS kept_dropoff,
         first_value(dropoff_location_id) OVER w AS kept_location, first_value(trip_distance) OVER w AS kept_distance
  FROM u
  WINDOW w AS (PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime NULLS LAST, rate_code_id NULLS LAST, dropoff_location_id NULLS LAST, store_and_fwd_flag NULLS LAST,
             passenger_count NULLS LAST, trip_distance NULLS LAST, trip_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST,
             mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST, ehail_fee NULLS LAST,
             improvement_surcharge NULLS LAST, total_amount NULLS LAST, coalesce(payment_type, 0), landed_at, source_file)
), j AS (
  SELECT *, dropoff_datetime IS NOT DISTINCT FROM kept_dropoff AND dropoff_location_id IS NOT DISTINCT FROM kept_location
            AND trip_distance IS NOT DISTINCT FROM kept_distance AS same FROM r
), landed AS (
  SELECT 'Green' AS service_type, source_file, landed_at, count(*) AS n, count(*) FILTER (VendorID IS NULL) AS none FROM green_trips GROUP BY ALL
  UNION ALL
  SELECT 'Yellow', source_file, landed_at, count(*), count(*) FILTER (VendorID IS NULL) FROM yellow_trips GROUP BY ALL
)
SELECT l.service_type, l.source_file, l.landed_at, l.n AS landed_rows, l.none AS no_vendor_rows,
       count(*) FILTER (j.rn = 1) AS kept_rows, count(*) FILTER (j.rn > 1 AND j.same) AS copy_rows,
       count(*) FILTER (j.rn > 1 AND NOT j.same) AS lost_rows,
       coalesce(sum(j.total_amount) FILTER (j.rn > 1 AND NOT j.same), 0) AS lost_amount
FROM landed l LEFT JOIN j USING (service_type, source_file, landed_at)
GROUP BY ALL
"""
