"""Plain SQL statements of the ad-hoc questions and layout scans, used to test the DataFrame jobs."""

from meterline.plans.star_schema_sql import _whole

SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-11-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2019-12-01 00:00:00'
  AND trip_distance <= 1.0
"""

LONGEST_TRIPS_SQL = """
SELECT lpep_pickup_datetime, trip_distance FROM green_trips WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime ASC LIMIT 3
"""

_ZONE_TOTALS_ON_DAY = f"""
SELECT z.zone, sum(g.total_amount) AS total_amount
FROM green_trips g JOIN taxi_zones z ON {_whole('g.PULocationID')} = z.locationid
WHERE CAST(g.lpep_pickup_datetime AS DATE) = DATE '2019-11-18'
GROUP BY z.zone
"""

TOP_PICKUP_ZONE_ON_DAY_SQL = f"""
SELECT zone, total_amount FROM ({_ZONE_TOTALS_ON_DAY})
ORDER BY total_amount DESC NULLS LAST, zone ASC NULLS LAST LIMIT 1
"""

BUSY_ZONE_DAYS_SQL = f"SELECT zone, total_amount FROM ({_ZONE_TOTALS_ON_DAY}) WHERE total_amount > 13000"

LARGEST_TIP_DROPOFF_ZONE_SQL = f"""
WITH named AS (SELECT zone FROM taxi_zones WHERE locationid = 74),
ids AS (SELECT locationid FROM taxi_zones WHERE zone = (SELECT zone FROM named)),
best AS (
  SELECT tip_amount, {_whole('DOLocationID')} AS do_loc FROM green_trips
  WHERE month(lpep_pickup_datetime) = 11 AND {_whole('PULocationID')} IN (SELECT locationid FROM ids)
  ORDER BY tip_amount DESC NULLS LAST, lpep_pickup_datetime ASC NULLS LAST, do_loc ASC NULLS LAST LIMIT 1
)
SELECT z.zone AS dropoff_zone, b.tip_amount FROM best b JOIN taxi_zones z ON b.do_loc = z.locationid
"""

DISTANCE_BUCKET_COUNTS_SQL = """
WITH m AS (SELECT trip_distance AS d FROM green_trips
           WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01 00:00:00'
             AND lpep_pickup_datetime < TIMESTAMP '2019-11-01 00:00:00')
SELECT 'up_to_1' AS band, count(*) FILTER (WHERE d <= 1) AS trips FROM m
UNION ALL SELECT '1_to_3', count(*) FILTER (WHERE d > 1 AND d <= 3) FROM m
UNION ALL SELECT '3_to_7', count(*) FILTER (WHERE d > 3 AND d <= 7) FROM m
UNION ALL SELECT '7_to_10', count(*) FILTER (WHERE d > 7 AND d <= 10) FROM m
UNION ALL SELECT 'over_10', count(*) FILTER (WHERE d > 10) FROM m
"""

LONGEST_TRIP_PER_DAY_SQL = """
SELECT pickup_date, lpep_pickup_datetime, trip_distance FROM (
  SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, lpep_pickup_datetime, trip_distance,
         row_number() OVER (PARTITION BY CAST(lpep_pickup_datetime AS DATE)
                            ORDER BY trip_distance DESC, lpep_pickup_datetime ASC) AS rn
  FROM green_trips WHERE trip_distance IS NOT NULL)
WHERE rn = 1
"""

TRIP_RECORD_COUNT_SQL = "SELECT count(*) AS records FROM yellow_trips"

DISTINCT_PICKUP_LOCATIONS_SQL = f"SELECT count(DISTINCT {_whole('PULocationID')}) AS locations FROM yellow_trips"

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS trips FROM yellow_trips WHERE fare_amount = 0"

VENDORS_IN_DATE_RANGE_SQL = f"""
SELECT DISTINCT {_whole('VendorID')} AS vendor_id FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2019-11-01' AND DATE '2019-11-15'
"""

YELLOW_PARTITIONED_LAYOUT_SQL = """
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips
"""
