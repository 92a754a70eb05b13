"""Plain SQL statements of the jobs on trends and on trip history, used to test them."""

from meterline.plans.star_schema_sql import FHV_TRIP_STAGING_SQL, MONTHLY_ZONE_REVENUE_SQL, TRIPS_DEDUPLICATED_SQL

FHV_TRIP_FACT_SQL = f"""
SELECT t.dispatching_base_num, t.affiliated_base_number, t.sr_flag, t.pickup_location_id, p.borough AS pickup_borough,
       p.zone AS pickup_zone, t.dropoff_location_id, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime,
       date_diff('minute', date_trunc('minute', t.pickup_datetime), date_trunc('minute', t.dropoff_datetime)) AS trip_duration_minutes
FROM (SELECT DISTINCT * FROM ({FHV_TRIP_STAGING_SQL})) t
LEFT JOIN taxi_zones p ON t.pickup_location_id = p.locationid
LEFT JOIN taxi_zones d ON t.dropoff_location_id = d.locationid
"""

REVENUE_TRENDS_SQL = f"""
WITH s AS (
  SELECT pickup_zone, service_type, revenue_month, sum(revenue_monthly_total_amount) AS revenue, sum(total_monthly_trips) AS trips
  FROM ({MONTHLY_ZONE_REVENUE_SQL})
  GROUP BY GROUPING SETS ((pickup_zone, service_type, revenue_month), (pickup_zone, revenue_month), (service_type, revenue_month), (revenue_month))
)
SELECT s.pickup_zone, s.service_type, s.revenue_month, s.revenue, s.trips, m.revenue AS previous_month_revenue,
       y.revenue AS previous_year_revenue,
       CASE WHEN m.revenue <> 0 THEN CAST(s.revenue - m.revenue AS DOUBLE) / abs(CAST(m.revenue AS DOUBLE)) END AS month_growth,
       CASE WHEN y.revenue <> 0 THEN CAST(s.revenue - y.revenue AS DOUBLE) / abs(CAST(y.revenue AS DOUBLE)) END AS year_growth
FROM s
LEFT JOIN s m ON m.pickup_zone IS NOT DISTINCT FROM s.pickup_zone AND m.service_type IS NOT DISTINCT FROM s.service_type
  AND m.revenue_month = s.revenue_month - INTERVAL 1 MONTH
LEFT JOIN s y ON y.pickup_zone IS NOT DISTINCT FROM s.pickup_zone AND y.service_type IS NOT DISTINCT FROM s.service_type
  AND y.revenue_month = s.revenue_month - INTERVAL 12 MONTH
"""

ZONE_TRAVEL_TIMES_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM (
  SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0::DOUBLE AS minutes FROM (
    SELECT pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime FROM ({TRIPS_DEDUPLICATED_SQL})
    UNION ALL
    SELECT pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime FROM ({FHV_TRIP_FACT_SQL}))
  WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND dropoff_datetime > pickup_datetime)
GROUP BY ALL
"""

PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (
  SELECT service_type, pickup_datetime AS p, dropoff_datetime AS d FROM ({TRIPS_DEDUPLICATED_SQL}) WHERE dropoff_datetime > pickup_datetime
), days AS (
  SELECT DISTINCT service_type, CAST(unnest(generate_series(date_trunc('day', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS day FROM t
), moments AS (
  SELECT service_type, day, CAST(day AS TIMESTAMP) AS moment FROM days UNION SELECT service_type, CAST(p AS DATE), p FROM t
), counted AS (
  SELECT m.service_type, m.day, m.moment, count(*) AS n
  FROM moments m JOIN t ON t.service_type = m.service_type AND t.p <= m.moment AND t.d > m.moment
  GROUP BY ALL
)
SELECT service_type, day, n AS peak_trips, moment AS peak_at FROM counted
QUALIFY row_number() OVER (PARTITION BY service_type, day ORDER BY n DESC, moment) = 1
"""
