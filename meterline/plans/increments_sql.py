"""Plain SQL statements of the incremental loads, used to test the DataFrame jobs.

Targets are the models over landings before a cutoff, batches the same models
over later landings; each statement then applies one write strategy.
"""

from meterline.functions.keys import SURROGATE_NULL
from meterline.plans.star_schema_sql import fact_sql, stg_green_sql, stg_yellow_sql
from meterline.plans.windowed_run_sql import _conform, _staging


def _landed(table: str, op: str, cutoff: str) -> str:
    return f"(SELECT * FROM {table} WHERE landed_at {op} TIMESTAMP '{cutoff}')"


def _fact(op: str | None, cutoff: str = "2020-06-01") -> str:
    if op is None:
        return fact_sql()
    return fact_sql(_landed("green_trips", op, cutoff), _landed("yellow_trips", op, cutoff))


def _raw(op: str | None, cutoff: str = "2020-06-01", last_month: str = "2020-12-01") -> str:
    y = "yellow_trips" if op is None else _landed("yellow_trips", op, cutoff)
    g = "green_trips" if op is None else _landed("green_trips", op, cutoff)
    return (_conform(y, "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "2019-01-01", last_month)
            + " UNION ALL "
            + _conform(g, "green", "lpep_pickup_datetime", "lpep_dropoff_datetime", "2019-01-01", last_month))


TRIP_MERGE_INSERT_ONLY_SQL = f"""
WITH t AS ({_fact('<')}), b AS ({_fact('>=')})
SELECT * FROM t
UNION ALL
SELECT * FROM b WHERE trip_id NOT IN (SELECT trip_id FROM t)
"""

TRIP_MERGE_UPSERT_SQL = f"""
WITH t AS ({_fact('<')}), b AS ({_fact('>=')})
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM b)
UNION ALL
SELECT * FROM b
"""

INCREMENTAL_FCT_TRIPS_SQL = f"""
WITH t AS ({_fact('<', '2020-01-01')}), s AS ({_fact(None)}),
mark AS (SELECT max(pickup_datetime) AS m FROM t),
n AS (SELECT s.* FROM s, mark WHERE mark.m IS NULL OR s.pickup_datetime > mark.m)
SELECT * FROM t WHERE trip_id NOT IN (SELECT trip_id FROM n)
UNION ALL
SELECT * FROM n
"""

TRIP_WINDOW_REPLACE_SQL = f"""
WITH t AS ({_staging(_raw('<'), '2019-01-01 00:00:00', '2021-01-01 00:00:00')}),
b AS ({_staging(_raw(None), '2020-03-01 00:00:00', '2020-05-01 00:00:00')})
SELECT * FROM t WHERE NOT (pickup_datetime >= TIMESTAMP '2020-03-01' AND pickup_datetime < TIMESTAMP '2020-05-01')
UNION ALL
SELECT * FROM b
"""

TRIP_DELETE_INSERT_SQL = f"""
WITH t AS ({_raw('<')}), b AS ({_raw('>=')})
SELECT * FROM t
WHERE CAST(pickup_datetime AS DATE) NOT IN
      (SELECT DISTINCT CAST(pickup_datetime AS DATE) FROM b WHERE pickup_datetime IS NOT NULL)
UNION ALL
SELECT * FROM b
"""

TRIP_HIGH_WATER_LOAD_SQL = f"""
WITH t AS ({_raw('<')}), s AS ({_raw(None)}), mark AS (SELECT max(extracted_at) AS m FROM t)
SELECT * FROM t
UNION ALL
SELECT s.* FROM s, mark WHERE mark.m IS NULL OR s.extracted_at > mark.m
"""

FACT_SCHEMA_EVOLVE_APPEND_SQL = f"""
SELECT *, CAST(NULL AS INTEGER) AS trip_type, CAST(NULL AS DECIMAL(18,3)) AS ehail_fee FROM ({stg_yellow_sql()})
UNION ALL
SELECT vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, payment_type, trip_type, ehail_fee
FROM ({stg_green_sql()})
"""


_LANDING = ("landed_at", "source_file")
_NULLKEY = f"'{SURROGATE_NULL}'"
_TIES = ("rate_code_id, dropoff_location_id, store_and_fwd_flag, passenger_count, trip_distance, trip_type, "
         "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, "
         "payment_type")

INCREMENTAL_FCT_REPLAY_SQL = f"""
WITH rows AS (
  SELECT *, 'Green' AS service_type FROM ({stg_green_sql('green_trips', _LANDING)})
  UNION ALL BY NAME
  SELECT *, CAST(1 AS INTEGER) AS trip_type, CAST(0 AS DECIMAL(18,3)) AS ehail_fee, 'Yellow' AS service_type
  FROM ({stg_yellow_sql('yellow_trips', _LANDING)})
), per_landing AS (
  SELECT landed_at, service_type, source_file, max(pickup_datetime) AS mx FROM rows GROUP BY ALL
), marks AS (
  SELECT landed_at, service_type, source_file,
         max(mx) OVER (ORDER BY landed_at, service_type, source_file
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM per_landing
), keyed AS (
  SELECT vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
         dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
         coalesce(payment_type, 0) AS payment_type, landed_at, source_file
  FROM rows
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY landed_at, service_type, source_file, dropoff_datetime ASC NULLS LAST,
             {', '.join(c.strip() + ' ASC NULLS LAST' for c in _TIES.split(','))}) AS rn
  FROM keyed
), ins AS (
  SELECT r.* FROM ranked r
  JOIN marks m ON r.landed_at = m.landed_at AND r.service_type = m.service_type AND r.source_file = m.source_file
  WHERE r.rn = 1 AND (m.mark IS NULL OR r.pickup_datetime > m.mark)
)
SELECT md5(concat_ws('-', coalesce(CAST(t.vendor_id AS VARCHAR), {_NULLKEY}),
                          coalesce(CAST(t.pickup_datetime AS VARCHAR), {_NULLKEY}),
                          coalesce(CAST(t.pickup_location_id AS VARCHAR), {_NULLKEY}),
                          coalesce(t.service_type, {_NULLKEY}))) AS trip_id,
       t.vendor_id, t.service_type, t.rate_code_id, t.pickup_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_location_id,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
       t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
       date_diff('minute', date_trunc('minute', t.pickup_datetime), date_trunc('minute', t.dropoff_datetime))
         AS trip_duration_minutes,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge,
       t.total_amount, t.payment_type, coalesce(p.description, 'Unknown') AS payment_type_description
FROM ins t
LEFT JOIN payment_types p ON t.payment_type = p.payment_type
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.locationid
"""
