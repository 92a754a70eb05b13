"""Plain SQL statements of the star-schema models, used to test the DataFrame jobs.

They run on any SQL engine that has ``regexp_full_match``, ``md5`` and
``date_diff`` with the given tables registered as views under their names,
and state the expected rows independently of the Spark code.
"""

from meterline.functions.keys import SURROGATE_NULL


# Trimmed whole-number text to INTEGER, else NULL.
def _whole(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+(\\.0*)?') "
            f"THEN CAST(regexp_extract(trim({col}), '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _money(cols: list[str]) -> str:
    return ", ".join(f"CAST({c} AS DECIMAL(18,3)) AS {c}" for c in cols)


def stg_green_sql(source: str = "green_trips", extra: tuple[str, ...] = ()) -> str:
    """Staged green trips of ``source``; ``extra`` raw columns follow the staged ones."""
    more = "".join(f", {c}" for c in extra)
    return f"""
SELECT {_whole('VendorID')} AS vendor_id, {_whole('RatecodeID')} AS rate_code_id,
       {_whole('PULocationID')} AS pickup_location_id, {_whole('DOLocationID')} AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance, CAST(trip_type AS INTEGER) AS trip_type,
       {_money(['fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
                'improvement_surcharge', 'total_amount'])},
       CAST(payment_type AS INTEGER) AS payment_type{more}
FROM {source} WHERE VendorID IS NOT NULL
"""


STG_GREEN_TRIPS_SQL = stg_green_sql()

def stg_yellow_sql(source: str = "yellow_trips", extra: tuple[str, ...] = ()) -> str:
    """Staged yellow trips of ``source``; ``extra`` raw columns follow the staged ones."""
    more = "".join(f", {c}" for c in extra)
    return f"""
SELECT {_whole('VendorID')} AS vendor_id, {_whole('RatecodeID')} AS rate_code_id,
       {_whole('PULocationID')} AS pickup_location_id, {_whole('DOLocationID')} AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
       {_money(['fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                'improvement_surcharge', 'total_amount'])},
       CAST(payment_type AS INTEGER) AS payment_type{more}
FROM {source} WHERE VendorID IS NOT NULL
"""


STG_YELLOW_TRIPS_SQL = stg_yellow_sql()

_UNION_COLS = ("vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
               "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, "
               "extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, "
               "payment_type, service_type")

def unioned_sql(green: str = "green_trips", yellow: str = "yellow_trips") -> str:
    """Staged green and yellow trips in one table."""
    return f"""
SELECT {_UNION_COLS} FROM (SELECT *, 'Green' AS service_type FROM ({stg_green_sql(green)}))
UNION ALL
SELECT {_UNION_COLS} FROM (SELECT *, CAST(1 AS INTEGER) AS trip_type, CAST(0 AS DECIMAL(18,3)) AS ehail_fee,
                                  'Yellow' AS service_type FROM ({stg_yellow_sql(yellow)}))
"""


TRIPS_UNIONED_SQL = unioned_sql()

_NULLKEY = f"'{SURROGATE_NULL}'"

def deduplicated_sql(green: str = "green_trips", yellow: str = "yellow_trips") -> str:
    """One row per trip key with trip_id and payment description."""
    return f"""
WITH keyed AS (
  SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), {_NULLKEY}),
                             coalesce(CAST(pickup_datetime AS VARCHAR), {_NULLKEY}),
                             coalesce(CAST(pickup_location_id AS VARCHAR), {_NULLKEY}),
                             coalesce(service_type, {_NULLKEY}))) AS trip_id,
         vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
         dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount, extra,
         mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
         coalesce(payment_type, 0) AS payment_type
  FROM ({unioned_sql(green, yellow)})
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, rate_code_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST,
             store_and_fwd_flag ASC NULLS LAST, passenger_count ASC NULLS LAST, trip_distance ASC NULLS LAST,
             trip_type ASC NULLS LAST, fare_amount ASC NULLS LAST, extra ASC NULLS LAST, mta_tax ASC NULLS LAST,
             tip_amount ASC NULLS LAST, tolls_amount ASC NULLS LAST, ehail_fee ASC NULLS LAST,
             improvement_surcharge ASC NULLS LAST, total_amount ASC NULLS LAST, payment_type ASC NULLS LAST) AS rn
  FROM keyed
)
SELECT r.trip_id, r.vendor_id, r.service_type, r.rate_code_id, r.pickup_location_id, r.dropoff_location_id,
       r.pickup_datetime, r.dropoff_datetime, r.store_and_fwd_flag, r.passenger_count, r.trip_distance,
       r.trip_type, r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount, r.ehail_fee,
       r.improvement_surcharge, r.total_amount, r.payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ranked r LEFT JOIN payment_types p ON r.payment_type = p.payment_type
WHERE r.rn = 1
"""


TRIPS_DEDUPLICATED_SQL = deduplicated_sql()

def fact_sql(green: str = "green_trips", yellow: str = "yellow_trips") -> str:
    """The trip fact built from the given green and yellow sources."""
    return f"""
SELECT t.trip_id, t.vendor_id, t.service_type, t.rate_code_id, t.pickup_location_id,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_location_id,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
       t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
       date_diff('minute', date_trunc('minute', t.pickup_datetime), date_trunc('minute', t.dropoff_datetime))
         AS trip_duration_minutes,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge,
       t.total_amount, t.payment_type, t.payment_type_description
FROM ({deduplicated_sql(green, yellow)}) t
LEFT JOIN taxi_zones pz ON t.pickup_location_id = pz.locationid
LEFT JOIN taxi_zones dz ON t.dropoff_location_id = dz.locationid
"""


FCT_TRIPS_SQL = fact_sql()

DIM_ZONES_SQL = "SELECT locationid AS location_id, borough, zone, service_zone FROM taxi_zones"

DIM_VENDORS_SQL = f"""
SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                               WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({FCT_TRIPS_SQL}))
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(38,3)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(38,3)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(38,3)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(38,3)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(38,3)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(38,3)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(38,3)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_monthly_total_amount,
       count(trip_id) AS total_monthly_trips,
       CASE WHEN count(passenger_count) > 0 THEN CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) END
         AS avg_monthly_passenger_count,
       CASE WHEN count(trip_distance) > 0 THEN CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) END
         AS avg_monthly_trip_distance
FROM ({FCT_TRIPS_SQL})
GROUP BY 1, 2, 3
"""

BEST_ZONE_OF_YEAR_SQL = f"""
SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS DECIMAL(38,3)) AS revenue
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month >= DATE '2019-01-01' AND revenue_month < DATE '2020-01-01'
GROUP BY pickup_zone
ORDER BY revenue DESC NULLS LAST, pickup_zone ASC
LIMIT 1
"""

TRIPS_IN_MONTH_SQL = f"""
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS trips
FROM ({MONTHLY_ZONE_REVENUE_SQL})
WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

TRIP_DURATION_DISTRIBUTION_SQL = f"""
SELECT service_type, trip_duration_minutes, count(*) AS trips
FROM ({FCT_TRIPS_SQL}) GROUP BY 1, 2
"""

TRIP_SURROGATE_KEY_COUNTS_SQL = f"""
SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), {_NULLKEY}),
                          coalesce(CAST(pickup_datetime AS VARCHAR), {_NULLKEY}),
                          coalesce(CAST(pickup_location_id AS VARCHAR), {_NULLKEY}),
                          coalesce(service_type, {_NULLKEY}))) AS trip_id,
       count(*) AS rows, count(DISTINCT dropoff_datetime) AS distinct_dropoffs
FROM ({TRIPS_UNIONED_SQL}) GROUP BY 1
"""

ORPHAN_ZONE_REFERENCES_SQL = f"""
WITH f AS ({FCT_TRIPS_SQL})
SELECT trip_id, 'pickup' AS role, pickup_location_id AS location_id FROM f
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT locationid FROM taxi_zones)
UNION ALL
SELECT trip_id, 'dropoff' AS role, dropoff_location_id AS location_id FROM f
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT locationid FROM taxi_zones)
"""

VENDOR_DURATION_SUMMARY_SQL = f"""
SELECT vendor_id,
       CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                      WHEN 4 THEN 'Unknown/Other' END AS vendor_name,
       count(*) AS trips,
       CAST(sum(date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime)))
            AS BIGINT) AS total_duration_minutes
FROM ({TRIPS_UNIONED_SQL}) GROUP BY vendor_id
"""

FHV_TRIP_STAGING_SQL = """
SELECT dispatching_base_num, CAST(pulocationid AS INTEGER) AS pickup_location_id,
       CAST(dolocationid AS INTEGER) AS dropoff_location_id, pickup_datetime, dropoff_datetime, sr_flag,
       affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

FHV_RECORD_COUNT_SQL = "SELECT count(*) AS records FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"


def check_sql(relation: str, kind: str, column: str | None, values: tuple = (), parent: str = "",
              parent_field: str = "", labels: str = "") -> str:
    """One result row of a declared check over ``relation`` (an SQL table expression)."""
    if kind == "not_null":
        failures = f"(SELECT count(*) FROM {relation} WHERE {column} IS NULL)"
    elif kind == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {column} FROM {relation} WHERE {column} IS NOT NULL "
                    f"GROUP BY {column} HAVING count(*) > 1))")
    elif kind == "unique_combination":
        failures = f"(SELECT count(*) FROM (SELECT {column} FROM {relation} GROUP BY {column} HAVING count(*) > 1))"
    elif kind == "accepted_values":
        listed = ", ".join(f"'{v}'" for v in values)
        failures = f"(SELECT count(*) FROM {relation} WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}))"
    elif kind == "relationships":
        failures = (f"(SELECT count(*) FROM {relation} WHERE {column} IS NOT NULL "
                    f"AND {column} NOT IN (SELECT {parent_field} FROM {parent} WHERE {parent_field} IS NOT NULL))")
    elif kind == "positive":
        failures = f"(SELECT count(*) FROM {relation} WHERE {column} <= 0)"
    elif kind == "non_negative":
        failures = f"(SELECT count(*) FROM {relation} WHERE {column} < 0)"
    elif kind == "row_count_positive":
        failures = f"(SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM {relation})"
    else:
        raise ValueError(kind)
    col = "CAST(NULL AS VARCHAR)" if column is None else f"'{column.replace(' ', '')}'"
    return (f"SELECT {labels}'{kind}' AS check_name, {col} AS column_name, CAST({failures} AS BIGINT) AS failures, "
            f"CASE WHEN {failures} = 0 THEN 'pass' ELSE 'fail' END AS status")


STAR_SCHEMA_QUALITY_SUITE_SQL = f"""
WITH fct AS ({FCT_TRIPS_SQL}), zones AS ({DIM_ZONES_SQL}), vendors AS ({DIM_VENDORS_SQL})
{" UNION ALL ".join([
    check_sql("zones", "unique", "location_id", labels="'dim_zones' AS model, "),
    check_sql("zones", "not_null", "location_id", labels="'dim_zones' AS model, "),
    check_sql("vendors", "unique", "vendor_id", labels="'dim_vendors' AS model, "),
    check_sql("vendors", "not_null", "vendor_id", labels="'dim_vendors' AS model, "),
    check_sql("fct", "unique", "trip_id", labels="'fct_trips' AS model, "),
    check_sql("fct", "not_null", "trip_id", labels="'fct_trips' AS model, "),
    check_sql("fct", "not_null", "vendor_id", labels="'fct_trips' AS model, "),
    check_sql("fct", "not_null", "service_type", labels="'fct_trips' AS model, "),
    check_sql("fct", "not_null", "pickup_datetime", labels="'fct_trips' AS model, "),
    check_sql("fct", "not_null", "total_amount", labels="'fct_trips' AS model, "),
    check_sql("fct", "accepted_values", "service_type", ("Green", "Yellow"), labels="'fct_trips' AS model, "),
    check_sql("fct", "relationships", "pickup_location_id", parent="zones", parent_field="location_id",
              labels="'fct_trips' AS model, "),
    check_sql("fct", "relationships", "dropoff_location_id", parent="zones", parent_field="location_id",
              labels="'fct_trips' AS model, "),
])}
"""

REVENUE_MART_QUALITY_SUITE_SQL = f"""
WITH mart AS ({MONTHLY_ZONE_REVENUE_SQL})
{" UNION ALL ".join([
    check_sql("mart", "unique_combination", "pickup_zone, revenue_month, service_type"),
    check_sql("mart", "not_null", "pickup_zone"),
    check_sql("mart", "not_null", "revenue_month"),
    check_sql("mart", "not_null", "service_type"),
    check_sql("mart", "not_null", "revenue_monthly_total_amount"),
    check_sql("mart", "not_null", "total_monthly_trips"),
    check_sql("mart", "accepted_values", "service_type", ("Green", "Yellow")),
])}
"""

LOOKUP_SEED_CHECKS_SQL = " UNION ALL ".join([
    check_sql("taxi_zones", "not_null", "locationid", labels="'taxi_zones' AS table_name, "),
    check_sql("taxi_zones", "unique", "locationid", labels="'taxi_zones' AS table_name, "),
    check_sql("payment_types", "not_null", "payment_type", labels="'payment_types' AS table_name, "),
    check_sql("payment_types", "unique", "payment_type", labels="'payment_types' AS table_name, "),
    check_sql("payment_types", "not_null", "description", labels="'payment_types' AS table_name, "),
])

SOURCE_FRESHNESS_STATUS_SQL = """
WITH m AS (
  SELECT 'green_trips' AS source, max(lpep_pickup_datetime) AS max_loaded_at FROM green_trips
  UNION ALL SELECT 'yellow_trips', max(tpep_pickup_datetime) FROM yellow_trips
  UNION ALL SELECT 'fhv_trips', max(pickup_datetime) FROM fhv_trips)
SELECT source, max_loaded_at,
       epoch_us(TIMESTAMP '2021-01-03 00:00:00' - max_loaded_at) / 3600000000.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN epoch_us(TIMESTAMP '2021-01-03 00:00:00' - max_loaded_at) / 3600000000.0 <= 24 THEN 'pass'
            WHEN epoch_us(TIMESTAMP '2021-01-03 00:00:00' - max_loaded_at) / 3600000000.0 <= 48 THEN 'warn'
            ELSE 'error' END AS status
FROM m
"""

FCT_TRIPS_CONTRACT_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS problem,
       CAST(NULL AS VARCHAR) AS expected_type, CAST(NULL AS VARCHAR) AS actual_type
WHERE false
"""
