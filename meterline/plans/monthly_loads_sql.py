"""Plain SQL statements of the fingerprint loads and landing reports, used to test the DataFrame jobs."""


def _text(col: str, double: bool = False) -> str:
    if double:
        return f"coalesce(regexp_replace(CAST({col} AS VARCHAR), '\\.0$', ''), '')"
    return f"coalesce(CAST({col} AS VARCHAR), '')"


def _fingerprint(pickup: str, dropoff: str) -> str:
    parts = [_text("VendorID"), _text(pickup), _text(dropoff), _text("PULocationID"), _text("DOLocationID"),
             _text("fare_amount", True), _text("trip_distance", True)]
    return "md5(" + " || ".join(parts) + ")"


YELLOW_FINGERPRINT = _fingerprint("tpep_pickup_datetime", "tpep_dropoff_datetime")
GREEN_FINGERPRINT = _fingerprint("lpep_pickup_datetime", "lpep_dropoff_datetime")

TRIP_FINGERPRINTS_SQL = f"""
SELECT unique_row_id, count(*) AS rows, count(DISTINCT (source_file, landed_at)) AS landings,
       min(landed_at) AS first_landed_at
FROM (SELECT {YELLOW_FINGERPRINT} AS unique_row_id, source_file, landed_at FROM yellow_trips)
GROUP BY unique_row_id
"""


def _ordered_load(fingerprint: str, batch_rows: str, batch_key: str) -> str:
    """Rows that loading the batches one by one in ``batch_key`` order inserts."""
    return f"""
WITH s AS (SELECT {fingerprint} AS unique_row_id, source_file AS filename, *, ({batch_key}) AS batch
           FROM ({batch_rows})),
firsts AS (SELECT unique_row_id, min(batch) AS first_batch FROM s GROUP BY unique_row_id)
SELECT s.* EXCLUDE (source_file, landed_at, batch)
FROM s JOIN firsts f ON s.unique_row_id = f.unique_row_id
WHERE s.batch = f.first_batch
"""


MONTHLY_YELLOW_CSV_LOAD_SQL = _ordered_load(YELLOW_FINGERPRINT, "SELECT * FROM yellow_trips", "landed_at, source_file")
MONTHLY_GREEN_CSV_LOAD_SQL = _ordered_load(GREEN_FINGERPRINT, "SELECT * FROM green_trips", "landed_at, source_file")

TRIP_MONTH_BACKFILL_SQL = _ordered_load(
    YELLOW_FINGERPRINT,
    """SELECT y.* FROM yellow_trips y
       JOIN (SELECT source_file, max(landed_at) AS latest FROM yellow_trips GROUP BY source_file) l
         ON y.source_file = l.source_file AND y.landed_at = l.latest
       WHERE regexp_full_match(y.source_file, 'yellow_tripdata_[0-9]{4}-[0-9]{2}\\.csv')
         AND y.source_file BETWEEN 'yellow_tripdata_2019-01.csv' AND 'yellow_tripdata_2020-12.csv'""",
    "source_file")


def _landing_rows(table: str, service: str, pickup: str) -> str:
    return f"""SELECT '{service}' AS service, source_file, landed_at, count(*) AS row_count,
                      min({pickup}) AS min_pickup, max({pickup}) AS max_pickup
               FROM {table} GROUP BY source_file, landed_at"""


LANDED_FILE_INVENTORY_SQL = f"""
SELECT service, source_file, landed_at,
       CAST(strptime(regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) || '-01', '%Y-%m-%d') AS DATE)
         AS file_month,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY landed_at) AS INTEGER) AS landing_number,
       row_count, min_pickup, max_pickup
FROM ({_landing_rows('yellow_trips', 'yellow', 'tpep_pickup_datetime')}
      UNION ALL {_landing_rows('green_trips', 'green', 'lpep_pickup_datetime')}
      UNION ALL {_landing_rows('fhv_trips', 'fhv', 'pickup_datetime')})
"""

LOAD_AUDIT_STATUS_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month_start
                FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2020-12-01', INTERVAL 1 MONTH) t(m)),
services AS (SELECT * FROM (VALUES ('yellow', '.csv'), ('green', '.csv'), ('fhv', '.csv.gz')) v(service, ext)),
expected AS (SELECT service, month_start, service || '_tripdata_' || strftime(month_start, '%Y-%m') || ext AS file_name
             FROM services, months),
seen AS (
  SELECT 'yellow' AS service, source_file, count(DISTINCT landed_at) AS landings, max(landed_at) AS last_landed_at
  FROM yellow_trips GROUP BY source_file
  UNION ALL SELECT 'green', source_file, count(DISTINCT landed_at), max(landed_at) FROM green_trips GROUP BY source_file
  UNION ALL SELECT 'fhv', source_file, count(DISTINCT landed_at), max(landed_at) FROM fhv_trips GROUP BY source_file)
SELECT e.service, e.month_start, e.file_name,
       CASE WHEN s.source_file IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       CAST(coalesce(s.landings, 0) AS BIGINT) AS landings, s.last_landed_at
FROM expected e LEFT JOIN seen s ON e.service = s.service AND e.file_name = s.source_file
"""

PENDING_MONTHLY_FILES_SQL = f"""
SELECT service, month_start, file_name FROM ({LOAD_AUDIT_STATUS_SQL}) WHERE status = 'missing'
"""
