"""The dated run: ingest a window's monthly landings, stage them with
latest-copy deduplication, and rebuild the trips report for the window.

Ingest appends conformed rows to a raw table (a rerun appends again by
design); staging and report replace only their window.  Checks run on the
staged rows and on the report before either is published.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.codes import whole_number
from meterline.functions.timeparts import file_month, in_window
from meterline.operators import quality as qc
from meterline.operators.dedup import keep_latest
from meterline.operators.joins import BROADCAST_ROW_LIMIT, left_lookup
from meterline.operators.loads import replace_window_stored
from meterline.operators.storage import PartitionedTable, months_overlapping
from meterline.schemas import RAW_CONFORMED, names, struct
from meterline.workspace import new_run_dir

RAW_COLUMNS = names(RAW_CONFORMED)

SERVICE_TIMES = {
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
}

STAGING_KEY = ["pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount",
               "taxi_type"]

STAGING_COLUMNS = [
    "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "fare_amount", "taxi_type",
    "passenger_count", "trip_distance", "payment_type", "payment_type_name", "tip_amount", "total_amount",
    "vendor_id", "ratecode_id", "store_and_fwd_flag", "extra", "mta_tax", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "extracted_at",
]
STAGING_DDL = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int, "
    "fare_amount double, taxi_type string, passenger_count double, trip_distance double, payment_type int, "
    "payment_type_name string, tip_amount double, total_amount double, vendor_id int, ratecode_id double, "
    "store_and_fwd_flag string, extra double, mta_tax double, tolls_amount double, "
    "improvement_surcharge double, congestion_surcharge double, extracted_at timestamp_ntz"
)

REPORT_DDL = (
    "pickup_datetime timestamp_ntz, taxi_type string, payment_type_name string, trip_count bigint, "
    "total_passengers double, avg_trip_distance double, total_fare double, total_tips double, "
    "total_revenue double, avg_fare double"
)

SHARED_DOUBLES = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount", "congestion_surcharge"]


def month_label_range(start: str, end: str) -> tuple[dt.date, dt.date]:
    """First days of ``start``'s month and ``end``'s month (the end month is included)."""
    s, e = dt.date.fromisoformat(start[:10]), dt.date.fromisoformat(end[:10])
    return dt.date(s.year, s.month, 1), dt.date(e.year, e.month, 1)


def conform_service(raw: DataFrame, service: str) -> DataFrame:
    """One service's landed rows in the 23-column raw append layout.

    Code text becomes numbers by the trimmed whole-number reading (other text
    NULL); the service's own times fill both name pairs; the landing time is the
    extraction time.
    """
    pickup, dropoff = SERVICE_TIMES[service]
    return raw.select(
        whole_number("VendorID").alias("VendorID"),
        F.col(pickup).alias("tpep_pickup_datetime"),
        F.col(dropoff).alias("tpep_dropoff_datetime"),
        whole_number("passenger_count", dtype="double").alias("passenger_count"),
        F.col("trip_distance").cast("double"),
        whole_number("RatecodeID", dtype="double").alias("RatecodeID"),
        F.col("store_and_fwd_flag").cast("string"),
        whole_number("PULocationID").alias("PULocationID"),
        whole_number("DOLocationID").alias("DOLocationID"),
        F.col("payment_type").cast("int"),
        *[F.col(c).cast("double") for c in SHARED_DOUBLES if c != "trip_distance"],
        F.lit(None).cast("double").alias("Airport_fee"),
        F.lit(service).alias("taxi_type"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("landed_at").alias("extracted_at"),
    ).select(*RAW_COLUMNS)


def conform_landings(landed: dict[str, DataFrame], start: str | None = None, end: str | None = None) -> DataFrame:
    """Conformed rows of every landing whose file month lies in start's through end's month.

    ``landed`` maps a service ('yellow', 'green') to its landed rows.  With no
    window every landing counts.  No matching rows give an empty table of the
    same layout.
    """
    parts = []
    for service, raw in landed.items():
        if start is not None:
            first, last = month_label_range(start, end)
            m = file_month("source_file")
            raw = raw.where((m >= F.lit(first)) & (m <= F.lit(last)))
        parts.append(conform_service(raw, service))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_trips(spark: SparkSession, folder: str, services: tuple[str, ...] = ("yellow", "green")
                 ) -> dict[str, DataFrame]:
    """The landed yellow and green tables, by service."""
    reader = {"yellow": tables.yellow, "green": tables.green}
    return {s: reader[s](spark, folder) for s in services}


def latest_copies(rows: DataFrame) -> DataFrame:
    """The latest extraction of each trip, ties going to the smaller remaining columns."""
    tie_breakers = [c for c in STAGING_COLUMNS if c not in STAGING_KEY + ["extracted_at", "payment_type_name"]]
    return keep_latest(rows, STAGING_KEY, "extracted_at", tie_breakers)


def complete_trips(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Conformed rows of ``[start, end)`` with times and locations, in the staging layout without the payment name."""
    return raw.where(
        in_window("pickup_datetime", start, end)
        & F.col("dropoff_datetime").isNotNull()
        & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
    ).select(
        "pickup_datetime", "dropoff_datetime",
        F.col("PULocationID").alias("pu_location_id"), F.col("DOLocationID").alias("do_location_id"),
        "fare_amount", "taxi_type", "passenger_count", "trip_distance", "payment_type", "tip_amount",
        "total_amount", F.col("VendorID").alias("vendor_id"), F.col("RatecodeID").alias("ratecode_id"),
        "store_and_fwd_flag", "extra", "mta_tax", "tolls_amount", "improvement_surcharge",
        "congestion_surcharge", "extracted_at",
    )


def with_payment_names(trips: DataFrame, payments: DataFrame, payments_sized: bool = False) -> DataFrame:
    """Trips in the staging layout, each with the name of its payment type."""
    named = left_lookup(trips, payments, F.col("payment_type"), "payment_type",
                        {"description": "payment_type_name"}, max_rows=None if payments_sized else BROADCAST_ROW_LIMIT)
    return named.select(*STAGING_COLUMNS)


def staging_rows(raw: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Staged trips of ``[start, end)``: times and locations required, latest extraction
    of each trip kept (ties to the smaller remaining columns), payment name added."""
    return with_payment_names(latest_copies(complete_trips(raw, start, end)), payments)


def duplicate_keys(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Staging keys held by more than one conformed row in the window, before deduplication."""
    rows = raw.where(
        in_window("pickup_datetime", start, end)
        & F.col("dropoff_datetime").isNotNull()
        & F.col("PULocationID").isNotNull()
        & F.col("DOLocationID").isNotNull()
    ).select("pickup_datetime", "dropoff_datetime", F.col("PULocationID").alias("pu_location_id"),
             F.col("DOLocationID").alias("do_location_id"), "fare_amount", "taxi_type", "extracted_at")
    return (rows.groupBy(*STAGING_KEY)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("extracted_at").alias("extractions"))
            .where(F.col("copies") > 1))


def report_rows(staged: DataFrame, start: str, end: str, grain: str = "timestamp") -> DataFrame:
    """Counts, sums and averages per pickup time (or day), taxi type and payment name.

    ``grain='timestamp'`` groups by the full pickup time; ``grain='day'`` by its date.
    """
    rows = staged.where(in_window("pickup_datetime", start, end))
    if grain == "day":
        time_key = F.to_date("pickup_datetime").alias("pickup_date")
    else:
        time_key = F.col("pickup_datetime")
    return rows.groupBy(
        time_key, F.col("taxi_type"),
        F.coalesce(F.col("payment_type_name"), F.lit("unknown")).alias("payment_type_name"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passenger_count").cast("double").alias("total_passengers"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.sum("fare_amount").alias("total_fare"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )


#: The declared checks of the staging table.
STAGING_CHECKS = [
    qc.Check("not_null", "pickup_datetime"),
    qc.Check("not_null", "dropoff_datetime"),
    qc.Check("not_null", "pu_location_id"),
    qc.Check("not_null", "do_location_id"),
    qc.Check("not_null", "fare_amount"),
    qc.Check("not_null", "taxi_type"),
    qc.Check("accepted_values", "taxi_type", values=["yellow", "green"]),
    qc.Check("non_negative", "trip_distance"),
    qc.Check("row_count_positive"),
]

#: The declared checks of the trips report.
REPORT_CHECKS = [
    qc.Check("not_null", "pickup_datetime"),
    qc.Check("not_null", "taxi_type"),
    qc.Check("positive", "trip_count"),
    qc.Check("row_count_positive"),
]


# --- stored tables ------------------------------------------------------------------


def raw_table(spark: SparkSession, path: str, by_load: bool = True) -> PartitionedTable:
    """The raw append table, partitioned by pickup month (NULL-time rows in their own folder) and by load."""
    return PartitionedTable(spark, path, struct(RAW_CONFORMED), "pickup_month",
                            F.trunc(F.col("pickup_datetime"), "month"), by_load=by_load)


def staging_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored staging table, partitioned by pickup month."""
    return PartitionedTable(spark, path, struct(STAGING_DDL), "pickup_month",
                            F.trunc(F.col("pickup_datetime"), "month"))


def report_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored trips report, partitioned by pickup month."""
    return PartitionedTable(spark, path, struct(REPORT_DDL), "pickup_month",
                            F.trunc(F.col("pickup_datetime"), "month"))


class CheckFailed(RuntimeError):
    """A declared check failed, so the table was not published."""


def _require_pass(results: DataFrame, what: str, path: str, blocking: tuple[str, ...] = ()) -> None:
    """Store the check results at ``path``; stop the run if a check named in ``blocking`` failed.

    By default every check only reports: landed data carries NULL fares and
    negative distances (refunds, corrections) that a run must still publish.
    """
    results.write.mode("overwrite").parquet(path)
    results = results.sparkSession.read.parquet(path)
    if not blocking:
        return
    failed = results.where((F.col("status") != "pass") & F.col("check_name").isin(list(blocking))).collect()
    if failed:
        raise CheckFailed(f"{what}: " + ", ".join(f"{r.check_name}({r.column_name})={r.failures}" for r in failed))


@dataclass
class RunTables:
    raw: PartitionedTable
    staging: PartitionedTable
    report: PartitionedTable


def run_tables(spark: SparkSession, root: str) -> RunTables:
    """Raw, staging and report tables of one dated run below ``root``."""
    return RunTables(raw_table(spark, f"{root}/raw_trips"), staging_table(spark, f"{root}/stg_trips"),
                     report_table(spark, f"{root}/trips_report"))


def windowed_run(spark: SparkSession, landed: dict[str, DataFrame], payments_seed: DataFrame, start: str,
                 end: str, store: RunTables, blocking: tuple[str, ...] = (), load: str | None = None) -> DataFrame:
    """One dated run over ``[start, end)``: append, stage, check, report, check, publish.

    Landings whose file month lies in start's through end's month are ingested;
    absent months simply contribute nothing.  Staging and report rows of the
    window are computed from everything the raw table holds, checked (results
    kept beside each table; checks named in ``blocking`` stop the run on
    failure), and only then swapped into their tables. A run repeated under the same
    ``load`` replaces the raw rows that it appended before.
    """
    store.raw.append(conform_landings(landed, start, end), load)
    payments = payments_seed.select(F.col("payment_type").cast("int").alias("payment_type"),
                                    F.col("description").cast("string"))
    months = months_overlapping(start, end)
    raw_rows = store.raw.read_partitions(months).select(*store.raw.schema.fieldNames())
    staged = staging_rows(raw_rows, payments, start, end)
    period = f"{start[:10]}-{end[:10]}"
    run_dir = f"{store.staging.path}/_run-{uuid.uuid4().hex[:12]}"
    staged, results = qc.write_checked(staged, run_dir, STAGING_CHECKS)
    _require_pass(results, "staging", f"{store.staging.path}/_checks-{period}", blocking)
    replace_window_stored(store.staging, staged, "pickup_datetime", start, end)
    store.staging.fs.delete(run_dir)

    staged_rows = store.staging.read_partitions(months).select(*store.staging.schema.fieldNames())
    report = report_rows(staged_rows, start, end)
    report_dir = f"{store.report.path}/_run-{uuid.uuid4().hex[:12]}"
    report, results = qc.write_checked(report, report_dir, REPORT_CHECKS)
    _require_pass(results, "report", f"{store.report.path}/_checks-{period}", blocking)
    replace_window_stored(store.report, report, "pickup_datetime", start, end)
    store.report.fs.delete(report_dir)
    return store.report.rows()


# --- jobs over the landed tables ------------------------------------------------------

WINDOW = ("2019-01-01", "2021-01-01")


def conformed_all(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed rows of every 2019-2020 yellow and green landing."""
    return conform_landings(landed_trips(spark, folder), "2019-01-01", "2020-12-31")


def raw_trip_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Append the conformed 2019-2020 landings to a raw table and return what it holds."""
    table = raw_table(spark, f"{new_run_dir(spark, 'raw-trips')}/raw_trips")
    table.append(conformed_all(spark, folder))
    return table.rows()


def staged_window(spark: SparkSession, folder: str, start: str = WINDOW[0], end: str = WINDOW[1]) -> DataFrame:
    """Staged trips of ``[start, end)`` computed from every landing."""
    return staging_rows(conformed_all(spark, folder), tables.payments(spark, folder), start, end)


def staging_trips_window(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the 2019-2020 window of a staging table and return the table."""
    table = staging_table(spark, f"{new_run_dir(spark, 'staging')}/stg_trips")
    replace_window_stored(table, staged_window(spark, folder), "pickup_datetime", *WINDOW)
    return table.rows()


def trips_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the March-June 2020 window of a report table and return the table."""
    start, end = "2020-03-01", "2020-07-01"
    table = report_table(spark, f"{new_run_dir(spark, 'report')}/trips_report")
    replace_window_stored(table, report_rows(staged_window(spark, folder), start, end), "pickup_datetime",
                          start, end)
    return table.rows()


def trips_report_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The trips report at day grain over 2019-2020."""
    return report_rows(staged_window(spark, folder), *WINDOW, grain="day")


def windowed_trip_report_run(spark: SparkSession, folder: str, start: str = WINDOW[0], end: str = WINDOW[1],
                             services: str = "yellow,green", store: str | None = None) -> DataFrame:
    """The dated run over ``[start, end)`` for the listed services; returns the report.

    ``store`` is the folder of the run's tables, so that later runs add to them; without
    it they are made anew.
    """
    return windowed_run(spark, landed_trips(spark, folder, tuple(services.split(","))), tables.payments(spark, folder),
                        start, end, run_tables(spark, store or new_run_dir(spark, "windowed-run")))


#: What a row must pass before it is staged, as (check, column), in reporting order.
ROW_CHECKS = [("not_null", "dropoff_datetime"), ("not_null", "pu_location_id"), ("not_null", "do_location_id"),
              ("not_null", "fare_amount"), ("non_negative", "trip_distance")]


def with_failed_checks(raw: DataFrame) -> DataFrame:
    """Conformed rows with ``failed_checks``, the checks each fails as ``check:column`` joined by commas."""
    source = {"pu_location_id": "PULocationID", "do_location_id": "DOLocationID"}
    failed = []
    for check, name in ROW_CHECKS:
        column = F.col(source.get(name, name))
        failed.append(F.when(column.isNull() if check == "not_null" else column < 0, F.lit(f"{check}:{name}")))
    return raw.withColumn("failed_checks", F.concat_ws(",", *failed))


def trip_quarantine_run(spark: SparkSession, folder: str) -> DataFrame:
    """Keep rows that fail a check apart, with their reasons; stage and check the others. Returns the former."""
    root = new_run_dir(spark, "quarantine")
    checked = with_failed_checks(conformed_all(spark, folder).where(in_window("pickup_datetime", *WINDOW)))
    checked.where("failed_checks != ''").select(
        "taxi_type", "pickup_datetime", "dropoff_datetime", F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"), "fare_amount", "trip_distance", "total_amount", "extracted_at",
        "failed_checks").write.parquet(f"{root}/quarantined_trips")
    staging = staging_table(spark, f"{root}/stg_trips")
    staging.overwrite(staging_rows(checked.where("failed_checks = ''"), tables.payments(spark, folder), *WINDOW))
    _require_pass(qc.run_suite(staging.rows(), STAGING_CHECKS), "staging", f"{root}/staging_checks")
    return spark.read.parquet(f"{root}/quarantined_trips")


def staging_trips_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The nine declared checks of the 2019-2020 staging table."""
    return qc.write_checked(staged_window(spark, folder), new_run_dir(spark, "staging-checked"), STAGING_CHECKS)[1]


def trips_report_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The four declared checks of the March-June 2020 trips report."""
    report = report_rows(staged_window(spark, folder), "2020-03-01", "2020-07-01")
    return qc.write_checked(report, new_run_dir(spark, "report-checked"), REPORT_CHECKS)[1]


def duplicate_staging_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staging keys held by more than one conformed row in 2019-2020, before deduplication."""
    return duplicate_keys(conformed_all(spark, folder), *WINDOW)


def negative_distance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that break the non-negative distance check, for review."""
    return qc.non_negative_violations(staged_window(spark, folder), "trip_distance").select(
        *STAGING_KEY, "trip_distance", "extracted_at")
