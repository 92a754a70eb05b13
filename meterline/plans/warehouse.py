"""Jobs of the trip warehouse: the star schema, its marts, questions and checks.

Every job takes the session and the folder holding the landed tables, and
returns a DataFrame.  Jobs that the warehouse keeps as tables write them below
a fresh run folder in the cluster's shared checkpoint location and return the
table as read back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.keys import surrogate_key
from meterline.functions.sql_macros import register_trip_macros
from meterline.operators import quality as qc
from meterline.operators.dedup import top_k
from meterline.operators.storage import PartitionedTable
from meterline.plans import star_schema as ss
from meterline.schemas import FACT_TRIPS, struct
from meterline.workspace import materialize, new_run_dir

SERVICES = ["Green", "Yellow"]


def _raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (tables.green(spark, folder), tables.yellow(spark, folder),
            tables.zones(spark, folder), tables.payments(spark, folder))


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as one lazy plan (no tables written)."""
    return ss.build_fact(*_raw(spark, folder))


# --- the full build -------------------------------------------------------------


@dataclass
class StarSchema:
    """Tables of one build, as stored below ``root``."""

    root: str
    fact: DataFrame
    dim_zones: DataFrame
    dim_vendors: DataFrame
    monthly_zone_revenue: DataFrame
    tests: DataFrame


def fact_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The stored fact, partitioned by pickup month so incremental runs rewrite few folders."""
    return PartitionedTable(spark, path, struct(FACT_TRIPS), "pickup_month",
                            F.trunc(F.col("pickup_datetime"), "month"))


def star_schema_tests(zones_dim: DataFrame, vendors_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The thirteen declared tests of the dimensions and the fact, one row per test."""
    zones = qc.run_suite(zones_dim, [qc.Check("unique", "location_id"), qc.Check("not_null", "location_id")],
                         {"model": "dim_zones"})
    vendors = qc.run_suite(vendors_dim, [qc.Check("unique", "vendor_id"), qc.Check("not_null", "vendor_id")],
                           {"model": "dim_vendors"})
    fact_checks = [
        qc.Check("unique", "trip_id"),
        qc.Check("not_null", "trip_id"),
        qc.Check("not_null", "vendor_id"),
        qc.Check("not_null", "service_type"),
        qc.Check("not_null", "pickup_datetime"),
        qc.Check("not_null", "total_amount"),
        qc.Check("accepted_values", "service_type", values=SERVICES),
        qc.Check("relationships", "pickup_location_id", parent=zones_dim, parent_field="location_id"),
        qc.Check("relationships", "dropoff_location_id", parent=zones_dim, parent_field="location_id"),
    ]
    facts = qc.run_suite(fact, fact_checks, {"model": "fct_trips"})
    return zones.unionByName(vendors).unionByName(facts)


def revenue_mart_tests(mart: DataFrame) -> DataFrame:
    """The seven declared tests of the monthly zone revenue mart."""
    return qc.run_suite(mart, [
        qc.Check("unique_combination", columns=["pickup_zone", "revenue_month", "service_type"]),
        qc.Check("not_null", "pickup_zone"),
        qc.Check("not_null", "revenue_month"),
        qc.Check("not_null", "service_type"),
        qc.Check("not_null", "revenue_monthly_total_amount"),
        qc.Check("not_null", "total_monthly_trips"),
        qc.Check("accepted_values", "service_type", values=SERVICES),
    ])


def build_star_schema(spark: SparkSession, green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame,
                      payments: DataFrame, root: str) -> StarSchema:
    """Full build: staging views, stored union and deduplicated trips, dimensions,
    the contract-checked fact, the revenue mart, and the declared tests.

    Storing the deduplicated trips cuts the lineage before the fact, so a lost
    executor recomputes from stored files rather than from the raw landings.
    """
    stg_green = ss.stg_green_trips(green_raw)
    stg_yellow = ss.stg_yellow_trips(yellow_raw)
    stg_green.createOrReplaceTempView("stg_green_trips")
    stg_yellow.createOrReplaceTempView("stg_yellow_trips")

    ss.trips_unioned(stg_green, stg_yellow).write.mode("overwrite").parquet(f"{root}/int_trips_unioned", compression="zstd")
    unioned = spark.read.parquet(f"{root}/int_trips_unioned")
    ss.trips_deduplicated(unioned, payments).write.mode("overwrite").parquet(f"{root}/int_trips", compression="zstd")
    trips = spark.read.parquet(f"{root}/int_trips")

    ss.dim_zones(zones).write.mode("overwrite").parquet(f"{root}/dim_zones")
    zones_dim = spark.read.parquet(f"{root}/dim_zones")

    fact = qc.enforce_contract(spark, ss.fct_trips(trips, zones_dim), struct(FACT_TRIPS))
    stored_fact = fact_table(spark, f"{root}/fct_trips")
    stored_fact.overwrite(fact)
    fact = stored_fact.rows()

    ss.dim_vendors(fact).write.mode("overwrite").parquet(f"{root}/dim_vendors")
    vendors_dim = spark.read.parquet(f"{root}/dim_vendors")
    ss.monthly_zone_revenue(fact).write.mode("overwrite").parquet(f"{root}/fct_monthly_zone_revenue")
    mart = spark.read.parquet(f"{root}/fct_monthly_zone_revenue")

    tests = star_schema_tests(zones_dim, vendors_dim, fact).unionByName(
        revenue_mart_tests(mart).withColumn("model", F.lit("fct_monthly_zone_revenue")).select(
            "model", "check_name", "column_name", "failures", "status"))
    tests.write.mode("overwrite").parquet(f"{root}/test_results")
    return StarSchema(root, fact, zones_dim, vendors_dim, mart, spark.read.parquet(f"{root}/test_results"))


def trip_star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole star schema into a fresh run folder and return the stored fact."""
    root = new_run_dir(spark, "star-schema")
    return build_star_schema(spark, *_raw(spark, folder), root=root).fact


#: Pickups that a development build keeps.
DEV_WINDOW = ("2019-01-01", "2019-02-01")


def build_environment(spark: SparkSession, folder: str, environment: str, root: str) -> DataFrame:
    """Build every trip model below ``root`` and test it: rows and failed tests per model.

    In environment ``dev`` green and yellow staging keep one month; anything else builds all.
    """
    window = DEV_WINDOW if environment == "dev" else None
    models: dict[str, DataFrame] = {}

    def build(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        models[name] = spark.read.schema(df.schema).parquet(f"{root}/{name}")
        return models[name]

    green_raw, yellow_raw, zones, payments = _raw(spark, folder)
    green = build("stg_green_trips", ss.stg_green_trips(green_raw, window))
    yellow = build("stg_yellow_trips", ss.stg_yellow_trips(yellow_raw, window))
    build("fhv_trip_staging", fhv_trip_staging(spark, folder))
    trips = build("trips_deduplicated", ss.trips_deduplicated(build("trips_unioned", ss.trips_unioned(green, yellow)), payments))
    zones_dim = build("dim_zones", ss.dim_zones(zones))
    fact = build("fct_trips", ss.fct_trips(trips, zones_dim))
    vendors_dim = build("dim_vendors", ss.dim_vendors(fact))
    mart = build("monthly_zone_revenue", ss.monthly_zone_revenue(fact))

    required = ["trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount"]
    staged = [qc.Check("not_null", "vendor_id"), qc.Check("not_null", "pickup_datetime")]
    suites = [
        star_schema_tests(zones_dim, vendors_dim, fact),
        revenue_mart_tests(mart).withColumn("model", F.lit("monthly_zone_revenue")),
        qc.run_suite(green, staged, {"model": "stg_green_trips"}),
        qc.run_suite(yellow, staged, {"model": "stg_yellow_trips"}),
        qc.run_suite(trips, [qc.Check("unique", "trip_id"), *(qc.Check("not_null", c) for c in required),
                             qc.Check("accepted_values", "service_type", values=SERVICES)], {"model": "trips_deduplicated"}),
    ]
    found = [suite.select("model", F.lit(0).alias("rows"), (F.col("failures") > 0).cast("int").alias("failed")) for suite in suites]
    found += [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("model"), "rows", F.lit(0).alias("failed"))
              for name, df in models.items()]
    return reduce(DataFrame.unionByName, found).groupBy(F.lit(environment).alias("environment"), "model").agg(
        F.sum("rows").alias("row_count"), F.sum("failed").alias("failed_tests"))


def full_and_dev_build(spark: SparkSession, folder: str) -> DataFrame:
    """Every model built and tested in full and as a one-month development sample."""
    root = new_run_dir(spark, "environments")
    return build_environment(spark, folder, "prod", f"{root}/prod").unionByName(
        build_environment(spark, folder, "dev", f"{root}/dev"))


# --- models one at a time ----------------------------------------------------


def stg_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green trips of every landing."""
    return ss.stg_green_trips(tables.green(spark, folder))


def stg_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Staged yellow trips of every landing."""
    return ss.stg_yellow_trips(tables.yellow(spark, folder))


def fhv_trip_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staged for-hire trips of every landing."""
    return ss.stg_fhv_trips(tables.fhv(spark, folder))


def trips_unioned(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green and yellow trips in one table, tagged by service."""
    return ss.trips_unioned(stg_green_trips(spark, folder), stg_yellow_trips(spark, folder))


def trips_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trip key with its trip_id and payment description."""
    return ss.trips_deduplicated(trips_unioned(spark, folder), tables.payments(spark, folder))


def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone dimension, refused if its id is not unique and present."""
    dim = ss.dim_zones(tables.zones(spark, folder))
    return _checked_key(dim, "location_id")


def dim_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor dimension of the fact, refused if its id is not unique and present."""
    return _checked_key(ss.dim_vendors(fact_trips(spark, folder)), "vendor_id")


def _checked_key(dim: DataFrame, key: str) -> DataFrame:
    """``dim`` with a guard that fails the job if ``key`` is NULL or repeats.

    The guard is a window count over the key, evaluated with the rows, so the
    check needs no separate pass.
    """
    counted = dim.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    guard = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"{key} is NULL"))).when(
        F.col("__n") > 1, F.raise_error(F.lit(f"{key} repeats")))
    return counted.where(guard.isNull()).drop("__n")


def monthly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly zone revenue mart as a table and return it."""
    root = new_run_dir(spark, "zone-revenue")
    ss.monthly_zone_revenue(fact_trips(spark, folder)).write.mode("overwrite").parquet(
        f"{root}/fct_monthly_zone_revenue")
    return spark.read.parquet(f"{root}/fct_monthly_zone_revenue")


def zone_revenue_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart as a lazy plan, for questions asked of it."""
    return ss.monthly_zone_revenue(fact_trips(spark, folder))


# --- questions of the mart -------------------------------------------------------


def best_zone_for(mart: DataFrame, service: str, year: int, k: int = 1) -> DataFrame:
    """The ``k`` pickup zones with the highest revenue for a service and year."""
    lo, hi = f"{year}-01-01", f"{year + 1}-01-01"
    yearly = (mart.where((F.col("service_type") == service)
                         & (F.col("revenue_month") >= F.lit(lo).cast("date"))
                         & (F.col("revenue_month") < F.lit(hi).cast("date")))
              .groupBy("pickup_zone")
              .agg(F.sum("revenue_monthly_total_amount").cast("decimal(38,3)").alias("revenue")))
    return top_k(yearly, [F.col("revenue").desc_nulls_last(), F.col("pickup_zone").asc_nulls_last()], k)


def best_zone_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """The pickup zone with the highest green revenue in 2019, from the monthly mart."""
    return best_zone_for(zone_revenue_mart(spark, folder), "Green", 2019, 1)


def trips_in_month_for(mart: DataFrame, service: str, year: int, month: int) -> DataFrame:
    """Sum of monthly trip counts of one service and month; NULL when there is none."""
    first = f"{year:04d}-{month:02d}-01"
    return mart.where((F.col("service_type") == service) & (F.col("revenue_month") == F.lit(first).cast("date"))
                      ).agg(F.sum("total_monthly_trips").cast("bigint").alias("trips"))


def trips_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips of October 2019, summed from the monthly mart."""
    return trips_in_month_for(zone_revenue_mart(spark, folder), "Green", 2019, 10)


def fhv_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the staged for-hire trips."""
    return fhv_trip_staging(spark, folder).agg(F.count(F.lit(1)).alias("records"))


# --- checks --------------------------------------------------------------------


def star_schema_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen declared tests of the zone and vendor dimensions and the fact."""
    fact = materialize(spark, fact_trips(spark, folder))
    zones_dim = ss.dim_zones(tables.zones(spark, folder))
    return star_schema_tests(zones_dim, ss.dim_vendors(fact), fact)


def revenue_mart_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The seven declared tests of the monthly zone revenue mart."""
    return revenue_mart_tests(materialize(spark, zone_revenue_mart(spark, folder)))


def lookup_seed_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Declared checks of the two lookups, read with their declared types."""
    zones = tables.zones(spark, folder).select(
        F.col("locationid").cast("bigint").alias("locationid"), "borough", "zone", "service_zone")
    payments = tables.payments(spark, folder).select(
        F.col("payment_type").cast("bigint").alias("payment_type"), F.col("description").cast("string"))
    z = qc.run_suite(zones, [qc.Check("not_null", "locationid"), qc.Check("unique", "locationid")],
                     {"table_name": "taxi_zones"})
    p = qc.run_suite(payments, [qc.Check("not_null", "payment_type"), qc.Check("unique", "payment_type"),
                                qc.Check("not_null", "description")], {"table_name": "payment_types"})
    return z.unionByName(p)


def fct_trips_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatches between the built fact's schema and its 27-column declaration."""
    return qc.contract_mismatches(spark, fact_trips(spark, folder), struct(FACT_TRIPS))


def orphan_zone_references(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips whose pickup or dropoff id has no zone, one row per (trip, role)."""
    fact = materialize(spark, fact_trips(spark, folder))
    zones_dim = ss.dim_zones(tables.zones(spark, folder))
    parts = []
    for role in ["pickup", "dropoff"]:
        col = f"{role}_location_id"
        bad = qc.relationship_violations(fact.select("trip_id", col), col, zones_dim, "location_id")
        parts.append(bad.select("trip_id", F.lit(role).alias("role"), F.col(col).alias("location_id")))
    return parts[0].unionByName(parts[1])


def source_freshness_status(spark: SparkSession, folder: str) -> DataFrame:
    """Freshness of the three raw sources as of 2021-01-03."""
    return source_freshness(spark, folder, "2021-01-03 00:00:00")


def source_freshness(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """Freshness of the three raw sources as of ``as_of``, against 24- and 48-hour limits."""
    return qc.freshness(
        {"green_trips": tables.green(spark, folder), "yellow_trips": tables.yellow(spark, folder),
         "fhv_trips": tables.fhv(spark, folder)},
        {"green_trips": "lpep_pickup_datetime", "yellow_trips": "tpep_pickup_datetime",
         "fhv_trips": "pickup_datetime"},
        as_of,
    )


# --- profiles -------------------------------------------------------------------


def trip_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """How many unioned rows share each trip_id, and how many distinct dropoffs they have."""
    unioned = trips_unioned(spark, folder)
    return (unioned.select(surrogate_key(unioned, ss.TRIP_KEY).alias("trip_id"), "dropoff_datetime")
            .groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("dropoff_datetime").alias("distinct_dropoffs")))


def trip_duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Fact trips per service and whole-minute duration."""
    return fact_trips(spark, folder).groupBy("service_type", "trip_duration_minutes").agg(
        F.count(F.lit(1)).alias("trips"))


def sql_macro_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and summed duration per vendor, through the registered SQL functions."""
    register_trip_macros(spark)
    trips_unioned(spark, folder).createOrReplaceTempView("trips_unioned")
    return spark.sql("""
        SELECT vendor_id,
               get_vendor_data(vendor_id) AS vendor_name,
               count(*) AS trips,
               CAST(sum(get_trip_duration_minutes(pickup_datetime, dropoff_datetime)) AS BIGINT)
                 AS total_duration_minutes
        FROM trips_unioned
        GROUP BY vendor_id
    """)

