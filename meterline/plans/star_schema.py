"""The trip star schema: staging -> union -> deduplication -> fact -> marts.

Every model is a function from DataFrames to a DataFrame; composed, they form
one lazy plan that shuffles once for the deduplication and once per
aggregate, and broadcasts the size-checked lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.codes import vendor_name, whole_number
from meterline.functions.keys import surrogate_key
from meterline.functions.timeparts import duration_minutes, in_window, month_start
from meterline.operators.dedup import keep_one
from meterline.operators.joins import left_lookup, role_playing_lookup
from meterline.schemas import FACT_TRIPS, MONEY, names

UNIONED_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "service_type",
]

DEDUP_COLUMNS = [
    "trip_id", "vendor_id", "service_type", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance",
    "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
]

TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]

FACT_COLUMNS = names(FACT_TRIPS)

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount"]


def _dev_window(df: DataFrame, ts: str, window: tuple[str, str] | None) -> DataFrame:
    return df if window is None else df.where(in_window(ts, *window))


def stg_green_trips(raw: DataFrame, window: tuple[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged green trips: rows with a vendor, 19 renamed and cast columns.

    Vendor and locations are read strictly (bad text fails the job); rate code,
    trip type and payment type safely.  ``window`` optionally limits pickups to
    a development sample ``[start, end)``; ``keep`` carries raw columns through
    unchanged after the staged ones.
    """
    src = _dev_window(raw.where(F.col("VendorID").isNotNull()), "lpep_pickup_datetime", window)
    return src.select(
        whole_number("VendorID", strict=True).alias("vendor_id"),
        whole_number("RatecodeID").alias("rate_code_id"),
        whole_number("PULocationID", strict=True).alias("pickup_location_id"),
        whole_number("DOLocationID", strict=True).alias("dropoff_location_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        whole_number("trip_type").alias("trip_type"),
        *[F.col(c).cast(MONEY).alias(c) for c in MONEY_COLUMNS],
        whole_number("payment_type").alias("payment_type"),
        *keep,
    )


def stg_yellow_trips(raw: DataFrame, window: tuple[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged yellow trips: rows with a vendor, 17 renamed and strictly cast columns."""
    src = _dev_window(raw.where(F.col("VendorID").isNotNull()), "tpep_pickup_datetime", window)
    return src.select(
        whole_number("VendorID", strict=True).alias("vendor_id"),
        whole_number("RatecodeID", strict=True).alias("rate_code_id"),
        whole_number("PULocationID", strict=True).alias("pickup_location_id"),
        whole_number("DOLocationID", strict=True).alias("dropoff_location_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast(MONEY).alias("trip_distance"),
        *[F.col(c).cast(MONEY).alias(c) for c in MONEY_COLUMNS if c != "ehail_fee"],
        F.col("payment_type").cast("int").alias("payment_type"),
        *keep,
    )


def stg_fhv_trips(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips: rows with a dispatching base, seven renamed columns."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        "dispatching_base_num",
        F.col("pulocationid").cast("int").alias("pickup_location_id"),
        F.col("dolocationid").cast("int").alias("dropoff_location_id"),
        "pickup_datetime",
        "dropoff_datetime",
        "sr_flag",
        "affiliated_base_number",
    )


def trips_unioned(green_staged: DataFrame, yellow_staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Green and yellow staged trips in one table, tagged by service (union all, by name)."""
    g = green_staged.withColumn("service_type", F.lit("Green"))
    y = yellow_staged.withColumns({
        "trip_type": F.lit(1).cast("int"),
        "ehail_fee": F.lit(0).cast(MONEY),
        "service_type": F.lit("Yellow"),
    })
    cols = UNIONED_COLUMNS + list(keep)
    return g.select(*cols).unionByName(y.select(*cols))


def winner_order(first_by: tuple[str, ...] = ()) -> list[Column]:
    """What decides which copy of a trip is kept; the first one wins."""
    tie_breakers = [c for c in DEDUP_COLUMNS[:-1] if c not in TRIP_KEY + ["trip_id", "dropoff_datetime"]]
    return [F.col(c).asc_nulls_last() for c in [*first_by, "dropoff_datetime", *tie_breakers]]


def dedup_trips(unioned: DataFrame, first_by: tuple[str, ...] = (), keep: tuple[str, ...] = (),
                within: tuple[str, ...] = ()) -> DataFrame:
    """One row per trip key (vendor, pickup second, pickup location, service), NULLs equal.

    The row that sorts first wins: by ``first_by`` columns if given, then the
    earliest dropoff (NULL last), then the remaining columns in output order,
    NULLs last.  A NULL payment code becomes 0.  ``keep`` carries extra
    columns of the chosen row through; ``within`` columns are part of the key.
    """
    keyed = unioned.select(
        *[c for c in DEDUP_COLUMNS[1:-2]],
        F.coalesce(F.col("payment_type"), F.lit(0)).alias("payment_type"),
        *dict.fromkeys(list(first_by) + list(keep) + list(within)),
    )
    return keep_one(keyed, TRIP_KEY + list(within), winner_order(first_by))


def name_trips(trips: DataFrame, payments: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated trips with their trip_id and payment description, in output order, then ``keep``.

    The id is hashed after the deduplication shuffle: only surviving rows pay
    for it, and it is never shuffled.
    """
    one = trips.withColumn("trip_id", surrogate_key(trips, TRIP_KEY))
    named = left_lookup(one, payments, F.col("payment_type"), "payment_type",
                        {"description": "payment_type_description"})
    return named.select(
        *DEDUP_COLUMNS[:-1],
        F.coalesce(F.col("payment_type_description"), F.lit("Unknown")).alias("payment_type_description"),
        *keep,
    )


def trips_deduplicated(unioned: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per (vendor, pickup second, pickup location, service) with its trip_id.

    The earliest dropoff wins (NULL last), then the row smallest in the other
    columns in output order.  A NULL payment code becomes 0 and is named from
    the payment lookup, else 'Unknown'.
    """
    return name_trips(dedup_trips(unioned), payments)


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: the lookup with ``locationid`` renamed."""
    return zones.select(F.col("locationid").alias("location_id"), "borough", "zone", "service_zone")


def fct_trips(trips: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """The trip fact: deduplicated trips with both ends' borough and zone, and duration."""
    joined = role_playing_lookup(
        trips, zones_dim, "location_id",
        {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
        ["borough", "zone"],
    )
    return joined.withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    ).select(*FACT_COLUMNS)


def dim_vendors(fact: DataFrame) -> DataFrame:
    """Vendors that occur in the fact, with their names."""
    return fact.select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Money sums, trip count and averages per pickup zone, pickup month and service.

    Unmatched pickup zones join a real zone called 'Unknown Zone' in one group.
    Decimal sums are exact; averages are the exact sum over the non-NULL count,
    as double.
    """
    sums = {
        "revenue_monthly_fare": "fare_amount",
        "revenue_monthly_extra": "extra",
        "revenue_monthly_mta_tax": "mta_tax",
        "revenue_monthly_tip_amount": "tip_amount",
        "revenue_monthly_tolls_amount": "tolls_amount",
        "revenue_monthly_ehail_fee": "ehail_fee",
        "revenue_monthly_improvement_surcharge": "improvement_surcharge",
        "revenue_monthly_total_amount": "total_amount",
    }
    return (
        fact.groupBy(
            F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
            month_start("pickup_datetime").alias("revenue_month"),
            F.col("service_type"),
        )
        .agg(
            *[F.sum(src).cast("decimal(38,3)").alias(out) for out, src in sums.items()],
            F.count("trip_id").alias("total_monthly_trips"),
            F.try_divide(F.sum("passenger_count").cast("double"), F.count("passenger_count"))
            .alias("avg_monthly_passenger_count"),
            F.try_divide(F.sum("trip_distance").cast("double"), F.count("trip_distance"))
            .alias("avg_monthly_trip_distance"),
        )
    )


def build_fact(green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """The fact as one lazy plan from raw green and yellow trips."""
    unioned = trips_unioned(stg_green_trips(green_raw), stg_yellow_trips(yellow_raw))
    return fct_trips(trips_deduplicated(unioned, payments), dim_zones(zones))
