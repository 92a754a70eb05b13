"""Ad-hoc questions asked of the raw trip tables.

Dates, zones and limits are parameters.  Day and month filters are written as
timestamp ranges so they reach the Parquet scan; zone lookups are joined as
size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.codes import whole_number
from meterline.functions.timeparts import day_range, in_window
from meterline.operators.dedup import top_k, top_per_group
from meterline.operators.joins import bounded_broadcast

GREEN_PICKUP = "lpep_pickup_datetime"


def short_trips(trips: DataFrame, pickup: str, start: str, end: str, max_miles: float) -> DataFrame:
    """Trips picked up in ``[start, end)`` with distance at most ``max_miles``."""
    return trips.where(in_window(pickup, start, end) & (F.col("trip_distance") <= max_miles)).agg(
        F.count(F.lit(1)).alias("trips"))


def short_trip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips picked up in November 2019 that went at most one mile."""
    return short_trips(tables.green(spark, folder), GREEN_PICKUP, "2019-11-01 00:00:00", "2019-12-01 00:00:00", 1.0)


def longest_under(trips: DataFrame, pickup: str, cap: float, k: int) -> DataFrame:
    """The ``k`` longest trips under ``cap`` miles; ties go to the earlier pickup."""
    rows = trips.where(F.col("trip_distance") < cap).select(pickup, "trip_distance")
    return top_k(rows, [F.col("trip_distance").desc(), F.col(pickup).asc_nulls_last()], k)


def longest_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup time and distance of the three longest green trips under 100 miles."""
    return longest_under(tables.green(spark, folder), GREEN_PICKUP, 100.0, 3)


def zone_totals_on_day(trips: DataFrame, zones: DataFrame, pickup: str, day: str) -> DataFrame:
    """Summed total_amount per pickup zone name for trips picked up on ``day``.

    Trips join zones on the trimmed whole-number pickup id; unmatched trips drop out.
    """
    day_trips = trips.where(day_range(day, day, pickup)).select(
        whole_number("PULocationID").alias("__loc"), "total_amount")
    z = bounded_broadcast(zones.select("locationid", "zone"))
    return (day_trips.join(z, day_trips["__loc"] == z["locationid"], "inner")
            .groupBy("zone").agg(F.sum("total_amount").alias("total_amount")))


def top_pickup_zone_on_day(spark: SparkSession, folder: str) -> DataFrame:
    """The pickup zone whose green trips on 2019-11-18 took the most in total."""
    totals = zone_totals_on_day(tables.green(spark, folder), tables.zones(spark, folder), GREEN_PICKUP,
                                "2019-11-18")
    return top_k(totals, [F.col("total_amount").desc_nulls_last(), F.col("zone").asc_nulls_last()], 1)


def busy_zones(trips: DataFrame, zones: DataFrame, pickup: str, day: str, threshold: float) -> DataFrame:
    """Zones whose trips on ``day`` sum to more than ``threshold``."""
    return zone_totals_on_day(trips, zones, pickup, day).where(F.col("total_amount") > threshold)


def busy_zone_days(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones whose green trips on 2019-11-18 took more than 13,000 in total."""
    return busy_zones(tables.green(spark, folder), tables.zones(spark, folder), GREEN_PICKUP, "2019-11-18", 13000.0)


def best_tip_dropoff(trips: DataFrame, zones: DataFrame, pickup: str, zone_location: int,
                     month: int) -> DataFrame:
    """Dropoff zone of the best-tipped trip from the zone of ``zone_location`` in calendar ``month`` of any year.

    The zone is named by a location id; every id sharing that exact name counts
    as the zone.  Ties go to the earlier pickup, then the smaller dropoff id.
    """
    z = zones.select("locationid", "zone")
    named = z.where(F.col("locationid") == zone_location).select(F.col("zone").alias("__name"))
    ids = bounded_broadcast(z.join(named, z["zone"] == named["__name"]).select(
        F.col("locationid").alias("__pu")))
    candidates = (trips.where(F.month(pickup) == month)
                  .select(pickup, "tip_amount",
                          whole_number("PULocationID").alias("__pu_loc"),
                          whole_number("DOLocationID").alias("__do_loc")))
    candidates = candidates.join(ids, candidates["__pu_loc"] == ids["__pu"], "left_semi")
    best = top_k(candidates, [F.col("tip_amount").desc_nulls_last(), F.col(pickup).asc_nulls_last(),
                              F.col("__do_loc").asc_nulls_last()], 1)
    dz = bounded_broadcast(z.select(F.col("locationid").alias("__do"), F.col("zone").alias("dropoff_zone")))
    return best.join(dz, best["__do_loc"] == dz["__do"], "inner").select("dropoff_zone", "tip_amount")


def largest_tip_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoff zone of the best-tipped November green trip from the zone of location 74."""
    return best_tip_dropoff(tables.green(spark, folder), tables.zones(spark, folder), GREEN_PICKUP, 74, 11)


# Distance bands: label, lower bound (exclusive), upper bound (inclusive).
DISTANCE_BANDS = [
    ("up_to_1", None, 1.0),
    ("1_to_3", 1.0, 3.0),
    ("3_to_7", 3.0, 7.0),
    ("7_to_10", 7.0, 10.0),
    ("over_10", 10.0, None),
]


def distance_bands(trips: DataFrame, pickup: str, start: str, end: str) -> DataFrame:
    """Trip counts per distance band in ``[start, end)``; every band appears, 0 when empty.

    One aggregate pass counts all bands; the counts are then unpivoted.
    """
    d = F.col("trip_distance")
    counts = []
    for label, lo, hi in DISTANCE_BANDS:
        cond = d.isNotNull()
        if lo is not None:
            cond = cond & (d > lo)
        if hi is not None:
            cond = cond & (d <= hi)
        counts.append(F.count_if(cond).alias(label))
    agg = trips.where(in_window(pickup, start, end)).agg(*counts)
    stack = ", ".join(f"'{label}', `{label}`" for label, _, _ in DISTANCE_BANDS)
    return agg.selectExpr(f"stack({len(DISTANCE_BANDS)}, {stack}) AS (band, trips)")


def distance_bucket_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Green trips of October 2019 per distance band, every band present."""
    return distance_bands(tables.green(spark, folder), GREEN_PICKUP, "2019-10-01 00:00:00", "2019-11-01 00:00:00")


def longest_per_day(trips: DataFrame, pickup: str) -> DataFrame:
    """For each pickup date, the trip with the largest distance; ties go to the earlier pickup."""
    rows = trips.where(F.col("trip_distance").isNotNull()).select(
        F.to_date(pickup).alias("pickup_date"), pickup, "trip_distance")
    return top_per_group(rows, ["pickup_date"], [F.col("trip_distance").desc(), F.col(pickup).asc()], 1)


def longest_trip_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The longest green trip of every pickup day."""
    return longest_per_day(tables.green(spark, folder), GREEN_PICKUP)


# --- yellow table scans ------------------------------------------------------------


def record_count(trips: DataFrame) -> DataFrame:
    """Rows of a table, as one ``records`` count."""
    return trips.agg(F.count(F.lit(1)).alias("records"))


def distinct_locations(trips: DataFrame, col: str = "PULocationID") -> DataFrame:
    """Exact number of distinct trimmed whole-number location ids; NULL and other text not counted."""
    return trips.select(whole_number(col).alias("loc")).agg(F.count_distinct("loc").alias("locations"))


def zero_fares(trips: DataFrame) -> DataFrame:
    """Rows whose fare is exactly zero (negative zero included)."""
    return trips.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("trips"))


def vendors_dropping_off(trips: DataFrame, dropoff: str, first: str, last: str) -> DataFrame:
    """Distinct vendor ids (trimmed whole numbers, else NULL) with a dropoff date in ``[first, last]``."""
    return trips.where(day_range(first, last, dropoff)).select(
        whole_number("VendorID").alias("vendor_id")).distinct()
