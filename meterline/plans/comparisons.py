"""Comparisons across services, landings and loads: demand by zone, what a file's new
landing changed, and what an incrementally loaded fact lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.operators.joins import bounded_broadcast, left_lookup
from meterline.plans import increments, warehouse
from meterline.plans import star_schema as ss
from meterline.sources.landings import landed_tables


def zone_demand(metered: DataFrame, for_hire: DataFrame, zones: DataFrame) -> DataFrame:
    """Yellow, green and for-hire trips per pickup zone and month.

    ``metered`` is the union of staged green and yellow trips; a trip with several copies
    counts once, which needs only its key. For-hire trips have no key, so rows that are
    equal in all columns count once.
    """
    place = ["pickup_location_id", "pickup_datetime", "service_type"]
    trips = metered.select(*ss.TRIP_KEY).distinct().select(*place).unionByName(
        for_hire.distinct().withColumn("service_type", F.lit("For-hire")).select(*place))
    services = {"yellow_trips": "Yellow", "green_trips": "Green", "fhv_trips": "For-hire"}
    counts = trips.groupBy("pickup_location_id", F.trunc("pickup_datetime", "month").alias("pickup_month")).agg(
        *[F.count_if(F.col("service_type") == service).alias(name) for name, service in services.items()])
    named = left_lookup(counts, zones, F.col("pickup_location_id"), "locationid", {"borough": "borough", "zone": "zone"})
    return named.select("pickup_location_id", "pickup_month", "borough", "zone", *services)


def monthly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Demand of all three services per pickup zone and month."""
    return zone_demand(warehouse.trips_unioned(spark, folder), warehouse.fhv_trip_staging(spark, folder),
                       tables.zones(spark, folder))


def landing_changes(landed: DataFrame, service: str) -> DataFrame:
    """What each repeated landing of a file kept, removed and added, compared with the landing before it.

    Records are equal if all columns but the landing time are; repeats count. Only files
    that landed again are compared, and copies of a record are counted before the shuffle.
    """
    key = ["source_file", "landed_at"]
    before = F.lag("landed_at").over(Window.partitionBy("source_file").orderBy("landed_at"))
    pairs = landed.select(*key).distinct().withColumn("previous_landed_at", before).where("previous_landed_at IS NOT NULL")
    sides = pairs.select("source_file", F.col("landed_at").alias("compared_at"), "previous_landed_at", F.explode(
        F.array(F.struct("landed_at", F.lit(True).alias("is_new")),
                F.struct(F.col("previous_landed_at").alias("landed_at"), F.lit(False).alias("is_new")))).alias("side"))
    sides = bounded_broadcast(sides.select("source_file", "compared_at", "previous_landed_at", "side.*"))
    record = [c for c in landed.columns if c not in key]
    pair = ["source_file", "compared_at", "previous_landed_at"]
    counts = landed.join(sides, key).groupBy(*pair, *record).agg(
        F.count_if("is_new").alias("now"), F.count_if(~F.col("is_new")).alias("earlier"))
    kept = F.least("now", "earlier")
    amount = F.col("total_amount") if "total_amount" in record else F.lit(None).cast("double")
    return counts.groupBy(*pair).agg(
        F.sum(kept).alias("unchanged_rows"), F.sum(F.col("earlier") - kept).alias("removed_rows"),
        F.sum(F.col("now") - kept).alias("added_rows"),
        F.sum(F.when(F.col("earlier") > 0, amount * F.col("earlier"))).alias("previous_total"),
        F.sum(F.when(F.col("now") > 0, amount * F.col("now"))).alias("new_total"),
    ).select(F.lit(service).alias("service"), "source_file", F.col("compared_at").alias("landed_at"), "previous_landed_at",
             "unchanged_rows", "removed_rows", "added_rows", "previous_total", "new_total")


def relanded_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What every repeated landing of a yellow, green or for-hire file changed."""
    return reduce(DataFrame.unionByName, (landing_changes(df, s) for s, df in landed_tables(spark, folder).items()))


def fact_gaps(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Per service and pickup month: trips of the full fact that the incremental one lacks or holds with other values."""
    held = incremental.select(F.col("trip_id").alias("held_id"), F.struct(*full.columns).alias("held"))
    both = full.withColumn("trip", F.struct(*full.columns)).join(held, F.col("trip_id") == F.col("held_id"), "left")
    missing = F.col("held_id").isNull()
    return both.groupBy("service_type", F.trunc("pickup_datetime", "month").alias("pickup_month")).agg(
        F.count("*").alias("full_trips"), F.count_if(missing).alias("missing_trips"),
        F.count_if(~missing & ~F.col("trip").eqNullSafe(F.col("held"))).alias("outdated_trips"),
        F.coalesce(F.sum(F.when(missing, F.col("total_amount"))), F.lit(0)).cast("decimal(38,3)").alias("missing_amount"))


def incremental_fct_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """What the incrementally loaded fact lacks, to decide on a full refresh."""
    return fact_gaps(warehouse.fact_trips(spark, folder), increments.incremental_fct_replay(spark, folder))


LANDING = ("source_file", "landed_at")


def row_accounts(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Where the rows of each landing went: dropped without a vendor, kept as a trip, a copy of
    the kept row, or another trip that was lost to the same key.

    A copy agrees with the kept row in dropoff time, dropoff location and distance. Among
    rows that are equal throughout, one of the earliest landing counts as kept.
    """
    rows = ss.trips_unioned(ss.stg_green_trips(green_raw, keep=LANDING), ss.stg_yellow_trips(yellow_raw, keep=LANDING), keep=LANDING)
    rows = rows.withColumn("payment_type", F.coalesce("payment_type", F.lit(0)))
    trip = Window.partitionBy(*ss.TRIP_KEY).orderBy(*ss.winner_order(), "landed_at", "source_file")
    told = F.struct("dropoff_datetime", "dropoff_location_id", "trip_distance")
    judged = rows.select("service_type", *LANDING, "total_amount", F.row_number().over(trip).alias("place"),
                         told.eqNullSafe(F.first(told).over(trip)).alias("same"))
    kept, lost = F.col("place") == 1, (F.col("place") > 1) & ~F.col("same")
    staged = judged.groupBy("service_type", *LANDING).agg(
        F.count_if(kept).alias("kept_rows"), F.count_if((F.col("place") > 1) & F.col("same")).alias("copy_rows"),
        F.count_if(lost).alias("lost_rows"), F.sum(F.when(lost, F.col("total_amount"))).alias("lost_amount"))
    landed = reduce(DataFrame.unionByName, [
        raw.groupBy(*LANDING).agg(F.count("*").alias("landed_rows"), F.count_if(F.col("VendorID").isNull()).alias("no_vendor_rows"))
        .withColumn("service_type", F.lit(service)) for service, raw in (("Green", green_raw), ("Yellow", yellow_raw))])
    counts = landed.join(staged, ["service_type", *LANDING], "left").fillna(0, ["kept_rows", "copy_rows", "lost_rows"])
    return counts.select("service_type", *LANDING, "landed_rows", "no_vendor_rows", "kept_rows", "copy_rows", "lost_rows",
                         F.coalesce("lost_amount", F.lit(0)).cast("decimal(38,3)").alias("lost_amount"))


def trip_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every raw green and yellow row, per landing."""
    return row_accounts(tables.green(spark, folder), tables.yellow(spark, folder))
