"""Questions that span services and months: the for-hire fact, revenue trends, travel times between
zones, and how many taxis were under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.timeparts import duration_minutes
from meterline.operators.dedup import keep_one
from meterline.operators.joins import role_playing_lookup
from meterline.plans import star_schema as ss
from meterline.plans import warehouse
from meterline.workspace import new_run_dir

FHV_FACT = ["dispatching_base_num", "affiliated_base_number", "sr_flag", "pickup_location_id", "pickup_borough", "pickup_zone",
            "dropoff_location_id", "dropoff_borough", "dropoff_zone", "pickup_datetime", "dropoff_datetime", "trip_duration_minutes"]


def fhv_fact(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire trips with zones and duration; rows equal in all staged columns are one trip."""
    named = role_playing_lookup(staged.distinct(), zones, "locationid", {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id"},
                                ["borough", "zone"])
    return named.withColumn("trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")).select(*FHV_FACT)


def fhv_trip_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store the for-hire fact and return it."""
    path = f"{new_run_dir(spark, 'fhv-fact')}/fct_fhv_trips"
    fact = fhv_fact(warehouse.fhv_trip_staging(spark, folder), tables.zones(spark, folder))
    fact.write.parquet(path)
    return spark.read.schema(fact.schema).parquet(path)


def trends(mart: DataFrame) -> DataFrame:
    """Each month's revenue against the month and the year before, by zone and service with totals over either.

    A comparison looks for exactly that earlier month, so gaps are never bridged.
    """
    keys = ["pickup_zone", "service_type"]
    sums = {"revenue": F.sum("revenue_monthly_total_amount").cast("decimal(38,3)"), "trips": F.sum("total_monthly_trips")}
    measures = [total.alias(name) for name, total in sums.items()]
    month = F.col("revenue_month")
    series = mart.groupingSets([[month, *map(F.col, keys)], [month, F.col("pickup_zone")], [month, F.col("service_type")], [month]],
                               month, *keys).agg(*measures)
    months = F.year(month) * 12 + F.month(month)

    def earlier(by: int) -> F.Column:
        return F.first("revenue").over(Window.partitionBy(*keys).orderBy(months).rangeBetween(-by, -by))

    compared = series.withColumns({"previous_month_revenue": earlier(1), "previous_year_revenue": earlier(12)})

    def growth(before: str) -> F.Column:
        change = (F.col("revenue") - F.col(before)).cast("double")
        return F.when(F.col(before) != 0, change / F.abs(before).cast("double"))

    return compared.select(*keys, "revenue_month", "revenue", "trips", "previous_month_revenue", "previous_year_revenue",
                           growth("previous_month_revenue").alias("month_growth"), growth("previous_year_revenue").alias("year_growth"))


def revenue_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue trends over the monthly zone revenue mart."""
    return trends(warehouse.monthly_zone_revenue(spark, folder))


def travel_times(trips: DataFrame) -> DataFrame:
    """Trips, median and 90 % travel time in minutes from each location to each other, exact.

    Equal travel times are counted before they are shuffled or sorted.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    places = ["pickup_location_id", "dropoff_location_id"]
    timed = trips.where(" AND ".join(f"{p} IS NOT NULL" for p in places) + " AND dropoff_datetime > pickup_datetime")
    counts = timed.groupBy(*places, (micros / 60_000_000).alias("minutes")).agg(F.count("*").alias("n"))
    quantiles = F.percentile("minutes", F.array(F.lit(0.5), F.lit(0.9)), F.col("n"))
    return counts.groupBy(*places).agg(F.sum("n").alias("trips"), quantiles.alias("q")).select(
        *places, "trips", F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes"))


def zone_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Travel times over the trips of all three services."""
    columns = ["pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime"]
    # Names and descriptions of trips aren't needed, so neither lookup is read.
    metered = ss.dedup_trips(warehouse.trips_unioned(spark, folder)).select(*columns)
    return travel_times(metered.unionByName(warehouse.fhv_trip_staging(spark, folder).distinct().select(*columns)))


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Most trips under way at one moment of each day, and when, per ``service_type``.

    A trip is cut at midnight, so each day is counted by itself: no running total has to
    pass from one day, or one task, to the next.
    """
    under_way = trips.where("dropoff_datetime > pickup_datetime")
    last = F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    by_day = under_way.withColumn("day", F.explode(F.sequence(F.to_date("pickup_datetime"), last)))
    midnight = F.col("day").cast("timestamp_ntz")
    begins = F.struct(F.greatest("pickup_datetime", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))
    changes = by_day.select("service_type", "day", F.inline(F.array(begins, ends))).where(F.to_date("at") == F.col("day"))
    net = changes.groupBy("service_type", "day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("service_type", "day").orderBy("at"))
    peaks = keep_one(net.withColumn("peak_trips", running), ["service_type", "day"], [F.desc("peak_trips"), F.asc("at")])
    return peaks.select("service_type", "day", "peak_trips", F.col("at").alias("peak_at"))


def peak_trips_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Daily peaks of simultaneous yellow and of green trips."""
    return daily_peaks(ss.dedup_trips(warehouse.trips_unioned(spark, folder)))
