"""How many new trips each landing adds, from one small sketch per landing.

A theta sketch keeps a fixed number of hashed trips, and two sketches can be united or
subtracted. So the trips of a landing that no earlier one held are estimated from stored
sketches alone; the rows of earlier landings are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.timeparts import ntz_literal
from meterline.operators.joins import bounded_broadcast
from meterline.operators.storage import create_if_absent
from meterline.plans.monthly_loads import FINGERPRINT_FIELDS
from meterline.schemas import struct
from meterline.workspace import new_run_dir

#: Binary logarithm of the trips that a sketch keeps: at most a megabyte a landing.
SKETCH_SIZE = 17
SKETCHES = "service string, source_file string, landed_at timestamp_ntz, landed_rows bigint, trips binary"
LANDING = ["source_file", "landed_at"]


def sketched(raw: DataFrame, service: str) -> DataFrame:
    """A row with the sketch of its distinct trips for every landing of ``raw``."""
    # Missing values don't count towards a hash, so their places do.
    trip = F.xxhash64(*[part for c in FINGERPRINT_FIELDS[service] for part in (F.col(c).isNull(), F.col(c))])
    return raw.groupBy(*LANDING).agg(F.count("*").alias("landed_rows"), F.theta_sketch_agg(trip, SKETCH_SIZE).alias("trips")).select(
        F.lit(service).alias("service"), *LANDING, "landed_rows", "trips")


def sketch_new_landings(spark: SparkSession, raw: DataFrame, service: str, path: str) -> None:
    """Add the sketches of landings that the table at ``path`` lacks; only their rows are read whole."""
    known = create_if_absent(spark, path, struct(SKETCHES)).where(F.col("service") == service).select(*LANDING)
    new = raw.select(*LANDING).distinct().join(known, LANDING, "left_anti")
    first = new.agg(F.min("landed_at")).first()[0]
    if first is None:
        return
    rows = raw.where(F.col("landed_at") >= ntz_literal(first)).join(bounded_broadcast(new), LANDING, "left_semi")
    sketched(rows, service).write.mode("append").parquet(path)


def new_trips(sketches: DataFrame) -> DataFrame:
    """``service, source_file, landed_at, landed_rows, new_trips`` for each sketched landing."""
    earlier = Window.partitionBy("service").orderBy("landed_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    before = sketches.withColumn("before", F.theta_union_agg("trips", SKETCH_SIZE).over(earlier))
    first = F.row_number().over(Window.partitionBy("service").orderBy("landed_at", "source_file")) == 1
    added = F.when(F.col("first"), F.col("trips")).otherwise(F.theta_difference("trips", "before"))
    return before.withColumn("first", first).select("service", *LANDING, "landed_rows", F.theta_sketch_estimate(added).cast("double").alias("new_trips"))


def landing_new_trip_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated trips that each yellow and green landing adds to those before it."""
    path = f"{new_run_dir(spark, 'landing-sketches')}/sketches"
    for service, raw in (("yellow", tables.yellow(spark, folder)), ("green", tables.green(spark, folder))):
        sketch_new_landings(spark, raw, service, path)
    return new_trips(create_if_absent(spark, path, struct(SKETCHES)))
