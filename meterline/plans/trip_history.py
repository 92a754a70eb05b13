"""Every version of each trip with the time it was valid, as files land and land again.

A version opens when a landing brings a new trip or changes one, and ends when a later
landing changes it again. Landings that say the same, or nothing, about a trip leave its
current version as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterline import tables
from meterline.functions.timeparts import month_start
from meterline.operators.storage import PartitionedTable
from meterline.plans import star_schema as ss
from meterline.workspace import new_run_dir


def landed_versions(green_raw: DataFrame, yellow_raw: DataFrame, payments: DataFrame) -> DataFrame:
    """What each batch, all rows that landed at one time, says about its trips; ``valid_from`` is that time."""
    keep = ("landed_at",)
    rows = ss.trips_unioned(ss.stg_green_trips(green_raw, keep=keep), ss.stg_yellow_trips(yellow_raw, keep=keep), keep=keep)
    return ss.name_trips(ss.dedup_trips(rows, within=keep), payments, keep=keep).withColumnRenamed("landed_at", "valid_from")


def versions(said: DataFrame) -> DataFrame:
    """``said`` without what repeats the trip's version before it, and with ``valid_to``."""
    trip = Window.partitionBy("trip_id").orderBy("valid_from")
    values = F.struct(*[c for c in ss.DEDUP_COLUMNS if c != "trip_id"])
    first = F.row_number().over(trip) == 1
    changed = said.withColumn("changed", first | ~values.eqNullSafe(F.lag(values).over(trip))).where("changed")
    return changed.select(*ss.DEDUP_COLUMNS, "valid_from", F.lead("valid_from").over(trip).alias("valid_to"))


def history_table(spark: SparkSession, path: str, schema: StructType) -> PartitionedTable:
    """The stored history. A trip's id contains its pickup time, so all its versions lie in one month."""
    return PartitionedTable(spark, path, schema, "pickup_month", month_start("pickup_datetime"))


def load_batch(table: PartitionedTable, said: DataFrame) -> None:
    """Bring a later batch into the stored history; only the months of its trips are rewritten.

    Loading the newest batch again changes nothing.
    """
    months = table.partitions_of(said.withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))
    stored = table.read_partitions(months).select(*said.columns)
    # A batch that is loaded again says what its own versions say already.
    known = stored.select("trip_id", "valid_from")
    table.replace_partitions(versions(stored.unionByName(said.join(known, ["trip_id", "valid_from"], "left_anti"))), months)


def trip_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history after all landings, stored as a table."""
    said = landed_versions(tables.green(spark, folder), tables.yellow(spark, folder), tables.payments(spark, folder))
    history = versions(said)
    table = history_table(spark, f"{new_run_dir(spark, 'trip-history')}/trip_versions", history.schema)
    table.overwrite(history)
    return table.rows()
