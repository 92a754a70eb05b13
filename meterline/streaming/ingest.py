"""Structured Streaming over landed monthly files.

A landing folder receives one Parquet file per landing.  The file source
tracks which files each micro-batch consumed in its checkpoint, so a
restarted stream neither repeats nor skips a landing; ``availableNow``
processes what has landed and then stops.  Files are taken oldest first by
modification time; no file is too old, since monthly files often keep the
time of their first publication.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.joins import bounded_broadcast
from meterline.operators.storage import FileSystem, PartitionedTable, months_overlapping
from meterline.plans import monthly_loads as ml
from meterline.plans import windowed_run as wr
from meterline.schemas import GREEN_CSV, YELLOW_CSV, struct

LANDED_EXTRA = ", source_file string, landed_at timestamp_ntz"
LANDED_LAYOUT = {"yellow": YELLOW_CSV + LANDED_EXTRA, "green": GREEN_CSV + LANDED_EXTRA}


#: Far beyond any file's age: the source would otherwise skip files a week older than the newest.
ANY_AGE = "100000d"


def landing_stream(spark: SparkSession, folder: str, service: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed rows of one service, read with the landed layout."""
    reader = spark.readStream.schema(struct(LANDED_LAYOUT[service])).option("latestFirst", False).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def batch_token(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other stream's batches share: the checkpoint holds the stream's own id."""
    return f"{json.loads(FileSystem(spark).read_text(f'{checkpoint}/metadata'))['id']}-{batch_id}"


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_raw_ingest(spark: SparkSession, landing_folders: dict[str, str], target_path: str,
                      checkpoint: str) -> DataFrame:
    """Append every newly landed yellow and green row, conformed, to the raw table; returns the table."""
    conformed = None
    for service, folder in landing_folders.items():
        part = wr.conform_service(landing_stream(spark, folder, service), service)
        conformed = part if conformed is None else conformed.unionByName(part)
    _run(conformed.writeStream.format("parquet").option("path", target_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.schema(struct(wr.RAW_CONFORMED)).parquet(target_path)


def stream_merge_ingest(spark: SparkSession, landing_folder: str, service: str, target_path: str,
                        checkpoint: str) -> DataFrame:
    """Fingerprint each landing as its own micro-batch and merge it insert-only into the target.

    The micro-batch names the load, so one that is replayed after a failure replaces
    what it left. Only the landing's own rows are shuffled; stored keys stay in their buckets.
    """
    target = ml.trip_target(spark, service, target_path)
    with ml.loaded_keys(target) as known:
        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            ml.merge_batch(ml.landed_batch(batch, service), target, known, batch_token(spark, checkpoint, batch_id))

        _run(landing_stream(spark, landing_folder, service, files_per_batch=1).writeStream
             .foreachBatch(merge_batch).option("checkpointLocation", checkpoint))
    return target.rows()


def stored_rows(table: PartitionedTable, months: list[dt.date]) -> DataFrame:
    """The data columns of the table's rows in these months."""
    return table.read_partitions(months).select(*table.schema.fieldNames())


def stream_report_refresh(spark: SparkSession, landing_folders: dict[str, str], payments: DataFrame,
                          store: wr.RunTables, checkpoint: str, start: str, end: str) -> DataFrame:
    """On each landing, append it to the raw table and bring staging and report of ``[start, end)`` up to date.

    The landed trips compete with the staged copies of the same trips, so earlier landings
    are not read again. The report of the touched months is computed from their staged trips,
    which costs less than telling changed groups from others. A batch replayed after a
    failure changes nothing: the raw append is keyed by the micro-batch, and a trip's latest
    copy stays the latest.
    """
    # Sized once for the whole stream rather than once per landing.
    payments = bounded_broadcast(payments.select(F.col("payment_type").cast("int").alias("payment_type"),
                                                 F.col("description").cast("string")))
    window_months = set(months_overlapping(start, end))
    # A landing has few months, so each month is written by several tasks.
    store = wr.RunTables(*[replace(t, spread_by="pickup_datetime") for t in (store.raw, store.staging, store.report)])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # A landed file may be read by a single task, so it is read once; the stored rows are in several files.
        load = batch_token(spark, checkpoint, batch_id)
        store.raw.append(batch, load)
        appended = store.raw.rows_of_load(load)
        touched = sorted(m for (m,) in appended.select("pickup_month").distinct().collect() if m in window_months)
        if not touched:
            return
        landed = wr.with_payment_names(wr.complete_trips(appended, start, end), payments, payments_sized=True)
        staged = wr.latest_copies(stored_rows(store.staging, touched).unionByName(landed))
        store.staging.replace_partitions(staged, touched)
        report = wr.report_rows(stored_rows(store.staging, touched), start, end)
        store.report.replace_partitions(report, touched)

    conformed = None
    for service, folder in landing_folders.items():
        part = wr.conform_service(landing_stream(spark, folder, service, files_per_batch=1), service)
        conformed = part if conformed is None else conformed.unionByName(part)
    _run(conformed.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint))
    return store.report.rows()

