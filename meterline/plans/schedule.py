"""Running the dated trip report on a schedule, with a ledger of what each run did.

The ledger decides what is left to do: a schedule that was stopped goes on with the first
run that isn't in it. A run's raw rows carry its number as their load, so a repeated run
replaces what it appended before, and it replaces its own window of staging and report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.timeparts import file_month, in_window
from meterline.operators.storage import create_if_absent
from meterline.plans import windowed_run as wr
from meterline.schemas import struct
from meterline.sources.files import by_file, month_starts
from meterline.workspace import new_run_dir

LEDGER = ("run_number int, start_date date, end_date date, services string, landings_appended bigint, rows_appended bigint, "
          "staged_rows bigint, report_rows bigint")


@dataclass(frozen=True)
class Run:
    """A dated run over ``[start, end)`` for some services."""

    start: dt.date
    end: dt.date
    services: tuple[str, ...]


def monthly(first: dt.date, last: dt.date, services: tuple[str, ...]) -> list[Run]:
    """One run for each calendar month from ``first``'s through ``last``'s."""
    starts = month_starts(first, last + dt.timedelta(days=31))
    return [Run(a, b, services) for a, b in zip(starts, starts[1:]) if a <= last]


def landed_in(landed: dict[str, DataFrame], run: Run) -> tuple[int, int]:
    """How many landings, and rows in them, a run takes in."""
    first, last = wr.month_label_range(str(run.start), str(run.end))
    landings = rows = 0
    for raw in landed.values():
        month = file_month("source_file")
        found = raw.where((month >= F.lit(first)) & (month <= F.lit(last))).groupBy("source_file", "landed_at").count()
        count = found.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
        landings, rows = landings + count[0], rows + count[1]
    return landings, rows


def run_schedule(spark: SparkSession, folder: str, runs: list[Run], root: str) -> DataFrame:
    """Make the runs that the ledger below ``root`` lacks, in order, and return the ledger."""
    store, ledger = wr.run_tables(spark, root), f"{root}/runs"
    done = {r.run_number for r in create_if_absent(spark, ledger, struct(LEDGER)).select("run_number").collect()}
    pending = [(number, run) for number, run in enumerate(runs, 1) if number not in done]
    services = tuple(sorted({s for _, run in pending for s in run.services}))
    by_service = {s: by_file(raw) for s, raw in wr.landed_trips(spark, folder, services).items()}
    for number, run in pending:
        landed = {s: by_service[s] for s in run.services}
        start, end = str(run.start), str(run.end)
        wr.windowed_run(spark, landed, tables.payments(spark, folder), start, end, store, load=f"run-{number:06d}")
        staged, reported = (t.rows().where(in_window("pickup_datetime", start, end)).count() for t in (store.staging, store.report))
        row = (number, run.start, run.end, ",".join(run.services), *landed_in(landed, run), staged, reported)
        spark.createDataFrame([row], struct(LEDGER)).coalesce(1).write.mode("append").parquet(ledger)
    return create_if_absent(spark, ledger, struct(LEDGER))


def scheduled_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The yellow report month by month over 2019-2020, then one run that adds the green trips of both years."""
    runs = monthly(dt.date(2019, 1, 1), dt.date(2020, 12, 1), ("yellow",))
    runs.append(Run(dt.date(2019, 1, 1), dt.date(2021, 1, 1), ("green",)))
    return run_schedule(spark, folder, runs, new_run_dir(spark, "scheduled-runs"))
