"""A landed file of one row group is read by one task; the work on its rows must still reach all tasks."""

import glob
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline import tables
from meterline.plans import windowed_run as wr
from meterline.streaming import ingest


@pytest.fixture
def small_tasks(spark):
    """Lets a few kilobytes of rows go to several tasks, as megabytes do otherwise."""
    name = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(name, "1k")
    yield
    spark.conf.unset(name)


def _landed_file(spark, folder, service):
    raw = {"yellow": tables.yellow, "green": tables.green}[service](spark, folder)
    root = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    rows = raw.where(F.col("source_file").contains("2019-02")).toArrow()
    pq.write_table(rows, f"{root}/landing.parquet")
    assert pq.ParquetFile(f"{root}/landing.parquet").num_row_groups == 1
    return root, len(rows)


def test_a_merged_landing_is_written_by_several_tasks(spark, sf0001, small_tasks):
    landing, n = _landed_file(spark, sf0001, "yellow")
    root = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    assert ingest.stream_merge_ingest(spark, landing, "yellow", f"{root}/t", f"{root}/cp").count() == n
    assert len(glob.glob(f"{root}/t_staging/*.parquet")) > 1
    assert len(glob.glob(f"{root}/t/file_month=2019-02-01/load=*/*.parquet")) > 1


def test_a_refreshed_month_is_written_by_several_tasks(spark, sf0001, small_tasks):
    landing, n = _landed_file(spark, sf0001, "green")
    store = wr.run_tables(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))
    checkpoint = tempfile.mkdtemp(prefix="refresh-checkpoint-", dir="/tmp")
    ingest.stream_report_refresh(spark, {"green": landing}, tables.payments(spark, sf0001), store, checkpoint, *wr.WINDOW)
    assert store.raw.rows().count() == n
    for table in (store.raw, store.staging, store.report):
        assert len(glob.glob(f"{table.path}/pickup_month=2019-02-01/**/*.parquet", recursive=True)) > 1
