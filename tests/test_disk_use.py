"""What stored steps and tables leave on disk."""

import glob
import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterline.llm.storage import DROP_SHUFFLES, stored
from meterline.operators.storage import PartitionedTable
from meterline.schemas import struct


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in glob.glob(f"{folder}/**/shuffle_*.data", recursive=True)}


def test_a_stored_step_keeps_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(DROP_SHUFFLES)
    kept = stored(spark.range(10_000).groupBy((F.col("id") % 5000).alias("k")).agg(F.sum("id").alias("s")), "sums")
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert kept.count() == 5000 and spark.conf.get(DROP_SHUFFLES) == setting


def test_partitioned_tables_are_written_with_zstd(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "t"), struct("id long"), "part", F.col("id") % 2, "long")
    table.overwrite(spark.range(100))
    files = glob.glob(os.path.join(table.path, "part=*", "*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files)
    assert table.rows().count() == 100
