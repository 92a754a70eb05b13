import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline import tables
from meterline.functions.timeparts import ntz_literal
from meterline.plans import windowed_run as wr
from meterline.streaming import ingest


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def _land(spark, raw, folder):
    """One Parquet file per landing, modification times in landing order."""
    os.makedirs(folder, exist_ok=True)
    landings = raw.select("landed_at", "source_file").distinct().orderBy("landed_at", "source_file").collect()
    for i, landing in enumerate(landings):
        rows = raw.where((F.col("landed_at") == ntz_literal(landing.landed_at))
                         & (F.col("source_file") == landing.source_file)).toArrow()
        path = os.path.join(folder, f"{i:04d}.parquet")
        pq.write_table(rows, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return len(landings)


def test_stream_ingest_appends_each_landing_once(spark, sf0001):
    raw = tables.green(spark, sf0001).where(F.col("source_file").rlike("2019-0[1-3]"))
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    _land(spark, raw, f"{root}/green")
    out = ingest.stream_raw_ingest(spark, {"green": f"{root}/green"}, f"{root}/raw", f"{root}/cp")
    assert out.count() == raw.count()
    out = ingest.stream_raw_ingest(spark, {"green": f"{root}/green"}, f"{root}/raw", f"{root}/cp")
    assert _sorted(out) == _sorted(wr.conform_landings({"green": raw}))


def test_stream_takes_files_that_are_months_older_than_the_last(spark, sf0001):
    raw = tables.green(spark, sf0001).where(F.col("source_file").rlike("2019-0[1-2]"))
    root = tempfile.mkdtemp(prefix="old-", dir="/tmp")
    for name, age in (("2019-02", 0), ("2019-01", 90 * 86_400)):
        os.makedirs(f"{root}/green", exist_ok=True)
        path = f"{root}/green/{name}.parquet"
        pq.write_table(raw.where(F.col("source_file").contains(name)).toArrow(), path)
        os.utime(path, (1_700_000_000 - age,) * 2)
        out = ingest.stream_raw_ingest(spark, {"green": f"{root}/green"}, f"{root}/raw", f"{root}/cp")
    assert out.count() == raw.count()
