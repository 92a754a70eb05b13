"""Tables clustered by several columns: same rows, and filters on any of them skip row groups."""

import glob
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from meterline.operators.clustering import files_to_read, write_interleaved


def groups_read(path: str, column: str, value: int) -> tuple[int, int]:
    """Row groups whose range of ``column`` holds ``value``, and all row groups."""
    found = []
    for file in glob.glob(f"{path}/*.parquet"):
        with pq.ParquetFile(file) as opened:
            at = opened.schema_arrow.get_field_index(column)
            found += [opened.metadata.row_group(i).column(at).statistics for i in range(opened.num_row_groups)]
    return sum(s.has_min_max and s.min <= value <= s.max for s in found), len(found)


@pytest.fixture(scope="module")
def trips(spark):
    rng = random.Random(1)
    rows = [(rng.choice((None, *range(40))), rng.choice((1, 1, 1, 2, 4)), i) for i in range(20_000)]
    return spark.createDataFrame(rows, "zone int, vendor int, n int")


def test_filters_on_either_column_skip_row_groups(trips):
    path = tempfile.mkdtemp(prefix="clustered-", dir="/tmp") + "/t"
    stored = write_interleaved(trips, path, ["zone", "vendor"], rows_per_file=500)
    assert sorted(stored.collect(), key=str) == sorted(trips.collect(), key=str)
    for column, value in (("zone", 7), ("zone", 33), ("vendor", 4)):
        read, total = groups_read(path, column, value)
        assert total >= 40 and read <= total / 2
        row = files_to_read(stored, column).where(f"value = {value}").first()
        assert (row.files_read, row.files) == (read, total) and row.n_rows == trips.where(f"{column} = {value}").count()


def test_an_empty_table_and_a_column_of_nulls(spark):
    root = tempfile.mkdtemp(prefix="clustered-", dir="/tmp")
    assert write_interleaved(spark.createDataFrame([], "a int, b int"), f"{root}/none", ["a", "b"]).count() == 0
    stored = write_interleaved(spark.createDataFrame([(None, 1), (None, 1), (None, None)], "a int, b int"), f"{root}/nulls", ["a", "b"])
    assert stored.count() == 3 and files_to_read(stored, "a").count() == 0
