"""Checks counted while a table is written, and report upkeep by changed groups."""

import tempfile

import pytest

from meterline.operators import quality as qc

CHECKS = [
    qc.Check("not_null", "a"), qc.Check("positive", "n"), qc.Check("non_negative", "n"), qc.Check("unique", "a"),
    qc.Check("accepted_values", "a", values=["x", "y"]), qc.Check("row_count_positive"),
]
ROWS = [("x", 1), ("x", 0), (None, -1), ("z", None), ("y", 5)]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_counts_equal_those_of_a_scan(spark, rows):
    df = spark.createDataFrame(rows, "a string, n int").repartition(3)
    parent = spark.createDataFrame([("x",), ("y",)], "k string")
    checks = [*CHECKS, qc.Check("relationships", "a", parent=parent, parent_field="k")]
    table, results = qc.write_checked(df, tempfile.mkdtemp(prefix="checked-", dir="/tmp") + "/t", checks, {"model": "m"})
    assert sorted(table.collect(), key=str) == sorted(df.collect(), key=str)
    assert sorted(results.collect(), key=str) == sorted(qc.run_suite(df, checks, {"model": "m"}).collect(), key=str)
    assert results.count() == len(checks)
