import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterline.functions.codes import vendor_name, whole_number
from meterline.functions.keys import SURROGATE_NULL, double_text, row_fingerprint, surrogate_key
from meterline.functions.timeparts import duration_minutes, file_month, file_service


def test_whole_number_safe_and_strict(spark):
    df = spark.createDataFrame([("1",), (" 2",), ("2.0",), ("99",), ("x",), (None,), ("1.5",)], "v string")
    got = [r[0] for r in df.select(whole_number("v")).collect()]
    assert got == [1, 2, 2, 99, None, None, None]
    ok = spark.createDataFrame([("1",), (" 2",), ("2.0",), (None,)], "v string")
    assert [r[0] for r in ok.select(whole_number("v", strict=True)).collect()] == [1, 2, 2, None]
    with pytest.raises(Exception, match="not a whole number"):
        df.select(whole_number("v", strict=True)).collect()


def test_whole_number_as_double(spark):
    df = spark.createDataFrame([("1.0",), ("99",), ("abc",)], "v string")
    assert [r[0] for r in df.select(whole_number("v", dtype="double")).collect()] == [1.0, 99.0, None]


def test_double_text_is_shortest_plain_decimal(spark):
    df = spark.createDataFrame([(10.0,), (1e7,), (0.1,), (-1.92,), (90000.25,), (-0.0,), (0.0,), (None,)], "d double")
    got = [r[0] for r in df.select(double_text("d")).collect()]
    assert got == ["10", "10000000", "0.1", "-1.92", "90000.25", "-0", "0", None]


def test_duration_counts_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 1, 1, 10, 0, 50), dt.datetime(2019, 1, 1, 10, 1, 10)),
         (dt.datetime(2019, 1, 1, 10, 1, 10), dt.datetime(2019, 1, 1, 10, 0, 50)),
         (dt.datetime(2019, 1, 1, 10, 1, 10), dt.datetime(2019, 1, 1, 10, 1, 50)),
         (dt.datetime(2019, 1, 1, 23, 59, 59), dt.datetime(2019, 1, 2, 0, 0, 1)),
         (dt.datetime(2019, 1, 1, 23, 59, 59), None)],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(duration_minutes("a", "b")).collect()] == [1, -1, 0, 1, None]


def test_surrogate_key_marks_nulls_and_joins_with_dash(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    got = df.select(surrogate_key(df, ["a", "b"])).first()[0]
    expected = spark.sql(f"SELECT md5('1-{SURROGATE_NULL}')").first()[0]
    assert got == expected


def test_fingerprint_without_separator_collides(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3")], "a string, b string")
    plain = [r[0] for r in df.select(row_fingerprint(df, ["a", "b"])).collect()]
    separated = [r[0] for r in df.select(row_fingerprint(df, ["a", "b"], sep="|")).collect()]
    assert plain[0] == plain[1]
    assert separated[0] != separated[1]


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,)], "v int")
    assert [r[0] for r in df.select(vendor_name("v")).collect()] == [
        "Creative Mobile Technologies", "VeriFone Inc.", "Unknown/Other", None]


def test_file_name_parts(spark):
    df = spark.createDataFrame([("fhv_tripdata_2019-03.csv.gz",), ("odd.csv",)], "f string")
    rows = df.select(file_service("f"), file_month("f")).collect()
    assert rows[0][0] == "fhv" and rows[0][1] == dt.date(2019, 3, 1)
    assert rows[1][1] is None


def test_double_text_expands_small_and_large_values(spark):
    df = spark.createDataFrame([(0.0001,), (12345678.5,), (-2.5e-5,), (float("nan"),)], "d double")
    assert [r[0] for r in df.select(double_text("d")).collect()] == ["0.0001", "12345678.5", "-0.000025", "NaN"]


def test_double_text_keeps_every_digit(spark):
    df = spark.createDataFrame([(1.5e-20,), (5.684341886080802e-14,), (1.2e20,), (-3e7,), (1.23456789e8,)], "d double")
    assert [r[0] for r in df.select(double_text("d")).collect()] == [
        "0.000000000000000000015", "0.00000000000005684341886080802", "120000000000000000000", "-30000000", "123456789"]
