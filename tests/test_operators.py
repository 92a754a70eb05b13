import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterline.operators import quality as qc
from meterline.operators.dedup import keep_first, keep_latest
from meterline.operators.known_keys import known_keys
from meterline.operators.storage import PartitionedTable, months_overlapping

T = dt.datetime


def _table(spark, ddl="k string, ts timestamp_ntz, v int", by_load=False):
    from pyspark.sql.types import StructType
    return PartitionedTable(spark, tempfile.mkdtemp(prefix="tbl-", dir="/tmp") + "/t", StructType.fromDDL(ddl),
                            "month", F.trunc(F.col("ts"), "month"), by_load=by_load)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_keep_first_prefers_earliest_dropoff_and_nulls_last(spark):
    df = spark.createDataFrame([("a", T(2019, 1, 1, 10, 9), 1), ("a", None, 2), ("a", T(2019, 1, 1, 10, 5), 3)],
                               "k string, d timestamp_ntz, x int")
    assert keep_first(df, ["k"], "d", ["x"]).collect()[0].x == 3


def test_keep_latest_prefers_latest_version(spark):
    df = spark.createDataFrame([("a", T(2020, 1, 1), 1), ("a", T(2020, 2, 1), 2), ("b", None, 3)],
                               "k string, e timestamp_ntz, x int")
    assert _rows(keep_latest(df, ["k"], "e", ["x"]).select("k", "x")) == [("a", 2), ("b", 3)]


def test_keep_first_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([(None, 2), (None, 1)], "k string, x int")
    assert keep_first(df, ["k"], "x", []).count() == 1


def test_months_overlapping():
    assert months_overlapping("2022-01-15", "2022-03-01") == [dt.date(2022, 1, 1), dt.date(2022, 2, 1)]
    assert months_overlapping("2022-01-15", "2022-03-01 00:00:01")[-1] == dt.date(2022, 3, 1)


def test_checks_pass_on_clean_and_fail_on_broken_input(spark):
    df = spark.createDataFrame([(1, "g", 1.0), (1, "x", -1.0), (None, None, None)], "id int, t string, d double")
    suite = qc.run_suite(df, [qc.Check("not_null", "id"), qc.Check("unique", "id"),
                              qc.Check("accepted_values", "t", values=["g"]), qc.Check("non_negative", "d"),
                              qc.Check("positive", "d"), qc.Check("row_count_positive")])
    got = {(r.check_name, r.column_name): (r.failures, r.status) for r in suite.collect()}
    assert got[("not_null", "id")] == (1, "fail")
    assert got[("unique", "id")] == (1, "fail")
    assert got[("accepted_values", "t")] == (1, "fail")
    assert got[("non_negative", "d")] == (1, "fail")
    assert got[("positive", "d")] == (1, "fail")
    assert got[("row_count_positive", None)] == (0, "pass")
    empty = spark.createDataFrame([], df.schema)
    results = {r.check_name: r.status for r in qc.run_suite(
        empty, [qc.Check("not_null", "id"), qc.Check("row_count_positive")]).collect()}
    assert results == {"not_null": "pass", "row_count_positive": "fail"}


def test_freshness_levels(spark):
    as_of = "2021-01-03 00:00:00"
    def mk(ts):
        return spark.createDataFrame([(ts,)], "t timestamp_ntz")
    out = qc.freshness({"a": mk(T(2021, 1, 2, 1)), "b": mk(T(2021, 1, 1, 23)), "c": mk(T(2020, 12, 31, 23)),
                        "d": spark.createDataFrame([], "t timestamp_ntz")},
                       {"a": "t", "b": "t", "c": "t", "d": "t"}, as_of)
    assert {r.source: r.status for r in out.collect()} == {"a": "pass", "b": "warn", "c": "error", "d": "error"}


def test_contract_mismatches(spark):
    from pyspark.sql.types import StructType
    df = spark.createDataFrame([], "A int, b string, extra int")
    declared = StructType.fromDDL("a int, b int, c string")
    got = {(r.column_name, r.problem) for r in qc.contract_mismatches(spark, df, declared).collect()}
    assert got == {("b", "type"), ("c", "missing"), ("extra", "extra")}


def test_custom_scalar_check(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert qc.custom_scalar_check(df, "not_empty", F.count(F.lit(1)) > 0, True).first().status == "pass"
    empty = spark.createDataFrame([], "x int")
    assert qc.custom_scalar_check(empty, "not_empty", F.count(F.lit(1)) > 0, True).first().status == "fail"


def test_a_repeated_load_replaces_its_own_rows(spark):
    table = _table(spark, by_load=True)
    rows = spark.createDataFrame([("a", T(2020, 1, 1), 1), ("b", None, 1)], "k string, ts timestamp_ntz, v int")
    table.append(rows.limit(1), "load-1")  # a load that was stopped
    table.append(rows, "load-1")
    assert table.rows().count() == 2
    assert [r.k for r in table.read_partitions([None]).collect()] == ["b"]
    table.append(rows)
    table.append(rows)
    assert table.rows().count() == 6 and len(table.loads()) == 3
    table.clear()
    assert table.rows().count() == 0


def test_stored_keys_stay_in_their_buckets(spark, tmp_path):
    batch = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), (None, 1)], "k string, v int")
    for session in (1, 2):
        with known_keys(spark, str(tmp_path / "keys"), "k", buckets=4) as known:
            if session == 1:
                known.add(batch.where("k = 'a'"), "one")
            lacking = known.lacking(batch, "two")
            plan = lacking._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
            scan = next(i for i, line in enumerate(plan.splitlines()) if "FileScan" in line)
            assert "Bucketed: true" in plan and plan.count("Exchange") == 1
            assert not any("Exchange" in line for line in plan.splitlines()[scan - 4:scan])
            assert _rows(lacking) == _rows(batch.where("k IS NULL OR k = 'b'"))
            known.add(batch, "two")
            assert lacking.count() == 3
