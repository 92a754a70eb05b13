"""First looks at landed files: column types, and how many trips each landing adds."""

import datetime as dt

from pyspark.sql import functions as F

from meterline import tables
from meterline.plans import schedule
from meterline.plans import windowed_run as wr
from meterline.sources.csv_types import csv_types


def test_one_file_alone_suggests_another_type(spark, tmp_path):
    # Made-up files: the second has only whole numbers in n, and the third has no value there.
    (tmp_path / "a.csv").write_text("n,id,at,note,none\n1.5,7,2020-01-02 03:04:05,x,\n 2 ,+8,2020-01-02 03:04:05.25,1,\n")
    (tmp_path / "b.csv").write_text("n,id,at,note,none\n3,9,,2, \n1e3,,,2,\n")
    (tmp_path / "c.csv").write_text("n,id,at,note,none\n4,-9223372036854775808,2020-02-30 00:00:00,2,\n")
    (tmp_path / "d.csv").write_text("n,id,at,note,none\n,9223372036854775807,,,\n")
    got = {r.column_name: (r.inferred_type, r.filled_values, r.differing_files) for r in csv_types(spark, str(tmp_path)).collect()}
    assert got == {"n": ("double", 5, 1), "id": ("bigint", 5, 0), "at": ("string", 3, 1), "note": ("string", 5, 2), "none": ("string", 0, 0)}


def test_a_schedule_ends_with_the_report_of_one_run_and_resumes(spark, sf0001, tmp_path):
    runs = schedule.monthly(dt.date(2020, 3, 1), dt.date(2020, 4, 1), ("yellow",))
    assert [(r.start.month, r.end.month) for r in runs] == [(3, 4), (4, 5)]
    runs.append(schedule.Run(dt.date(2020, 3, 1), dt.date(2020, 5, 1), ("green",)))
    root = str(tmp_path)
    assert schedule.run_schedule(spark, sf0001, runs[:1], root).count() == 1
    ledger = sorted(schedule.run_schedule(spark, sf0001, runs, root).collect())
    assert [r.run_number for r in ledger] == [1, 2, 3] and all(r.rows_appended for r in ledger)
    report = wr.run_tables(spark, root).report.rows()
    assert ledger[2].report_rows == report.count() == ledger[0].report_rows + ledger[1].report_rows + report.where("taxi_type = 'green'").count()
    whole = wr.windowed_run(spark, wr.landed_trips(spark, sf0001), tables.payments(spark, sf0001), "2020-03-01", "2020-05-01",
                            wr.run_tables(spark, f"{root}/whole"))
    assert sorted(map(str, report.collect())) == sorted(map(str, whole.collect()))
