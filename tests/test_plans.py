"""The physical plans do what the jobs rely on at scale."""

from meterline import tables
from meterline.plans import layouts, questions, star_schema as ss


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_uses_a_partial_group_limit(spark, sf0001):
    unioned = ss.trips_unioned(ss.stg_green_trips(tables.green(spark, sf0001)),
                               ss.stg_yellow_trips(tables.yellow(spark, sf0001)))
    plan = _plan(ss.trips_deduplicated(unioned, tables.payments(spark, sf0001)))
    assert "WindowGroupLimit" in plan


def test_lookups_are_broadcast_and_no_python_runs(spark, sf0001):
    fact = ss.build_fact(tables.green(spark, sf0001), tables.yellow(spark, sf0001), tables.zones(spark, sf0001),
                         tables.payments(spark, sf0001))
    plan = _plan(ss.monthly_zone_revenue(fact))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_day_filters_reach_the_scan(spark, sf0001):
    plan = _plan(questions.zone_totals_on_day(tables.green(spark, sf0001), tables.zones(spark, sf0001),
                                              "lpep_pickup_datetime", "2019-11-18"))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_partitioned_layout_prunes_by_date(spark, sf0001, tmp_path):
    built = layouts.build_layouts(spark, sf0001, str(tmp_path))
    query = layouts.vendors_on_partitioned(built.partitioned, "2019-11-01", "2019-11-15")
    assert "PartitionFilters: [isnotnull(dropoff_date" in _plan(query)
    plain = layouts.vendors_in_date_range(spark, sf0001)
    assert sorted(map(tuple, query.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert built.managed.count() == built.external.count() == built.partitioned.count()


def test_staging_dedup_uses_a_partial_group_limit(spark, sf0001):
    from meterline.plans import windowed_run as wr

    plan = _plan(wr.staged_window(spark, sf0001))
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan


def test_trip_id_is_not_shuffled(spark, sf0001):
    unioned = ss.trips_unioned(ss.stg_green_trips(tables.green(spark, sf0001)),
                               ss.stg_yellow_trips(tables.yellow(spark, sf0001)))
    plan = ss.trips_deduplicated(unioned, tables.payments(spark, sf0001))._jdf.queryExecution().executedPlan()
    exchanges = [line for line in plan.toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("md5" not in line for line in exchanges)


def test_scans_read_only_the_columns_a_question_needs(spark, sf0001):
    plan = _plan(layouts.vendors_in_date_range(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    schema = read.split("ReadSchema: ")[1]
    assert schema.startswith("struct<VendorID:string,tpep_dropoff_datetime:timestamp_ntz>")


def test_staging_window_reaches_both_scans(spark, sf0001):
    from meterline.plans import windowed_run as wr

    scans = [line for line in _plan(wr.staged_window(spark, sf0001)).splitlines() if "FileScan" in line]
    assert any("GreaterThanOrEqual(tpep_pickup_datetime" in line for line in scans)
    assert any("GreaterThanOrEqual(lpep_pickup_datetime" in line for line in scans)
