import datetime as dt

from meterline.plans import warehouse
from meterline.plans.comparisons import landing_changes

T = dt.datetime


def test_a_new_landing_is_compared_record_by_record(spark):
    # Made-up records: "a" comes twice, then once; "b" stays; "c" is corrected; the other file lands once.
    first, second = T(2020, 2, 1), T(2020, 3, 1)
    rows = [("a", 1.0, "x.csv", first), ("a", 1.0, "x.csv", first), (None, 2.0, "x.csv", first), ("c", 3.0, "x.csv", first),
            ("a", 1.0, "x.csv", second), (None, 2.0, "x.csv", second), ("c", 4.0, "x.csv", second), ("a", 9.0, "y.csv", first)]
    landed = spark.createDataFrame(rows, "k string, total_amount double, source_file string, landed_at timestamp_ntz")
    assert [tuple(r) for r in landing_changes(landed, "yellow").collect()] == [
        ("yellow", "x.csv", second, first, 2, 2, 1, 7.0, 7.0)]


def test_a_development_build_keeps_one_month_of_metered_trips(spark, sf0001):
    built = {(r.environment, r.model): r for r in warehouse.full_and_dev_build(spark, sf0001).collect()}
    assert len(built) == 18
    assert 0 < built["dev", "stg_yellow_trips"].row_count < built["prod", "stg_yellow_trips"].row_count
    assert built["dev", "fhv_trip_staging"].row_count == built["prod", "fhv_trip_staging"].row_count
    failing = warehouse.star_schema_quality_suite(spark, sf0001).where("model = 'fct_trips' AND failures > 0").count()
    assert built["prod", "fct_trips"].failed_tests == failing
