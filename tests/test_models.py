"""Model rules on small hand-made trips (made up for the tests, with odd values)."""

import datetime as dt

import pytest

from meterline.plans import star_schema as ss
from meterline.plans import windowed_run as wr
from meterline.schemas import GREEN_CSV, YELLOW_CSV, names

T = dt.datetime
LANDED = ", source_file string, landed_at timestamp_ntz"


def _raw(spark, layout, rows):
    cols = names(layout) + ["source_file", "landed_at"]
    base = {c: None for c in cols}
    full = []
    for r in rows:
        rec = dict(base, fare_amount=10.0, total_amount=12.0, trip_distance=1.5, passenger_count=1,
                   source_file="x_tripdata_2019-01.csv", landed_at=T(2019, 2, 1))
        rec.update(r)
        full.append(tuple(rec[c] for c in cols))
    return spark.createDataFrame(full, layout + LANDED)


@pytest.fixture()
def lookups(spark):
    zones = spark.createDataFrame(
        [(1, "A", "Alpha", "Yellow Zone"), (2, "B", "Unknown Zone", "Boro Zone")],
        "locationid bigint, borough string, zone string, service_zone string")
    payments = spark.createDataFrame([(1, "Credit card"), (2, "Cash")], "payment_type bigint, description string")
    return zones, payments


def test_unknown_zone_and_unmatched_trips_share_a_group(spark, lookups):
    zones, payments = lookups
    green = _raw(spark, GREEN_CSV, [
        {"VendorID": "1", "lpep_pickup_datetime": T(2019, 1, 3, 8), "PULocationID": "2", "DOLocationID": "1"},
        {"VendorID": "1", "lpep_pickup_datetime": T(2019, 1, 4, 8), "PULocationID": "99", "DOLocationID": "1"},
    ])
    yellow = _raw(spark, YELLOW_CSV, [])
    mart = ss.monthly_zone_revenue(ss.build_fact(green, yellow, zones, payments)).collect()
    assert [(r.pickup_zone, r.total_monthly_trips) for r in mart] == [("Unknown Zone", 2)]
    assert mart[0].revenue_monthly_ehail_fee is None


def test_yellow_ehail_fee_is_zero_and_null_payment_is_unknown(spark, lookups):
    zones, payments = lookups
    green = _raw(spark, GREEN_CSV, [])
    yellow = _raw(spark, YELLOW_CSV, [
        {"VendorID": " 2", "tpep_pickup_datetime": T(2019, 1, 3, 8), "tpep_dropoff_datetime": T(2019, 1, 3, 8, 5),
         "PULocationID": "1", "DOLocationID": "2", "RatecodeID": "1.0", "payment_type": None},
    ])
    fact = ss.build_fact(green, yellow, zones, payments).first()
    assert (fact.vendor_id, fact.rate_code_id, fact.payment_type, fact.payment_type_description) == (2, 1, 0, "Unknown")
    assert fact.ehail_fee == 0 and fact.trip_type == 1 and fact.trip_duration_minutes == 5
    mart = ss.monthly_zone_revenue(ss.build_fact(green, yellow, zones, payments)).first()
    assert mart.revenue_monthly_ehail_fee == 0


def test_green_codes_read_safely_and_yellow_codes_strictly(spark, lookups):
    zones, payments = lookups
    green = _raw(spark, GREEN_CSV, [
        {"VendorID": "1", "lpep_pickup_datetime": T(2019, 1, 3), "PULocationID": "1", "DOLocationID": "1",
         "RatecodeID": "x", "trip_type": 2, "payment_type": 2},
    ])
    staged = ss.stg_green_trips(green).first()
    assert (staged.rate_code_id, staged.trip_type, staged.payment_type) == (None, 2, 2)
    yellow = _raw(spark, YELLOW_CSV, [
        {"VendorID": "1", "tpep_pickup_datetime": T(2019, 1, 3), "PULocationID": "1", "DOLocationID": "1",
         "RatecodeID": "x"},
    ])
    with pytest.raises(Exception, match="not a whole number"):
        ss.stg_yellow_trips(yellow).collect()


def test_fact_keeps_earliest_dropoff_per_trip_key(spark, lookups):
    zones, payments = lookups
    pickup = T(2019, 1, 3, 10)
    green = _raw(spark, GREEN_CSV, [
        {"VendorID": "1", "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": T(2019, 1, 3, 10, 9),
         "PULocationID": "1", "DOLocationID": "1"},
        {"VendorID": "1", "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": None,
         "PULocationID": "1", "DOLocationID": "1"},
        {"VendorID": "1.0", "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": T(2019, 1, 3, 10, 5),
         "PULocationID": " 1", "DOLocationID": "2"},
    ])
    yellow = _raw(spark, YELLOW_CSV, [
        {"VendorID": "1", "tpep_pickup_datetime": pickup, "PULocationID": "1", "DOLocationID": "1"},
    ])
    rows = ss.build_fact(green, yellow, zones, payments).orderBy("service_type").collect()
    assert [(r.service_type, r.dropoff_location_id) for r in rows] == [("Green", 2), ("Yellow", 1)]
    assert rows[0].dropoff_datetime == T(2019, 1, 3, 10, 5)


def test_staging_keeps_services_apart_and_latest_copy(spark):
    payments = spark.createDataFrame([(1, "Credit card")], "payment_type bigint, description string")
    trip = {"PULocationID": "1", "DOLocationID": "2", "fare_amount": 7.0, "payment_type": None}
    green = _raw(spark, GREEN_CSV, [dict(trip, lpep_pickup_datetime=T(2019, 5, 1, 9),
                                         lpep_dropoff_datetime=T(2019, 5, 1, 9, 30))])
    yellow = _raw(spark, YELLOW_CSV, [
        dict(trip, tpep_pickup_datetime=T(2019, 5, 1, 9), tpep_dropoff_datetime=T(2019, 5, 1, 9, 30), tip_amount=1.0,
             landed_at=T(2019, 6, 1)),
        dict(trip, tpep_pickup_datetime=T(2019, 5, 1, 9), tpep_dropoff_datetime=T(2019, 5, 1, 9, 30), tip_amount=2.0,
             landed_at=T(2019, 7, 1)),
    ])
    raw = wr.conform_landings({"yellow": yellow, "green": green})
    staged = wr.staging_rows(raw, payments, "2019-01-01", "2020-01-01").orderBy("taxi_type").collect()
    assert [(r.taxi_type, r.tip_amount, r.payment_type_name) for r in staged] == [
        ("green", None, None), ("yellow", 2.0, None)]
    report = wr.report_rows(wr.staging_rows(raw, payments, "2019-01-01", "2020-01-01"), "2019-01-01", "2020-01-01")
    assert {r.payment_type_name for r in report.collect()} == {"unknown"}


def test_conform_reads_codes_and_copies_times(spark):
    green = _raw(spark, GREEN_CSV, [{"VendorID": "2.0", "RatecodeID": "99", "PULocationID": "abc",
                                     "lpep_pickup_datetime": T(2019, 1, 3), "passenger_count": 2}])
    row = wr.conform_service(green, "green").first()
    assert (row.VendorID, row.RatecodeID, row.PULocationID, row.passenger_count) == (2, 99.0, None, 2.0)
    assert row.tpep_pickup_datetime == row.pickup_datetime == T(2019, 1, 3)
    assert row.taxi_type == "green" and row.Airport_fee is None and row.extracted_at == T(2019, 2, 1)
