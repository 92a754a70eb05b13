import datetime as dt

from meterline.plans.questions import busy_zones


def test_busy_zones_takes_more_than_the_threshold(spark):
    day = dt.datetime(2019, 11, 18, 9)
    trips = spark.createDataFrame(
        [("1", 99.99, day), ("2", 60.0, day), ("2", 40.0, day), ("3", 60.0, day), ("3", 40.01, day),
         ("3", 500.0, day + dt.timedelta(days=1)), ("9", 900.0, day)],
        "PULocationID string, total_amount double, at timestamp_ntz")
    zones = spark.createDataFrame([(1, "Below"), (2, "Equal"), (3, "Above")], "locationid long, zone string")
    found = busy_zones(trips, zones, "at", "2019-11-18", 100.0).collect()
    assert [(r.zone, round(r.total_amount, 2)) for r in found] == [("Above", 100.01)]
