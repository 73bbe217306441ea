"""Recent cancellation history and input drift on small tables that each test builds."""

from __future__ import annotations

import datetime

from flightops.operators.history import with_history
from flightops.scoring.drift import input_drift

FLIGHTS = "year int, month int, dayofmonth int, uniquecarrier string, origin string, cancelled int"
ROWS = "fl_date date, uniquecarrier string, origin string, flightnum int, crsdeptime int"


def history(spark, rows, flights):
    found = with_history(spark.createDataFrame(rows, ROWS), spark.createDataFrame(flights, FLIGHTS))
    return sorted((r.flightnum, r.origin_recent_percent, r.carrier_recent_percent) for r in found.collect())


def test_window_covers_the_seven_days_before(spark):
    day = datetime.date(2012, 3, 10)
    flights = [
        (2012, 3, 2, "AA", "XXX", 1),  # eight days before: outside
        (2012, 3, 3, "AA", "XXX", 1),
        (2012, 3, 9, "AA", "YYY", 0),
        (2012, 3, 9, "BB", "XXX", None),  # a missing label still counts as a flight
        (2012, 2, 30, "AA", "XXX", 1),  # no such day
        (2012, 3, 10, "AA", "XXX", 1),  # the day itself
        (2012, 3, 11, "CC", "XXX", 1),
        (2012, 3, 10, "CC", "ZZZ", 1),
    ]
    rows = [(day, "AA", "XXX", 1, 900), (day, "CC", "ZZZ", 2, 900), (None, "AA", "XXX", 3, 900), (day, None, "XXX", 4, 900)]
    assert history(spark, rows, flights) == [(1, 50.0, 50.0), (2, None, None), (3, None, None), (4, 50.0, None)]


def test_later_flights_change_nothing(spark):
    day = datetime.date(2012, 3, 10)
    past = [(2012, 3, 5, "AA", "XXX", 1), (2012, 3, 6, "AA", "XXX", 0), (2012, 3, 10, "AA", "XXX", 0)]
    later = [(2012, 3, d, "AA", "XXX", 1) for d in (10, 10, 11, 12, 20)]
    rows = [(day, "AA", "XXX", 1, 900)] * 2
    assert history(spark, rows, past) == history(spark, rows, past + later) == [(1, 50.0, 50.0)] * 2


def test_drift_between_two_mixes(spark):
    schema = "uniquecarrier string, origin string, dest string, week int, hour int"
    trained = spark.createDataFrame([("AA", "X", "Y", 1, 5), ("AA", "X", "Y", 2, 5)], schema)
    served = spark.createDataFrame([("AA", "X", "y", 2, None), ("BB", "X", "y", 2, 5)] * 2, schema)
    found = {r.feature: (r.drift, r.unseen_percent) for r in input_drift(served, trained).collect()}
    assert found == {
        "uniquecarrier": (0.5, 50.0), "origin": (0.0, 0.0), "dest": (1.0, 100.0), "week": (0.5, 0.0), "hour": (0.5, 50.0),
    }


def test_drift_with_an_empty_side(spark):
    schema = "uniquecarrier string, origin string, dest string, week int, hour int"
    some, none = spark.createDataFrame([("AA", "X", "Y", 1, 5)], schema), spark.createDataFrame([], schema)
    for served, trained in ((some, none), (none, some), (none, none)):
        found = input_drift(served, trained).collect()
        assert len(found) == 5 and all(r.drift is None and r.unseen_percent is None for r in found)
