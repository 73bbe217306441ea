"""Reports over eight flights, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flightops.operators import lookups, profiling, rates
from tests.test_edge_cases import EIGHT_FLIGHTS, SCHEMA


@pytest.fixture(scope="module")
def flights(spark):
    numbered = spark.createDataFrame(EIGHT_FLIGHTS, SCHEMA).withColumn("flightnum", F.col("flight_id"))
    return numbered.withColumn("dayofweek", F.col("flight_id") % 3 + 1)


@pytest.mark.parametrize(
    "report, want",
    [
        (rates.rate_by_month, [(1, 3, 2), (2, 2, 1), (12, 1, 1)]),
        (rates.rate_by_hour, [(4, 1, 1), (5, 1, 1), (16, 1, 1)]),
        (rates.rate_by_origin, [("DFW", 1, 1), ("DCA", 3, 2), ("BOS", 2, 1)]),
        (rates.rate_by_day_of_week, [(1, 2, 1), (2, 3, 2), (3, 3, 1)]),
        (rates.rate_by_carrier_year, [("AA", 2005, 2, 1), ("US", 2008, 4, 2)]),
        (rates.rate_by_carrier_week, [("AA", 53, 1, 1), ("US", 1, 3, 2)]),
        (rates.rate_by_carrier_month, [("AA", 1, 1, 1), ("US", 1, 2, 1), ("US", 12, 1, 1)]),
        (rates.rate_by_week_hour, [(1, 4, 1, 1), (1, 16, 1, 1), (53, 5, 1, 1)]),
    ],
)
def test_rates(flights, report, want):
    got = [tuple(r) for r in report(flights).collect()]
    assert [r[:-1] for r in got] == want
    assert [r[-1] for r in got] == pytest.approx([100 * w[-1] / w[-2] for w in want])


def test_top_routes_keeps_the_highest_rate(flights):
    assert [tuple(r) for r in rates.top_routes(flights, 1).collect()] == [(1, "BOS<>DCA", 4, 3, 75.0)]


def test_cancellation_reasons_share_a_carriers_cancellations(flights):
    reason = F.when(F.col("flight_id") == 1, "A").when(F.col("flight_id") == 3, "B")
    got = rates.cancellation_reasons(flights.withColumn("cancellationcode", reason)).collect()
    assert [tuple(r) for r in got] == [("AA", None, 1, 100.0), ("US", "A", 1, 50.0), ("US", "B", 1, 50.0)]


def test_lookups(spark, flights):
    # Names made up for the test; most codes have none.
    carriers = spark.createDataFrame([("US", "Union Sky")], "code string, description string")
    airports = spark.createDataFrame([("DCA", "Capital"), ("BOS", "Harbour")], "iata string, airport string")
    named = lookups.lookup_names(flights, carriers, airports).orderBy("flightnum")
    assert [tuple(r) for r in named.select("carrier_name", "origin_name", "dest_name").collect()] == [
        ("Union Sky", "Capital", "Harbour"),
        ("Union Sky", "Harbour", "Capital"),
        ("Union Sky", "Harbour", "Capital"),
        ("Union Sky", "Capital", None),
        (None, None, None),
        (None, None, None),
        (None, "Capital", "Harbour"),
        (None, None, None),
    ]
    missing = lookups.unmatched_codes(flights, carriers, airports).collect()
    assert [tuple(r) for r in missing] == [
        ("airport", "DFW", 3),
        ("airport", "LAX", 1),
        ("airport", "ORD", 2),
        ("airport", "SFO", 1),
        ("carrier", "AA", 2),
        ("carrier", "HA", 1),
    ]


def test_nulls_by_class(flights):
    rows = profiling.null_profile_by_class(flights).collect()
    found = {r["column_name"]: (r["cancelled_nulls"], r["operated_nulls"]) for r in rows}
    some = {name: nulls for name, nulls in found.items() if nulls != (0, 0)}
    assert some == {"depdelay": (4, 0), "uniquecarrier": (1, 0), "crsdeptime": (1, 0), "fl_date": (1, 0)}
