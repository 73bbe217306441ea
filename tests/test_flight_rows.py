"""Curated flights, rebooking waits and adjusted rates on small tables that each test builds."""

from __future__ import annotations

import pytest

from flightops.operators.curation import curate_flights
from flightops.operators.fairness import adjusted_carrier_rates
from flightops.operators.rebooking import rebooking_waits
from flightops.plans.exploration import run_rate_by_carrier
from tests.conftest import as_multiset

FLIGHTS = (
    "year int, month int, dayofmonth int, uniquecarrier string, flightnum int, origin string, dest string, "
    "crsdeptime int, cancelled int"
)


def waits(spark, rows):
    found = rebooking_waits(spark.createDataFrame(rows, FLIGHTS)).collect()
    return sorted((r.flightnum, r.wait_minutes, r.own_wait_minutes) for r in found)


def test_next_flight_on_the_route(spark):
    rows = [
        (2012, 2, 28, "AA", 1, "X", "Y", 2350, 1),
        (2012, 2, 28, "BB", 2, "X", "Y", 2350, 0),  # the same minute is too early
        (2012, 2, 28, "BB", 3, "X", "Y", 2400, 0),  # midnight at the end of the day
        (2012, 3, 1, "AA", 4, "X", "Y", 10, 0),  # after 29 February
        (2012, 2, 28, "AA", 5, "Y", "X", 2355, 0),  # the way back
        (2012, 2, 28, "AA", 6, "X", "Y", 2355, None),
    ]
    assert waits(spark, rows) == [(1, 10, 1460)]


def test_missing_parts_and_repeated_rows(spark):
    rows = [
        (2012, 1, 1, None, 1, "X", "Y", 900, 1),
        (2012, 1, 1, "AA", 2, None, "Y", 900, 1),
        (2012, 1, 1, "AA", 3, "X", "Y", 960, 1),  # no such time
        (2012, 2, 30, "AA", 4, "X", "Y", 900, 1),
        (2012, 1, 1, "AA", 5, "X", "Y", 900, 1),
        (2012, 1, 1, "AA", 5, "X", "Y", 900, 1),
        (2012, 1, 1, "AA", 6, "X", "Y", 1001, 0),
        (2012, 1, 2, "AA", 7, "X", "Y", 900, 1),
    ]
    assert waits(spark, rows[:1] + rows[4:]) == [(1, 61, None), (5, 61, 61), (5, 61, 61), (7, None, None)]
    found = rebooking_waits(spark.createDataFrame(rows[1:4] + rows[6:7], FLIGHTS)).collect()
    assert len(found) == 3 and all(r.wait_minutes is None and r.own_wait_minutes is None for r in found)
    assert rebooking_waits(spark.createDataFrame([], FLIGHTS)).count() == 0


def test_carriers_at_hard_and_easy_airports(spark):
    stormy = [(2012, 1, 1, c, 1, "X", "Y", 900, n) for c in ("AA", "BB") for n in (1, 1, 0, 0)]
    calm = [(2012, 1, 1, "BB", 1, "Y", "X", 900, n) for n in (1, 0, 0, 0)] + [(2012, 7, 1, "CC", 1, "Y", "X", 900, 0)]
    found = {r.uniquecarrier: r for r in adjusted_carrier_rates(spark.createDataFrame(stormy + calm, FLIGHTS)).collect()}
    assert found["AA"].ratio == pytest.approx(1) and found["BB"].ratio == pytest.approx(1)
    assert (found["CC"].count_total, found["CC"].expected_cancelled, found["CC"].ratio) == (1, 0, None)
    assert sum(r.expected_cancelled for r in found.values()) == pytest.approx(5)


def test_only_repeated_flights_are_exchanged_in_full(spark, tmp_path):
    rows = [(2012, 1, 1, "AA", n, "XXX", "YYY", 900, 0) for n in range(500)]
    sent_again = [(2012, 1, 1, " aa", 7, "xxx", "YYY ", 900, 0)] * 3
    spark.createDataFrame(rows + sent_again, FLIGHTS).write.parquet(f"{tmp_path}/flights")
    raw = spark.read.parquet(f"{tmp_path}/flights")
    curated = curate_flights(raw)
    assert as_multiset(r[1:] for r in curated.collect()) == as_multiset(rows)
    assert as_multiset(curate_flights(raw, max_hashes=0).collect()) == as_multiset(curated.collect())

    plan = curated._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    kinds = [[n for n in ("Aggregate", "LeftAnti", "LeftSemi") if n in plan.children().apply(k).toString()] for k in (0, 1)]
    assert kinds == [["LeftAnti"], ["Aggregate", "LeftSemi"]]
