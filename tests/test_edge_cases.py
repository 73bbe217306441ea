"""Hand-built rows with known answers: dates, hours, rates, profiles, requests and responses."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from flightops.functions import  flight_date, flight_key, iso_week
from flightops.model.encoding import CategoryEncoding
from flightops.operators import prepare, profiling, rates

# Flights made up for the test, each with an edge: after midnight, 2400, 29 and 30 February,
# ISO weeks 53 and 1, a carrier that never cancels, null carrier, time and label.
EIGHT_FLIGHTS = [
    # flight_id, year, month, dayofmonth, carrier, origin, dest, crsdeptime, cancelled, depdelay
    (1, 2008, 1, 1, "US", "DCA", "BOS", 1630, 1, None),
    (2, 2008, 1, 2, "US", "BOS", "DCA", 905, 0, 5),
    (3, 2008, 12, 29, "US", "BOS", "DCA", 45, 1, None),
    (4, 2008, 2, 29, "US", "DCA", "DFW", 2400, 0, 0),
    (5, 2005, 1, 1, "AA", "DFW", "ORD", 5, 1, None),
    (6, 2005, 6, 15, "HA", "LAX", "SFO", 1000, 0, -3),
    (7, 2008, 2, 30, None, "DCA", "BOS", None, 1, None),
    (8, 2005, 6, 15, "AA", "ORD", "DFW", 100, None, None),
]
SCHEMA = (
    "flight_id int, year int, month int, dayofmonth int, uniquecarrier string, origin string, "
    "dest string, crsdeptime int, cancelled int, depdelay int"
)


@pytest.fixture(scope="module")
def eight(spark):
    return spark.createDataFrame(EIGHT_FLIGHTS, SCHEMA)


def rate_tuples(df, key):
    return [(r[key], r["count_total"], r["count_cancelled"]) for r in df.collect()]


def test_rates(eight):
    assert rate_tuples(rates.rate_by_carrier(eight), "uniquecarrier") == [("AA", 2, 1), ("US", 4, 2)]
    assert rate_tuples(rates.rate_by_year(eight), "year") == [(2008, 5, 3), (2005, 3, 1)]
    assert rate_tuples(rates.rate_by_week(eight), "week") == [(53, 1, 1), (1, 3, 2)]
    assert rate_tuples(rates.rate_by_route(eight), "route") == [("BOS<>DCA", 4, 3), ("DFW<>ORD", 2, 1)]
    directed = [(r["route"], r["count_cancelled"]) for r in rates.directed_routes(eight).collect()]
    assert directed == [("DCABOS", 2), ("BOSDCA", 1), ("DFWORD", 1)]


def test_exploration_rates_match_single_reports(eight):
    got = {(r["report"], r["key"]): (r["count_total"], r["count_cancelled"]) for r in rates.exploration_rates(eight).collect()}
    assert got == {
        ("carrier", "AA"): (2, 1),
        ("carrier", "US"): (4, 2),
        ("year", "2008"): (5, 3),
        ("year", "2005"): (3, 1),
        ("week", "53"): (1, 1),
        ("week", "1"): (3, 2),
        ("route", "BOS<>DCA"): (4, 3),
        ("route", "DFW<>ORD"): (2, 1),
        ("directed_route", "DCABOS"): (None, 2),
        ("directed_route", "BOSDCA"): (None, 1),
        ("directed_route", "DFWORD"): (None, 1),
    }


def test_null_profile_after_calendar(eight):
    dated = prepare.with_calendar(eight)
    nulls = {r["column_name"]: r["null_count"] for r in profiling.unusable_columns(dated).collect()}
    assert nulls == {"depdelay": 4, "uniquecarrier": 1, "crsdeptime": 1, "fl_date": 1, "week": 1}


def test_null_profile_without_cancelled_rows_is_zero(eight):
    none = eight.where(F.col("cancelled") == 5)
    counts = {r["null_count"] for r in profiling.null_profile(none).collect()}
    assert counts == {0}


def test_flight_key_keeps_empty_fields_for_nulls(spark):
    df = spark.createDataFrame(
        [(2008, 2, 30, None, 12, "DCA", None, 5)],
        "year int, month int, dayofmonth int, uniquecarrier string, flightnum int, origin string, "
        "dest string, crsdeptime int",
    )
    assert df.select(flight_key().alias("k")).first()["k"] == "2008|2|30||12|DCA||5"


def test_flight_date_and_week_agree_with_python(spark):
    parts = [(y, m, d) for y in (2004, 2005, 2008, 2009, 2100) for m in range(0, 14) for d in range(0, 33)]
    df = spark.createDataFrame(parts, "year int, month int, dayofmonth int")
    got = {
        (r["year"], r["month"], r["dayofmonth"]): (r["d"], r["w"])
        for r in df.select("*", flight_date().alias("d"), iso_week(flight_date()).alias("w")).collect()
    }
    for (y, m, d), (date, week) in got.items():
        try:
            want = datetime.date(y, m, d)
        except ValueError:
            want = None
        assert date == want, (y, m, d)
        assert week == (want.isocalendar()[1] if want else None), (y, m, d)


def _text_rule(t):
    if t is None:
        return None
    s = str(t)
    head = (s if len(s) == 4 else "0" + s)[:2]
    try:
        return int(head)
    except ValueError:
        return None


def test_rate_one_pass_equals_join_of_two_counts(spark, eight):
    total = eight.where(F.col("uniquecarrier").isNotNull()).groupBy("uniquecarrier").count()
    cancelled = eight.where(F.col("cancelled") == 1).groupBy("uniquecarrier").count()
    joined = total.join(cancelled.withColumnRenamed("count", "c"), "uniquecarrier")
    want = sorted((r["uniquecarrier"], r["count"], r["c"]) for r in joined.collect())
    got = sorted(rate_tuples(rates.rate_by_carrier(eight), "uniquecarrier"))
    assert got == want


# A vocabulary made up for the test.
VOCAB = CategoryEncoding(
    {
        "uniquecarrier": ["AA", "HA", "US"],
        "origin": ["BOS", "DCA", "DFW", "LAX", "ORD", "SFO"],
        "dest": ["BOS", "DCA", "DFW", "LAX", "ORD", "SFO"],
    }
)

# Request features made up for the test, with the error each must get.
REQUESTS = [
    ("US,DCA,BOS,1,16", None),
    ("US,DCA,DFW,16,12", None),
    ("US,DCA,BOS,1, 16", None),
    ("US,DCA,BOS,1", "field_count"),
    ("US,DCA,BOS,1,16,9", "field_count"),
    ("US,DCA,BOS,1.0,16", "not_integer"),
    ("US,ZZZ,BOS,1,16", "unknown_category"),
    ("US, DCA,BOS,1,16", "unknown_category"),
    ("US,DCA,BOS,0,16", "out_of_range"),
    ("US,DCA,BOS,1,16\n", "not_integer"),
    ("US,DCA,BOS,+1,-0", None),
    ("US,DCA,BOS,1,25", "out_of_range"),
]


class FixedProbability:
    """A stand-in model whose probability is read from the ``p`` column."""

    def probability(self, df):
        return df.withColumn("p_cancelled", F.col("p"))


def test_table_report_matches_profiles(spark):
    from tests.conftest import scale_dir
    from flightops.sources.tables import table_from_folder

    df = table_from_folder(spark, scale_dir("odd"), "flights")
    rows, nulls = profiling.table_report(df)
    assert rows == df.count()
    assert nulls == {r["column_name"]: r["null_count"] for r in profiling.null_profile(df).collect()}


def test_tagged_issue_rows_agree_with_counts(spark):
    from tests.conftest import scale_dir
    from flightops.sources.tables import table_from_folder

    df = table_from_folder(spark, scale_dir("odd"), "flights")
    tagged = profiling.tag_issues(df).select(F.explode("issues").alias("issue")).groupBy("issue").count()
    per_issue = {r["issue"]: r["count"] for r in tagged.collect()}
    counts = {r["issue"]: r["rows"] for r in profiling.flight_quality_check(df).collect()}
    assert {k: v for k, v in counts.items() if k != "repeated_row" and v > 0} == per_issue
    repeated = profiling.repeated_rows(df).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert counts["repeated_row"] == repeated == df.count() - df.distinct().count()


def test_scan_limit_equals_plain_ordered_limit(spark):
    from tests.conftest import scale_dir
    from flightops.sources.tables import SLICE_ORDER, scan_limit, table_from_folder

    df = table_from_folder(spark, scale_dir("odd"), "flights")
    order = [F.col(c).asc_nulls_first() for c in SLICE_ORDER]
    for n in (1, 10, 999, 10000, 50000):
        got = [tuple(r) for r in scan_limit(df, n).collect()]
        want = [tuple(r) for r in df.select(*SLICE_ORDER, "cancelled").orderBy(*order).limit(n).collect()]
        assert [r[:-1] for r in got] == [r[:-1] for r in want], n


def test_storm_days(spark):
    # Flights made up for the test: airport AAA cancels 1 in 100 on ordinary days and 6 of 10
    # on 2010-02-01; airport BBB cancels 6 of 10 every day, so no day of it stands out.
    rows = []
    for day in range(2, 12):
        rows += [(2010, 2, day, "AAA", 1 if i == 0 else 0) for i in range(100)]
        rows += [(2010, 2, day, "BBB", 1 if i < 6 else 0) for i in range(10)]
    rows += [(2010, 2, 1, "AAA", 1 if i < 6 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "year int, month int, dayofmonth int, origin string, cancelled int")
    got = [(str(r["fl_date"]), r["origin"], r["count_total"], r["count_cancelled"]) for r in rates.storm_days(df).collect()]
    assert got == [("2010-02-01", "AAA", 10, 6)]
