"""Prepared CSV text: parsing as a dataframe-library reader does, and Spark CSV round trips."""

from __future__ import annotations

import datetime

import pytest

from flightops.model.dataset import clean_rows, train_test_split
from flightops.operators.prepare import TRAINING_SCHEMA
from flightops.session import new_folder
from flightops.sources.prepared_csv import parse_prepared_lines, read_prepared_csv, write_prepared_csv

HEADER = "fl_date,uniquecarrier,flightnum,origin,dest,crsdeptime,crsarrtime,cancelled,crselapsedtime,distance,hour,week"
# The same columns in another order, as another export might write them.
SHUFFLED = "week,hour,distance,crselapsedtime,cancelled,crsarrtime,crsdeptime,dest,origin,flightnum,uniquecarrier,fl_date"


def test_parse_lines(spark):
    # Lines made up for the test: missing-value tokens, '.0' integers, a cut-short line, an
    # impossible date, and a second file whose header lists the columns in another order.
    lines = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, "2016-01-06,Q1,6554,SBV,XQI,905,1355.0,1,<NA>,2044,9,1.0"),
        ("a.csv", 3, "2016-09-06,X6,5325,KGA,TQW,17,342.0,0,,1381,1,36.0"),
        ("a.csv", 4, "2013-09-28,N8,1150,DGR"),
        ("a.csv", 5, ",NA,1,SFO ,nan,1.5,x,1,None,2,3,4"),
        ("a.csv", 6, "2018-02-30,OT,1,AAA,BBB,1,2,0,3,4,5,6"),
        ("b.csv", 1, SHUFFLED),
        ("b.csv", 2, "7.0,12,300,45,0,1300,1215,DCA,BOS,88,US,2010-03-04"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in parse_prepared_lines(df).collect()}
    assert len(got) == 6
    r = got[("a.csv", 2)]
    assert (r["crsarrtime"], r["crselapsedtime"], r["week"], r["fl_date"]) == (1355, None, 1, datetime.date(2016, 1, 6))
    r = got[("a.csv", 4)]
    assert (r["origin"], r["dest"], r["crsdeptime"], r["week"]) == ("DGR", None, None, None)
    r = got[("a.csv", 5)]
    assert (r["fl_date"], r["uniquecarrier"], r["origin"], r["dest"], r["crsdeptime"], r["crsarrtime"]) == (
        None, None, "SFO ", None, None, None
    )
    assert got[("a.csv", 6)]["fl_date"] is None
    r = got[("b.csv", 2)]
    assert (r["uniquecarrier"], r["origin"], r["dest"], r["week"], r["hour"], r["fl_date"]) == (
        "US", "BOS", "DCA", 7, 12, datetime.date(2010, 3, 4)
    )


def test_split_is_disjoint_complete_and_repeatable(spark):
    # Identical rows made up for the test; only the line number differs.
    lines = [("f.csv", 1, HEADER)] + [
        ("f.csv", i, f"2015-05-14,X6,24,LHF,DUG,1455,1604.0,{i % 2},60,320,14,20") for i in range(2, 400)
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = clean_rows(df)
    a = {(r[0], r[1]): r[2] for r in train_test_split(rows).collect()}
    b = {(r[0], r[1]): r[2] for r in train_test_split(clean_rows(df.repartition(5))).collect()}
    assert a == b
    assert len(a) == rows.count() == 398
    assert 0 < sum(a.values()) < len(a)


def test_csv_round_trip_keeps_values(spark):
    # Rows made up for the test: padded codes, an empty string, a comma and a quote in codes.
    rows = [
        (datetime.date(2010, 1, 2), "SFO ", 1, " AB", "", 5, None, 1, 60, 300, 0, 53),
        (None, None, None, None, None, None, None, None, None, None, None, None),
        (datetime.date(2018, 12, 31), "Q1", 7990, "a,b", 'q"t', 2400, 2359, 0, 1, 2, 24, 1),
    ]
    df = spark.createDataFrame(rows, TRAINING_SCHEMA)
    path = new_folder(spark, "csv-test")
    write_prepared_csv(df, path)
    with pytest.raises(Exception):
        write_prepared_csv(df, path)  # an existing folder is never replaced
    back = read_prepared_csv(spark, path)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_exported_csv_reads_like_the_line_parser(spark):
    import os
    import tempfile

    from flightops.sources.prepared_csv import read_exported_csv
    from flightops.sources.tables import table_from_folder
    from tests.conftest import scale_dir

    lines = table_from_folder(spark, scale_dir("odd"), "training_csv")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for i, (name, rows) in enumerate(sorted(by_file.items())):
        with open(os.path.join(folder, f"export-{i}.csv"), "w") as out:
            out.write("\n".join(text for _, text in sorted(rows)) + "\n")
    got = sorted((tuple(r) for r in read_exported_csv(spark, folder).collect()), key=repr)
    want = sorted((tuple(r)[2:] for r in parse_prepared_lines(lines).collect()), key=repr)
    assert got == want
