"""Jobs that hand over to each other: catalog table, prepared files, model, scoring log."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from flightops.operators import profiling, rates
from flightops.operators.prepare import TRAINING_COLUMNS
from flightops.plans import training
from flightops.session import new_folder
from flightops.sources.prepared_csv import TRAINING_SCHEMA, read_prepared_csv, write_prepared_csv
from flightops.sources.tables import require_columns
from tests.conftest import as_multiset, scale_dir

QUICK = {"maxIter": 3, "maxDepth": 2}


def test_prepared_csv_keeps_line_breaks_in_codes(spark):
    row = (datetime.date(2018, 1, 2), "A\nB", 1, "X\r\nY", 'q"\n,', 905, 1005, 1, 60, 300, 9, 1)
    path = new_folder(spark, "line-breaks")
    write_prepared_csv(spark.createDataFrame([row, row], TRAINING_SCHEMA), path)
    assert [tuple(r) for r in read_prepared_csv(spark, path).select(*TRAINING_COLUMNS).collect()] == [row, row]


def test_missing_prebuilt_model_and_missing_columns_fail(spark):
    with pytest.raises(FileNotFoundError):
        training.run_load_or_train_model(spark, scale_dir("sf0.001"), True, "/tmp/no-such-model")
    with pytest.raises(ValueError, match="origin"):
        require_columns(spark.range(1), ["id", "origin"])


def test_delay_causes_and_top_carriers_by_hand(spark):
    schema = "uniquecarrier string, year int, carrierdelay int, weatherdelay int, nasdelay int, securitydelay int, lateaircraftdelay int, cancelled int"
    flights = spark.createDataFrame(
        [("A", 2010, 5, None, 1, 0, 2, 0), ("A", 2010, 7, 3, None, 0, 0, 1), ("B", 2011, None, None, None, None, None, 0), (None, 2011, 9, 9, 9, 9, 9, 1)],
        schema,
    )
    assert as_multiset(rates.delay_cause_summary(flights).collect()) == [("A", 2010, 12, 3, 1, 0, 2), ("B", 2011, 0, 0, 0, 0, 0)]
    names = spark.createDataFrame([("A", " Air A "), ("C", "unused")], "code string, description string")
    top = rates.top_carriers(flights.where("uniquecarrier is not null"), names, 2).collect()
    assert [(r["rank"], r.uniquecarrier, r.name, r.cancelled_percent) for r in top] == [(1, "A", "Air A", 50.0)]


def test_repeated_rows_are_tagged(spark):
    frame = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "b")], "x int, y string")
    assert [tuple(r) for r in profiling.repeated_rows(frame).collect()] == [(1, None, 2, ["repeated_row"])]
    assert profiling.repeated_rows(frame.where(F.lit(False))).count() == 0
