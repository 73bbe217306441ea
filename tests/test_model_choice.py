"""Backtesting on later flights, choosing settings, and parsing training rows once for each fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flightops.operators.prepare import calendar_features, training_set
from flightops.plans import training
from tests.conftest import scale_dir

FLIGHTS = (
    "year int, month int, dayofmonth int, uniquecarrier string, flightnum int, origin string, dest string, "
    "crsdeptime int, crsarrtime int, crselapsedtime int, distance int, cancelled int"
)


def test_a_fit_parses_its_rows_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        parsed.add(1)
        return line

    lines = training.training_lines(spark, scale_dir("sf0.001")).withColumn("line", counted("line"))
    rows = training.dataset.with_split(training.dataset.clean_rows(lines))
    training.train_model(rows, maxIter=2, maxDepth=2)
    assert 0 < parsed.value <= lines.count()
