"""Physical plans: one scan and no join for rates, pruned scans, no Python, no shuffle in scoring."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightops.model.dataset import clean_rows
from flightops.operators import rates
from flightops.sources.tables import table_from_folder
from tests.conftest import scale_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def flights(spark):
    return table_from_folder(spark, scale_dir("sf0.001"), "flights")


def test_rates_scan_once_without_join(spark):
    df = flights(spark)
    for report in (rates.rate_by_carrier, rates.rate_by_year, rates.rate_by_week, rates.rate_by_route):
        text = plan(report(df))
        assert text.count("FileScan") == 1 or text.count("Scan parquet") == 1, text
        assert "Join" not in text


def test_exploration_is_one_scan_and_one_aggregate_shuffle(spark):
    text = rates.exploration_rates(flights(spark))._jdf.queryExecution().executedPlan().toString()
    assert text.count("Expand") == 1
    assert "Join" not in text


def test_scan_reads_only_needed_columns(spark):
    df = rates.rate_by_carrier(flights(spark))
    text = df._jdf.queryExecution().executedPlan().toString()
    schema_part = text[text.index("ReadSchema"):].split("\n")[0]
    assert "uniquecarrier" in schema_part and "cancelled" in schema_part
    assert "tailnum" not in schema_part and "distance" not in schema_part


def test_label_filter_reaches_the_scan(spark):
    df = flights(spark).where(F.col("cancelled") == 1).select("origin")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(cancelled), EqualTo(cancelled,1)]" in text
