"""Jobs without a reference statement, checked against brute force, round trips and laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flightops.plans import exploration
from flightops.sources.tables import table_from_folder
from tests.conftest import scale_dir

SCALE = "odd"


def flights(spark):
    return table_from_folder(spark, scale_dir(SCALE), "flights")


def test_table_summary(spark):
    df = flights(spark)
    rows = exploration.run_table_summary(spark, scale_dir(SCALE)).collect()
    n = df.count()
    assert [(r["position"], r["column_name"], r["data_type"], r["nullable"], r["row_count"]) for r in rows] == [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable, n) for i, f in enumerate(df.schema.fields)
    ]


def test_approx_distinct_routes_within_ten_percent(spark):
    df = flights(spark).where(
        F.col("uniquecarrier").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    exact = {
        r["uniquecarrier"]: (r["n"], r["d"])
        for r in df.groupBy("uniquecarrier")
        .agg(F.count("*").alias("n"), F.countDistinct("origin", "dest").alias("d"))
        .collect()
    }
    got = exploration.run_approx_distinct_routes(spark, scale_dir(SCALE)).collect()
    assert {r["uniquecarrier"] for r in got} == set(exact)
    for r in got:
        n, d = exact[r["uniquecarrier"]]
        assert r["flights"] == n
        assert abs(r["routes_estimate"] - d) <= 0.1 * d


def test_approx_quantiles_rank_error(spark):
    df = flights(spark).where(F.col("uniquecarrier").isNotNull() & F.col("crselapsedtime").isNotNull())
    values: dict[str, list[int]] = {}
    for r in df.select("uniquecarrier", "crselapsedtime").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in exploration.run_approx_elapsed_quantiles(spark, scale_dir(SCALE)).collect():
        v = sorted(values[r["uniquecarrier"]])
        n = len(v)
        assert r["flights"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks, "the percentile must be a data value"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
