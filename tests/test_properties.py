"""Laws the operators must keep on real tables: symmetry, independence of partitioning and
order, round trips between request formatting and parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from flightops.model.encoding import CategoryEncoding
from flightops.operators import prepare, rates
from flightops.sources.tables import table_from_folder
from tests.conftest import as_multiset, scale_dir


def flights(spark, scale="odd"):
    return table_from_folder(spark, scale_dir(scale), "flights")


def swapped(df):
    return df.withColumnRenamed("origin", "_o").withColumnRenamed("dest", "origin").withColumnRenamed("_o", "dest")


def test_route_rates_ignore_direction(spark):
    df = flights(spark)
    assert as_multiset(rates.rate_by_route(df).collect()) == as_multiset(rates.rate_by_route(swapped(df)).collect())


def test_direction_balance_swaps_under_reversal(spark):
    df = flights(spark)
    a = {r["route"]: (r["forward"], r["backward"], r["difference"]) for r in rates.route_direction_balance(df).collect()}
    b = {r["route"]: (r["forward"], r["backward"], r["difference"]) for r in rates.route_direction_balance(swapped(df)).collect()}
    assert a.keys() == b.keys()
    for k, (f, bw, d) in a.items():
        assert b[k] == (bw, f, -d)


def test_null_inputs_give_no_request(spark):
    built = prepare.build_requests(prepare.training_set(flights(spark)))
    incomplete = built.where(
        F.col("uniquecarrier").isNull() | F.col("origin").isNull() | F.col("dest").isNull()
        | F.col("week").isNull() | F.col("hour").isNull()
    )
    assert incomplete.where(F.col("feature").isNotNull() | F.col("request").isNotNull()).count() == 0


def test_placeholder_is_in_vocabulary():
    enc = CategoryEncoding({"uniquecarrier": ["B", "A"], "origin": ["X"], "dest": ["Y", "Z"]})
    ph = enc.placeholder()
    assert ph["uniquecarrier"] in enc.labels["uniquecarrier"] and 1 <= ph["week"] <= 53 and 0 <= ph["hour"] <= 24
