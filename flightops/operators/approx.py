"""Approximate distinct counts and quantiles per carrier, for very large flight tables.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna quantile summaries), so each
task builds a sketch of its rows and only the fixed-size sketches are shuffled; a carrier with
a third of all rows costs the same shuffle volume as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_routes(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: exact flight count and the approximate number of distinct directed routes.

    ``rsd`` is the sketch's relative standard deviation.
    """
    rows = df.where(
        F.col("uniquecarrier").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    return (
        rows.groupBy("uniquecarrier")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.approx_count_distinct(F.struct("origin", "dest"), rsd).alias("routes_estimate"),
        )
        .orderBy("uniquecarrier")
    )


def approx_elapsed_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per carrier: row count and approximate median and 90th percentile of scheduled duration.

    The returned percentiles are actual data values; their rank error is at most
    ``1 / accuracy`` of the carrier's row count.
    """
    rows = df.where(F.col("uniquecarrier").isNotNull() & F.col("crselapsedtime").isNotNull())
    q = F.percentile_approx("crselapsedtime", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("uniquecarrier")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("_q"))
        .select(
            "uniquecarrier",
            "flights",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
        .orderBy("uniquecarrier")
    )
