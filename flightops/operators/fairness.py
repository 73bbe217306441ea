"""Carriers compared by what they cancel against what their airports and months would lead one to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.rates import event_rate


def adjusted_carrier_rates(flights: DataFrame, label: str = "cancelled") -> DataFrame:
    """Cancelled flights per carrier beside the number to be expected where and when it flies.

    The usual rate of an origin and month is taken over all carriers and years. A ``ratio`` above 1
    means that the carrier cancels more than others do from the same airports in the same months; it
    is null where no cancellation is to be expected. Flights without a carrier or origin are left
    out; those without a month form a month of their own, those without a label count as operated.

    Flights are counted once by carrier, origin and month; all that follows works on these counts.
    """
    month = F.coalesce(F.col("month"), F.lit(0))
    keys = {"uniquecarrier": F.col("uniquecarrier"), "origin": F.col("origin"), "month": month}
    counts = event_rate(flights, keys, label, keep_zero=True)
    peers = Window.partitionBy("origin", "month")
    usual = F.sum("count_cancelled").over(peers) / F.sum("count_total").over(peers)
    return (
        counts.withColumn("expected", F.col("count_total") * usual)
        .groupBy("uniquecarrier")
        .agg(
            F.sum("count_total").alias("count_total"),
            F.sum("count_cancelled").alias("count_cancelled"),
            F.sum("expected").alias("expected_cancelled"),
        )
        .withColumn("ratio", F.try_divide("count_cancelled", "expected_cancelled"))
    )


# Reference statement in DuckDB's SQL dialect over a view named ``flights``, for testing.
ADJUSTED_CARRIER_RATES_SQL = """
WITH usual AS (
  SELECT origin, month, avg(CASE WHEN cancelled = 1 THEN 1.0 ELSE 0.0 END) AS rate
  FROM flights WHERE uniquecarrier IS NOT NULL AND origin IS NOT NULL GROUP BY ALL
), summed AS (
  SELECT uniquecarrier, count(*) AS total, count(*) FILTER (cancelled = 1) AS cancelled, sum(rate) AS expected
  FROM flights f JOIN usual u ON f.origin = u.origin AND f.month IS NOT DISTINCT FROM u.month
  WHERE uniquecarrier IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN expected > 0 THEN cancelled / expected END FROM summed
"""
