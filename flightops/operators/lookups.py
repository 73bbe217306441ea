"""Display names for carrier and airport codes, and codes that have none.

Lookups are dimension tables. They are broadcast only after their row count is checked
against a bound; a larger lookup falls back to a shuffled join, where adaptive execution
splits skewed partitions (a hub airport can be a tenth of all flights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when it holds at most ``max_rows`` rows, else return it as is.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even on a large table.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup_names(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Every flight with carrier, origin and destination display names; none is dropped.

    Codes match exactly; a code without an entry, or a null code, gives a null name.
    """
    carrier_names = bounded_broadcast(
        carriers.select(F.col("code").alias("_c_code"), F.col("description").alias("carrier_name")),
        max_broadcast_rows,
    )
    airport_names = airports.select(F.col("iata").alias("_a_code"), F.col("airport").alias("_a_name"))
    airport_names = bounded_broadcast(airport_names, max_broadcast_rows)
    origin_names = airport_names.select(
        F.col("_a_code").alias("_o_code"), F.col("_a_name").alias("origin_name")
    )
    dest_names = airport_names.select(
        F.col("_a_code").alias("_d_code"), F.col("_a_name").alias("dest_name")
    )
    base = flights.select(
        "year", "month", "dayofmonth", "uniquecarrier", "flightnum", "origin", "dest"
    )
    joined = (
        base.join(carrier_names, F.col("uniquecarrier") == F.col("_c_code"), "left")
        .join(origin_names, F.col("origin") == F.col("_o_code"), "left")
        .join(dest_names, F.col("dest") == F.col("_d_code"), "left")
    )
    return joined.select(
        "year",
        "month",
        "dayofmonth",
        "uniquecarrier",
        "flightnum",
        "origin",
        "dest",
        "carrier_name",
        "origin_name",
        "dest_name",
    )


def unmatched_codes(flights: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Carrier and airport codes used by flights but missing from the lookups, with use counts.

    Flights are aggregated to one row per code before meeting the lookup, so the anti-join
    sees distinct codes, not flights. A row using an airport both ways counts once.
    """
    carrier_use = (
        flights.where(F.col("uniquecarrier").isNotNull())
        .groupBy(F.col("uniquecarrier").alias("code"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    carrier_missing = carrier_use.join(
        carriers.select("code"), "code", "left_anti"
    ).select(F.lit("carrier").alias("kind"), "code", "flights")

    endpoints = F.array_distinct(F.filter(F.array("origin", "dest"), lambda x: x.isNotNull()))
    airport_use = (
        flights.select(F.explode(endpoints).alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    airport_missing = airport_use.join(
        airports.select(F.col("iata").alias("code")), "code", "left_anti"
    ).select(F.lit("airport").alias("kind"), "code", "flights")
    return carrier_missing.unionByName(airport_missing).orderBy("kind", "code")


# Reference statements in DuckDB's SQL dialect over views ``flights``, ``carriers`` and
# ``airports``, for testing.
LOOKUP_NAMES_SQL = """
SELECT f.year, f.month, f.dayofmonth, f.uniquecarrier, f.flightnum, f.origin, f.dest,
       c.description AS carrier_name, o.airport AS origin_name, d.airport AS dest_name
FROM flights f
LEFT JOIN carriers c ON c.code = f.uniquecarrier
LEFT JOIN airports o ON o.iata = f.origin
LEFT JOIN airports d ON d.iata = f.dest
"""

UNMATCHED_CODES_SQL = """
SELECT 'carrier' AS kind, uniquecarrier AS code, CAST(count(*) AS BIGINT) AS flights
FROM flights
WHERE uniquecarrier IS NOT NULL AND uniquecarrier NOT IN (SELECT code FROM carriers)
GROUP BY uniquecarrier
UNION ALL
SELECT 'airport', code, CAST(count(*) AS BIGINT)
FROM (
  SELECT origin AS code FROM flights WHERE origin IS NOT NULL
  UNION ALL
  SELECT dest FROM flights WHERE dest IS NOT NULL AND (origin IS NULL OR dest <> origin)
)
WHERE code NOT IN (SELECT iata FROM airports)
GROUP BY code
ORDER BY kind, code
"""
