"""How often a flight's origin and carrier cancelled in the days before it.

Cancellations come in spells, so a code's recent past says more than its long-run rate. Flights are
reduced to daily totals first; the window then runs over at most one row per code and day, and only
days before the flight's own are in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import flight_date
from flightops.operators.prepare import TRAINING_COLUMNS, TRAINING_SET_SQL, training_set
from flightops.operators.rates import percent

# Days before the flight that count as recent.
RECENT_DAYS = 7
# Output column for each code whose past is looked up.
HISTORY_COLUMNS = {"origin": "origin_recent_percent", "uniquecarrier": "carrier_recent_percent"}


def daily_totals(flights: DataFrame, label: str = "cancelled") -> DataFrame:
    """Flights and cancellations per day, origin and carrier; impossible dates are left out."""
    dated = flights.select(flight_date().alias("fl_date"), *HISTORY_COLUMNS, F.col(label).alias("_label"))
    return dated.where(F.col("fl_date").isNotNull()).groupBy("fl_date", *HISTORY_COLUMNS).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("_label") == 1).alias("cancelled")
    )


def recent_percent(daily: DataFrame, code: str, name: str, days: int = RECENT_DAYS) -> DataFrame:
    """For each ``code`` and day it flew: the cancelled percent of the ``days`` days before, as ``name``.

    Null when the code did not fly on any of them.
    """
    per_day = daily.where(F.col(code).isNotNull()).groupBy(code, "fl_date").agg(
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled")
    )
    before = Window.partitionBy(code).orderBy(F.unix_date("fl_date")).rangeBetween(-days, -1)
    share = percent(F.sum("cancelled").over(before), F.sum("flights").over(before))
    return per_day.select(code, "fl_date", share.alias(name))


def _spread_nulls(code: str) -> Column:
    # Rows without a code or date match nothing. A made-up code keeps them from meeting in one task.
    row = F.concat(F.lit("\0"), F.col("flightnum").cast("string"), F.lit("|"), F.col("crsdeptime").cast("string"))
    return F.when(F.col(code).isNotNull() & F.col("fl_date").isNotNull(), F.col(code)).otherwise(row)


def with_history(rows: DataFrame, flights: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Add the recent cancelled percent of each row's origin and carrier, seen over all of ``flights``.

    ``rows`` are training rows. Each keeps its own line, repeats included; a row without a date or
    code gets null. Flights of the row's day or later have no influence. The past of the codes has a
    row per code and day; Spark broadcasts it or not by its measured size.
    """
    daily = daily_totals(flights)
    for code, name in HISTORY_COLUMNS.items():
        past = recent_percent(daily, code, name, days).select(
            F.col(code).alias("_code"), F.col("fl_date").alias("_date"), name
        )
        match = (_spread_nulls(code) == F.col("_code")) & (F.col("fl_date") == F.col("_date"))
        rows = rows.join(past, match, "left").drop("_code", "_date")
    return rows


def history_training_set(flights: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """The balanced training set with the recent cancelled percent of each flight's origin and carrier."""
    rows = with_history(training_set(flights), flights, days)
    return rows.select(*TRAINING_COLUMNS, *HISTORY_COLUMNS.values())


# Reference statement in DuckDB's SQL dialect over a view named ``flights``, for testing.
HISTORY_TRAINING_SET_SQL = f"""
WITH past AS (
  SELECT try(make_date(year, month, dayofmonth)) AS d, origin, uniquecarrier, cancelled FROM flights
), rows AS MATERIALIZED (
  SELECT *, row_number() OVER () AS id FROM ({TRAINING_SET_SQL})
), by_origin AS (
  SELECT id, count(*) FILTER (p.cancelled = 1) / count(*) * 100 AS percent
  FROM rows r JOIN past p ON p.origin = r.origin AND p.d < r.fl_date AND p.d >= r.fl_date - 7 GROUP BY id
), by_carrier AS (
  SELECT id, count(*) FILTER (p.cancelled = 1) / count(*) * 100 AS percent
  FROM rows r JOIN past p ON p.uniquecarrier = r.uniquecarrier AND p.d < r.fl_date AND p.d >= r.fl_date - 7
  GROUP BY id
)
SELECT r.* EXCLUDE (id), o.percent AS origin_recent_percent, c.percent AS carrier_recent_percent
FROM rows r LEFT JOIN by_origin o USING (id) LEFT JOIN by_carrier c USING (id)
"""
