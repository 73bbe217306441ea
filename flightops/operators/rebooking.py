"""How long passengers of a cancelled flight wait for the next one that operates on their route.

A busy route can hold a large part of all flights, so no step gathers a whole route. Flights are
first reduced to distinct departure minutes. The next departure is then looked up within the day, and
only where the day has none left, among the first departures of the route's later days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.functions import flight_date

FLIGHT_COLUMNS = ("year", "month", "dayofmonth", "uniquecarrier", "flightnum", "origin", "dest", "crsdeptime")
DAY_MINUTES = 1440
# Output column for the codes in which the next flight must agree.
WAITS = {"wait_minutes": ("origin", "dest"), "own_wait_minutes": ("origin", "dest", "uniquecarrier")}


def departure_minute() -> Column:
    """Minutes from 1970-01-01 to the scheduled departure; null when date or time do not exist.

    2400 is midnight at the end of the day.
    """
    time = F.col("crsdeptime")
    valid = time.between(0, 2400) & (time % 100 < 60)
    minute = F.unix_date(flight_date()).cast("long") * DAY_MINUTES + F.floor(time / 100) * 60 + time % 100
    return F.when(valid, minute)


def next_departures(flights: DataFrame, codes: Sequence[str]) -> DataFrame:
    """For each departure minute with a cancelled flight: ``next``, the next minute with an operated one.

    ``flights`` has the codes, ``at`` and ``cancelled``. Only flights that agree in all ``codes``
    count, and only later minutes. Minutes without such a flight are left out.
    """
    known = flights.dropna(subset=[*codes, "at"]).where(F.col("cancelled").isin(0, 1))
    slots = known.groupBy(*codes, "at").agg(
        F.bool_or(F.col("cancelled") == 0).alias("operated"), F.bool_or(F.col("cancelled") == 1).alias("missed")
    )
    slots = slots.withColumn("day", F.floor(F.col("at") / DAY_MINUTES))
    leaves = F.when(F.col("operated"), F.col("at"))

    # In descending order, the rows up to one before the current value are all those after it.
    later = Window.partitionBy(*codes, "day").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    today = slots.withColumn("today", F.min(leaves).over(later)).where("missed")

    later_days = Window.partitionBy(*codes).orderBy(-F.col("day")).rangeBetween(Window.unboundedPreceding, -1)
    days = slots.groupBy(*codes, "day").agg(F.min(leaves).alias("first"))
    days = days.select(*codes, "day", F.min("first").over(later_days).alias("another_day"))
    found = today.join(days, [*codes, "day"]).withColumn("next", F.coalesce("today", "another_day"))
    return found.where("next is not null").select(*codes, "at", "next")


def rebooking_waits(flights: DataFrame) -> DataFrame:
    """Each cancelled flight with the minutes to the next operated one on its route.

    ``wait_minutes`` counts flights of any carrier, ``own_wait_minutes`` those of the same. A wait is
    null where no such flight follows, or where a code to be compared or the departure is missing.
    Repeated rows are kept; a diverted flight counts as operated.
    """
    timed = flights.select(*FLIGHT_COLUMNS, "cancelled", departure_minute().alias("at"))
    rows = timed.where(F.col("cancelled") == 1)
    for name, codes in WAITS.items():
        found = next_departures(timed, codes).select(*[F.col(c).alias(f"_{c}") for c in (*codes, "at")], "next")
        # Rows that lack a code match nothing; made-up minutes keep them from meeting in one task.
        lacking = F.greatest(*[F.col(c).isNull() for c in (*codes, "at")])
        at = F.when(lacking, -1 - F.abs(F.hash(*FLIGHT_COLUMNS).cast("long")) - (1 << 40)).otherwise(F.col("at"))
        match = at == F.col("_at")
        for c in codes:
            match &= F.coalesce(c, F.lit("")) == F.col(f"_{c}")
        rows = rows.join(found, match, "left").withColumn(name, F.col("next") - F.col("at"))
        rows = rows.drop("next", *[f"_{c}" for c in (*codes, "at")])
    return rows.select(*FLIGHT_COLUMNS, *WAITS)


# Reference statement in DuckDB's SQL dialect over a view named ``flights``, for testing.
REBOOKING_WAITS_SQL = """
WITH timed AS (
  SELECT *, row_number() OVER () AS id, CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60 THEN
    date_diff('day', DATE '1970-01-01', try(make_date(year, month, dayofmonth))) * 1440
    + crsdeptime // 100 * 60 + crsdeptime % 100 END AS minute
  FROM flights
), waits AS (
  SELECT c.id, min(o.minute - c.minute) AS wait,
    min(o.minute - c.minute) FILTER (o.uniquecarrier = c.uniquecarrier) AS own_wait
  FROM timed c JOIN timed o ON o.origin = c.origin AND o.dest = c.dest AND o.minute > c.minute
  WHERE c.cancelled = 1 AND o.cancelled = 0 GROUP BY c.id
)
SELECT year, month, dayofmonth, uniquecarrier, flightnum, origin, dest, crsdeptime, wait, own_wait
FROM timed LEFT JOIN waits USING (id) WHERE cancelled = 1
"""
