"""From the raw flight table to the 12-column training set, and derived feature tables.

Everything here is a narrow projection or filter on each row, so preparation runs without a
shuffle and scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightops.functions import (
    departure_hour,
    departure_hour_clock,
    flight_date,
    iso_week,
)
from flightops.operators.sampling import SAMPLE_FRACTION, SAMPLE_PREFIX, balance_mask

LABEL = "cancelled"

# The prepared training set, in column order.
TRAINING_COLUMNS = (
    "fl_date",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
    "crsdeptime",
    "crsarrtime",
    "cancelled",
    "crselapsedtime",
    "distance",
    "hour",
    "week",
)

TRAINING_SCHEMA = (
    "fl_date date, uniquecarrier string, flightnum int, origin string, dest string, "
    "crsdeptime int, crsarrtime int, cancelled int, crselapsedtime int, distance int, "
    "hour int, week int"
)

# Inputs the model reads, in feature order, and its label.
MODEL_INPUTS = ("uniquecarrier", "origin", "dest", "week", "hour")


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``fl_date`` (null for an impossible date) and its ISO ``week``."""
    return df.withColumn("fl_date", flight_date()).withColumn("week", iso_week("fl_date"))


def training_columns(df: DataFrame) -> DataFrame:
    """Derive date, hour and week and keep the 12 training columns in order."""
    dated = df.withColumn("fl_date", flight_date())
    return dated.select(
        "fl_date",
        F.col("uniquecarrier").cast("string"),
        F.col("flightnum").cast("int"),
        F.col("origin").cast("string"),
        F.col("dest").cast("string"),
        F.col("crsdeptime").cast("int"),
        F.col("crsarrtime").cast("int"),
        F.col("cancelled").cast("int"),
        F.col("crselapsedtime").cast("int"),
        F.col("distance").cast("int"),
        departure_hour("crsdeptime").alias("hour"),
        iso_week("fl_date").alias("week"),
    )


def training_set(
    df: DataFrame,
    label: str = LABEL,
    fraction: float = SAMPLE_FRACTION,
    prefix: str = SAMPLE_PREFIX,
) -> DataFrame:
    """Balanced, feature-enriched training rows: every cancelled flight and a hashed sample of
    the others, with ``fl_date``, ``hour`` and ``week`` derived."""
    return training_columns(df.where(balance_mask(label, fraction, prefix)))


def drop_incomplete(df: DataFrame, columns: tuple[str, ...] = TRAINING_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``columns``; empty strings are kept."""
    return df.dropna(how="any", subset=list(columns))


def departure_hours(df: DataFrame) -> DataFrame:
    """Per distinct ``crsdeptime`` (null included): the project's hour and the row count.

    Aggregating first means the hour is derived once per distinct time, not once per row.
    """
    counts = df.groupBy("crsdeptime").agg(F.count(F.lit(1)).alias("flights"))
    return counts.select(
        "crsdeptime", departure_hour("crsdeptime").alias("hour"), "flights"
    ).orderBy(F.asc_nulls_first("crsdeptime"))


def departure_hours_clock(df: DataFrame) -> DataFrame:
    """Per distinct ``crsdeptime``: the clock-correct hour and the row count."""
    counts = df.groupBy("crsdeptime").agg(F.count(F.lit(1)).alias("flights"))
    return counts.select(
        "crsdeptime", departure_hour_clock("crsdeptime").alias("hour"), "flights"
    ).orderBy(F.asc_nulls_first("crsdeptime"))


def calendar_features(df: DataFrame) -> DataFrame:
    """Per distinct (year, month, dayofmonth): the date, its ISO week and the row count."""
    counts = df.groupBy("year", "month", "dayofmonth").agg(F.count(F.lit(1)).alias("flights"))
    dated = counts.withColumn("fl_date", flight_date())
    return dated.select(
        "year", "month", "dayofmonth", "fl_date", iso_week("fl_date").alias("week"), "flights"
    ).orderBy("year", "month", "dayofmonth")


def build_requests(df: DataFrame) -> DataFrame:
    """Format each row's five model inputs as a request string and its JSON body.

    ``feature`` is the five values joined by commas, null when any is null (``concat`` keeps a
    null rather than shifting the remaining fields); ``request`` is ``{"feature": "..."}``,
    the body the scoring service receives, with the value escaped by ``to_json``.
    """
    parts = [F.col("uniquecarrier"), F.col("origin"), F.col("dest"), F.col("week"), F.col("hour")]
    joined = []
    for i, p in enumerate(parts):
        if i:
            joined.append(F.lit(","))
        joined.append(p.cast("string"))
    feature = F.concat(*joined)
    out = df.select(*MODEL_INPUTS).withColumn("feature", feature)
    body = F.regexp_replace(F.to_json(F.struct("feature")), r'^\{"feature":', '{"feature": ')
    return out.withColumn("request", F.when(F.col("feature").isNotNull(), body))


# Reference statements in DuckDB's SQL dialect over a view named ``flights``, for testing.
_SQL_DATE = "try(make_date(year, month, dayofmonth))"
_SQL_TEXT_HOUR = (
    "CAST(substr(CASE WHEN length(CAST(crsdeptime AS VARCHAR)) = 4 "
    "THEN CAST(crsdeptime AS VARCHAR) ELSE '0' || CAST(crsdeptime AS VARCHAR) END, 1, 2) AS INTEGER)"
)
_SQL_KEY = (
    "concat_ws('|', coalesce(CAST(year AS VARCHAR), ''), coalesce(CAST(month AS VARCHAR), ''), "
    "coalesce(CAST(dayofmonth AS VARCHAR), ''), coalesce(uniquecarrier, ''), "
    "coalesce(CAST(flightnum AS VARCHAR), ''), coalesce(origin, ''), coalesce(dest, ''), "
    "coalesce(CAST(crsdeptime AS VARCHAR), ''))"
)

TRAINING_SET_SQL = f"""
SELECT {_SQL_DATE} AS fl_date, uniquecarrier, flightnum, origin, dest, crsdeptime, crsarrtime,
       cancelled, crselapsedtime, distance, {_SQL_TEXT_HOUR} AS hour,
       CAST(weekofyear({_SQL_DATE}) AS INTEGER) AS week
FROM flights
WHERE cancelled = 1
   OR (cancelled = 0 AND CAST('0x' || substr(md5('sample:3:' || {_SQL_KEY}), 1, 8) AS BIGINT) < 128849018)
"""

DROP_INCOMPLETE_SQL = f"""
SELECT * FROM ({TRAINING_SET_SQL})
WHERE fl_date IS NOT NULL AND uniquecarrier IS NOT NULL AND flightnum IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL AND crsdeptime IS NOT NULL
  AND crsarrtime IS NOT NULL AND cancelled IS NOT NULL AND crselapsedtime IS NOT NULL
  AND distance IS NOT NULL AND hour IS NOT NULL AND week IS NOT NULL
"""

DEPARTURE_HOUR_SQL = f"""
SELECT crsdeptime, {_SQL_TEXT_HOUR} AS hour, CAST(count(*) AS BIGINT) AS flights
FROM flights GROUP BY crsdeptime ORDER BY crsdeptime NULLS FIRST
"""

DEPARTURE_HOUR_CLOCK_SQL = """
SELECT crsdeptime, CAST((crsdeptime // 100) % 24 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS flights
FROM flights GROUP BY crsdeptime ORDER BY crsdeptime NULLS FIRST
"""

CALENDAR_FEATURES_SQL = f"""
SELECT year, month, dayofmonth, {_SQL_DATE} AS fl_date,
       CAST(weekofyear({_SQL_DATE}) AS INTEGER) AS week, CAST(count(*) AS BIGINT) AS flights
FROM flights GROUP BY year, month, dayofmonth ORDER BY year, month, dayofmonth
"""

BUILD_REQUESTS_SQL = f"""
SELECT uniquecarrier, origin, dest, week, hour,
       uniquecarrier || ',' || origin || ',' || dest || ',' || CAST(week AS VARCHAR) || ','
         || CAST(hour AS VARCHAR) AS feature,
       '{{"feature": "' || uniquecarrier || ',' || origin || ',' || dest || ',' || CAST(week AS VARCHAR)
         || ',' || CAST(hour AS VARCHAR) || '"}}' AS request
FROM ({TRAINING_SET_SQL})
"""
