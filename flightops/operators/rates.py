"""Cancellation rates per group.

Every report here is one scan and one aggregate: ``count(*)`` and ``count_if(cancelled = 1)``
are computed together, so no second pass over the cancelled rows and no join of two counts is
needed. Spark aggregates each partition first (partial aggregation), so a hot key such as a
hub airport or the busiest carrier sends one partial row per task to the shuffle, not its rows.
Ordering is applied last, on the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightops.operators.lookups import bounded_broadcast
from flightops.functions import (
    departure_hour,
    directed_route,
    flight_date,
    iso_week,
    merged_route,
)

LABEL = "cancelled"
RATE_COLUMNS = ("count_total", "count_cancelled", "cancelled_percent")


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; null when ``whole`` is zero or null."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return (F.try_divide(p.cast("double"), w.cast("double")) * F.lit(100.0)).cast("double")


def event_rate(
    df: DataFrame,
    keys: Sequence[str] | Mapping[str, Column],
    label: str = LABEL,
    keep_zero: bool = False,
) -> DataFrame:
    """Rows, cancelled rows and cancelled percent per key.

    ``keys`` is a list of column names or a mapping of output name to expression. Rows with a
    null key part are left out, as are groups without a cancellation unless ``keep_zero``.
    Rows with a null label still count in ``count_total``. Repeated rows count each time.
    """
    exprs = {k: F.col(k) for k in keys} if not isinstance(keys, Mapping) else dict(keys)
    names = list(exprs)
    keyed = df.select(*[e.alias(n) for n, e in exprs.items()], F.col(label).alias("_label"))
    not_null = None
    for n in names:
        cond = F.col(n).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    keyed = keyed.where(not_null)
    rates = keyed.groupBy(*names).agg(
        F.count(F.lit(1)).alias("count_total"),
        F.count_if(F.col("_label") == 1).alias("count_cancelled"),
    )
    if not keep_zero:
        rates = rates.where(F.col("count_cancelled") > 0)
    return rates.withColumn("cancelled_percent", percent("count_cancelled", "count_total"))


def rate_by_carrier(df: DataFrame) -> DataFrame:
    """Rate per carrier code as stored, highest rate first, then code."""
    return event_rate(df, ["uniquecarrier"]).orderBy(
        F.desc("cancelled_percent"), F.asc("uniquecarrier")
    )


def rate_by_year(df: DataFrame) -> DataFrame:
    """Rate per calendar year, latest first."""
    return event_rate(df, ["year"]).orderBy(F.desc("year"))


def rate_by_week(df: DataFrame) -> DataFrame:
    """Rate per ISO week with all years pooled, last week first; impossible dates left out."""
    week = iso_week(flight_date())
    return event_rate(df, {"week": week}).orderBy(F.desc("week"))


def rate_by_route(df: DataFrame) -> DataFrame:
    """Rate per airport pair with both directions merged (``A<>B``), highest rate first."""
    return event_rate(df, {"route": merged_route()}).orderBy(
        F.desc("cancelled_percent"), F.asc("route")
    )


def rate_by_month(df: DataFrame) -> DataFrame:
    """Rate per calendar month as stored, all years pooled."""
    return event_rate(df, ["month"]).orderBy("month")


def rate_by_hour(df: DataFrame) -> DataFrame:
    """Rate per departure hour by the project's text rule (45 gives 4, 2400 gives 24)."""
    return event_rate(df, {"hour": departure_hour()}).orderBy("hour")


def rate_by_origin(df: DataFrame) -> DataFrame:
    """Rate per origin airport as stored, highest rate first."""
    return event_rate(df, ["origin"]).orderBy(F.desc("cancelled_percent"), F.asc("origin"))


def rate_by_carrier_year(df: DataFrame) -> DataFrame:
    """Rate per carrier and year."""
    return event_rate(df, ["uniquecarrier", "year"]).orderBy("uniquecarrier", "year")


def rate_by_carrier_week(df: DataFrame) -> DataFrame:
    """Rate per carrier and ISO week, all years pooled."""
    keys = {"uniquecarrier": F.col("uniquecarrier"), "week": iso_week(flight_date())}
    return event_rate(df, keys).orderBy("uniquecarrier", "week")


def rate_by_carrier_month(df: DataFrame) -> DataFrame:
    """Rate per carrier and calendar month (all years pooled), to tell a carrier's own season
    from the fleet-wide one."""
    return event_rate(df, ["uniquecarrier", "month"]).orderBy("uniquecarrier", "month")


def rate_by_day_of_week(df: DataFrame) -> DataFrame:
    """Rate per day of the week as stored, Monday = 1."""
    return event_rate(df, ["dayofweek"]).orderBy("dayofweek")


def rate_by_week_hour(df: DataFrame) -> DataFrame:
    """Rate per (ISO week, departure hour), the two numeric model inputs."""
    keys = {"week": iso_week(flight_date()), "hour": departure_hour()}
    return event_rate(df, keys).orderBy("week", "hour")


def storm_days(
    df: DataFrame, factor: float = 5.0, min_cancelled: int = 5, label: str = LABEL
) -> DataFrame:
    """Airport-days whose cancellation rate is at least ``factor`` times the airport's overall
    rate, with at least ``min_cancelled`` cancellations: the storm days that cancel many flights
    at one airport.

    One aggregate per (date, origin); the airport totals are a window over that aggregated
    table, which holds at most one row per calendar day for each airport, so a hub airport's
    rows never meet in one task.
    """
    days = event_rate(df, {"fl_date": flight_date(), "origin": F.col("origin")}, label, keep_zero=True)
    airport = Window.partitionBy("origin")
    with_airport = days.withColumn(
        "origin_percent",
        percent(F.sum("count_cancelled").over(airport), F.sum("count_total").over(airport)),
    )
    storms = with_airport.where(
        (F.col("count_cancelled") >= min_cancelled)
        & (F.col("cancelled_percent") >= F.lit(factor) * F.col("origin_percent"))
    )
    return storms.select(
        "fl_date", "origin", "count_total", "count_cancelled", "cancelled_percent", "origin_percent"
    ).orderBy(F.desc("count_cancelled"), "fl_date", "origin")


def directed_routes(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Cancelled flights per directed route (origin then dest, as stored), most first."""
    cancelled = df.where(
        (F.col(label) == 1) & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    return (
        cancelled.groupBy(directed_route().alias("route"))
        .agg(F.count(F.lit(1)).alias("count_cancelled"))
        .orderBy(F.desc("count_cancelled"), F.asc("route"))
    )


def _top(rates: DataFrame, order: list[Column], n: int) -> DataFrame:
    # limit() after orderBy() is planned as a per-partition top-n and a merge; the rank is
    # numbered over those n rows only, so the single-partition window stays tiny.
    top = rates.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_routes(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merged routes with the highest rate; ties by cancelled count, then route."""
    order = [F.desc("cancelled_percent"), F.desc("count_cancelled"), F.asc("route")]
    top = _top(event_rate(df, {"route": merged_route()}), order, n)
    return top.select("rank", "route", *RATE_COLUMNS).orderBy("rank")


def top_carriers(df: DataFrame, carriers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` carriers with the highest rate, with trimmed display names.

    Only the ``n`` ranked rows meet the lookup, which is broadcast if its size allows.
    """
    order = [F.desc("cancelled_percent"), F.asc("uniquecarrier")]
    top = _top(event_rate(df, ["uniquecarrier"]), order, n)
    names = carriers.select(
        F.col("code").alias("uniquecarrier"),
        F.regexp_replace(F.col("description"), r"(?U)^\s+|\s+$", "").alias("name"),
    )
    joined = top.join(bounded_broadcast(names), "uniquecarrier", "left")
    return joined.select("rank", "uniquecarrier", "name", *RATE_COLUMNS).orderBy("rank")


def delay_cause_summary(df: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause, per carrier and year; a missing cause counts as 0."""
    causes = {
        "carrier_minutes": "carrierdelay",
        "weather_minutes": "weatherdelay",
        "nas_minutes": "nasdelay",
        "security_minutes": "securitydelay",
        "late_aircraft_minutes": "lateaircraftdelay",
    }
    minutes = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in causes.items()]
    return df.where(F.col("uniquecarrier").isNotNull()).groupBy("uniquecarrier", "year").agg(*minutes)


def route_direction_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Cancelled flights each way on every merged route with at least one cancellation.

    ``forward`` counts flights from the smaller code to the larger, ``backward`` the others.
    """
    cancelled = df.where(
        (F.col(label) == 1) & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    forward = F.col("origin") <= F.col("dest")
    return (
        cancelled.groupBy(merged_route().alias("route"))
        .agg(
            F.count_if(forward).alias("forward"),
            F.count_if(~forward).alias("backward"),
        )
        .withColumn("difference", F.col("forward") - F.col("backward"))
        .orderBy("route")
    )


def cancellation_reasons(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Cancelled flights per carrier and reason code (null is its own reason), with shares.

    The share divides by the carrier's total over the aggregated rows, a window over at most
    a handful of reason rows per carrier.
    """
    cancelled = df.where((F.col(label) == 1) & F.col("uniquecarrier").isNotNull())
    counts = cancelled.groupBy("uniquecarrier", "cancellationcode").agg(
        F.count(F.lit(1)).alias("cancelled")
    )
    carrier_total = F.sum("cancelled").over(Window.partitionBy("uniquecarrier"))
    return counts.withColumn("share_percent", percent(F.col("cancelled"), carrier_total)).orderBy(
        "uniquecarrier", F.asc_nulls_last("cancellationcode")
    )


# Reports of the combined exploration output, in grouping-set order.
EXPLORE_REPORTS = ("carrier", "year", "week", "route", "directed_route")


def exploration_rates(df: DataFrame, label: str = LABEL) -> DataFrame:
    """All five exploration reports from one scan and one shuffle.

    Carrier, year, ISO week, merged route and cancelled-only directed route are grouping sets
    of one aggregate: Spark expands each row once per set inside the scan's code-generated
    stage and aggregates partially before the shuffle. Output is one row per (report, key)
    with the key as text; directed routes carry only ``count_cancelled``.
    """
    is_cancelled = F.col(label) == 1
    keyed = df.select(
        F.col("uniquecarrier").alias("k_carrier"),
        F.col("year").cast("string").alias("k_year"),
        iso_week(flight_date()).cast("string").alias("k_week"),
        merged_route().alias("k_route"),
        F.when(is_cancelled, directed_route()).alias("k_directed"),
        is_cancelled.alias("_cancelled"),
    )
    sets = [["k_carrier"], ["k_year"], ["k_week"], ["k_route"], ["k_directed"]]
    agg = keyed.groupingSets(
        sets, "k_carrier", "k_year", "k_week", "k_route", "k_directed"
    ).agg(
        F.count(F.lit(1)).alias("count_total"),
        F.count_if(F.col("_cancelled")).alias("count_cancelled"),
        F.grouping_id().alias("_gid"),
    )
    # grouping_id() sets a bit for each grouping column that is aggregated away; the set that
    # keeps only the i-th of five columns has every bit but bit (4 - i).
    report = F.lit(None).cast("string")
    key = F.lit(None).cast("string")
    for i, (name, col) in enumerate(
        zip(EXPLORE_REPORTS, ["k_carrier", "k_year", "k_week", "k_route", "k_directed"])
    ):
        gid = 31 - (1 << (4 - i))
        report = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(report)
        key = F.when(F.col("_gid") == gid, F.col(col)).otherwise(key)
    directed = F.col("report") == "directed_route"
    out = agg.select(
        report.alias("report"),
        key.alias("key"),
        "count_total",
        "count_cancelled",
    ).where(F.col("key").isNotNull() & (F.col("count_cancelled") > 0))
    return out.select(
        "report",
        "key",
        F.when(~directed, F.col("count_total")).alias("count_total"),
        "count_cancelled",
        F.when(~directed, percent("count_cancelled", "count_total")).alias("cancelled_percent"),
    )


# Reference statements in DuckDB's SQL dialect over a view named ``flights``: what each report
# returns, stated independently of the DataFrame code above, for testing it.
SQL_FLIGHT_DATE = "try(make_date(year, month, dayofmonth))"
SQL_ISO_WEEK = f"CAST(weekofyear({SQL_FLIGHT_DATE}) AS INTEGER)"
SQL_TEXT_HOUR = (
    "CAST(substr(CASE WHEN length(CAST(crsdeptime AS VARCHAR)) = 4 "
    "THEN CAST(crsdeptime AS VARCHAR) ELSE '0' || CAST(crsdeptime AS VARCHAR) END, 1, 2) AS INTEGER)"
)
SQL_MERGED_ROUTE = (
    "CASE WHEN origin IS NOT NULL AND dest IS NOT NULL "
    "THEN least(origin, dest) || '<>' || greatest(origin, dest) END"
)


def _rate_sql(keys: dict[str, str], order: str) -> str:
    select = ", ".join(f"{expr} AS {name}" for name, expr in keys.items())
    names = ", ".join(keys)
    not_null = " AND ".join(f"{n} IS NOT NULL" for n in keys)
    return f"""
SELECT {names}, count_total, count_cancelled,
       CAST(count_cancelled AS DOUBLE) / CAST(count_total AS DOUBLE) * 100 AS cancelled_percent
FROM (
  SELECT {names}, CAST(count(*) AS BIGINT) AS count_total,
         CAST(sum(CASE WHEN cancelled = 1 THEN 1 ELSE 0 END) AS BIGINT) AS count_cancelled
  FROM (SELECT {select}, cancelled FROM flights)
  WHERE {not_null}
  GROUP BY {names}
)
WHERE count_cancelled > 0
ORDER BY {order}
"""


RATE_BY_CARRIER_SQL = _rate_sql({"uniquecarrier": "uniquecarrier"}, "cancelled_percent DESC, uniquecarrier")
RATE_BY_YEAR_SQL = _rate_sql({"year": "year"}, "year DESC")
RATE_BY_WEEK_SQL = _rate_sql({"week": SQL_ISO_WEEK}, "week DESC")
RATE_BY_ROUTE_SQL = _rate_sql({"route": SQL_MERGED_ROUTE}, "cancelled_percent DESC, route")
RATE_BY_MONTH_SQL = _rate_sql({"month": "month"}, "month")
RATE_BY_HOUR_SQL = _rate_sql({"hour": SQL_TEXT_HOUR}, "hour")
RATE_BY_ORIGIN_SQL = _rate_sql({"origin": "origin"}, "cancelled_percent DESC, origin")
RATE_BY_CARRIER_YEAR_SQL = _rate_sql({"uniquecarrier": "uniquecarrier", "year": "year"}, "uniquecarrier, year")
RATE_BY_CARRIER_WEEK_SQL = _rate_sql(
    {"uniquecarrier": "uniquecarrier", "week": SQL_ISO_WEEK}, "uniquecarrier, week"
)
RATE_BY_CARRIER_MONTH_SQL = _rate_sql({"uniquecarrier": "uniquecarrier", "month": "month"}, "uniquecarrier, month")
RATE_BY_DAY_OF_WEEK_SQL = _rate_sql({"dayofweek": "dayofweek"}, "dayofweek")
RATE_BY_WEEK_HOUR_SQL = _rate_sql({"week": SQL_ISO_WEEK, "hour": SQL_TEXT_HOUR}, "week, hour")

STORM_DAYS_SQL = f"""
WITH days AS (
  SELECT {SQL_FLIGHT_DATE} AS fl_date, origin, CAST(count(*) AS BIGINT) AS count_total,
         CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS count_cancelled
  FROM flights
  WHERE {SQL_FLIGHT_DATE} IS NOT NULL AND origin IS NOT NULL
  GROUP BY 1, 2
), rated AS (
  SELECT *, CAST(count_cancelled AS DOUBLE) / CAST(count_total AS DOUBLE) * 100 AS cancelled_percent,
         CAST(sum(count_cancelled) OVER (PARTITION BY origin) AS DOUBLE)
           / CAST(sum(count_total) OVER (PARTITION BY origin) AS DOUBLE) * 100 AS origin_percent
  FROM days
)
SELECT fl_date, origin, count_total, count_cancelled, cancelled_percent, origin_percent
FROM rated
WHERE count_cancelled >= 5 AND cancelled_percent >= 5.0 * origin_percent
ORDER BY count_cancelled DESC, fl_date, origin
"""

DIRECTED_ROUTES_SQL = """
SELECT origin || dest AS route, CAST(count(*) AS BIGINT) AS count_cancelled
FROM flights
WHERE cancelled = 1 AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin || dest
ORDER BY count_cancelled DESC, route
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cancelled_percent DESC, count_cancelled DESC, route) AS INTEGER)
         AS rank,
       route, count_total, count_cancelled, cancelled_percent
FROM ({RATE_BY_ROUTE_SQL})
ORDER BY rank
LIMIT 10
"""

TOP_CARRIERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY r.cancelled_percent DESC, r.uniquecarrier) AS INTEGER) AS rank,
       r.uniquecarrier, trim(c.description) AS name,
       r.count_total, r.count_cancelled, r.cancelled_percent
FROM ({RATE_BY_CARRIER_SQL}) r LEFT JOIN carriers c ON c.code = r.uniquecarrier
ORDER BY rank
LIMIT 10
"""

ROUTE_DIRECTION_BALANCE_SQL = f"""
SELECT route, forward, backward, forward - backward AS difference
FROM (
  SELECT {SQL_MERGED_ROUTE} AS route,
         CAST(sum(CASE WHEN origin <= dest THEN 1 ELSE 0 END) AS BIGINT) AS forward,
         CAST(sum(CASE WHEN origin > dest THEN 1 ELSE 0 END) AS BIGINT) AS backward
  FROM flights
  WHERE cancelled = 1 AND origin IS NOT NULL AND dest IS NOT NULL
  GROUP BY 1
)
ORDER BY route
"""

CANCELLATION_REASONS_SQL = """
SELECT uniquecarrier, cancellationcode, cancelled,
       CAST(cancelled AS DOUBLE) / CAST(sum(cancelled) OVER (PARTITION BY uniquecarrier) AS DOUBLE) * 100
         AS share_percent
FROM (
  SELECT uniquecarrier, cancellationcode, CAST(count(*) AS BIGINT) AS cancelled
  FROM flights
  WHERE cancelled = 1 AND uniquecarrier IS NOT NULL
  GROUP BY uniquecarrier, cancellationcode
)
ORDER BY uniquecarrier, cancellationcode NULLS LAST
"""


def _explore_part(report: str, key: str, where: str, directed: bool) -> str:
    total = "NULL" if directed else "count(*)"
    pct = "NULL" if directed else (
        "CAST(sum(CASE WHEN cancelled = 1 THEN 1 ELSE 0 END) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100"
    )
    return f"""
  SELECT '{report}' AS report, {key} AS key, CAST({total} AS BIGINT) AS count_total,
         CAST(sum(CASE WHEN cancelled = 1 THEN 1 ELSE 0 END) AS BIGINT) AS count_cancelled,
         {pct} AS cancelled_percent
  FROM flights WHERE {where} AND {key} IS NOT NULL GROUP BY {key}
  HAVING sum(CASE WHEN cancelled = 1 THEN 1 ELSE 0 END) > 0"""


EXPLORE_CANCELLATIONS_SQL = " UNION ALL ".join(
    [
        _explore_part("carrier", "uniquecarrier", "TRUE", False),
        _explore_part("year", "CAST(year AS VARCHAR)", "TRUE", False),
        _explore_part("week", f"CAST({SQL_ISO_WEEK} AS VARCHAR)", "TRUE", False),
        _explore_part("route", f"({SQL_MERGED_ROUTE})", "TRUE", False),
        _explore_part("directed_route", "(origin || dest)", "cancelled = 1", True),
    ]
)
