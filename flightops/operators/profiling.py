"""Schema, row-count and missing-value profiles of the flight table, and data-quality checks.

Each profile is one global aggregate: one ``count_if`` per column, computed in a single scan,
partially aggregated per task, then turned into one row per column with ``unpivot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import flight_date
from flightops.operators.lookups import bounded_broadcast

LABEL = "cancelled"


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark SQL type, nullability, row count.

    The schema is metadata; only the row count touches the data, so the result is one count
    aggregate with the column list attached as literals, evaluated lazily.
    """
    fields = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*fields)), "row_count").orderBy("position")


def with_flight_date(df: DataFrame) -> DataFrame:
    """Add ``fl_date``, the date from year, month and day parts (null when impossible)."""
    return df.withColumn("fl_date", flight_date())


def _null_counts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Nulls per column under each condition, as one row per column with one count per condition."""
    aggs = []
    for name, cond in conditions.items():
        for c in df.columns:
            aggs.append(F.count_if(cond & F.col(c).isNull()).alias(f"{name}\u0000{c}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"`{name}\u0000{c}`").alias(name) for name in conditions],
        )
        for c in df.columns
    ]
    return wide.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Nulls per column among cancelled flights, after adding ``fl_date``.

    Empty strings are not null; with no cancelled rows every count is 0.
    """
    dated = with_flight_date(df)
    return _null_counts(dated, {"null_count": F.col(label) == 1})


def table_report(df: DataFrame, label: str = LABEL) -> tuple[int, dict[str, int]]:
    """Row count and nulls per column among cancelled flights (``fl_date`` added), in one pass.

    One global aggregate; only its single row of counts reaches the driver.
    """
    dated = with_flight_date(df)
    cancelled = F.col(label) == 1
    row = dated.agg(
        F.count(F.lit(1)).alias("\u0000rows"),
        *[F.count_if(cancelled & F.col(c).isNull()).alias(c) for c in dated.columns],
    ).first()
    return int(row["\u0000rows"]), {c: int(row[c]) for c in dated.columns}


def unusable_columns(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Columns with at least one null among cancelled flights: they cannot inform the model."""
    return null_profile(df, label).where(F.col("null_count") > 0)


def null_profile_by_class(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Nulls per column among cancelled and among operated flights, side by side.

    Rows with a null label count in neither class.
    """
    dated = with_flight_date(df)
    return _null_counts(
        dated,
        {"cancelled_nulls": F.col(label) == 1, "operated_nulls": F.col(label) == 0},
    )


# Row-level issues the preparation job would meet, in report order; 'repeated_row' follows.
ISSUES = (
    "impossible_date",
    "null_label",
    "bad_label",
    "null_carrier",
    "null_endpoint",
    "odd_code",
    "after_midnight",
    "hour_24",
    "null_elapsed",
)


def _issue_conditions(label: str = LABEL) -> dict[str, Column]:
    code_ok = r"^[A-Z]{3}\z"
    return {
        "impossible_date": flight_date().isNull(),
        "null_label": F.col(label).isNull(),
        "bad_label": F.col(label).isNotNull() & ~F.col(label).isin(0, 1),
        "null_carrier": F.col("uniquecarrier").isNull(),
        "null_endpoint": F.col("origin").isNull() | F.col("dest").isNull(),
        "odd_code": (
            (F.col("origin").isNotNull() & ~F.col("origin").rlike(code_ok))
            | (F.col("dest").isNotNull() & ~F.col("dest").rlike(code_ok))
        ),
        "after_midnight": F.col("crsdeptime").between(1, 59),
        "hour_24": F.col("crsdeptime") == 2400,
        "null_elapsed": F.col("crselapsedtime").isNull(),
    }


def tag_issues(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows with at least one row-level issue, with an ``issues`` array naming each one.

    A narrow filter: the offending rows can be written apart for inspection without a shuffle.
    """
    conds = _issue_conditions(label)
    any_issue = None
    for c in conds.values():
        any_issue = c if any_issue is None else any_issue | c
    # The boolean test runs on every row; the tag array is built only for offending rows.
    # array_except with a null drops the conditions that did not hold, without a lambda.
    tags = F.array_except(
        F.array(*[F.when(c, F.lit(name)) for name, c in conds.items()]),
        F.array(F.lit(None).cast("string")),
    )
    return df.where(F.coalesce(any_issue, F.lit(False))).withColumn("issues", tags)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once, with ``copies`` (how often) and the tag ``issues``.

    Hashes of the rows are counted first; only rows whose hash repeats are then grouped on every
    column.
    """
    row_hash = F.xxhash64(*df.columns)
    repeated = df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    suspects = df.withColumn("_hash", row_hash).join(bounded_broadcast(repeated), "_hash", "left_semi")
    counted = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).withColumn("issues", F.array(F.lit("repeated_row")))


def issue_counts(tagged: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows per issue from the outputs of ``tag_issues`` and ``repeated_rows``.

    Both inputs hold only offending rows, so counting them is far cheaper than another pass
    over the flight table. Issues without rows show 0.
    """
    per_issue = tagged.agg(
        *[F.count_if(F.array_contains("issues", F.lit(name))).alias(name) for name in ISSUES]
    ).select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).alias("rows")) for n in ISSUES])
        )
    )
    extra = repeated.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("rows")
    ).select(F.lit("repeated_row").alias("issue"), "rows")
    return per_issue.unionByName(extra)


def flight_quality_check(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per issue; a row counts once in each issue it has. Issues without rows show 0.

    The row-level issues come from one global aggregate; ``repeated_row`` (copies beyond the
    first) from one grouped count over all columns.
    """
    conds = _issue_conditions(label)
    row_issues = df.agg(*[F.count_if(c).alias(name) for name, c in conds.items()])
    row_issues = row_issues.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("issue"), F.col(n).alias("rows")) for n in conds])
        )
    )
    extra = repeated_rows(df).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("rows")
    )
    repeated = extra.select(F.lit("repeated_row").alias("issue"), "rows")
    return row_issues.unionByName(repeated)


# Reference statements in DuckDB's SQL dialect over a view named ``flights``, for testing.
# Columns of the flight table as delivered, in table order.
FLIGHT_TABLE_COLUMNS = (
    "year", "month", "dayofmonth", "dayofweek", "deptime", "crsdeptime", "arrtime",
    "crsarrtime", "uniquecarrier", "flightnum", "tailnum", "actualelapsedtime",
    "crselapsedtime", "airtime", "arrdelay", "depdelay", "origin", "dest", "distance",
    "taxiin", "taxiout", "cancelled", "cancellationcode", "diverted", "carrierdelay",
    "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay",
)
_SQL_DATED = "(SELECT *, try(make_date(year, month, dayofmonth)) AS fl_date FROM flights)"

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE cancelled = 1 AND {c} IS NULL) AS BIGINT) AS null_count "
    f"FROM {_SQL_DATED}"
    for c in (*FLIGHT_TABLE_COLUMNS, "fl_date")
)

UNUSABLE_COLUMNS_SQL = f"SELECT * FROM ({NULL_PROFILE_SQL}) WHERE null_count > 0"

NULL_PROFILE_BY_CLASS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE cancelled = 1 AND {c} IS NULL) AS BIGINT) AS cancelled_nulls, "
    f"CAST(count(*) FILTER (WHERE cancelled = 0 AND {c} IS NULL) AS BIGINT) AS operated_nulls "
    f"FROM {_SQL_DATED}"
    for c in (*FLIGHT_TABLE_COLUMNS, "fl_date")
)

_SQL_ODD_CODE = "NOT regexp_full_match({c}, '[A-Z]{{3}}')"
FLIGHT_QUALITY_CHECK_SQL = f"""
WITH issues AS (
  SELECT
    count(*) FILTER (WHERE try(make_date(year, month, dayofmonth)) IS NULL) AS impossible_date,
    count(*) FILTER (WHERE cancelled IS NULL) AS null_label,
    count(*) FILTER (WHERE cancelled IS NOT NULL AND cancelled NOT IN (0, 1)) AS bad_label,
    count(*) FILTER (WHERE uniquecarrier IS NULL) AS null_carrier,
    count(*) FILTER (WHERE origin IS NULL OR dest IS NULL) AS null_endpoint,
    count(*) FILTER (WHERE {_SQL_ODD_CODE.format(c='origin')} OR {_SQL_ODD_CODE.format(c='dest')})
      AS odd_code,
    count(*) FILTER (WHERE crsdeptime BETWEEN 1 AND 59) AS after_midnight,
    count(*) FILTER (WHERE crsdeptime = 2400) AS hour_24,
    count(*) FILTER (WHERE crselapsedtime IS NULL) AS null_elapsed
  FROM flights
), copies AS (
  SELECT count(*) - 1 AS extra FROM flights GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT issue, CAST(rows AS BIGINT) AS rows FROM (
  UNPIVOT issues ON COLUMNS(*) INTO NAME issue VALUE rows
)
UNION ALL
SELECT 'repeated_row', CAST(coalesce(sum(extra), 0) AS BIGINT) FROM copies
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(FLIGHT_TABLE_COLUMNS))
