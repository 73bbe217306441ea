"""Scanning the flight table and the other inputs.

A table is named either by a catalog name (``db.flights``) or by a path. Operators accept any
DataFrame with the columns they need and pass extra columns through, so a caller can filter or
prune partitions before handing the frame over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Columns the preparation and exploration jobs read from the raw flight table.
FLIGHT_COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
    "crsdeptime",
    "crsarrtime",
    "crselapsedtime",
    "distance",
    "cancelled",
)

# Sort order of a repeatable trial slice of the flight table.
SLICE_ORDER = (
    "year",
    "month",
    "dayofmonth",
    "crsdeptime",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
)


def _looks_like_path(source: str) -> bool:
    return "/" in source or ":" in source


def read_table(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read a table by catalog name, or a folder or file path in the given format."""
    if _looks_like_path(source):
        return spark.read.format(fmt).load(source)
    return spark.table(source)


def table_from_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: Iterable[str], what: str = "table") -> DataFrame:
    """Return ``df`` unchanged, or raise naming every required column it lacks."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def scan_table(spark: SparkSession, source: str, required: Iterable[str] = FLIGHT_COLUMNS) -> DataFrame:
    """Read the flight table by name or path, check the needed columns, pass every column through."""
    return require_columns(read_table(spark, source), required, what=source)


def scan_limit(
    df: DataFrame, n: int = 10000, order: Iterable[str] = SLICE_ORDER, prefix_columns: int = 3
) -> DataFrame:
    """A repeatable slice of ``n`` rows for a trial run: the first ``n`` rows in ``order``
    (ascending, nulls first), with the order columns and the label.

    A plain ordered limit sends up to ``n`` rows from every partition of the table to one
    task. Instead, rows are first counted per value of the order's leading columns (the date
    parts by default, so at most one row per calendar day). A running count over that small
    histogram finds the leading values that can hold the first ``n`` rows; only rows with those
    values (at most ``n`` distinct values, broadcast) go on to the ordered limit.
    """
    order = list(order)
    keep = order + ["cancelled"]
    lead = order[:prefix_columns]
    sort_lead = [F.col(c).asc_nulls_first() for c in lead]
    histogram = df.groupBy(*lead).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(
        Window.orderBy(*sort_lead).rowsBetween(Window.unboundedPreceding, -1)
    )
    needed = (
        histogram.withColumn("_before", F.coalesce(earlier, F.lit(0)))
        .where(F.col("_before") < n)
        .select(*[F.col(c).alias(f"_lead_{c}") for c in lead])
    )
    match = None
    for c in lead:
        cond = F.col(c).eqNullSafe(F.col(f"_lead_{c}"))
        match = cond if match is None else match & cond
    head = df.select(*keep).join(F.broadcast(needed), match, "left_semi")
    return head.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
