"""Clean training rows and their repeatable train/test assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import hash_below
from flightops.operators.prepare import TRAINING_COLUMNS, drop_incomplete
from flightops.sources.prepared_csv import PREPARED_ROWS_SQL, parse_prepared_lines

SPLIT_PREFIX = "split:42:"
TEST_FRACTION = 0.25
ROW_KEY = ("file_name", "line_no")


def clean_rows(lines: DataFrame) -> DataFrame:
    """Parsed training lines with a value in every one of the 12 prepared columns."""
    return drop_incomplete(parse_prepared_lines(lines), TRAINING_COLUMNS)


def is_test(prefix: str = SPLIT_PREFIX, fraction: float = TEST_FRACTION) -> Column:
    """True for rows held out for testing, by the MD5 of ``prefix`` + ``file_name|line_no``.

    Depends only on the row's identity, so the split is the same under any partitioning and
    needs no global sort. Its salt differs from the sampling salt, so sampled rows do not all
    land on one side.
    """
    key = F.concat(F.col("file_name"), F.lit("|"), F.col("line_no").cast("string"))
    return hash_below(prefix, key, fraction)


def with_split(df: DataFrame, prefix: str = SPLIT_PREFIX, fraction: float = TEST_FRACTION) -> DataFrame:
    """Add the boolean ``is_test`` column."""
    return df.withColumn("is_test", is_test(prefix, fraction))


def train_test_split(clean: DataFrame) -> DataFrame:
    """One row per clean row: its identity and whether it is a test row."""
    return with_split(clean).select(*ROW_KEY, "is_test")


# Reference statements in DuckDB's SQL dialect over a view named ``training_csv``, for testing.
CLEAN_ROWS_SQL = f"""
SELECT *, CAST('0x' || substr(md5('split:42:' || file_name || '|' || CAST(line_no AS VARCHAR)), 1, 8)
              AS BIGINT) < 1073741824 AS is_test
FROM ({PREPARED_ROWS_SQL})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in TRAINING_COLUMNS)}
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT file_name, line_no, is_test FROM ({CLEAN_ROWS_SQL})"
