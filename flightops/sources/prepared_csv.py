"""Prepared training data as CSV text: parsing raw lines, and writing and reading CSV folders.

The training job receives the prepared set as lines of text files (one header line per file,
then comma-separated rows without quoting), written by a single-machine export. Parsing
follows what a dataframe library's CSV reader does with such files: fields are matched to the
header by name, common missing-value tokens become null, and an integer column written as
``905.0`` (because it had a missing value) still reads as 905.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.operators.lookups import bounded_broadcast
from flightops.operators.prepare import TRAINING_COLUMNS, TRAINING_SCHEMA

# Text a dataframe-library CSV reader takes as a missing value (its default list, case-sensitive).
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The missing-value tokens as a SQL list of string literals.
_SQL_TOKENS = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in MISSING_TOKENS)

INTEGER_COLUMNS = (
    "flightnum",
    "crsdeptime",
    "crsarrtime",
    "cancelled",
    "crselapsedtime",
    "distance",
    "hour",
    "week",
)
STRING_COLUMNS = ("uniquecarrier", "origin", "dest")

# Largest number of files whose header lines are broadcast to the data lines.
HEADER_BROADCAST_LIMIT = 1_000_000


def parse_prepared_lines(lines: DataFrame) -> DataFrame:
    """Typed training rows from ``(file_name, line_no, line)`` text lines.

    Line 1 of each file is its header and names the fields; every other line is one row. The
    headers (one per file) meet the data lines through a broadcast join after their count is
    checked, so the data lines are never shuffled. Fields are found by name in the header,
    then missing-value tokens are nulled, then values are typed: each step is its own
    projection, so every intermediate value is computed once per row.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"), F.split(F.col("line"), ",", -1).alias("_header")
    )
    headers = bounded_broadcast(headers, HEADER_BROADCAST_LIMIT)
    data = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", F.split(F.col("line"), ",", -1).alias("_fields")
    )
    joined = data.join(headers, F.col("file_name") == F.col("_h_file"), "inner")
    # get() is null for a position past the end of the row (a cut-short line) or for a column
    # the header lacks (position 0 - 1).
    raw = joined.select(
        "file_name",
        "line_no",
        *[
            F.get(F.col("_fields"), F.array_position(F.col("_header"), F.lit(c)) - 1).alias(c)
            for c in TRAINING_COLUMNS
        ],
    )
    return type_prepared_fields(raw, ["file_name", "line_no"])


def type_prepared_fields(fields: DataFrame, keys: list[str]) -> DataFrame:
    """Type the 12 prepared columns, given as text, the way a dataframe-library reader does.

    Missing-value tokens and empty fields become null; integer columns accept ``905`` and
    ``905.0``; ``fl_date`` reads ``yyyy-mm-dd``; codes stay as written. Each step is its own
    projection, so every intermediate value is computed once per row. ``keys`` pass through.
    """
    # One SQL expression per column keeps plan building cheap; the token list is a hashed set.
    present = fields.select(
        *keys,
        *[
            F.expr(f"CASE WHEN `{c}` NOT IN ({_SQL_TOKENS}) AND `{c}` <> '' THEN `{c}` END").alias(c)
            for c in TRAINING_COLUMNS
        ],
    )
    # '905' and '905.0' read as 905; anything else is null.
    digits = present.select(
        *keys,
        "fl_date",
        *STRING_COLUMNS,
        *[F.regexp_extract(F.col(c), r"^([+-]?[0-9]+)(\.0*)?$", 1).alias(c) for c in INTEGER_COLUMNS],
    )
    date_ok = F.col("fl_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    typed = {
        "fl_date": F.when(date_ok, F.try_to_date(F.col("fl_date"), "yyyy-MM-dd")),
        **{c: F.col(c) for c in STRING_COLUMNS},
        **{c: F.when(F.col(c) != "", F.col(c).try_cast("int")) for c in INTEGER_COLUMNS},
    }
    return digits.select(*keys, *[typed[c].alias(c) for c in TRAINING_COLUMNS])


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files exported by a single-machine dataframe library into typed training rows.

    Every field is read as text under the header's names (no inference, so ``905.0`` and
    ``NA`` are seen as written) and then typed by ``type_prepared_fields``. Columns the files
    lack are null.
    """
    text = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .csv(path)
    )
    present = set(text.columns)
    fields = text.select(
        *[
            (F.col(c) if c in present else F.lit(None)).cast("string").alias(c)
            for c in TRAINING_COLUMNS
        ]
    )
    return type_prepared_fields(fields, [])


def _csv_options(writer_or_reader):
    # Keep spaces around codes exactly as they are on both write and read.
    return (
        writer_or_reader.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("multiLine", True)
    )


# A code may hold a line break, so files are read whole; this keeps them small enough for a task.
ROWS_PER_FILE = 1_000_000


def write_prepared_csv(df: DataFrame, path: str) -> None:
    """Write the training set as a new CSV folder at ``path``, one header line per file.

    Every task writes its own file, so the export is as parallel as the data; nothing is
    gathered on one machine. An existing ``path`` is never replaced: the write fails instead,
    and jobs give each run's output a new folder.
    """
    rows = df.select(*TRAINING_COLUMNS).write.mode("errorifexists")
    _csv_options(rows.option("maxRecordsPerFile", ROWS_PER_FILE)).csv(path)


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared CSV folder with the explicit 12-column training schema (no inference).

    Spark writes a null as an empty field and an empty string as ``""``. Reading with a null
    marker that never occurs in the data keeps the two apart: the empty field reads as null
    and ``""`` as the empty string.
    """
    reader = _csv_options(spark.read.schema(TRAINING_SCHEMA)).option("nullValue", "\u0000")
    return reader.csv(path)


# Reference statement in DuckDB's SQL dialect over a view named ``training_csv``, for testing:
# typed rows of the prepared lines, fields matched to each file's header by name.
def _sql_field(name: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    raw = f"d.f[list_position(d.h, '{name}')]"
    return f"(CASE WHEN {raw} IN ({tokens}) OR {raw} = '' THEN NULL ELSE {raw} END)"


def _sql_integer(name: str) -> str:
    text = _sql_field(name)
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)', 1) AS INTEGER) END)"
    )


def _sql_date(name: str) -> str:
    text = _sql_field(name)
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END)"


_SQL_TYPED = {
    "fl_date": _sql_date("fl_date"),
    **{c: _sql_field(c) for c in STRING_COLUMNS},
    **{c: _sql_integer(c) for c in INTEGER_COLUMNS},
}

PREPARED_ROWS_SQL = f"""
SELECT d.file_name, d.line_no,
       {", ".join(f"{_SQL_TYPED[c]} AS {c}" for c in TRAINING_COLUMNS)}
FROM (
  SELECT t.file_name, t.line_no, string_split(t.line, ',') AS f, hd.h
  FROM training_csv t
  JOIN (SELECT file_name, string_split(line, ',') AS h FROM training_csv WHERE line_no = 1) hd
    ON hd.file_name = t.file_name
  WHERE t.line_no > 1
) d
"""
