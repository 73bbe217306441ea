"""A clean flight table from raw records: codes repaired, unusable rows apart, re-sent records once."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.functions import flight_date

CODES = ("uniquecarrier", "origin", "dest")
# Most hashes of repeated rows that are sent to every executor.
REPEATED_HASH_LIMIT = 2_000_000


def repaired_code(name: str) -> Column:
    """The code without spaces at its ends and with a-z as A-Z; null when nothing is left."""
    return F.nullif(F.translate(F.trim(name), string.ascii_lowercase, string.ascii_uppercase), F.lit(""))


def faults(label: str = "cancelled") -> Column:
    """Why a raw row cannot be used, as an array of reasons; empty for a usable row."""
    reasons = {
        "impossible_date": flight_date().isNull(),
        "no_label": F.col(label).isNull() | ~F.col(label).isin(0, 1),
        **{f"no_{name}": repaired_code(name).isNull() for name in CODES},
    }
    return F.array_compact(F.array(*[F.when(c, F.lit(reason)) for reason, c in reasons.items()]))


def unusable_flights(raw: DataFrame, label: str = "cancelled") -> DataFrame:
    """Rows that rates and training cannot use, as received, with their ``reasons``."""
    return raw.withColumn("reasons", faults(label)).where(F.size("reasons") > 0)


def curate_flights(raw: DataFrame, label: str = "cancelled", max_hashes: int = REPEATED_HASH_LIMIT) -> DataFrame:
    """Usable flights with repaired codes and ``fl_date``, each once.

    Rows that are equal in every column after the repair are one flight, sent again; rows that
    differ anywhere are different flights. Curating the result again changes nothing.

    Hashes of the rows are counted first. Rows whose hash occurs once stay where they are; only the
    others are exchanged and compared in full. When more than ``max_hashes`` hashes repeat, all rows
    are. Copies are merged within each task first, so a record sent very often does not fill one task.
    """
    columns = [c for c in raw.columns if c != "fl_date"]
    repaired = [repaired_code(c).alias(c) if c in CODES else F.col(f"`{c}`") for c in columns]

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.size(faults(label)) == 0).select(flight_date().alias("fl_date"), *repaired)

    # Rows that are equal after the repair have equal hashes; the reverse need not hold.
    row_hash = F.xxhash64(*[F.upper(F.trim(c)) if c in CODES else F.col(f"`{c}`") for c in columns])
    hashed = raw.withColumn("_hash", row_hash)
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    hashes = repeated.limit(max_hashes + 1).toArrow()
    if hashes.num_rows > max_hashes:
        return usable(raw).distinct()
    repeated = F.broadcast(raw.sparkSession.createDataFrame(hashes))
    once = usable(hashed.join(repeated, "_hash", "left_anti"))
    return once.unionAll(usable(hashed.join(repeated, "_hash", "left_semi")).distinct())


# Reference statement in DuckDB's SQL dialect over a view named ``flights``, for testing.
_REPAIRED = ", ".join(
    f"nullif(translate(trim({c}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '') AS {c}" for c in CODES
)
CURATED_FLIGHTS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT try(make_date(year, month, dayofmonth)) AS fl_date, * REPLACE ({_REPAIRED}) FROM flights
) WHERE fl_date IS NOT NULL AND cancelled IN (0, 1)
  AND uniquecarrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
"""
