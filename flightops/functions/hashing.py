"""Repeatable row selection by hashing a row's key, independent of partitioning and order.

A row is selected when the first 32 bits of the MD5 of ``<prefix><key>`` (read as an unsigned
number) fall below ``floor(fraction * 2^32)``. Because both sides are eight lower-case hex
digits, the numeric test is the same as comparing the hex text, so no base conversion is
needed per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions.calendar import ColumnOrName, _col

# Columns that together identify a scheduled flight leg, in key order.
FLIGHT_KEY_COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
    "crsdeptime",
)


def flight_key(columns: tuple[str, ...] | list[str] = FLIGHT_KEY_COLUMNS) -> Column:
    """The key columns as plain text, null as the empty string, joined by ``|``.

    ``concat_ws`` alone skips nulls and would shift the fields, so each part is coalesced first.
    Exact repeats of a row share the key.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws("|", *parts)


def hash_threshold_hex(fraction: float) -> str:
    """Eight-digit lower-case hex of ``floor(fraction * 2^32)``, the selection threshold."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    threshold = math.floor(fraction * 2**32)
    if threshold >= 2**32:
        # Sorts after every eight-digit hex string, so every row is selected.
        return "g"
    return format(threshold, "08x")


def hash_below(prefix: str, key: ColumnOrName, fraction: float) -> Column:
    """True when the MD5 bucket of ``prefix + key`` falls below ``fraction`` of the 32-bit range.

    A fraction of 1 selects every row (the threshold sorts after every hex digit).
    """
    digest_head = F.substring(F.md5(F.concat(F.lit(prefix), _col(key))), 1, 8)
    return digest_head < F.lit(hash_threshold_hex(fraction))
