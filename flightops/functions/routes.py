"""Route keys from origin and destination airport codes, compared as stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightops.functions.calendar import ColumnOrName, _col


def merged_route(origin: ColumnOrName = "origin", dest: ColumnOrName = "dest") -> Column:
    """``A<>B`` with the smaller code first in binary order, so both directions share a key.

    Null when either endpoint is null (``least`` would otherwise skip the null).
    """
    o, d = _col(origin), _col(dest)
    route = F.concat(F.least(o, d), F.lit("<>"), F.greatest(o, d))
    return F.when(o.isNotNull() & d.isNotNull(), route)


def directed_route(origin: ColumnOrName = "origin", dest: ColumnOrName = "dest") -> Column:
    """Origin followed directly by destination; null when either is null."""
    return F.concat(_col(origin), _col(dest))
