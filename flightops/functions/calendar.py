"""Flight date and ISO week from the integer date parts of a flight row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flight_date(
    year: ColumnOrName = "year",
    month: ColumnOrName = "month",
    day: ColumnOrName = "dayofmonth",
) -> Column:
    """Date from year, month and day parts; null when a part is null or the date does not exist.

    ``make_date`` raises on 30 February under ANSI mode, so the parts are checked first with
    integer arithmetic: the nested ``CASE`` only builds the date once the month and the
    month's length are known to be valid. No string formatting or parsing is involved.
    """
    y, m, d = _col(year), _col(month), _col(day)
    month_ok = y.between(1, 9999) & m.between(1, 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(
        month_ok, F.when(d.between(1, month_days), F.make_date(y, m, d))
    ).cast("date")


def iso_week(date: ColumnOrName) -> Column:
    """ISO-8601 week, 1-53: weeks start on Monday and week 1 holds the year's first Thursday."""
    return F.weekofyear(_col(date)).cast("int")
