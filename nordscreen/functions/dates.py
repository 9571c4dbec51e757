"""Date expressions: fiscal periods, panel year keys and UTC day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def fiscal_period_end(first_header: Column, i: Column) -> Column:
    """Last day of the month named by a 'YYYY-MM' header, ``i`` years later.

    Null when the header is not a valid 'YYYY-MM'.
    """
    valid = first_header.rlike(r"^\d{4}-\d{2}$")
    start = F.to_date(F.try_to_timestamp(F.concat(first_header, F.lit("-01")),
                                         F.lit("yyyy-MM-dd")))
    return F.when(valid, F.last_day(F.add_months(start, i * 12)))


def panel_year(period_end: Column, basis: str = "start") -> Column:
    """Panel year of a fiscal period.

    'start' keys a period by the calendar year in which it starts (period end
    minus eleven months); 'end' keys it by the year in which it ends.
    """
    if basis == "end":
        return F.year(period_end)
    if basis != "start":
        raise ValueError(f"year basis must be 'start' or 'end', not {basis!r}")
    return F.year(F.add_months(period_end, -11))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (timestamps), rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_DAY)).cast("int")
