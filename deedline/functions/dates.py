"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order: day-first with slashes,
# day-first with dashes, then ISO year-first.
DATE_FORMATS = ("d/M/yyyy", "d-M-yyyy", "yyyy-M-d")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """First layout that parses wins; impossible or unknown values give null."""
    col = _col(c)
    if tuple(formats) == DATE_FORMATS:
        # only the slash layout can read a value with a slash, so try it alone there
        return F.when(F.instr(col, "/") > 0, F.try_to_date(col, formats[0])).otherwise(
            F.coalesce(F.try_to_date(col, formats[1]), F.try_to_date(col, formats[2]))
        )
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def quarter_start(c) -> Column:
    """First day of the calendar quarter of a date column."""
    return F.trunc(_col(c), "quarter")


def as_of_day(as_of=None) -> Column:
    """A date or ISO date string as a date; today without one."""
    return F.current_date() if as_of is None else F.to_date(F.lit(str(as_of)[:10]))


def open_quarter(day: Column) -> Column:
    """First day of the earliest quarter that isn't over by the end of ``day``."""
    return quarter_start(F.date_add(day, 1))


def day_diff(end, start) -> Column:
    """Whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(_col(end), _col(start))
