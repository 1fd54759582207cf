"""Expressions for UTC dates, months and fixed periods, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def _floor_micros(moment: Column | str, period_micros: int) -> Column:
    micros = F.unix_micros(moment)
    return micros - F.pmod(micros, F.lit(period_micros))


def period_start(moment: Column | str, minutes: int) -> Column:
    """Truncate a timestamp to the start of its period of length ``minutes``."""
    return F.timestamp_micros(_floor_micros(moment, minutes * MICROS_PER_MINUTE))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_micros(moment, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)


def utc_month(moment: Column | str) -> Column:
    """Return the UTC month of a timestamp as an index that increases by one each month."""
    day = utc_day(moment)
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first date of the month for a ``utc_month`` index."""
    return F.make_date(
        F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1, F.lit(1)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
