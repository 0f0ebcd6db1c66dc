"""Date and time expressions. Timestamp functions use UTC regardless of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from castlake.functions.scalar import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86_400


def to_micros(duration: datetime.timedelta) -> int:
    return duration // datetime.timedelta(microseconds=1)


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def decade(column: ColumnOrName) -> Column:
    return floor_to(F.year(column), 10)


def age_on(birth_date: ColumnOrName, as_of: datetime.date) -> Column:
    """Return the age in completed years on ``as_of``, or null if born after that date."""
    dob = as_column(birth_date)
    before_birthday = (
        F.month(dob) * 100 + F.dayofmonth(dob) > as_of.month * 100 + as_of.day
    )
    return F.when(
        dob <= F.lit(as_of), as_of.year - F.year(dob) - before_birthday.cast("int")
    )


def utc_hour(column: ColumnOrName) -> Column:
    return F.timestamp_seconds(floor_to(F.unix_seconds(column), _SECONDS_PER_HOUR))


def utc_date(column: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
