"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's `date_trunc`, `date_format` and `timestampdiff` interpret TIMESTAMP_NTZ values in the
session time zone, which shifts timestamps in a DST gap. Subtraction doesn't, so it is used instead.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Earlier than any possible source timestamp, so ordinal seconds are positive and truncation
# always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0000-12-31 00:00:00'"

_OFFSET_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?) [+-]\d\d:\d\d\z"
)


def time_literal(value: datetime | date | None) -> Column:
    """Build a TIMESTAMP_NTZ literal; a plain `lit` would apply the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def to_ordinal_second(time: Column) -> Column:
    """Convert a timestamp to whole seconds since `_ORIGIN`; multiples of 86,400 are midnight."""
    return (time - F.expr(_ORIGIN)).cast("long")


def ceil_ordinal_second(time: Column) -> Column:
    """Convert a timestamp to an ordinal second, rounding up."""
    return (time - F.expr(f"{_ORIGIN} + INTERVAL 1 MICROSECOND")).cast("long") + 1


def from_ordinal_second(ordinal: Column) -> Column:
    """Convert an ordinal second back to a timestamp."""
    return F.expr(_ORIGIN) + ordinal.cast("interval second")


def whole_second(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_ordinal_second(to_ordinal_second(time))


def period_start(time: Column, period_days: int) -> Column:
    """Return the start date of the tumbling window of `period_days` days containing `time`."""
    day = time.cast("date")
    day_index = F.datediff(day, F.lit(date.min.isoformat()).cast("date"))
    return F.date_sub(day, day_index % period_days)


def is_on_days(time: Column, days: Collection[date | None]) -> Column:
    """Check whether `time` is on one of `days`; None matches null. Supports predicate pushdown."""
    matches_null = time.isNull() & F.lit(None in days)
    if not (sorted_days := sorted(filter(None, days))):
        return matches_null
    upper_bound = datetime.combine(sorted_days[-1], datetime.max.time())
    in_range = time.between(time_literal(sorted_days[0]), time_literal(upper_bound))
    return (
        in_range & F.array_contains(day_literals(sorted_days), time.cast("date"))
        | matches_null
    )


def day_literals(days: Collection[date | None]) -> Column:
    """Build a date array literal from `days`, skipping None."""
    iso_dates = F.split(
        F.lit(",".join(day.isoformat() for day in days if day) or None), ","
    )
    return iso_dates.cast("array<date>")


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds from `start` to `end`; negative if `end` is earlier."""
    return (end - start).cast("decimal(18,6)").cast("double")


def wall_clock(text: Column) -> Column:
    """The local time of text like `2026-10-25 02:30:00.5 +02:00`, or null if it is malformed.

    The offset is dropped, not applied, and the fraction is cut to microseconds.
    """
    return F.regexp_extract(text, _OFFSET_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def offset_minutes(text: Column) -> Column:
    """Extract the signed UTC offset in minutes, or null if `wall_clock` cannot parse `text`."""
    hours = F.substring(text, -5, 2).try_cast("int")
    minutes = F.substring(text, -2, 2).try_cast("int")
    sign = F.when(F.substring(text, -6, 1) == "-", -1).otherwise(1)
    return F.when(wall_clock(text).isNotNull(), sign * (hours * 60 + minutes))


def age_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on `as_of`; negative for a future birth date.

    In non-leap years, someone born on 29 February turns a year older on 1 March.
    """
    birthday = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    is_before_birthday = birthday > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
