"""Date keys and calendar arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal; a plain `lit` would be shifted by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to the warehouse format: UTC `timestamp_ntz`, truncated to seconds."""
    return timestamp_literal(EPOCH) + F.make_dt_interval(secs=F.unix_seconds(timestamp))


def strict_date(text: Column) -> Column:
    """Parse `text` as a date; return null unless it is a valid date in exact yyyy-MM-dd format."""
    return F.when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def all_strict_dates(date_strings: Column, cast_dates: Column) -> Column:
    """Check that an array contains only valid yyyy-MM-dd dates, given its cast to `array<date>`.

    One regex match on the joined array is several times cheaper than `strict_date` per element.
    """
    matches_format = F.array_join(date_strings, ",").rlike(rf"\A(?:{ISO_DATE},?)*+\z")
    return matches_format & ~F.exists(cast_dates, lambda day: day.isNull())


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day).cast("bigint") * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before `day`."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the calendar quarter containing `day`."""
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def key_month_number(key_col: str = "month_key") -> Column:
    """Return the `month_number` of the yyyyMMdd column named `key_col`."""
    return F.expr(
        f"CAST({key_col} DIV 10000 * 12 + {key_col} DIV 100 % 100 - 1 AS INT)"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two `timestamp_ntz` values."""
    return (end - start).cast("bigint")
