"""Date parsing, ages and date keys, independent of the session's time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    get,
    isnull,
    lit,
    month,
    substring,
    unix_date,
    weekday,
    when,
    year,
)

from starloom.functions.logic import as_column

SECONDS_PER_DAY = 86_400
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Anchored with \z, because $ would accept a trailing line break.
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def lacks_date_shape(text: Column | str) -> Column:
    """Return true unless the text matches YYYY-MM-DD. Invalid dates such as 2021-02-30 still match. Never null."""
    return isnull(text) | ~as_column(text).rlike(rf"\A{_DATE_PATTERN}")


def real_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null unless it is a valid date in years 1 to 9999."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?!0000){_DATE_PATTERN}"), text.try_cast("date"))


def leading_date(text: Column | str) -> Column:
    """Return the date prefix as a string, or null if it is invalid. Any trailing UTC offset is ignored."""
    prefix = substring(text, 1, 10)
    return when(real_date(prefix).isNotNull(), prefix)


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Return the full years between two dates, as for an age; negative if ``end`` precedes ``start``."""
    return ((_to_yyyymmdd(end) - _to_yyyymmdd(start)) / 10_000).cast("int")


def start_of_day(day: Column | str) -> Column:
    """Return the start of the day as a timestamp without time zone."""
    return as_column(day).cast("timestamp_ntz")


def date_key(day: Column | str) -> Column:
    """Return the date dimension key: the date's UTC midnight in epoch seconds."""
    return unix_date(day).cast("long") * SECONDS_PER_DAY


def day_of_key(key: Column | str) -> Column:
    """Convert a :func:`date_key` back to a date; null unless the key is a UTC midnight in years 1 to 9999."""
    key = as_column(key)
    min_key, max_key = (
        (day - date(1970, 1, 1)).days * SECONDS_PER_DAY for day in (date.min, date.max)
    )
    is_valid_key = key.between(min_key, max_key) & (key % SECONDS_PER_DAY == 0)
    return when(is_valid_key, date_from_unix_date((key / SECONDS_PER_DAY).cast("int")))


def padded_day_name(day: Column | str) -> Column:
    """Return the English weekday name, right-padded with spaces to nine characters to match the longest name."""
    return get(lit([name.ljust(9) for name in DAY_NAMES]), weekday(day))


def _to_yyyymmdd(day: Column | str) -> Column:
    return year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)
