"""Conversions from epoch milliseconds and strings to UTC dates and timestamps."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The daily load timestamp uses this UTC hour, regardless of the actual start time.
RUN_HOUR = 5

_ISO_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def utc_day(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date. Supports negative values (before 1970)."""
    return F.date_from_unix_date(
        F.floor(as_column(millis) / MILLIS_PER_DAY).try_cast("int")
    )


def utc_month(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to the first day of the UTC month."""
    return F.trunc(utc_day(millis), "month")


def millis_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    min_millis, max_millis = (
        epoch_millis(bound.replace(tzinfo=timezone.utc))
        for bound in (datetime.min, datetime.max)
    )
    return F.when(
        as_column(millis).between(min_millis, max_millis), F.timestamp_millis(millis)
    )


def ntz_to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` value to a timestamp, interpreting it as UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", epoch, as_column(timestamp_ntz))
    )


def text_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces. Zero dates and other invalid values become null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(rf"\A{_ISO_DAY}\z"), trimmed.try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with up to six fractional digits as a UTC timestamp. Other values become null."""
    is_well_formed = as_column(text).rlike(rf"\A{_ISO_DAY}T{_ISO_TIME}\z")
    return F.when(is_well_formed, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def run_time(day: ColumnOrName) -> Column:
    """Return the load timestamp for the extract dated `day`."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + RUN_HOUR * 3600
    )


def run_time_for_day(day: date) -> datetime:
    """Return the load timestamp for a Python date; the scalar equivalent of `run_time`."""
    return datetime.combine(day, time(RUN_HOUR), timezone.utc)


def epoch_millis(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds, rounding down."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def age_in_years(birth_date: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the age on `day`, negative before birth. In non-leap years, a 29 February birthday falls on 1 March."""

    def to_month_day(date_col: ColumnOrName) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    return (
        F.year(day)
        - F.year(birth_date)
        - (to_month_day(day) < to_month_day(birth_date)).cast("int")
    )
