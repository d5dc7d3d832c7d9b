"""Timestamp-to-date and timestamp-to-hour conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    timestamp_seconds,
    unix_seconds,
)

from tickerloom.settings import MARKET_TIME_ZONE

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(floor(unix_seconds(instant) / _DAY_SECONDS).cast("int"))


def market_date(instant: Column | str) -> Column:
    """Return the timestamp's date in the exchange's time zone."""
    return utc_date(from_utc_timestamp(instant, MARKET_TIME_ZONE))


def utc_hour(instant: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _HOUR_SECONDS) * _HOUR_SECONDS
    )
