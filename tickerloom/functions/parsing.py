"""Permissive date and number parsers: malformed values become null instead of failing the job.

Spark's casts accept invalid input (``12d`` as a number, ``2026`` and ``2026-01-02 bad`` as dates), so values
are validated with a regex before they are cast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, TimestampType

from tickerloom.functions.binding import let, evaluate_once
from tickerloom.functions.clock import utc_date
from tickerloom.functions.text import SPACE, trim_sql

_NUMBER = rf"^{SPACE}*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{SPACE}*+\z"
_PLAIN_NUMBER = r"^\d{1,99}+(?:\.\d++)?\z"

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"{_HOUR_MINUTE}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE})?"
_DATE = rf"^{SPACE}*+(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_TIME})?{SPACE}*+\z"
_MIN_LENGTH_WITH_OFFSET = len("YYYY-MM-DDTHH:MM:SS+HH:MM")


def finite_sql(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null. Spark orders NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def number(text: str) -> Column:
    """Parse an ASCII decimal string, with an optional sign and exponent, as a finite double."""
    bindings = {
        "cell": text,
        "parsed": f"if(cell RLIKE r'{_NUMBER}', double({trim_sql('cell')}), NULL)",
    }
    # Fast path: nearly all values are plain decimals, which need no trimming or overflow check.
    return expr(
        f"if({text} RLIKE r'{_PLAIN_NUMBER}', double({text}), {let(bindings, finite_sql('parsed'))})"
    )


def _parse_date_sql(text: str) -> str:
    parsed_date = (
        f"coalesce(try_cast({text} AS date), try_cast({trim_sql(text)} AS date))"
    )
    return f"if({text} RLIKE r'{_DATE}', {parsed_date}, NULL)"


def day_as_written(text: str) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring its time and offset. Used for price bars."""
    return expr(_parse_date_sql(text))


def utc_day(text: str) -> Column:
    """Parse an ISO date or timestamp to its UTC date, assuming UTC if it has no offset. Used for news."""

    def parse_minutes_sql(pos: int) -> str:
        return f"(try_cast(substr(iso, {pos}, 2) AS int) * 60 + try_cast(substr(iso, {pos + 3}, 2) AS int))"

    utc_offset = f"CASE substr(iso, -6, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 END * {parse_minutes_sql(-5)}"
    day_shift = let(
        {"iso": trim_sql(text)},
        f"coalesce(int(floor(({parse_minutes_sql(12)} - {utc_offset}) / 1440)), 0)",
    )
    return expr(
        f"{_parse_date_sql(text)} + if(octet_length({text}) < {_MIN_LENGTH_WITH_OFFSET}, 0, {day_shift})"
    )


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def read_number(df: DataFrame, column: str) -> Column:
    """Convert a string or numeric column to finite doubles."""
    return (
        number(f"`{column}`")
        if _is_string_column(df, column)
        else expr(finite_sql(f"double(`{column}`)"))
    )


def read_date(df: DataFrame, column: str = "date", *, utc: bool = False) -> Column:
    """Convert a string, date or timestamp column to dates."""
    if _is_string_column(df, column):
        return utc_day(f"`{column}`") if utc else day_as_written(f"`{column}`")
    return (
        utc_date(column)
        if isinstance(df.schema[column].dataType, TimestampType)
        else col(column).cast("date")
    )


def with_parsed_date(df: DataFrame, *, utc: bool = False) -> DataFrame:
    """Parse the ``date`` column. Predicate pushdown still applies if the column is already typed."""
    parsed_date = read_date(df, utc=utc)
    return df.withColumn(
        "date",
        evaluate_once(parsed_date) if _is_string_column(df, "date") else parsed_date,
    )
