"""DuckDB expressions for cleaning and parsing raw values, shared by the reference SQL modules."""

from tickerloom.queries.inputs import APPEND_WINDOW, LOOKBACK_WINDOW, TODAY
from tickerloom.schemas import BAR_VALUE_COLUMNS

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
END_DATE = f"DATE '{TODAY}'"
LOOKBACK_START = f"DATE '{LOOKBACK_WINDOW.start}'"
APPEND_START = f"DATE '{APPEND_WINDOW.start}'"
BAR_VALUE_LIST = ", ".join(BAR_VALUE_COLUMNS)

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = (
    rf"\d{{4}}-\d\d-\d\d([T ]{_TIME_PATTERN}:[0-5]\d(\.\d+)?(Z|[+-]{_TIME_PATTERN})?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def for_each_column(template: str, columns: list[str] = BAR_VALUE_COLUMNS) -> str:
    """Substitute each column for ``@`` in the template and join the results with commas."""
    return ", ".join(template.replace("@", column) for column in columns)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    parsed = finite_or_null(f"TRY_CAST({trim(expr)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trim(expr)}, '{_NUMBER_PATTERN}') THEN {parsed} END"


def parse_local_date(expr: str) -> str:
    """Return SQL that parses the date part of an ISO 8601 string, ignoring any UTC offset."""
    return f"CASE WHEN regexp_full_match({trim(expr)}, '{_DATE_PATTERN}') THEN TRY_CAST(left({trim(expr)}, 10) AS DATE) END"


def parse_utc_date(expr: str) -> str:
    """Return SQL that converts an ISO 8601 string to its UTC date."""
    trimmed = trim(expr)
    abs_offset_minutes = (
        f"TRY_CAST({trimmed}[-5:-4] AS INT) * 60 + TRY_CAST({trimmed}[-2:] AS INT)"
    )
    sign = f"CASE {trimmed}[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END"
    utc_offset_minutes = (
        f"if(length({trimmed}) < 25, 0, coalesce({sign} * ({abs_offset_minutes}), 0))"
    )
    utc_timestamp = (
        f"TRY_CAST(left({trimmed}, 19) AS TIMESTAMP) - to_minutes({utc_offset_minutes})"
    )
    return f"CASE WHEN regexp_full_match({trimmed}, '{_DATE_PATTERN}') THEN CAST({utc_timestamp} AS DATE) END"


def market_date(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to its date in the America/New_York time zone."""
    return f"CAST(timezone('America/New_York', {timestamp_expr}) AS DATE)"
