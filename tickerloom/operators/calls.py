"""Parse calls to the ingest entry point into a mode, a date window and a list of tickers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from tickerloom.functions.binding import evaluate_once
from tickerloom.functions.clock import market_date
from tickerloom.functions.json_text import json_object_sql
from tickerloom.functions.text import non_blank_items, trim
from tickerloom.settings import LOOKBACK_DAYS

APPEND = "append"
FULL = "full"
CACHED = "cached"
ERROR = "error"

# Unlike strings, variants distinguish between a missing key, a JSON null, 3, 3.0 and "3".
_BODY_SCHEMA = "tickers: variant, lookback_days: variant, append: variant"
_DAY_COUNT_PATTERN = r"^0*+([1-9]\d{0,4})\z"


def _extract_days_param(name: str, json_null_sql: str) -> Column:
    """Extract a day count as a trimmed string from the body, or from the query arguments if the key is missing."""
    value_sql = f"""
        CASE WHEN body.{name} IS NULL THEN arg_{name}
             WHEN is_variant_null(body.{name}) THEN {json_null_sql}
             WHEN schema_of_variant(body.{name}) IN ('BIGINT', 'STRING') THEN string(body.{name})
             ELSE 'no whole number'
        END"""
    return trim(value_sql)


def _extract_tickers() -> Column:
    strings_sql = "filter(cast(body.tickers AS array<variant>), item -> schema_of_variant(item) = 'STRING')"
    tickers_sql = f"""
        CASE WHEN body.tickers IS NULL THEN split(arg_tickers, ',')
             WHEN schema_of_variant(body.tickers) = 'STRING' THEN split(string(body.tickers), ',')
             WHEN schema_of_variant(body.tickers) LIKE 'ARRAY%' THEN transform({strings_sql}, item -> string(item))
        END"""
    return non_blank_items(tickers_sql)


def resolve_calls(calls_df: DataFrame) -> DataFrame:
    """Resolve the mode, date window and tickers of each call. An empty list means the configured tickers.

    ``append`` and ``lookback_days`` are mutually exclusive. A blank ``append`` means one day, and a call with
    neither gets mode ``cached``. An invalid call gets mode ``error`` and nulls in the other derived columns.
    """
    days_sql = f"""
        CASE WHEN append IS NULL AND lookback IS NULL THEN {LOOKBACK_DAYS}
             WHEN append IS NOT NULL AND lookback IS NOT NULL THEN NULL
             WHEN append = '' THEN 1
             ELSE int(nullif(regexp_extract(coalesce(append, lookback), r'{_DAY_COUNT_PATTERN}'), ''))
        END"""
    mode_sql = f"""
        CASE WHEN days IS NULL THEN '{ERROR}'
             WHEN append IS NOT NULL THEN '{APPEND}'
             WHEN lookback IS NOT NULL THEN '{FULL}'
             ELSE '{CACHED}'
        END"""
    is_valid = isnotnull("days")
    return (
        calls_df.withColumn(
            "body", evaluate_once(expr(json_object_sql("payload", _BODY_SCHEMA)))
        )
        .withColumns(
            {
                "append": _extract_days_param("append", "''"),
                "lookback": _extract_days_param("lookback_days", "NULL"),
            }
        )
        .withColumn("days", evaluate_once(expr(days_sql)))
        .withColumn("end_date", when(is_valid, market_date("received_at")))
        .withColumn("tickers", when(is_valid, _extract_tickers()))
        .selectExpr(
            "call_id",
            f"{mode_sql} AS mode",
            "days",
            "date_sub(end_date, days - 1) AS start_date",
            "end_date",
            "tickers",
        )
    )
