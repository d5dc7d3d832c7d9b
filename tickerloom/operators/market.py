"""Clean daily bars: parse values leniently, deduplicate by ticker and date, and fill nulls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tickerloom.functions.parsing import read_number, with_parsed_date
from tickerloom.operators.panel import (
    forward_backward_fill_sql,
    keep_last,
    get_present_columns,
    require_columns,
    with_row_id,
)
from tickerloom.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS
from tickerloom.settings import DateWindow

HAS_KEY = "ticker IS NOT NULL AND date IS NOT NULL"
PULL_ORDER = ("pull_id", "pos")


def read_bars(raw: DataFrame) -> DataFrame:
    """Parse the date and available value columns, dropping rows without a ticker or a valid date."""
    require_columns(raw, KEY_COLUMNS, "The market data")
    value_columns = [
        read_number(raw, column).alias(column)
        for column in get_present_columns(raw, BAR_VALUE_COLUMNS)
    ]
    return (
        with_parsed_date(with_row_id(raw))
        .filter(HAS_KEY)
        .select("row_id", *KEY_COLUMNS, *value_columns)
    )


def deduplicate_bars(raw: DataFrame) -> DataFrame:
    """Return the latest record per ticker and date, without filling nulls."""
    return keep_last(read_bars(raw)).drop("row_id")


def fill_bars(bars: DataFrame) -> DataFrame:
    """Forward-fill, then backward-fill, the value columns within each ticker.

    If a column is entirely null for a ticker, prices stay null and volume defaults to 0.
    """
    fill_exprs = {
        column: forward_backward_fill_sql(column)
        for column in get_present_columns(bars, BAR_VALUE_COLUMNS)
    }
    if "volume" in fill_exprs:
        fill_exprs["volume"] = f"coalesce({fill_exprs['volume']}, 0D)"
    return bars.withColumns({column: expr(sql) for column, sql in fill_exprs.items()})


def clean_market(raw: DataFrame) -> DataFrame:
    """Deduplicate and fill raw market data, giving one bar per ticker and date. This is idempotent."""
    return fill_bars(deduplicate_bars(raw))


def clean_fetched_bars(bars: DataFrame, window: DateWindow) -> DataFrame:
    """Deduplicate and fill vendor bars. The date window is applied last, so fills may use rows outside it."""
    return fill_bars(keep_last(bars, PULL_ORDER).drop(*PULL_ORDER)).filter(
        window.holds()
    )


def upsert_market(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched bars into raw market data, replacing matching rows entirely, then fill nulls.

    ``origin`` indicates whether a bar was ``inserted``, ``replaced`` or ``kept``.
    """
    combined = (
        read_bars(stored)
        .withColumn("fetched", lit(False))
        .unionByName(fetched.withColumn("fetched", lit(True)), allowMissingColumns=True)
    )
    value_aggs = [
        expr(
            f"if(max(fetched), max({column}) FILTER (WHERE fetched), max_by({column}, row_id)) AS {column}"
        )
        for column in get_present_columns(combined, BAR_VALUE_COLUMNS)
    ]
    origin_sql = "CASE WHEN min(fetched) THEN 'inserted' WHEN max(fetched) THEN 'replaced' ELSE 'kept' END AS origin"
    return fill_bars(combined.groupBy(KEY_COLUMNS).agg(*value_aggs, expr(origin_sql)))
