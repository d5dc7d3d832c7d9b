"""Audit raw market data for rejected cells, revised bars, trading gaps and imputed closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull, isnull

from tickerloom.functions.parsing import read_date, read_number, with_parsed_date
from tickerloom.operators.market import HAS_KEY, deduplicate_bars, read_bars
from tickerloom.operators.panel import (
    TICKER_WINDOW,
    forward_backward_fill_sql,
    get_present_columns,
    require_columns,
    with_row_id,
)
from tickerloom.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS


def find_rejected_cells(raw: DataFrame) -> DataFrame:
    """Return one row per invalid cell. ``row_dropped`` indicates whether cleaning drops the entire row."""
    invalid_conditions = {
        "ticker": isnull("ticker"),
        "date": read_date(raw).isNull(),
        **{
            column: isnotnull(column) & read_number(raw, column).isNull()
            for column in get_present_columns(raw, BAR_VALUE_COLUMNS)
        },
    }
    stack_args = ", ".join(
        f"'{column}', string({column}), bad_{column}" for column in invalid_conditions
    )
    return (
        with_row_id(raw)
        .withColumns(
            {
                f"bad_{column}": condition
                for column, condition in invalid_conditions.items()
            }
        )
        .selectExpr(
            "row_id",
            f"stack({len(invalid_conditions)}, {stack_args}) AS (column_name, raw_text, bad)",
            "bad_ticker OR bad_date AS row_dropped",
        )
        .filter("bad")
        .drop("bad")
    )


def build_quality_report(raw: DataFrame) -> DataFrame:
    """Report row and null counts per value column, before and after cleaning, in a single pass.

    Nulls are filled whenever the ticker has any value in that column, so they can be counted without running the fill.
    """
    require_columns(raw, KEY_COLUMNS, "The market data")
    columns = get_present_columns(raw, BAR_VALUE_COLUMNS)
    if not columns:
        raise ValueError("The market data has no value column to report on")

    def build_exprs(*templates: str) -> list[Column]:
        return [
            expr(template.format(column))
            for template in templates
            for column in columns
        ]

    ticker_stats = (
        with_parsed_date(with_row_id(raw))
        .withColumns(
            {f"value_{column}": read_number(raw, column) for column in columns}
        )
        .groupBy(KEY_COLUMNS)
        .agg(
            expr("count(*) AS rows"),
            *build_exprs(
                "count({0}) AS cells_{0}",
                "count(value_{0}) AS numbers_{0}",
                "max_by(value_{0}, row_id) AS {0}",
            ),
        )
        .groupBy("ticker")
        .agg(
            expr("sum(rows) AS rows"),
            expr(f"count_if({HAS_KEY}) AS bars"),
            *build_exprs(
                "sum(cells_{0}) AS cells_{0}", "sum(numbers_{0}) AS numbers_{0}"
            ),
            *build_exprs("count(ticker, date, {0}) AS known_{0}"),
        )
    )
    report_structs = ", ".join(map(_column_quality_sql, columns))
    return (
        ticker_stats.selectExpr(f"array({report_structs}) AS lines")
        .selectExpr("inline(lines)")
        .fillna(0)
    )


def _column_quality_sql(column: str) -> str:
    is_fillable = "true" if column == "volume" else f"known_{column} > 0"
    return f"""
        struct('{column}' AS column_name,
               sum(rows) AS rows_before,
               sum(bars) AS rows_after,
               sum(rows - cells_{column}) AS missing_before,
               sum(cells_{column} - numbers_{column}) AS unreadable,
               sum(if({is_fillable}, bars - known_{column}, 0)) AS filled,
               sum(if({is_fillable}, 0, bars)) AS missing_after)"""


def find_revised_bars(raw: DataFrame) -> DataFrame:
    """Find bars with multiple records and report how keeping the latest one affects the close."""
    versions = (
        read_bars(raw)
        .groupBy(*KEY_COLUMNS, *get_present_columns(raw, BAR_VALUE_COLUMNS))
        .agg(
            expr("count(*) AS copies"),
            expr("min(row_id) AS first_id"),
            expr("max(row_id) AS last_id"),
        )
    )
    return (
        versions.groupBy(KEY_COLUMNS)
        .agg(
            expr("sum(copies) AS versions"),
            expr("count(*) AS distinct_versions"),
            expr("min_by(close, first_id) AS first_close"),
            expr("max_by(close, last_id) AS last_close"),
            expr("max_by(close, last_id) IS NULL AND count(close) > 0 AS close_lost"),
        )
        .filter("versions > 1")
    )


def find_trading_gaps(raw: DataFrame) -> DataFrame:
    """Find gaps between a ticker's consecutive bars, measured in days on which other tickers traded."""
    bar_keys = read_bars(raw).select(KEY_COLUMNS).distinct()
    # The calendar has one row per date, so the unpartitioned window and broadcast stay small at any input size.
    calendar = (
        bar_keys.select("date")
        .distinct()
        .selectExpr("date", "row_number() OVER (ORDER BY date) AS session")
    )
    return (
        bar_keys.join(broadcast(calendar), "date")
        .selectExpr(
            "ticker",
            f"lag(date) OVER ({TICKER_WINDOW}) AS previous_date",
            "date AS next_date",
            f"session - lag(session) OVER ({TICKER_WINDOW}) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def find_filled_runs(raw: DataFrame) -> DataFrame:
    """Find runs of consecutive bars with a null close, with each run's fill direction and value.

    The running count of non-null closes is constant within a run, so it serves as the grouping key.
    """
    bars = deduplicate_bars(raw).selectExpr(
        *KEY_COLUMNS,
        "close IS NULL AS missing",
        f"count(close) OVER ({TICKER_WINDOW} ROWS UNBOUNDED PRECEDING) AS closes_so_far",
        f"{forward_backward_fill_sql('close')} AS supplied",
    )
    direction = "CASE WHEN closes_so_far > 0 THEN 'forward' WHEN count(supplied) > 0 THEN 'backward' ELSE 'none' END"
    return (
        bars.filter("missing")
        .groupBy("ticker", "closes_so_far")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("int(count(*)) AS n_rows"),
            expr(f"{direction} AS direction"),
            expr("max(supplied) AS close"),
        )
        .drop("closes_so_far")
    )
