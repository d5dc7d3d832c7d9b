"""Utilities for panel data: daily time series keyed by ticker and date.

Raw row counts per ticker are unbounded, and one ticker or duplicated row may dominate a table, so per-ticker
windows never run on raw rows. :func:`keep_last` first deduplicates them using partial aggregation, leaving
each series with at most one narrow row per calendar day regardless of input skew.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tickerloom.schemas import KEY_COLUMNS
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import create_local_dataframe

TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"
_CUMULATIVE_WINDOW = f"{TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_WINDOW = (
    f"{TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def require_columns(rows: DataFrame, columns: Sequence[str], dataset_name: str) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    missing = [column for column in columns if column not in rows.columns]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks the required columns: {', '.join(missing)}"
        )


def get_present_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in the DataFrame, in the given order."""
    available = set(rows.columns)
    return [column for column in columns if column in available]


def with_row_id(rows: DataFrame) -> DataFrame:
    """Ensure a numeric ``row_id`` column, generating it from the current row order if absent."""
    dtype = dict(rows.dtypes).get("row_id")
    if dtype == "string":
        error_sql = "raise_error(format_string('A row_id must be a whole number, got %s', row_id))"
        return rows.withColumn(
            "row_id", expr(f"coalesce(try_cast(row_id AS bigint), {error_sql})")
        )
    return rows if dtype else rows.withColumn("row_id", monotonically_increasing_id())


def assign_row_ids(
    rows: DataFrame, order: Sequence[str | Column], first_id: int = 0
) -> DataFrame:
    """Sort the rows globally and assign a monotonically increasing ``row_id``, which may have gaps."""
    return rows.orderBy(*order).withColumn(
        "row_id", monotonically_increasing_id() + first_id
    )


def with_position(
    rows: DataFrame, order: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Materialize the rows and add a consecutive, zero-based index in the given sort order.

    Each range partition is numbered independently, then offset by the sizes of the preceding partitions,
    so no single task processes all rows.
    """
    ranked = materialize(
        assign_row_ids(rows, order).withColumn("_range", spark_partition_id()), "ranked"
    )
    partitions = sorted(
        ranked.groupBy("_range")
        .agg(expr("min(row_id) AS first"), expr("count(*) AS size"))
        .collect()
    )
    starts = accumulate((part.size for part in partitions), initial=0)
    offsets = [
        (part["_range"], start - part.first)
        for part, start in zip(partitions, starts, strict=False)
    ]
    with_offsets = ranked.join(
        broadcast(
            create_local_dataframe(
                rows.sparkSession, offsets, "_range int, _shift bigint"
            )
        ),
        "_range",
    )
    return with_offsets.select(
        *rows.columns, expr("row_id + _shift").alias(output_column)
    )


def keep_last(rows: DataFrame, order: Sequence[str] = ("row_id",)) -> DataFrame:
    """Deduplicate by ticker and date, keeping the entire last row by ``order``, including its nulls."""
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    value_columns = [column for column in rows.columns if column not in KEY_COLUMNS]
    return rows.groupBy(KEY_COLUMNS).agg(
        *(
            expr(f"max_by(`{column}`, {sort_key}) AS `{column}`")
            for column in value_columns
        )
    )


def forward_fill_sql(column: str) -> str:
    """Return a SQL expression that forward-fills the column within each ticker."""
    return f"last({column}, true) OVER ({_CUMULATIVE_WINDOW})"


def forward_backward_fill_sql(column: str) -> str:
    """Return a SQL expression that forward-fills, then backward-fills, the column within each ticker.

    Forward filling leaves only leading nulls, which take the series' first non-null value. This needs one pass,
    whereas a frame from the current row to the end would be re-evaluated for every row.
    """
    return f"coalesce({forward_fill_sql(column)}, first({column}, true) OVER ({_UNBOUNDED_WINDOW}))"


def forward_fill(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in the given columns within each ticker."""
    return panel.withColumns(
        {column: expr(forward_fill_sql(column)) for column in columns}
    )


def long_form(rows: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot columns into ``place`` (the column index) and ``value``, so one aggregation covers them all."""
    value_exprs = ", ".join(f"double(`{column}`)" for column in columns)
    return rows.selectExpr(*keep, f"posexplode(array({value_exprs})) AS (place, value)")


def restore_feature_names(column_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map the ``place`` index from :func:`long_form` back to a ``feature`` name, with a row for every column."""
    feature_names = create_local_dataframe(
        column_stats.sparkSession, enumerate(columns), "place int, feature string"
    )
    return feature_names.join(column_stats, "place", "left").drop("place")
