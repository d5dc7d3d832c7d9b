"""Compute column medians and quartiles without collecting all values in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    expr,
    percentile_approx,
)

from tickerloom.operators.panel import long_form, restore_feature_names
from tickerloom.sources.tables import create_local_dataframe

BUCKETS = 1 << 14

# Both bucket expressions are monotonic in the value. Log bucketing splits each power of two into 128 buckets,
# so it needs no known range and is robust to outliers; the 1100 offset makes even the smallest double's exponent
# positive. Linear bucketing splits a known range into equal-width buckets.
_LOG_BUCKET_SQL = (
    "if(value = 0, 0D, sign(value) * floor((log2(abs(value)) + 1100) * 128))"
)
_LINEAR_BUCKET_SQL = (
    "if(size <= {buckets}, value, floor((value - low) / (high - low) * {buckets}))"
)


@dataclass(frozen=True)
class Median:
    """A column's median (0 if it has no values) and non-null count."""

    value: float = 0.0
    count: int = 0


def _find_median_buckets(values: DataFrame, bucket: str) -> list[Row]:
    """Return the one or two histogram buckets containing each column's middle values, in ascending order."""
    histogram = values.groupBy(
        "place", "below", "total", expr(bucket).alias("bucket")
    ).agg(
        expr("count(*) AS size"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    ranked = histogram.selectExpr(
        "place",
        "low",
        "high",
        "size",
        "below + sum(size) OVER (PARTITION BY place ORDER BY bucket) - size AS below",
        "coalesce(total, sum(size) OVER (PARTITION BY place)) AS total",
    )
    return sorted(
        ranked.filter(
            "below <= total DIV 2 AND below + size >= (total + 1) DIV 2"
        ).collect()
    )


def compute_exact_medians(
    rows: DataFrame, columns: Sequence[str], buckets: int = BUCKETS
) -> dict[str, Median]:
    """Compute exact medians of finite numeric columns. ``rows`` is scanned repeatedly and should be materialized.

    Spark's built-in ``median`` merges all distinct values in one task. Instead, each pass here builds a
    bounded-size histogram and narrows the search to the median bucket, until it holds a single distinct value.
    Two passes handle about ten million rows, and each additional pass multiplies that by ``buckets``.
    """
    medians = dict.fromkeys(columns, Median())
    if not columns:
        return medians
    values = long_form(rows, columns).filter("value IS NOT NULL")
    median_buckets = _find_median_buckets(
        values.selectExpr("*", "0L AS below", "bigint(NULL) AS total"), _LOG_BUCKET_SQL
    )
    while True:
        unresolved = []
        for column_index, column_buckets in groupby(
            median_buckets, key=lambda bucket: bucket.place
        ):
            lower, *upper = column_buckets
            if upper:
                medians[columns[column_index]] = Median(
                    lower.high / 2 + upper[0].low / 2, lower.total
                )
            elif lower.low == lower.high:
                medians[columns[column_index]] = Median(lower.low, lower.total)
            else:
                unresolved.append(lower)
        if not unresolved:
            return medians
        schema = "place int, low double, high double, size bigint, below bigint, total bigint"
        # Small enough to broadcast: at most one range per column.
        ranges = broadcast(
            create_local_dataframe(rows.sparkSession, unresolved, schema)
        )
        # Filter before unpivoting, since few rows have a value in any of these ranges.
        range_filters = [
            expr(f"double(`{columns[bucket.place]}`)").between(bucket.low, bucket.high)
            for bucket in unresolved
        ]
        unpivoted = long_form(
            rows.filter(array_contains(array(*range_filters), True)), columns
        )
        candidates = unpivoted.join(ranges, "place").filter(
            "value BETWEEN low AND high"
        )
        median_buckets = _find_median_buckets(
            candidates, _LINEAR_BUCKET_SQL.format(buckets=buckets)
        )


def estimate_quartiles(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute each column's non-null count and approximate quartiles in one pass; all are 0 if it has no values."""
    quartiles = (
        long_form(rows, columns)
        .groupBy("place")
        .agg(
            expr("count(value) AS n_values"),
            percentile_approx("value", [0.25, 0.5, 0.75], round(1 / rank_error)).alias(
                "quartiles"
            ),
        )
        .selectExpr(
            "place",
            "n_values",
            "quartiles[0] AS q25",
            "quartiles[1] AS median_value",
            "quartiles[2] AS q75",
        )
    )
    return restore_feature_names(quartiles, columns).fillna(0)
