"""Lag, return and rolling-window features computed per ticker.

Offsets and window sizes count rows, not calendar days. A feature is null if any of its inputs is missing or
its denominator is 0. All columns share one shuffle and one sort.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.functions.parsing import finite_sql
from tickerloom.operators.panel import (
    TICKER_WINDOW,
    get_present_columns,
    require_columns,
)
from tickerloom.schemas import KEY_COLUMNS, ROLLING_FEATURES

# Size of the largest window frame used by any rolling feature, including the current row.
HISTORY_ROWS = 14


def _lag_sql(column: str, offset: int) -> str:
    return f"lag({column}, {offset}) OVER ({TICKER_WINDOW})"


def _rolling_agg_sql(agg_func: str, column: str, window_size: int) -> str:
    frame = f"({TICKER_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"if(count({column}) OVER {frame} = {window_size}, {agg_func}({column}) OVER {frame}, NULL)"


def _relative_change_sql(value: str, base: str) -> str:
    return f"try_divide({value}, {base}) - 1"


# Each stage may reference columns from earlier stages.
_FEATURE_STAGES = [
    {
        "close_lag_1": _lag_sql("close", 1),
        "close_lag_2": _lag_sql("close", 2),
        "close_lag_3": _lag_sql("close", 3),
        "return_5d": _relative_change_sql("close", _lag_sql("close", 5)),
        "ma_3": _rolling_agg_sql("avg", "close", 3),
        "ma_7": _rolling_agg_sql("avg", "close", 7),
        "ma_14": _rolling_agg_sql("avg", "close", HISTORY_ROWS),
        "volume_change_1d": _relative_change_sql("volume", _lag_sql("volume", 1)),
        "volume_ma_5": _rolling_agg_sql("avg", "volume", 5),
    },
    {
        "return_1d": _relative_change_sql("close", "close_lag_1"),
        "return_3d": _relative_change_sql("close", "close_lag_3"),
        "close_to_lag_1": _relative_change_sql("close", "close_lag_1"),
        "price_vs_ma_7": _relative_change_sql("close", "ma_7"),
        "ma_ratio_3_7": _relative_change_sql("ma_3", "ma_7"),
        "volume_vs_ma_5": _relative_change_sql("volume", "volume_ma_5"),
        "day_of_week": "weekday(date)",
    },
    {"volatility_5": _rolling_agg_sql("stddev_samp", "return_1d", 5)},
]


def with_rolling_features(bars: DataFrame) -> DataFrame:
    """Add rolling features to a panel. ``intraday_range_pct`` is added only if ``high`` and ``low`` are present."""
    require_columns(bars, [*KEY_COLUMNS, "close", "volume"], "The gold data")
    df = bars
    for stage in _FEATURE_STAGES:
        df = df.withColumns({name: expr(sql) for name, sql in stage.items()})
    if {"high", "low"} <= set(bars.columns):
        df = df.withColumn("intraday_range_pct", expr("try_divide(high - low, close)"))
    # Extreme prices can overflow a sum or a ratio.
    finite_exprs = [
        f"{finite_sql(name)} AS {name}"
        for name in get_present_columns(df, ROLLING_FEATURES)
    ]
    return df.selectExpr(
        *(f"`{name}`" for name in bars.columns if name not in ROLLING_FEATURES),
        *finite_exprs,
    )
