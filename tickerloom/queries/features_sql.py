"""DuckDB reference SQL for the feature queries."""

from tickerloom.queries.gold_sql import APPENDED_GOLD, NORMALIZED_GOLD, RELABELLED_GOLD
from tickerloom.queries.inputs_sql import (
    END_DATE,
    LOOKBACK_START,
    BAR_VALUE_LIST,
    for_each_column,
)
from tickerloom.queries.sentiment_sql import build_list_sentiment_sql
from tickerloom.schemas import (
    FEATURES,
    LABEL,
    RANGE_FEATURES,
    RETURN_FEATURES,
    TREND_FEATURES,
    VOLUME_FEATURES,
)

FEATURE_LIST = ", ".join(FEATURES)


def _rolling_agg(agg_func: str, column: str, window_size: int) -> str:
    window_spec = (
        f"(PARTITION BY ticker ORDER BY date ROWS {window_size - 1} PRECEDING)"
    )
    return f"CASE WHEN count({column}) OVER {window_spec} = {window_size} THEN {agg_func}({column}) OVER {window_spec} END"


def with_rolling_features(gold_sql: str) -> str:
    """Return SQL that adds rolling features and the next close to gold rows, without filling nulls."""
    return f"""
        WITH lagged AS (
            SELECT ticker, date, headlines_list, {BAR_VALUE_LIST}, lead(close) OVER series AS next_close,
                   {for_each_column("lag(close, @) OVER series AS close_lag_@", ["1", "2", "3"])},
                   {for_each_column("close / nullif(lag(close, @) OVER series, 0) - 1 AS return_@d", ["1", "3", "5"])},
                   {", ".join(f"{_rolling_agg('avg', 'close', period)} AS ma_{period}" for period in (3, 7, 14))},
                   volume / nullif(lag(volume) OVER series, 0) - 1 AS volume_change_1d,
                   {_rolling_agg("avg", "volume", 5)} AS volume_ma_5
            FROM ({gold_sql}) WINDOW series AS (PARTITION BY ticker ORDER BY date))
        SELECT *, return_1d AS close_to_lag_1, close / nullif(ma_7, 0) - 1 AS price_vs_ma_7,
               ma_3 / nullif(ma_7, 0) - 1 AS ma_ratio_3_7, {_rolling_agg("stddev_samp", "return_1d", 5)} AS volatility_5,
               (high - low) / nullif(close, 0) AS intraday_range_pct, CAST(isodow(date) - 1 AS INT) AS day_of_week,
               volume / nullif(volume_ma_5, 0) - 1 AS volume_vs_ma_5
        FROM lagged"""


def _unfilled_features(gold_sql: str) -> str:
    return f"""
        WITH source AS MATERIALIZED ({gold_sql})
        SELECT * FROM ({with_rolling_features("FROM source")}) JOIN ({build_list_sentiment_sql("FROM source")}) USING (ticker, date)"""


def _carried(unfilled_sql: str) -> str:
    return f"""
        SELECT ticker, date, headlines_list, {for_each_column("last_value(@ IGNORE NULLS) OVER series AS @", FEATURES)},
               next_close, CAST(coalesce(next_close > unfilled.close, false) AS INT) AS target_up
        FROM ({unfilled_sql}) AS unfilled WINDOW series AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING)"""


def _unpivot(source_sql: str, columns: list[str] = FEATURES) -> str:
    values = for_each_column("CAST(@ AS DOUBLE)", columns)
    return f"SELECT ticker, date, unnest({columns}) AS feature, unnest([{values}]) AS value FROM ({source_sql})"


def _impute_medians(
    forward_filled_sql: str, median_source_sql: str = "FROM carried"
) -> str:
    fill_exprs = for_each_column(
        "coalesce(@, (SELECT @ FROM medians), 0) AS @",
        [name for name in FEATURES if name != "day_of_week"],
    )
    return f"""
        WITH carried AS MATERIALIZED ({forward_filled_sql}),
        medians AS MATERIALIZED (SELECT {for_each_column("median(@) AS @", FEATURES)} FROM ({median_source_sql}))
        SELECT * REPLACE ({fill_exprs}) FROM carried"""


def _feature_table(
    forward_filled_sql: str, median_source_sql: str = "FROM carried"
) -> str:
    return f"SELECT * FROM ({_impute_medians(forward_filled_sql, median_source_sql)}) WHERE next_close IS NOT NULL"


def _select_rolling_features(columns: list[str]) -> str:
    return f"SELECT ticker, date, {', '.join(columns)} FROM ({with_rolling_features(NORMALIZED_GOLD)})"


PRICE_RETURNS = _select_rolling_features(RETURN_FEATURES)
MOVING_AVERAGES = _select_rolling_features(TREND_FEATURES)
VOLATILITY_AND_RANGE = _select_rolling_features(RANGE_FEATURES)
VOLUME_RATIOS = _select_rolling_features(VOLUME_FEATURES)

FORWARD_FILLED_FEATURES = _carried(_unfilled_features(NORMALIZED_GOLD))

FEATURES_OF_ALL_BARS = _impute_medians(FORWARD_FILLED_FEATURES)

FEATURE_TABLE = _feature_table(FORWARD_FILLED_FEATURES)

UPDATED_FEATURE_TABLE = _feature_table(
    _carried(_unfilled_features(APPENDED_GOLD)),
    _carried(_unfilled_features(RELABELLED_GOLD)),
)

FEATURE_MEDIANS = f"""
    WITH open_gaps AS MATERIALIZED ({_unfilled_features(NORMALIZED_GOLD)})
    SELECT feature, coalesce(median(carried.value), 0) AS median_value, count(carried.value) AS n_values,
           count(carried.value) - count(given.value) AS n_forward_filled,
           count(*) - count(carried.value) AS n_still_missing
    FROM ({_unpivot("FROM open_gaps")}) AS given
    JOIN ({_unpivot(_carried("FROM open_gaps"))}) AS carried USING (ticker, date, feature) GROUP BY feature"""

FEATURE_DRIFT = f"""
    SELECT feature, count(*) FILTER (earlier) AS n_earlier, count(*) FILTER (NOT earlier) AS n_recent,
           avg(value) FILTER (earlier) AS mean_earlier, avg(value) FILTER (NOT earlier) AS mean_recent,
           stddev_samp(value) FILTER (earlier) AS std_earlier, stddev_samp(value) FILTER (NOT earlier) AS std_recent,
           CASE WHEN std_earlier >= 1e-9 THEN (mean_recent - mean_earlier) / std_earlier END AS mean_shift
    FROM (SELECT *, date < {LOOKBACK_START} AS earlier FROM ({_unpivot(FEATURE_TABLE)})) GROUP BY feature"""

_WINDOW_GOLD = f"SELECT * FROM ({NORMALIZED_GOLD}) WHERE date BETWEEN {LOOKBACK_START} AND {END_DATE}"

WINDOW_EFFECT = f"""
    SELECT feature, count(*) AS n_rows, count(*) FILTER (abs(short.value - long.value) >= 1e-9) AS n_different,
           avg(abs(short.value - long.value)) AS mean_abs_difference
    FROM ({_unpivot(_feature_table(_carried(_unfilled_features(_WINDOW_GOLD))))}) AS short
    JOIN ({_unpivot(FEATURE_TABLE)}) AS long USING (ticker, date, feature) GROUP BY feature"""

FEATURE_CORRELATIONS = f"""
    WITH cells AS MATERIALIZED ({_unpivot(FEATURE_TABLE, [*FEATURES, LABEL])})
    SELECT a.feature AS column_a, b.feature AS column_b,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value)
           END AS correlation
    FROM cells AS a JOIN cells AS b USING (ticker, date) WHERE a.feature < b.feature GROUP BY ALL"""
