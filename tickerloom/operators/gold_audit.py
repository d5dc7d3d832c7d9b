"""Audit the gold table for append changes, drift from raw data, non-canonical tickers and distorted labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickerloom.functions.text import ticker_key
from tickerloom.operators.gold import (
    get_gold_tail,
    label_bars,
    merge_gold,
    relabel_gold,
)
from tickerloom.operators.panel import TICKER_WINDOW
from tickerloom.schemas import (
    BAR_VALUE_COLUMNS,
    CHANGE_PCT,
    HEADLINES,
    KEY_COLUMNS,
    LABEL,
)
from tickerloom.settings import EPSILON
from tickerloom.sources.scratch import materialize


def _join_versions(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Join two table versions by key. Labelled rows always have a close, so a null close means a missing row."""
    return old.alias("old").join(new.alias("new"), KEY_COLUMNS, how)


def compute_append_changes(
    gold: DataFrame, updates: DataFrame, since: date
) -> DataFrame:
    """Return the rows that updates dated ``since`` or later would insert, replace or relabel in normalized gold."""
    tail = materialize(get_gold_tail(gold.filter("close IS NOT NULL"), since), "tail")
    return diff_gold(
        relabel_gold(tail), merge_gold(tail, materialize(updates, "new-gold"))
    )


def diff_gold(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that were ``inserted``, ``replaced`` or only ``relabelled`` between two labelled tables."""
    values_match = " AND ".join(
        f"old.{column} <=> new.{column}" for column in [*BAR_VALUE_COLUMNS, HEADLINES]
    )
    pct_matches = f"old.{CHANGE_PCT} <=> new.{CHANGE_PCT} OR abs(old.{CHANGE_PCT} - new.{CHANGE_PCT}) <= {EPSILON}"
    change_type = f"""
        CASE WHEN old.close IS NULL THEN 'inserted'
             WHEN NOT ({values_match}) THEN 'replaced'
             WHEN (old.{LABEL} <=> new.{LABEL} AND ({pct_matches})) IS NOT TRUE THEN 'relabelled'
        END"""
    report_columns = {"close": "close", "pct": CHANGE_PCT, LABEL: LABEL}
    diff_exprs = [
        f"{side}.{column} AS {side}_{name}"
        for name, column in report_columns.items()
        for side in ("old", "new")
    ]
    return (
        _join_versions(before, after, "right")
        .selectExpr(*KEY_COLUMNS, f"{change_type} AS change_type", *diff_exprs)
        .filter("change_type IS NOT NULL")
    )


def reconcile_gold(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Summarize per-ticker differences in dates, closes and labels between stored gold and a rebuild from raw data."""
    return (
        _join_versions(stored, rebuilt, "full")
        .groupBy("ticker")
        .agg(
            expr("count(old.close, new.close) AS shared_days"),
            expr("count_if(new.close IS NULL) AS stored_only"),
            expr("count_if(old.close IS NULL) AS rebuilt_only"),
            expr("max(abs(old.close - new.close)) AS max_close_gap"),
            expr(f"count_if(old.{LABEL} != new.{LABEL}) AS label_conflicts"),
        )
    )


def find_noncanonical_tickers(gold: DataFrame) -> DataFrame:
    """Find whitespace-padded or lower-case ticker variants in normalized gold.

    Each variant forms a separate series, so its bars are excluded from the canonical ticker's lags and labels.
    ``missing_bars`` counts the variant's dates on which the canonical ticker has no bar.
    """
    bar_keys = gold.select(
        ticker_key("ticker").alias("ticker"),
        col("ticker").alias("stored_ticker"),
        "date",
    )
    canonical_keys = bar_keys.filter("ticker = stored_ticker").selectExpr(
        *KEY_COLUMNS, "true AS has_bar"
    )
    return (
        bar_keys.filter("ticker != stored_ticker")
        .join(canonical_keys, KEY_COLUMNS, "left")
        .groupBy("ticker", "stored_ticker")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(has_bar IS NULL) AS missing_bars"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )


def find_distorted_labels(gold: DataFrame) -> DataFrame:
    """Find normalized gold rows whose label disagrees with the adjusted close, e.g. due to a split or dividend."""
    adjusted_change_sql = f"try_divide(lead(adj_close) OVER ({TICKER_WINDOW}) - adj_close, adj_close) * 100 AS adjusted_change_pct"
    return (
        label_bars(gold.select(*KEY_COLUMNS, "close", "adj_close"))
        .selectExpr(*KEY_COLUMNS, CHANGE_PCT, adjusted_change_sql, LABEL)
        .filter(f"int(adjusted_change_pct > 0) != {LABEL}")
    )
