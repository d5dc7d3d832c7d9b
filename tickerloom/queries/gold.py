"""Queries that build, load, append to, export and audit the gold table and other warehouse tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tickerloom.functions.parsing import read_date
from tickerloom.operators.gold import build_gold, relabel_gold
from tickerloom.operators.gold_audit import (
    compute_append_changes,
    find_distorted_labels,
    reconcile_gold,
    find_noncanonical_tickers,
)
from tickerloom.plans import gold, warehouse
from tickerloom.plans.backfill import backfill_gold
from tickerloom.queries.inputs import (
    APPEND_DAYS,
    APPEND_WINDOW,
    LOOKBACK_WINDOW,
    TODAY,
    Inputs,
)
from tickerloom.schemas import KEY_COLUMNS, LABEL
from tickerloom.sources.lake import Lake

FIRST_APPEND_DAY = date(2026, 3, 10)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from all raw data, adding daily headlines and next-day labels to each bar."""
    inputs = Inputs(spark, data_dir)
    return build_gold(inputs.table("market_raw"), inputs.table("news_raw"))


def gold_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the gold history by ticker and date, null out non-finite values and decode headline lists."""
    return Inputs(spark, data_dir).gold()


def gold_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored gold history with both labels recomputed."""
    return relabel_gold(Inputs(spark, data_dir).gold())


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after rebuilding it from the raw files for the lookback window."""
    lake = Inputs(spark, data_dir).lake("market", "news")
    gold.refresh_gold(lake, TODAY)
    return gold.read_gold(lake.gold)


def gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after upserting the last week of raw data."""
    lake = Inputs(spark, data_dir).lake("market", "news", "gold")
    gold.append_gold(lake, TODAY, APPEND_DAYS)
    return gold.read_gold(lake.gold)


def gold_append_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after two consecutive daily appends, joined to each row's close and label after the first."""
    lake = Inputs(spark, data_dir).lake("market", "news", "gold")
    gold.append_gold(lake, FIRST_APPEND_DAY, 1)
    first_run_df = lake.gold.read().selectExpr(
        *KEY_COLUMNS, "close AS old_close", f"{LABEL} AS old_{LABEL}"
    )
    gold.append_gold(lake, FIRST_APPEND_DAY + timedelta(days=1), 3)
    return gold.read_gold(lake.gold).join(first_run_df, ["date", "ticker"], "left")


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last week of gold one day at a time and return the run log."""
    return backfill_gold(
        Inputs(spark, data_dir).lake("market", "news", "gold"), APPEND_WINDOW
    )


def gold_append_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that appending the last week would insert, replace or relabel."""
    inputs = Inputs(spark, data_dir)
    updates_df = build_gold(
        inputs.table("market_raw"), inputs.table("news_raw"), APPEND_WINDOW
    )
    return compute_append_changes(inputs.gold(), updates_df, APPEND_WINDOW.start)


def gold_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored gold history against a rebuild from the raw files, per ticker."""
    return reconcile_gold(gold_relabel(spark, data_dir), gold_build(spark, data_dir))


def gold_stray_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical tickers that split a series in the gold history and count the resulting missing bars."""
    return find_noncanonical_tickers(Inputs(spark, data_dir).gold())


def gold_distorted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose up/down label disagrees with the change in adjusted close."""
    return find_distorted_labels(Inputs(spark, data_dir).gold())


def gold_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after loading the history in truncate mode and the lookback window in append mode."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news")
    gold.load_gold(lake, relabel_gold(inputs.gold()), warehouse.TRUNCATE)
    gold.load_gold(
        lake, gold.build_gold_from_raw(lake, LOOKBACK_WINDOW), warehouse.APPEND
    )
    return gold.read_gold(lake.gold)


def gold_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from all raw data, export it as CSV and read it back."""
    path = Inputs(spark, data_dir).lake().export_path("gold")
    return gold.decode_gold(gold.export_gold(gold_build(spark, data_dir), path).data)


def gold_window_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows in the lookback window as stored, ordered by ticker and date."""
    return warehouse.require_window(
        Inputs(spark, data_dir).lake("gold").gold, LOOKBACK_WINDOW
    ).orderBy(KEY_COLUMNS)


def feed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tone feed in two batches (history, then the last week) and return the lookback window."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake()
    _load_tone_feed(inputs, lake)
    return warehouse.fetch_table(lake.table("tone_feed"), LOOKBACK_WINDOW)


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gold and the tone feed per day after loads and an append, querying both by table name."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news", dataset="tickerloom_scratch")
    gold.load_gold(lake, relabel_gold(inputs.gold()), warehouse.TRUNCATE)
    append_report = gold.append_gold(lake, TODAY, APPEND_DAYS)
    return warehouse.summarize_daily_contents(
        spark, append_report.table, _load_tone_feed(inputs, lake).table
    )


def _load_tone_feed(inputs: Inputs, lake: Lake) -> warehouse.LoadReport:
    feed_df = inputs.table("tone_feed")
    is_recent = coalesce(read_date(feed_df) >= APPEND_WINDOW.start, lit(False))
    warehouse.load_table(
        lake, "tone_feed", feed_df.filter(~is_recent), warehouse.TRUNCATE
    )
    return warehouse.load_table(
        lake, "tone_feed", feed_df.filter(is_recent), warehouse.APPEND
    )
