"""Streaming jobs that maintain the cleaned market table and each ticker's latest rolling features."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.operators.gold import read_gold_rows
from tickerloom.operators.market import PULL_ORDER, fill_bars
from tickerloom.operators.panel import forward_fill_sql, keep_last
from tickerloom.operators.rolling import HISTORY_ROWS, with_rolling_features
from tickerloom.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS, ROLLING_FEATURES
from tickerloom.sources import vendors
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize
from tickerloom.sources.series import AdjacentBarLookup
from tickerloom.sources.store import IdempotencyKey, StoredTable
from tickerloom.streaming.job import StreamJob, append_idempotently, merge_idempotently


def upsert_bars(
    table: StoredTable,
    updates_df: DataFrame,
    order: Sequence[str],
    batch_key: IdempotencyKey,
    extra_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert updates into a table of unfilled bars, and return the potentially affected bars with nulls filled.

    ``extra_keys_df`` lists additional (ticker, date) keys to include. Before a ticker's earliest affected date,
    only leading nulls can change.
    """
    latest_df = materialize(keep_last(updates_df, order), "bars")
    affected_df = (
        latest_df
        if extra_keys_df is None
        else latest_df.unionByName(extra_keys_df, allowMissingColumns=True)
    )
    bar_lookup = AdjacentBarLookup(table, affected_df, BAR_VALUE_COLUMNS)
    merge_idempotently(table, latest_df, partial(keep_last, order=order), batch_key)
    bar_lookup.settle()
    leading_null_sql = " OR ".join(
        f"{forward_fill_sql(column)} IS NULL" for column in BAR_VALUE_COLUMNS
    )
    bars_df = bar_lookup.rows().withColumn(
        "may_change",
        expr(f"date >= first_touched OR from_start AND ({leading_null_sql})"),
    )
    return materialize(
        fill_bars(bars_df).filter("may_change").select(latest_df.columns), "filled"
    )


class MarketUpsertJob(StreamJob):
    """Upserts the latest version of each bar into ``market``, with nulls filled, as price payloads arrive.

    Unfilled bars are also stored, because a revision must propagate to the values that were filled from that bar.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "market", lake.panel("market"))
        self.bars = self.working_table("bars", partitioning=lake.by_date)
        self.failures = lake.quarantine("streamed_market_pulls")

    def process(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        parsed_df = vendors.parse_market_pulls(batch_df)
        append_idempotently(
            self.failures, vendors.get_failed_pulls(parsed_df), batch_key
        )
        filled_df = upsert_bars(
            self.bars, vendors.extract_market_bars(parsed_df), PULL_ORDER, batch_key
        )
        self.table.upsert(
            filled_df.select(*KEY_COLUMNS, *BAR_VALUE_COLUMNS, "pull_id"), batch_key
        )


class RollingSnapshotJob(StreamJob):
    """Updates ``rolling_features`` with the features of each ticker's latest bar as gold rows arrive.

    Each row stores the ``recent_bars`` used to compute its features, which is the only state a ticker needs.
    """

    _BAR = ["row_id", "date", "high", "low", "close", "volume"]

    def __init__(self, lake: Lake):
        super().__init__(
            lake, "rolling_features", lake.table("rolling_features", key=["ticker"])
        )

    def process(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        bars_df = read_gold_rows(batch_df).select("ticker", *self._BAR)
        if self.table.exists():
            existing_df = self.table.read().join(
                bars_df.select("ticker").distinct(), "ticker", "left_semi"
            )
            bars_df = bars_df.unionByName(
                existing_df.selectExpr("ticker", "inline(recent_bars)")
            )
        recent_df = (
            keep_last(bars_df)
            .withColumn(
                "age",
                expr("row_number() OVER (PARTITION BY ticker ORDER BY date DESC)"),
            )
            .filter(f"age <= {HISTORY_ROWS}")
        )
        snapshot_columns_sql = ", ".join(["date", "close", "volume", *ROLLING_FEATURES])
        snapshot_df = (
            with_rolling_features(recent_df)
            .groupBy("ticker")
            .agg(
                expr(f"max_by(struct({snapshot_columns_sql}), date) AS newest"),
                expr(f"collect_list(struct({', '.join(self._BAR)})) AS recent_bars"),
            )
        )
        self.table.upsert(
            snapshot_df.select("ticker", "newest.*", "recent_bars"), batch_key
        )
