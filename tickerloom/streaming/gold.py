"""Incremental gold table updates from streams of raw bars and raw news."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tickerloom.operators.gold import attach_headlines
from tickerloom.operators.market import read_bars
from tickerloom.operators.news import clean_news, deduplicate_headlines, merge_headlines
from tickerloom.plans.gold import ensure_labelled_gold, encode_gold, upsert_gold
from tickerloom.schemas import KEY_COLUMNS
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import IdempotencyKey
from tickerloom.streaming.job import StreamJob, merge_idempotently
from tickerloom.streaming.market import upsert_bars
from tickerloom.streaming.news import read_headline_lists


def union_raw_streams(market_df: DataFrame, news_df: DataFrame) -> DataFrame:
    """Union the raw market and news streams so that a single query is the gold table's only writer."""
    return market_df.withColumn("is_bar", lit(True)).unionByName(
        news_df.withColumn("is_bar", lit(False)), allowMissingColumns=True
    )


class GoldAppendJob(StreamJob):
    """Updates the gold table from the stream returned by :func:`union_raw_streams`.

    Each micro-batch recomputes the affected dates from the surrounding stored bars and headlines. Late-arriving
    bars therefore correct fills and labels, and headlines join to their bars regardless of arrival order. Once the
    stream has started, batch jobs must not write to gold.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "gold", lake.gold)
        self.bars = self.working_table("bars", partitioning=lake.by_date)
        self.headlines = self.working_table("headlines", partitioning=lake.by_date)
        self.opening = self.working_table("opening", partitioning=lake.by_date)

    def process(self, batch_df: DataFrame, step: IdempotencyKey) -> None:
        if not self.opening.exists():
            self.opening.replace(ensure_labelled_gold(self.lake))
        headlines_df = materialize(
            deduplicate_headlines(clean_news(batch_df.filter("NOT is_bar"))),
            "headlines",
        )
        merge_idempotently(self.headlines, headlines_df, merge_headlines, step)
        affected_df = upsert_bars(
            self.bars,
            read_bars(batch_df.filter("is_bar")),
            ["row_id"],
            step,
            headlines_df.select(KEY_COLUMNS),
        )

        valid_df = affected_df.filter("close IS NOT NULL")
        null_close_df = affected_df.filter("close IS NULL")
        updates_df = encode_gold(
            attach_headlines(valid_df, read_headline_lists(self.headlines, valid_df))
        )
        # A revision can remove a ticker's only close price. Its rows then revert to the pre-stream snapshot.
        restored_df = self.opening.read_beside(null_close_df).join(
            null_close_df, KEY_COLUMNS, "left_semi"
        )
        upsert_gold(
            self.lake, updates_df.unionByName(restored_df), step, removed=null_close_df
        )
