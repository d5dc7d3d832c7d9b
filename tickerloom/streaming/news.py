"""Streaming jobs that maintain daily headline lists and daily mean sentiment."""

from pyspark.sql import DataFrame

from tickerloom.operators.news import (
    clean_news,
    deduplicate_headlines,
    collect_headline_lists,
    merge_headlines,
)
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import KEY_COLUMNS
from tickerloom.sources import vendors
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import cached, materialize
from tickerloom.sources.store import IdempotencyKey, StoredTable
from tickerloom.streaming.job import (
    StreamJob,
    add_to_totals,
    append_idempotently,
    merge_idempotently,
)


def read_headline_lists(headlines_table: StoredTable, keys_df: DataFrame) -> DataFrame:
    """Read headline lists from a deduplicated table for the given (ticker, date) keys, which must be unique."""
    return collect_headline_lists(
        headlines_table.read_beside(keys_df).join(keys_df, KEY_COLUMNS, "left_semi")
    )


class NewsIngestJob(StreamJob):
    """Updates ``daily_headlines`` as news payloads arrive, and quarantines failed pulls.

    Each headline is also stored with its first occurrence, so that lists stay ordered when a pull arrives late.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "daily_headlines", lake.panel("daily_headlines"))
        self.headlines = self.working_table("headlines", partitioning=lake.by_date)
        self.failures = lake.quarantine("streamed_news_pulls")

    def process(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        with cached(vendors.parse_news_pulls(batch_df)) as parsed_df:
            append_idempotently(
                self.failures, vendors.get_failed_pulls(parsed_df), batch_key
            )
            updates_df = materialize(
                deduplicate_headlines(
                    vendors.extract_news_articles(parsed_df), "struct(pull_id, pos)"
                ),
                "arrived",
            )
        merge_idempotently(self.headlines, updates_df, merge_headlines, batch_key)
        with cached(
            read_headline_lists(
                self.headlines, updates_df.select(KEY_COLUMNS).distinct()
            )
        ) as headline_lists_df:
            self.table.upsert(headline_lists_df, batch_key)


class DailySentimentJob(StreamJob):
    """Scores raw news rows as they arrive and updates the daily means in ``daily_sentiment``."""

    def __init__(self, lake: Lake, lexicon: Lexicon):
        super().__init__(lake, "daily_sentiment", lake.panel("daily_sentiment"))
        self.lexicon = lexicon

    def process(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        scored_df = self.lexicon.score(
            clean_news(batch_df), "headline", "score_sum"
        ).selectExpr("*", "1L AS n_articles")
        mean_sql = "score_sum / n_articles AS daily_avg_sentiment"
        add_to_totals(
            self.table, scored_df, ["n_articles", "score_sum"], batch_key, [mean_sql]
        )
