"""Streaming jobs match the batch result regardless of arrival order or failure point."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_rows,
    march_date,
    run_sql,
    to_sorted_tuples,
)
from tickerloom.operators.gold import build_gold, merge_gold
from tickerloom.operators.requests import get_latest_context
from tickerloom.plans.gold import read_gold
from tickerloom.plans.prediction import Predictor
from tickerloom.queries import (
    market_sql,
    news_sql,
    prediction_sql,
    sentiment_sql,
    streams_sql,
)
from tickerloom.queries.inputs import LOOKBACK_WINDOW
from tickerloom.schemas import HEADLINES, LABEL
from tickerloom.sources.lake import Lake
from tickerloom.sources.store import IdempotencyKey, StoredTable
from tickerloom.sources.tables import create_local_dataframe, stream_table
from tickerloom.streaming.gold import GoldAppendJob, union_raw_streams
from tickerloom.streaming.market import MarketUpsertJob, RollingSnapshotJob
from tickerloom.streaming.news import DailySentimentJob, NewsIngestJob
from tickerloom.streaming.requests import PredictionResponseJob, RequestCountsJob


def write_input_file(input_dir: Path, name: str, rows: pa.Table) -> None:
    folder = input_dir / f"{name}.parquet"
    folder.mkdir(exist_ok=True)
    pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.fixture
def shuffled(spark, data_dir, tmp_path):
    """Return a factory that streams an input table in random order across two micro-batches."""

    def make_stream(name: str):
        rows = pq.read_table(f"{data_dir}/{name}.parquet")
        for indices in np.array_split(
            np.random.default_rng(8).permutation(len(rows)), 2
        ):
            write_input_file(tmp_path, name, rows.take(indices))
        return stream_table(spark, str(tmp_path), name, files_per_batch=1)

    return make_stream


@pytest.fixture(scope="module")
def context(features):
    return get_latest_context(features.rows, LOOKBACK_WINDOW)


@contextmanager
def stopped(table, method: str, *, after_writing: bool):
    """Inject an error just before or after the given write in the second micro-batch, and expect the query to fail."""
    original_write = getattr(table, method)

    def failing_write(*args):
        is_second_batch = any(
            isinstance(arg, IdempotencyKey) and arg.number == 1 for arg in args
        )
        if after_writing or not is_second_batch:
            original_write(*args)
        if is_second_batch:
            raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(table, method, failing_write)
        yield


def test_market_upsert(lake, data_dir, shuffled):
    job = MarketUpsertJob(lake)
    stream = shuffled("market_pulls")
    with stopped(job.table, "merge", after_writing=False):
        job.catch_up(stream)
    assert_same_rows(
        job.catch_up(stream), run_sql(data_dir, market_sql.LATEST_VENDOR_BARS)
    )
    pulls = run_sql(data_dir, market_sql.PARSED_MARKET_PULLS)
    assert job.failures.read().count() == sum(pull["failed"] for pull in pulls)


def test_news_ingest(lake, data_dir, shuffled):
    job = NewsIngestJob(lake)
    stream = shuffled("news_pulls")
    with stopped(job.table, "merge", after_writing=False):
        job.catch_up(stream)
    assert_same_rows(
        job.catch_up(stream), run_sql(data_dir, streams_sql.VENDOR_HEADLINE_LISTS)
    )
    pulls = run_sql(data_dir, news_sql.PARSED_NEWS_PULLS)
    assert job.failures.read().count() == sum(pull["failed"] for pull in pulls)


def test_daily_sentiment(lake, data_dir, shuffled, lexicon):
    job = DailySentimentJob(lake, lexicon)
    stream = shuffled("news_raw")
    with stopped(job.table, "merge", after_writing=True):
        job.catch_up(stream)
    assert_same_rows(
        job.catch_up(stream).drop("score_sum"),
        run_sql(data_dir, sentiment_sql.DAILY_NEWS_SENTIMENT),
    )


def test_rolling_snapshot(lake, data_dir, shuffled):
    job = RollingSnapshotJob(lake)
    stream = shuffled("gold_history")
    with stopped(job.table, "merge", after_writing=True):
        job.catch_up(stream)
    assert_same_rows(
        job.catch_up(stream).drop("recent_bars"),
        run_sql(data_dir, streams_sql.LATEST_ROLLING_FEATURES),
    )


def test_gold_append(inputs, data_dir, shuffled):
    job = GoldAppendJob(inputs.lake("gold"))
    stream = union_raw_streams(shuffled("market_raw"), shuffled("news_raw"))
    with stopped(job.table, "merge", after_writing=False):
        job.catch_up(stream)
    job.catch_up(stream)
    assert_same_rows(
        read_gold(job.table), run_sql(data_dir, streams_sql.FULLY_APPENDED_GOLD)
    )


def test_gold_reverts_to_history_when_only_streamed_close_becomes_null(spark, tmp_path):
    history = create_local_dataframe(
        spark,
        [("A", march_date(1), 5.0), ("A", march_date(2), 4.0)],
        "ticker string, date date, close double",
    )
    job = GoldAppendJob(Lake(spark, str(tmp_path / "lake"), gold=history))

    def ingest_and_read_gold(*bars: tuple) -> list[tuple]:
        rows = [
            {"ticker": "A", **dict(zip(["row_id", "date", "close"], bar, strict=True))}
            for bar in bars
        ]
        write_input_file(tmp_path, "market_raw", arrow_table("market_raw", rows))
        job.catch_up(
            union_raw_streams(
                *(
                    stream_table(spark, str(tmp_path), name)
                    for name in ("market_raw", "news_raw")
                )
            )
        )
        return to_sorted_tuples(read_gold(job.table), "date", "close", LABEL, HEADLINES)

    article = {"row_id": 1, "ticker": "A", "date": "2026-03-02", "headline": "news"}
    write_input_file(tmp_path, "news_raw", arrow_table("news_raw", [article]))
    assert ingest_and_read_gold((1, "2026-03-02", None), (2, "2026-03-03", "9")) == [
        (march_date(1), 5.0, 1, []),
        (march_date(2), 9.0, 0, ["news"]),
        (march_date(3), 9.0, None, []),
    ]
    assert ingest_and_read_gold((3, "2026-03-03", None)) == [
        (march_date(1), 5.0, 0, []),
        (march_date(2), 4.0, None, []),
    ]


def test_prediction_responses(lake, inputs, data_dir, shuffled, context, lexicon):
    job = PredictionResponseJob(lake, Predictor(inputs.forest(), context, lexicon))
    stream = shuffled("scoring_requests")
    with stopped(job.table, "append", after_writing=False):
        job.catch_up(stream)
    assert_same_rows(
        job.catch_up(stream), run_sql(data_dir, prediction_sql.PREDICTION_RESPONSES)
    )
    statuses = run_sql(data_dir, prediction_sql.REQUEST_STATUSES)
    assert_same_rows(
        job.refused.read(), [row for row in statuses if row["status"] != "ok"]
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_request_counts(lake, data_dir, shuffled, context, after_writing):
    job = RequestCountsJob(lake, context)
    stream = shuffled("scoring_requests")
    with stopped(job.table, "merge", after_writing=after_writing):
        job.catch_up(stream)
    assert_same_rows(
        job.catch_up(stream), run_sql(data_dir, streams_sql.HOURLY_REQUEST_COUNTS)
    )


def test_many_out_of_order_micro_batches_match_batch_result(
    spark, lake, data_dir, tmp_path, lexicon
):
    rows = pq.read_table(f"{data_dir}/news_raw.parquet").sort_by("date")
    batches = np.array_split(np.arange(len(rows)), 34)
    for batch_index in np.random.default_rng(3).permutation(len(batches)):
        write_input_file(tmp_path, "news_raw", rows.take(batches[batch_index]))
    means = DailySentimentJob(lake, lexicon).catch_up(
        stream_table(spark, str(tmp_path), "news_raw", files_per_batch=1)
    )
    assert_same_rows(
        means.drop("score_sum"), run_sql(data_dir, sentiment_sql.DAILY_NEWS_SENTIMENT)
    )


def test_new_checkpoint_fails_instead_of_skipping_input(lake, inputs, lexicon):
    job = DailySentimentJob(lake, lexicon)
    job.catch_up(inputs.stream("news_raw"))
    job.checkpoint += "-fresh"
    with pytest.raises(StreamingQueryException, match="another run"):
        job.catch_up(inputs.stream("news_raw"))


def test_small_late_batch_scans_only_nearby_weekly_partitions(
    spark, tmp_path, monkeypatch
):
    days = [march_date(1) - timedelta(days=days_ago) for days_ago in range(140)]
    history = create_local_dataframe(
        spark,
        [("A", day, 1.0) for day in days],
        "ticker string, date date, close double",
    )
    job = GoldAppendJob(Lake(spark, str(tmp_path / "lake"), gold=history))

    def ingest_batch(first_id: int, closes: dict) -> None:
        keys = [
            {"row_id": first_id + i, "ticker": "A", "date": str(day)}
            for i, day in enumerate(closes)
        ]
        bars = [
            {**key, "close": close}
            for key, close in zip(keys, closes.values(), strict=True)
        ]
        write_input_file(tmp_path, "market_raw", arrow_table("market_raw", bars))
        write_input_file(
            tmp_path,
            "news_raw",
            arrow_table(
                "news_raw", [{**key, "headline": str(first_id)} for key in keys]
            ),
        )
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in ("market_raw", "news_raw")
        )
        job.start(union_raw_streams(*streams)).awaitTermination()

    ingest_batch(
        0,
        {
            day: None if 62 <= days_ago < 70 else str(days_ago + 1)
            for days_ago, day in enumerate(days)
        },
    )
    scanned_partitions = set()
    original_scan = StoredTable._scan

    def spy_scan(table, state, partitions):
        scanned_partitions.update(partitions)
        return original_scan(table, state, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_scan", spy_scan)
        ingest_batch(1000, {days[70]: "500"})
    assert len(scanned_partitions - {""}) <= 8 < 20 <= len(job.table.state().parts)
    raw_dfs = (
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in ("market_raw", "news_raw")
    )
    assert_same_rows(read_gold(job.table), merge_gold(history, build_gold(*raw_dfs)))
