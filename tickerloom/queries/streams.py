"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.features import build_labels
from tickerloom.operators.requests import get_latest_context
from tickerloom.plans.features import store_features
from tickerloom.plans.gold import read_gold
from tickerloom.plans.prediction import Predictor
from tickerloom.queries.inputs import LOOKBACK_WINDOW, TODAY, Inputs
from tickerloom.streaming.gold import GoldAppendJob, union_raw_streams
from tickerloom.streaming.market import MarketUpsertJob, RollingSnapshotJob
from tickerloom.streaming.news import DailySentimentJob, NewsIngestJob
from tickerloom.streaming.requests import PredictionResponseJob, RequestCountsJob


def stream_market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of price vendor responses into the clean market table."""
    inputs = Inputs(spark, data_dir)
    return MarketUpsertJob(inputs.lake()).catch_up(inputs.stream("market_pulls"))


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily headline lists from the stream of news vendor responses."""
    inputs = Inputs(spark, data_dir)
    return NewsIngestJob(inputs.lake()).catch_up(inputs.stream("news_pulls"))


def stream_gold_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw bar and raw news streams into the existing gold table."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("gold")
    GoldAppendJob(lake).catch_up(
        union_raw_streams(inputs.stream("market_raw"), inputs.stream("news_raw"))
    )
    return read_gold(lake.gold)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean sentiment from the raw news stream."""
    inputs = Inputs(spark, data_dir)
    return (
        DailySentimentJob(inputs.lake(), inputs.lexicon())
        .catch_up(inputs.stream("news_raw"))
        .drop("score_sum")
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features for each ticker's latest bar from the stream of gold rows."""
    inputs = Inputs(spark, data_dir)
    return (
        RollingSnapshotJob(inputs.lake())
        .catch_up(inputs.stream("gold_history"))
        .drop("recent_bars")
    )


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with the deployed model."""
    inputs = Inputs(spark, data_dir)
    lake, lexicon = inputs.lake(), inputs.lexicon()
    store_features(lake, inputs.gold(), lexicon)
    predictor = Predictor.load(lake, lexicon, TODAY, inputs.forest_path())
    return PredictionResponseJob(lake, predictor).catch_up(
        inputs.stream("scoring_requests")
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct requests in the request stream by hour and status."""
    inputs = Inputs(spark, data_dir)
    context = get_latest_context(
        build_labels(inputs.gold(LOOKBACK_WINDOW.start)), LOOKBACK_WINDOW
    )
    return RequestCountsJob(inputs.lake(), context).catch_up(
        inputs.stream("scoring_requests")
    )
