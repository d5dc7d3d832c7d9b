"""Queries that score headline sentiment or join external scores to market data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import feature_stats, sentiment, tone
from tickerloom.operators.gold import get_gold_keys
from tickerloom.operators.market import clean_market
from tickerloom.operators.news import clean_news
from tickerloom.operators.news_audit import align_news_to_next_session
from tickerloom.plans import publish as publishing
from tickerloom.plans.sentiment_files import aggregate_scored_file, score_news_file
from tickerloom.queries.inputs import TODAY, Inputs
from tickerloom.schemas import KEY_COLUMNS, SENTIMENT
from tickerloom.sources.exports import write_export


def news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the raw news through CSV and score the sentiment of each headline."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake()
    news_export = write_export(inputs.table("news_raw"), lake.export_path("news"))
    scored = score_news_file(
        spark, news_export.path, lake.export_path("scored_news"), inputs.lexicon()
    )
    return scored.data.withColumn("row_id", scored.data["row_id"].cast("bigint"))


def daily_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the external tone scores through CSV and average them per ticker and date."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake()
    tone_export = write_export(inputs.table("tone_feed"), lake.export_path("tone_feed"))
    return aggregate_scored_file(
        spark, tone_export.path, lake.export_path("daily_tone"), score_column="tone"
    ).data


def publish_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish on two consecutive days, then reconcile the three output files by ticker and date."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news")
    lexicon = inputs.lexicon()
    paths = [
        lake.export_path(name) for name in ("gold", "scored_news", "daily_sentiment")
    ]
    for run_date in (TODAY - timedelta(days=1), TODAY):
        outputs = publishing.publish_outputs(lake, lexicon, run_date, *paths)
    return publishing.reconcile(outputs)


def tone_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the raw market rows to the external tone scores on ticker and date."""
    inputs = Inputs(spark, data_dir)
    merged = tone.merge_sentiment(
        inputs.table("market_raw").select("row_id", *KEY_COLUMNS, "close"),
        inputs.table("tone_feed"),
    )
    return merged.select(
        "market_row_id", "tone_row_id", *KEY_COLUMNS, "close", "tone", "relevance"
    )


def sentiment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean market panel with daily article counts and mean sentiment."""
    inputs = Inputs(spark, data_dir)
    bars = clean_market(inputs.table("market_raw"))
    news = clean_news(inputs.table("news_raw"))
    return tone.build_sentiment_panel(bars, news, inputs.lexicon())


def news_next_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headlines and sentiment per bar, carrying weekend, holiday and halt news to the next session."""
    inputs = Inputs(spark, data_dir)
    news = clean_news(inputs.table("news_raw"))
    gold_keys = get_gold_keys(inputs.table("market_raw"))
    return align_news_to_next_session(news, gold_keys, inputs.lexicon())


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each lexicon token in the raw news."""
    inputs = Inputs(spark, data_dir)
    return sentiment.summarize_lexicon_usage(
        inputs.table("news_raw"),
        inputs.table("lexicon"),
        inputs.table("lexicon_modifiers"),
    )


def gold_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline count and mean sentiment for each gold row."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.score_gold_sentiment(inputs.gold(), inputs.lexicon()).select(
        *KEY_COLUMNS, "n_headlines", SENTIMENT
    )


def sentiment_vs_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate headline sentiment with next-day returns for each ticker."""
    inputs = Inputs(spark, data_dir)
    return feature_stats.correlate_sentiment_with_returns(
        inputs.gold(), inputs.lexicon()
    )
