"""News queries over vendor payloads, the raw news file and daily headline lists."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import news, news_audit
from tickerloom.operators.gold import get_gold_keys
from tickerloom.plans import fetch, raw_files
from tickerloom.queries.inputs import APPEND_WINDOW, LOOKBACK_WINDOW, Inputs


def news_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the articles in the lookback window from the vendor payloads."""
    inputs = Inputs(spark, data_dir)
    return fetch.fetch_news(inputs.lake(), inputs.table("news_pulls"), LOOKBACK_WINDOW)


def news_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last week's fetched articles to the raw news file and return all rows with their origin."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("news")
    raw_files.append_news_file(
        lake, fetch.fetch_news(lake, inputs.table("news_pulls"), APPEND_WINDOW)
    )
    return lake.news.read().selectExpr(
        "if(pull_id IS NULL, 'stored', 'fetched') AS origin",
        "coalesce(pull_id, row_id) AS source_id",
        "coalesce(pos, 0) AS pos",
        *news.ARTICLE_COLUMNS,
    )


def news_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw news dates as UTC and drop rows missing a date, ticker or headline."""
    inputs = Inputs(spark, data_dir)
    table = inputs.lake().table("clean_news")
    raw_files.store_clean_news(inputs.table("news_raw"), table)
    return table.read()


def news_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw news rows that reach gold and, by reason, those that are dropped."""
    inputs = Inputs(spark, data_dir)
    return news_audit.count_news_outcomes(
        inputs.table("news_raw"), get_gold_keys(inputs.table("market_raw"))
    )


def news_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the articles in the raw news file and return the result."""
    lake = Inputs(spark, data_dir).lake("news")
    raw_files.compact_news_file(lake)
    return lake.news.read()


def daily_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headlines per ticker and date, in first-seen order."""
    return news.build_daily_headlines(
        news.clean_news(Inputs(spark, data_dir).table("news_raw"))
    )


def news_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of headlines and URLs per ticker."""
    return news.estimate_distinct(
        news.clean_news(Inputs(spark, data_dir).table("news_raw"))
    )
