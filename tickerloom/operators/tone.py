"""Aggregate article scores into daily sentiment and join it to market data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.functions.parsing import read_number, with_parsed_date
from tickerloom.operators.joins import salted_join
from tickerloom.operators.market import HAS_KEY
from tickerloom.operators.panel import get_present_columns, require_columns
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import BAR_VALUE_COLUMNS, KEY_COLUMNS

SCORE_COLUMN = "sentiment_compound"


def daily_sentiment(
    scored_news: DataFrame, score_column: str = SCORE_COLUMN
) -> DataFrame:
    """Average scores per ticker and date, excluding rows without a ticker, a date or a parsable score."""
    require_columns(scored_news, ["date", "ticker", score_column], "The scored news")
    return (
        with_parsed_date(scored_news)
        .filter(HAS_KEY)
        .select(*KEY_COLUMNS, read_number(scored_news, score_column).alias("score"))
        .groupBy(KEY_COLUMNS)
        .agg(
            expr("avg(score) AS daily_avg_sentiment"), expr("count(score) AS n_scores")
        )
        .filter("n_scores > 0")
    )


def build_sentiment_panel(
    bars: DataFrame, news: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Add the daily article count and mean sentiment to cleaned bars. Both are 0 on days without news."""
    daily_sentiment = (
        lexicon.score(news, "headline", "score")
        .groupBy(KEY_COLUMNS)
        .agg(expr("count(*) AS n_articles"), expr("avg(score) AS daily_avg_sentiment"))
    )
    return bars.join(daily_sentiment, KEY_COLUMNS, "left").fillna(
        0, ["n_articles", "daily_avg_sentiment"]
    )


def merge_sentiment(market: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Join market rows to sentiment rows on ticker and date. The join is many-to-many and null-safe.

    Sentiment value columns are parsed as numbers, with missing values filled with 0. Each input's ``row_id``,
    if present, is renamed to ``market_row_id`` or ``tone_row_id``.
    """
    require_columns(market, KEY_COLUMNS, "The market data")
    require_columns(sentiment, KEY_COLUMNS, "The sentiment data")
    score_columns = [
        column for column in sentiment.columns if column not in (*KEY_COLUMNS, "row_id")
    ]
    if not score_columns:
        raise ValueError(
            "The sentiment data has no value column besides ticker and date"
        )
    if overlapping_columns := get_present_columns(market, score_columns):
        raise ValueError(
            f"Both sides have the columns: {', '.join(overlapping_columns)}"
        )

    def normalize_schema(
        df: DataFrame, numeric_columns: list[str], id_column: str
    ) -> DataFrame:
        parsed_columns = {column: read_number(df, column) for column in numeric_columns}
        return (
            with_parsed_date(df)
            .withColumns(parsed_columns)
            .withColumnRenamed("row_id", id_column)
        )

    bars = normalize_schema(
        market, get_present_columns(market, BAR_VALUE_COLUMNS), "market_row_id"
    )
    return salted_join(
        bars, normalize_schema(sentiment, score_columns, "tone_row_id"), KEY_COLUMNS
    ).fillna(0.0, score_columns)
