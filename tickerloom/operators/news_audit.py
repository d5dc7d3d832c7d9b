"""Audit news excluded from the gold table and align non-trading-day news to the next session."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickerloom.functions.text import trim
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.news import parse_article_dates, trim_headlines
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import KEY_COLUMNS
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import create_local_dataframe

OUTCOMES = [
    "bad_date",
    "no_ticker",
    "no_headline",
    "blank_headline",
    "repeat",
    "no_bar",
    "in_gold",
]

_REJECTION_REASON_SQL = """
    CASE WHEN date IS NULL THEN 'bad_date'
         WHEN ticker IS NULL THEN 'no_ticker'
         WHEN headline IS NULL THEN 'no_headline'
         WHEN headline = '' THEN 'blank_headline'
    END"""


def count_news_outcomes(raw_news: DataFrame, bar_keys: DataFrame) -> DataFrame:
    """Count raw news rows by outcome: the first applicable rejection reason, or ``in_gold``.

    All but one occurrence of a headline per ticker and date are duplicates, so counting avoids a ranking window.
    """
    daily_counts = (
        parse_article_dates(raw_news)
        .groupBy(*KEY_COLUMNS, trim("headline").alias("headline"))
        .count()
        .groupBy(*KEY_COLUMNS, expr(_REJECTION_REASON_SQL).alias("fault"))
        .agg(expr("count(*) AS firsts"), expr("sum(count - 1) AS repeats"))
    )
    stack_args = "coalesce(fault, if(has_bar, 'in_gold', 'no_bar')), firsts, coalesce(fault, 'repeat'), repeats"
    outcome_counts = (
        daily_counts.join(
            bar_keys.selectExpr(*KEY_COLUMNS, "true AS has_bar"), KEY_COLUMNS, "left"
        )
        .selectExpr("ticker", f"stack(2, {stack_args}) AS (outcome, n_rows)")
        .filter("n_rows > 0")
        .groupBy("outcome")
        .agg(expr("sum(n_rows) AS n_rows"), expr("count(DISTINCT ticker) AS n_tickers"))
    )
    outcomes = create_local_dataframe(
        raw_news.sparkSession, zip(OUTCOMES), "outcome string"
    )
    return outcomes.join(outcome_counts, "outcome", "left").fillna(0)


def align_news_to_next_session(
    news: DataFrame, bar_keys: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """For each bar, count the distinct headlines since the ticker's previous bar and average their sentiment.

    The as-of match is computed on distinct dates and then joined to the headlines, which avoids shuffling
    all of a ticker's articles into one window partition.
    """
    date_to_session = (
        bar_keys.selectExpr(*KEY_COLUMNS, "date AS session")
        .unionByName(news.select(KEY_COLUMNS), allowMissingColumns=True)
        .groupBy(KEY_COLUMNS)
        .agg(expr("max(session) AS session"))
        .selectExpr(
            *KEY_COLUMNS,
            "min(session) OVER (PARTITION BY ticker ORDER BY date DESC) AS session",
        )
    )
    sessions = materialize(date_to_session.filter("session IS NOT NULL"), "sessions")
    headlines = (
        lookup_join(trim_headlines(news).drop("url"), sessions, KEY_COLUMNS)
        .groupBy("ticker", "session", "headline")
        .agg(expr("every(date < session) AS carried"))
    )
    session_stats = (
        lexicon.score(headlines, "headline", "score")
        .groupBy("ticker", col("session").alias("date"))
        .agg(
            expr("count(*) AS n_headlines"),
            expr("count_if(carried) AS n_carried"),
            expr("avg(score) AS avg_sentiment"),
        )
    )
    return (
        sessions.filter("date = session")
        .select(KEY_COLUMNS)
        .join(session_stats, KEY_COLUMNS, "left")
        .fillna(0)
    )
