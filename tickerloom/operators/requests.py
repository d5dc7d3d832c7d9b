"""Validate prediction requests and join them to their model features.

A request consists of a ticker and a headline. Its model inputs are the ticker's *context* (its latest
feature row), with the stored sentiment replaced by the sentiment of the request's headline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, expr, greatest, least, lit

from tickerloom.functions.clock import market_date
from tickerloom.functions.text import trim_to_null, ticker_key
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.panel import get_present_columns, require_columns
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import FEATURES, KEY_COLUMNS, LABEL, SENTIMENT
from tickerloom.settings import LOOKBACK_DAYS, DateWindow
from tickerloom.sources.scratch import materialize

_STATUS_SQL = """
    CASE WHEN ticker IS NULL THEN 'empty_ticker'
         WHEN headline IS NULL THEN 'empty_headline'
         WHEN source_date IS NULL THEN 'unknown_ticker'
         ELSE 'ok'
    END"""


def clean_requests(requests: DataFrame) -> DataFrame:
    """Trim and uppercase tickers, trim headlines, and convert blank values to null."""
    require_columns(requests, ["request_id", "ticker", "headline"], "The request table")
    return requests.withColumns(
        {"ticker": ticker_key("ticker"), "headline": trim_to_null("headline")}
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Clean requests and deduplicate on ``request_id``. Rows with the same ID are assumed to be identical."""
    return clean_requests(requests).dropDuplicates(["request_id"])


def _get_latest_per_group(
    features: DataFrame, value_columns: list[str], group_columns: list[str]
) -> DataFrame:
    """Return the latest row per group, breaking ties by the unnormalized ticker in ascending order."""
    candidates = features.select(
        ticker_key("ticker").alias("ticker"),
        col("ticker").alias("stored_ticker"),
        col("date").alias("source_date"),
        *value_columns,
    )
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(group_columns)} ORDER BY source_date DESC, stored_ticker)"
    return (
        candidates.filter("ticker IS NOT NULL")
        .withColumn("place", expr(rank_sql))
        .filter("place = 1")
        .drop("place")
    )


def get_latest_context(features: DataFrame, window: DateWindow) -> DataFrame:
    """Return each ticker's latest feature row in the window, without labels, materialized for downstream reuse."""
    require_columns(features, KEY_COLUMNS, "The feature table")
    latest = _get_latest_per_group(
        features.filter(window.holds()),
        get_present_columns(features, FEATURES),
        ["ticker"],
    )
    return materialize(latest, "context")


def with_context(requests: DataFrame, context: DataFrame) -> DataFrame:
    """Left-join cleaned requests to their context and add ``status``: ``ok`` or the first rejection reason."""
    return lookup_join(requests, context, "ticker", "left").withColumn(
        "status", expr(_STATUS_SQL)
    )


def with_status(requests: DataFrame, context: DataFrame) -> DataFrame:
    """Add ``status`` to cleaned requests without adding the context columns."""
    return with_context(requests, context.select("ticker", "source_date")).drop(
        "source_date"
    )


def refusals(checked: DataFrame) -> DataFrame:
    """Return the rejected requests (any status other than ``ok``)."""
    return checked.filter("status != 'ok'").select(
        "request_id", "ticker", "headline", "status"
    )


def build_request_inputs(checked: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build model inputs for the valid requests in the output of :func:`with_context`."""
    return lexicon.score(checked.filter("status = 'ok'"), "headline", SENTIMENT)


def build_replay_inputs(
    requests: DataFrame,
    features: DataFrame,
    lexicon: Lexicon,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Join cleaned requests to the context and its label as of the request date; both are null if none matches.

    A feature row is valid from the next day until the ticker's next row supersedes it or it leaves the
    lookback window. Exploding that date range turns the as-of join into an equi-join on ticker and date.
    """
    valid_requests = requests.filter(
        "ticker IS NOT NULL AND headline IS NOT NULL"
    ).withColumn("request_date", market_date("received_at"))
    min_date, max_date = map(
        lit,
        requests.agg(
            *(market_date(agg("received_at")) for agg in (F.min, F.max))
        ).first(),
    )
    candidates = features.filter(
        col("date").between(date_sub(min_date, lookback_days - 1), max_date)
    )
    next_source_date = expr(
        "lead(source_date) OVER (PARTITION BY ticker ORDER BY source_date)"
    )
    contexts = (
        _get_latest_per_group(
            candidates,
            [*get_present_columns(features, FEATURES), LABEL],
            ["ticker", "source_date"],
        )
        .withColumn("since", greatest(date_add("source_date", 1), min_date))
        .withColumn(
            "until",
            least(
                next_source_date, date_add("source_date", lookback_days - 1), max_date
            ),
        )
        .filter("since <= until")
        .withColumn("request_date", expr("explode(sequence(since, until))"))
        .drop("since", "until")
    )
    joined = lookup_join(
        valid_requests,
        materialize(contexts, "daily-contexts"),
        ["ticker", "request_date"],
        "left",
    )
    return lexicon.score(joined, "headline", SENTIMENT)
