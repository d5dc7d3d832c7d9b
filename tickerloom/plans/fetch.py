"""Parse stored vendor responses into cleaned bars and articles. A failed pull is quarantined and is not fatal."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickerloom.operators.market import clean_fetched_bars
from tickerloom.settings import DateWindow
from tickerloom.sources import vendors
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

_TICKER_REPORT = "fetched_tickers"


def _quarantine_failed_pulls(
    lake: Lake, table_name: str, parsed: DataFrame
) -> DataFrame:
    result = lake.quarantine(table_name).replace(vendors.get_failed_pulls(parsed))
    logger.info(
        "%d %s failed; they are listed in %s", result.rows, table_name, result.path
    )
    return parsed


def load_market_pulls(lake: Lake, pulls: DataFrame) -> DataFrame:
    """Parse and materialize price responses, writing failed pulls to the ``market_pulls`` quarantine table."""
    return _quarantine_failed_pulls(
        lake,
        "market_pulls",
        materialize(vendors.parse_market_pulls(pulls), "market-pulls"),
    )


def load_news_pulls(lake: Lake, pulls: DataFrame) -> DataFrame:
    """Parse and materialize news responses, writing failed pulls to the ``news_pulls`` quarantine table."""
    return _quarantine_failed_pulls(
        lake, "news_pulls", materialize(vendors.parse_news_pulls(pulls), "news-pulls")
    )


def read_fetched_tickers(lake: Lake) -> DataFrame:
    """Return the tickers from the latest market fetch and whether each had a ``usable`` pull."""
    return lake.table(_TICKER_REPORT).read()


def fetch_market(
    lake: Lake,
    pulls: DataFrame,
    window: DateWindow,
    expected_tickers: DataFrame | None = None,
) -> DataFrame:
    """Return the cleaned bars in the window, raising ``ValueError`` if no pull is usable.

    Records the status of every pulled or expected ticker, available through :func:`read_fetched_tickers`.
    """
    parsed = load_market_pulls(lake, pulls)
    statuses = parsed.select("ticker", "failed")
    if expected_tickers is not None:
        statuses = statuses.unionByName(
            expected_tickers.selectExpr("ticker", "true AS failed")
        )
    result = lake.table(_TICKER_REPORT).replace(
        statuses.groupBy("ticker").agg(expr("NOT every(failed) AS usable"))
    )
    ticker_count, failed_count = result.data.selectExpr(
        "count(*)", "count_if(NOT usable)"
    ).first()
    if failed_count == ticker_count:
        raise ValueError("Every market pull failed")
    logger.info(
        "%d of %d tickers have no usable market pull; see %s",
        failed_count,
        ticker_count,
        result.path,
    )
    return clean_fetched_bars(vendors.extract_market_bars(parsed), window)


def fetch_news(lake: Lake, pulls: DataFrame, window: DateWindow) -> DataFrame:
    """Return the articles in the window, including duplicates. The result may be empty."""
    return vendors.extract_news_articles(load_news_pulls(lake, pulls)).filter(
        window.holds()
    )
