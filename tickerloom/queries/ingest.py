"""Queries that run the ingest job in each of its modes or report the work it would need to do."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tickerloom.operators import calls, coverage
from tickerloom.operators.market import clean_market
from tickerloom.operators.news import clean_news
from tickerloom.plans.gold import read_gold
from tickerloom.plans.ingest import ingest
from tickerloom.queries.inputs import APPEND_DAYS, LOOKBACK_WINDOW, TODAY, Inputs
from tickerloom.schemas import KEY_COLUMNS
from tickerloom.settings import LOOKBACK_DAYS
from tickerloom.sources.vendors import parse_market_pulls, parse_news_pulls


def ingest_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after ingesting all vendor responses for the lookback window."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake()
    ingest(lake, inputs.feeds(), TODAY, lookback_days=LOOKBACK_DAYS)
    return read_gold(lake.gold)


def ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after ingesting the last week's vendor responses in append mode."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news", "gold")
    ingest(lake, inputs.feeds(), TODAY, append=APPEND_DAYS)
    return read_gold(lake.gold)


def ingest_append_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after a two-day append ingest of watchlist tickers outside the default list."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news", "gold")
    feeds = inputs.feeds(with_watchlist=True)
    ingest(
        lake, feeds, TODAY, append=2, tickers=feeds.watchlist.filter("NOT configured")
    )
    return read_gold(lake.gold)


def ingest_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a default ingest and return the lookback window's bars and news counts, with the action taken."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news")
    report = ingest(lake, inputs.feeds(with_watchlist=True), TODAY)
    bars_df = clean_market(lake.market.read()).filter(report.window.holds())
    articles_df = clean_news(lake.news.read()).filter(report.window.holds())
    return (
        bars_df.join(
            articles_df.groupBy(KEY_COLUMNS).agg(expr("count(*) AS news_rows")),
            KEY_COLUMNS,
            "left",
        )
        .fillna(0, ["news_rows"])
        .withColumns(
            {
                "action": lit(report.action),
                "append_from": lit(report.append_from).cast("date"),
            }
        )
    )


def ingest_call_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the mode, date window and tickers of each call to the ingest entry point."""
    return calls.resolve_calls(Inputs(spark, data_dir).table("ingest_calls"))


def cache_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine for each default-mode call whether the raw files are complete or need an append or a reload."""
    inputs = Inputs(spark, data_dir)
    cached_calls_df = ingest_call_modes(spark, data_dir).filter(
        col("mode") == calls.CACHED
    )
    configured_tickers = coverage.get_configured_tickers(inputs.table("watchlist"))
    return coverage.resolve_cache_actions(
        cached_calls_df,
        configured_tickers,
        inputs.table("market_raw"),
        inputs.table("news_raw"),
    )


def market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each watchlist ticker's stored bars cover the lookback window."""
    inputs = Inputs(spark, data_dir)
    return coverage.compute_market_coverage(
        inputs.table("watchlist"), inputs.table("market_raw"), LOOKBACK_WINDOW
    )


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls per vendor and ticker, and flag whether the latest call failed."""
    feeds = Inputs(spark, data_dir).feeds(with_watchlist=True)
    market_pulls_df = parse_market_pulls(feeds.market_pulls)
    news_pulls_df = parse_news_pulls(feeds.news_pulls)
    return coverage.summarize_fetch_outcomes(
        market_pulls_df, news_pulls_df, feeds.watchlist
    )


def news_search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news search phrase and remaining date range to fetch for each watchlist ticker."""
    inputs = Inputs(spark, data_dir)
    return coverage.build_news_search_plan(
        inputs.table("watchlist"), clean_news(inputs.table("news_raw")), LOOKBACK_WINDOW
    )
