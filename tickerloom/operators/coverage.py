"""Check the date coverage of the stored raw files to determine what needs to be fetched.

Stored data is ``complete`` if it covers the window, needs an ``append`` if it ends early, and needs a ``reload``
if it is missing or starts late. Only the first and last dates are checked; weekends and interior gaps are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    date_add,
    expr,
    format_string,
    greatest,
    lit,
    when,
)

from tickerloom.functions.parsing import read_date
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.market import read_bars
from tickerloom.settings import DateWindow
from tickerloom.sources.scratch import materialize

COMPLETE = "complete"
APPEND = "append"
RELOAD = "reload"

# A group's coverage is the intersection of its tickers' date ranges, and is empty if any ticker has no bars.
_COMMON_DATE_RANGE_SQL = """
    struct(if(count(*) = count(first_date), max(first_date), NULL) AS first_date,
           min(last_date) AS last_date,
           count(*) AS tickers)"""


def _ingest_action_sql(first_date: str, last_date: str) -> str:
    return f"""
        CASE WHEN {first_date} IS NULL OR {first_date} > start_date THEN '{RELOAD}'
             WHEN {last_date} < end_date THEN '{APPEND}'
             ELSE '{COMPLETE}'
        END"""


def _spans(raw_market_df: DataFrame) -> DataFrame:
    return (
        read_bars(raw_market_df)
        .groupBy("ticker")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(DISTINCT date) AS n_days"),
        )
    )


def get_configured_tickers(watchlist_df: DataFrame) -> DataFrame:
    """Return the tickers in the default ingest list."""
    return watchlist_df.filter("configured").select("ticker")


def compute_market_coverage(
    tickers_df: DataFrame, raw_market_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the date range of each ticker's stored bars and the ingest action needed to cover the window."""
    return (
        tickers_df.select(
            "ticker",
            lit(window.start).alias("start_date"),
            lit(window.end).alias("end_date"),
        )
        .join(_spans(raw_market_df), "ticker", "left")
        .fillna(0, ["n_days"])
        .withColumn("action", expr(_ingest_action_sql("first_date", "last_date")))
        .withColumn(
            "append_from", expr(f"if(action = '{APPEND}', last_date + 1, NULL)")
        )
        .drop("start_date", "end_date")
    )


def resolve_cache_actions(
    calls_df: DataFrame,
    default_tickers_df: DataFrame,
    raw_market_df: DataFrame,
    raw_news_df: DataFrame,
) -> DataFrame:
    """Determine the market and news ingest actions for each call's ``start_date``, ``end_date`` and ``tickers``.

    Calls with an empty list use the default tickers. These are pre-aggregated into a single date range, so the
    cost scales with calls plus tickers rather than their product.
    """
    ranges_df = materialize(_spans(raw_market_df).drop("n_days"), "spans")
    call_ranges_df = (
        lookup_join(
            calls_df.selectExpr("call_id", "explode(tickers) AS ticker"),
            ranges_df,
            "ticker",
            "left",
        )
        .groupBy("call_id")
        .agg(expr(f"{_COMMON_DATE_RANGE_SQL} AS named"))
    )
    default_range_df = default_tickers_df.join(ranges_df, "ticker", "left").selectExpr(
        _COMMON_DATE_RANGE_SQL
    )
    news_range_df = raw_news_df.select(
        read_date(raw_news_df, utc=True).alias("date")
    ).selectExpr("struct(min(date) AS first_date, max(date) AS last_date)")
    no_tickers_action = RELOAD if ranges_df.isEmpty() else COMPLETE
    market_action = f"if(market.tickers = 0, '{no_tickers_action}', {_ingest_action_sql('market.first_date', 'market.last_date')})"
    action = f"""
        CASE WHEN '{RELOAD}' IN (market_action, news_action) THEN '{RELOAD}'
             WHEN '{APPEND}' IN (market_action, news_action) THEN '{APPEND}'
             ELSE '{COMPLETE}'
        END"""
    append_from = (
        f"if(action = '{APPEND}', least(market.last_date, news.last_date) + 1, NULL)"
    )
    return (
        calls_df.join(call_ranges_df, "call_id", "left")
        .withColumns(
            {
                "market": coalesce("named", default_range_df.scalar()),
                "news": news_range_df.scalar(),
            }
        )
        .withColumn("market_action", expr(market_action))
        .withColumn(
            "news_action", expr(_ingest_action_sql("news.first_date", "news.last_date"))
        )
        .withColumn("action", expr(action))
        .withColumn("append_from", expr(append_from))
        .select("call_id", "market_action", "news_action", "action", "append_from")
    )


def build_news_search_plan(
    watchlist_df: DataFrame, news_df: DataFrame, window: DateWindow
) -> DataFrame:
    """Return each ticker's search phrase and the date range left to fetch; ``from_date`` is null if up to date."""
    last_dates_df = news_df.groupBy("ticker").agg(expr("max(date) AS last_date"))
    next_day = greatest(date_add("last_date", 1), lit(window.start))
    return watchlist_df.join(last_dates_df, "ticker", "left").select(
        "ticker",
        format_string('"%s" or "%s"', coalesce("company", "ticker"), "ticker").alias(
            "search_phrase"
        ),
        "last_date",
        when(next_day <= window.end, next_day).alias("from_date"),
        lit(window.end).alias("to_date"),
    )


def summarize_fetch_outcomes(
    market_pulls_df: DataFrame,
    news_pulls_df: DataFrame,
    expected_df: DataFrame | None = None,
) -> DataFrame:
    """Summarize parsed pulls by vendor and ticker. Tickers in ``expected_df`` with no pulls are marked as failing."""

    def summarize_source(source: str, parsed_df: DataFrame) -> DataFrame:
        pulls_df = parsed_df.selectExpr(
            "ticker",
            "pull_id",
            "fetched_at",
            "failed",
            "array_size(entries) AS returned",
        )
        if expected_df is not None:
            pulls_df = pulls_df.unionByName(
                expected_df.select("ticker"), allowMissingColumns=True
            )
        return pulls_df.groupBy(lit(source).alias("source"), "ticker").agg(
            expr("count(pull_id) AS pulls"),
            expr("count_if(failed) AS failed_pulls"),
            expr("coalesce(sum(returned), 0) AS rows_returned"),
            expr("max(fetched_at) FILTER (WHERE NOT failed) AS last_ok_at"),
            expr("coalesce(max_by(failed, pull_id), true) AS failing"),
        )

    return summarize_source("market", market_pulls_df).unionByName(
        summarize_source("news", news_pulls_df)
    )
