"""Ingest job that loads vendor responses into the raw files and the gold table.

There are three modes. ``lookback_days`` overwrites all data with the last N days. ``append`` merges the last
N days into the existing data. With neither, the job checks raw file coverage and does the minimum load needed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.text import WHITE_SPACE
from tickerloom.operators import coverage
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.news import assign_article_ids
from tickerloom.parallel import run_concurrently
from tickerloom.plans import fetch, gold, raw_files
from tickerloom.plans.warehouse import LoadReport
from tickerloom.settings import LOOKBACK_DAYS, DateWindow
from tickerloom.sources.formats import WriteResult
from tickerloom.sources.lake import Lake
from tickerloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

Tickers = DataFrame | Sequence[str] | str

_LOG_SCHEMA = "action string, start_date date, end_date date, output string, path string, rows bigint"


@dataclass(frozen=True)
class Feeds:
    """Vendor responses and the ``tickers`` they were filtered to, if any.

    ``watchlist`` is required only to look up the configured tickers.
    """

    market_pulls: DataFrame
    news_pulls: DataFrame
    watchlist: DataFrame | None = None
    tickers: DataFrame | None = None

    def configured(self) -> DataFrame:
        """Return the tickers in the default ingest list."""
        if self.watchlist is None:
            raise ValueError("A watchlist is needed to know the configured tickers")
        return coverage.get_configured_tickers(self.watchlist)

    def only(self, tickers: Tickers) -> Feeds:
        """Filter the pulls to the given tickers, or to the configured tickers if none are given."""
        requested_df = _to_ticker_df(self.market_pulls.sparkSession, tickers)
        selected_df = (
            self.configured()
            if requested_df.isEmpty()
            else requested_df.dropna().distinct()
        )
        market_df = lookup_join(self.market_pulls, selected_df, "ticker")
        news_df = lookup_join(self.news_pulls, selected_df, "ticker")
        return Feeds(market_df, news_df, self.watchlist, selected_df)


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingest run. Outputs that were not written are ``None``.

    ``tickers`` lists the tickers used, with ``usable`` false for those whose market pulls all failed.
    """

    action: str
    window: DateWindow
    append_from: date | None = None
    tickers: DataFrame | None = None
    market: WriteResult | None = None
    news: WriteResult | None = None
    gold: LoadReport | None = None


def _to_ticker_df(spark: SparkSession, tickers: Tickers) -> DataFrame:
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker")
    symbols = (
        symbol.strip(WHITE_SPACE)
        for symbol in (tickers.split(",") if isinstance(tickers, str) else tickers)
    )
    return create_local_dataframe(
        spark, [(symbol,) for symbol in symbols if symbol], "ticker string"
    )


def _parse_days(value: int | str, param_name: str) -> int:
    text = str(value).strip(WHITE_SPACE)
    if not (text.isascii() and text.removeprefix("-").isdigit()):
        raise ValueError(f"{param_name} must be a whole number, got {value!r}")
    return int(text)


def ingest(
    lake: Lake,
    feeds: Feeds,
    today: date,
    *,
    lookback_days: int | str | None = None,
    append: int | str | None = None,
    tickers: Tickers | None = None,
    refresh: bool = False,
) -> IngestReport:
    """Run the ingest in the mode selected by the parameters. A blank ``append`` defaults to one day.

    ``tickers`` is a DataFrame, a list or a comma-separated string; if omitted, all pulled tickers are ingested.
    ``refresh`` forces a full reload in the default mode, skipping the coverage check.
    """
    if append is not None and lookback_days is not None:
        raise ValueError("append and lookback_days exclude each other")
    if tickers is not None:
        feeds = feeds.only(tickers)
    if append is not None:
        days = _parse_days(str(append).strip(WHITE_SPACE) or 1, "append")
        report = _append(lake, feeds, DateWindow.ending(today, days, "append"))
    elif lookback_days is not None:
        report = _reload(
            lake,
            feeds,
            DateWindow.ending(today, _parse_days(lookback_days, "lookback_days")),
        )
    else:
        report = _sync_raw_files(
            lake, feeds, DateWindow.ending(today, LOOKBACK_DAYS), refresh
        )
    if report.action != coverage.COMPLETE:
        _log_ingest_run(lake, report)
    logger.info(
        "The ingest of %s ended with the action %s", report.window, report.action
    )
    return report


def _log_ingest_run(lake: Lake, report: IngestReport) -> None:
    """Append the path and row count of each output to the ``ingest_runs`` log."""
    bar_count, article_count = run_concurrently(
        lake.spark, [lambda: report.market.rows, lambda: report.news.rows]
    )
    outputs = [
        ("market", report.market.path, bar_count),
        ("news", report.news.path, article_count),
    ]
    if report.gold is not None:
        outputs.append(("gold", report.gold.table, report.gold.rows))
    log_rows = [
        (report.action, report.window.start, report.window.end, *output)
        for output in outputs
    ]
    lake.log("ingest_runs").append(
        create_local_dataframe(lake.spark, log_rows, _LOG_SCHEMA)
    )


def _reload(lake: Lake, feeds: Feeds, window: DateWindow) -> IngestReport:
    bars_df = fetch.fetch_market(lake, feeds.market_pulls, window, feeds.tickers)
    write_tasks = [
        lambda: lake.market.replace(bars_df),
        lambda: lake.news.replace(
            assign_article_ids(fetch.fetch_news(lake, feeds.news_pulls, window))
        ),
    ]
    market_result, news_result = run_concurrently(lake.spark, write_tasks)
    gold_report = gold.refresh_gold(lake, window.end, len(window))
    return IngestReport(
        coverage.RELOAD,
        window,
        None,
        fetch.read_fetched_tickers(lake),
        market_result,
        news_result,
        gold_report,
    )


def _merge_raw(
    lake: Lake, feeds: Feeds, window: DateWindow, keep: DateWindow | None = None
) -> IngestReport:
    bars_df = fetch.fetch_market(lake, feeds.market_pulls, window, feeds.tickers)
    write_tasks = [
        lambda: raw_files.upsert_market_file(lake, bars_df, keep),
        lambda: raw_files.append_news_file(
            lake, fetch.fetch_news(lake, feeds.news_pulls, window), keep
        ),
    ]
    market_result, news_result = run_concurrently(lake.spark, write_tasks)
    return IngestReport(
        coverage.APPEND,
        window,
        window.start,
        fetch.read_fetched_tickers(lake),
        market_result,
        news_result,
    )


def _append(lake: Lake, feeds: Feeds, window: DateWindow) -> IngestReport:
    for table in (lake.market, lake.news):
        raw_files.read_raw(table)
    gold.require_gold(lake)
    report = _merge_raw(lake, feeds, window)
    return replace(report, gold=gold.append_gold(lake, window.end, len(window)))


def _resolve_ingest_action(
    lake: Lake, tickers: DataFrame, window: DateWindow
) -> tuple[str, date | None]:
    schema = "call_id bigint, start_date date, end_date date, tickers array<string>"
    call_df = create_local_dataframe(
        lake.spark, [(0, window.start, window.end, [])], schema
    )
    try:
        market_df = raw_files.read_raw(lake.market)
        news_df = raw_files.read_raw(lake.news)
        (decision,) = coverage.resolve_cache_actions(
            call_df, tickers, market_df, news_df
        ).collect()
        return decision.action, decision.append_from
    except (FileNotFoundError, ValueError) as error:
        logger.warning(
            "Reloading, because a raw file is missing or malformed: %s", error
        )
    except (PySparkException, Py4JJavaError) as error:
        # Other errors do not indicate corrupt files and must not trigger an overwrite.
        if "FAILED_READ_FILE" not in str(error):
            raise
        logger.warning("Reloading, because a raw file cannot be read: %s", error)
    return coverage.RELOAD, None


def _sync_raw_files(
    lake: Lake, feeds: Feeds, window: DateWindow, refresh: bool
) -> IngestReport:
    """Reuse, append to or reload the raw files. Appending trims them to the window and does not update gold."""
    if refresh:
        return _reload(lake, feeds, window)
    action, append_from = _resolve_ingest_action(
        lake, feeds.configured() if feeds.tickers is None else feeds.tickers, window
    )
    if action == coverage.COMPLETE:
        return IngestReport(action, window)
    if action == coverage.RELOAD:
        return _reload(lake, feeds, window)
    missing_window = DateWindow(max(append_from, window.start), window.end)
    return replace(
        _merge_raw(lake, feeds, missing_window, keep=window),
        window=window,
        append_from=append_from,
    )
