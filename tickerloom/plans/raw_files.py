"""Jobs that maintain the raw market and news files of a lake."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickerloom.operators.market import clean_market, upsert_market
from tickerloom.operators.market_audit import find_rejected_cells
from tickerloom.operators.news import append_news, clean_news, compact_news
from tickerloom.operators.panel import get_present_columns, require_columns
from tickerloom.schemas import BAR_VALUE_COLUMNS
from tickerloom.settings import DateWindow
from tickerloom.sources.formats import WriteResult
from tickerloom.sources.lake import Lake
from tickerloom.sources.store import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningReport:
    """Row count (under ``rows``) and per-column null counts before and after a cleaning job."""

    before: dict[str, int]
    after: dict[str, int]


def read_raw(table: StoredTable) -> DataFrame:
    """Read a raw file, raising if it is missing or has no date column."""
    df = table.read()
    require_columns(df, ["date"], f"The raw file {table.path}")
    return df


def _filter_to_window(df: DataFrame, window: DateWindow | None) -> DataFrame:
    return df if window is None else df.filter(window.holds())


def upsert_market_file(
    lake: Lake, fetched_df: DataFrame, retention_window: DateWindow | None = None
) -> WriteResult:
    """Rewrite the market file with the fetched bars upserted, filtered to ``retention_window`` if given."""
    return lake.market.replace(
        _filter_to_window(
            upsert_market(read_raw(lake.market), fetched_df), retention_window
        )
    )


def append_news_file(
    lake: Lake, fetched_df: DataFrame, retention_window: DateWindow | None = None
) -> WriteResult:
    """Rewrite the news file with the fetched articles appended, filtered to ``retention_window`` if given."""
    return lake.news.replace(
        _filter_to_window(
            append_news(read_raw(lake.news), fetched_df), retention_window
        )
    )


def compact_news_file(lake: Lake) -> WriteResult:
    """Rewrite the news file to remove duplicates created by overlapping appends."""
    return lake.news.replace(compact_news(clean_news(read_raw(lake.news))))


def quarantine_market_cells(lake: Lake) -> StoredTable:
    """Write the market file's unparseable cells to a quarantine table and return that table."""
    table = lake.quarantine("market_cells")
    logger.info(
        "Quarantined %d market cells",
        table.replace(find_rejected_cells(read_raw(lake.market))).rows,
    )
    return table


def _store_clean(
    raw_df: DataFrame, clean_df: DataFrame, columns: list[str], target: StoredTable
) -> CleaningReport:
    count_exprs = [
        "count(*) AS rows",
        *(f"count_if({name} IS NULL) AS {name}" for name in columns),
    ]
    stored_df = target.replace(clean_df).data
    report = CleaningReport(
        *(df.selectExpr(count_exprs).first().asDict() for df in (raw_df, stored_df))
    )
    logger.info("Cleaned into %s: %s", target.path, report)
    return report


def store_clean_market(raw_df: DataFrame, target: StoredTable) -> CleaningReport:
    """Clean and store raw market data, and report row and null counts before and after."""
    return _store_clean(
        raw_df,
        clean_market(raw_df),
        get_present_columns(raw_df, BAR_VALUE_COLUMNS),
        target,
    )


def store_clean_news(raw_df: DataFrame, target: StoredTable) -> CleaningReport:
    """Clean and store raw news, and report row counts before and after."""
    return _store_clean(raw_df, clean_news(raw_df), [], target)
