"""Queries that fetch, upsert, clean and audit daily bars from vendor frames and the raw market file."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import market_audit
from tickerloom.plans import fetch, raw_files
from tickerloom.queries.inputs import APPEND_WINDOW, LOOKBACK_WINDOW, Inputs
from tickerloom.sources.vendors import extract_market_bars


def market_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bars from all price vendor frames into one schema, without deduplicating or filling nulls."""
    inputs = Inputs(spark, data_dir)
    return extract_market_bars(
        fetch.load_market_pulls(inputs.lake(), inputs.table("market_pulls"))
    )


def market_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bars from the vendor frames for the lookback window."""
    inputs = Inputs(spark, data_dir)
    return fetch.fetch_market(
        inputs.lake(), inputs.table("market_pulls"), LOOKBACK_WINDOW
    )


def market_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw market data after upserting the last week's fetched bars, with the origin of each bar."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market")
    raw_files.upsert_market_file(
        lake, fetch.fetch_market(lake, inputs.table("market_pulls"), APPEND_WINDOW)
    )
    return lake.market.read()


def market_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw market data, keeping the latest bar per ticker and date and filling missing values."""
    inputs = Inputs(spark, data_dir)
    table = inputs.lake().table("clean_market")
    raw_files.store_clean_market(inputs.table("market_raw"), table)
    return table.read()


def market_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid values from the raw market file and return them."""
    return raw_files.quarantine_market_cells(
        Inputs(spark, data_dir).lake("market")
    ).read()


def market_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values per column, before and after cleaning."""
    return market_audit.build_quality_report(
        Inputs(spark, data_dir).table("market_raw")
    )


def market_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that were delivered more than once."""
    return market_audit.find_revised_bars(Inputs(spark, data_dir).table("market_raw"))


def market_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each ticker's history, which make next-day labels span multiple days."""
    return market_audit.find_trading_gaps(Inputs(spark, data_dir).table("market_raw"))


def market_filled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of imputed closes, which appear as flat prices and false down labels."""
    return market_audit.find_filled_runs(Inputs(spark, data_dir).table("market_raw"))
