"""Build the gold table: one bar per ticker and date, with that day's headlines and the next day's price change.

Headline text can dominate the table's size and is skewed towards a few tickers, so it is excluded from
per-ticker windows. Labels are computed on the numeric columns, then joined to headlines on ticker and date.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from tickerloom.functions.json_text import encode_list, read_list
from tickerloom.functions.parsing import read_number, with_parsed_date
from tickerloom.operators.market import HAS_KEY, clean_market
from tickerloom.operators.news import clean_news, build_daily_headlines
from tickerloom.operators.panel import (
    TICKER_WINDOW,
    keep_last,
    get_present_columns,
    require_columns,
    with_row_id,
)
from tickerloom.schemas import (
    BAR_VALUE_COLUMNS,
    CHANGE_PCT,
    GOLD_COLUMNS,
    HEADLINES,
    KEY_COLUMNS,
    LABEL,
)
from tickerloom.settings import DateWindow

_MAX_ROW_ID = (1 << 63) - 1


def label_bars(bars: DataFrame) -> DataFrame:
    """Drop bars with a null close, then add the percent change to the ticker's next close and a direction label.

    Both labels are null on a ticker's last bar. When the close is 0, the percent change is null and the direction
    comes from the sign of the next close, or is null if that is also 0.
    """
    require_columns(bars, [*KEY_COLUMNS, "close"], "The gold data")
    return (
        bars.filter("close IS NOT NULL")
        .withColumn("next_close", expr(f"lead(close) OVER ({TICKER_WINDOW})"))
        .withColumn(CHANGE_PCT, expr("try_divide(next_close - close, close) * 100"))
        .withColumn(
            LABEL, expr(f"int(if(close = 0, nullif(next_close, 0), {CHANGE_PCT}) > 0)")
        )
        .drop("next_close")
    )


def attach_headlines(df: DataFrame, headline_lists: DataFrame) -> DataFrame:
    """Left-join headline lists on ticker and date, defaulting to an empty list."""
    joined = df.join(
        headline_lists.select(*KEY_COLUMNS, HEADLINES), KEY_COLUMNS, "left"
    )
    return joined.withColumn(HEADLINES, coalesce(HEADLINES, array()))


def _select_gold_columns(df: DataFrame) -> DataFrame:
    return df.select(get_present_columns(df, GOLD_COLUMNS))


def get_gold_keys(raw_market: DataFrame) -> DataFrame:
    """Return the (ticker, date) keys that :func:`build_gold` produces."""
    return clean_market(raw_market).filter("close IS NOT NULL").select(KEY_COLUMNS)


def build_gold(
    raw_market: DataFrame, raw_news: DataFrame, window: DateWindow | None = None
) -> DataFrame:
    """Build gold from raw data. The date window is applied after filling and labelling, which may use rows outside it."""
    bars = label_bars(clean_market(raw_market))
    news = clean_news(raw_news)
    if window is not None:
        bars = bars.filter(window.holds())
        news = news.filter(window.holds())
    return _select_gold_columns(attach_headlines(bars, build_daily_headlines(news)))


def read_gold_rows(stored: DataFrame) -> DataFrame:
    """Return stored rows with a valid key, parsing bar values as finite numbers. Keep headlines as is and drop extra columns."""
    require_columns(stored, KEY_COLUMNS, "The gold data")
    value_columns = [
        read_number(stored, column).alias(column)
        for column in get_present_columns(stored, BAR_VALUE_COLUMNS)
    ]
    return (
        with_parsed_date(with_row_id(stored))
        .filter(HAS_KEY)
        .select(
            "row_id",
            *KEY_COLUMNS,
            *get_present_columns(stored, [HEADLINES]),
            *value_columns,
        )
    )


def normalize_gold(stored: DataFrame) -> DataFrame:
    """Return the latest stored row per ticker and date, with finite numbers, decoded headlines and no labels."""
    latest = keep_last(read_gold_rows(stored))
    return latest.select(
        *KEY_COLUMNS,
        read_list(latest, HEADLINES).alias(HEADLINES),
        *get_present_columns(latest, BAR_VALUE_COLUMNS),
    )


def relabel_gold(normalized: DataFrame) -> DataFrame:
    """Recompute both labels. Rows without a close are dropped."""
    return _select_gold_columns(
        attach_headlines(label_bars(normalized.drop(HEADLINES)), normalized)
    )


def merge_gold(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new rows into stored gold and recompute labels, including those of the previously latest bar.

    New rows get the maximum ``row_id``, so a single shuffle handles both deduplication and the upsert.
    """
    existing = read_gold_rows(stored)
    combined = existing.withColumn(
        HEADLINES, encode_list(existing, HEADLINES)
    ).unionByName(
        updates.withColumns(
            {HEADLINES: encode_list(updates, HEADLINES), "row_id": lit(_MAX_ROW_ID)}
        ),
        allowMissingColumns=True,
    )
    return relabel_gold(normalize_gold(combined))


def get_gold_tail(gold: DataFrame, since: date) -> DataFrame:
    """Return each ticker's last row before ``since`` and all later rows. Expects unique keys and non-null closes.

    Labels only look forward, so new bars dated ``since`` or later cannot replace or relabel any other row.
    """
    boundary_keys = (
        gold.filter(col("date") < since)
        .groupBy("ticker")
        .agg(F.max("date").alias("date"))
    )
    return gold.filter(col("date") >= since).unionByName(
        gold.join(boundary_keys, KEY_COLUMNS, "left_semi")
    )
