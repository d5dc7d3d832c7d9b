"""Load arbitrary datasets into warehouse tables and read them back."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.parsing import read_date
from tickerloom.schemas import KEY_COLUMNS
from tickerloom.settings import DateWindow
from tickerloom.sources.lake import Lake
from tickerloom.sources.store import StoredTable

logger = logging.getLogger(__name__)

TRUNCATE = "truncate"
APPEND = "append"
UPSERT = "upsert"

_DAILY_CONTENTS_SQL = """
    WITH both_tables AS (
        SELECT ticker, date, 1 AS gold_rows, int(target_up <=> 1) AS up_rows, int(target_up IS NULL) AS unlabelled_rows,
               coalesce(json_array_length(headlines_list), 0) AS n_headlines, 0 AS feed_rows
        FROM IDENTIFIER(:gold)
        UNION ALL
        SELECT ticker, date, 0, 0, 0, 0, 1 FROM IDENTIFIER(:feed)),
    by_key AS (
        SELECT ticker, date, sum(gold_rows) AS gold_rows, sum(up_rows) AS up_rows,
               sum(unlabelled_rows) AS unlabelled_rows, sum(n_headlines) AS n_headlines, sum(feed_rows) AS feed_rows
        FROM both_tables WHERE date IS NOT NULL GROUP BY ticker, date)
    SELECT date, sum(gold_rows) AS gold_rows, sum(up_rows) AS up_rows, sum(unlabelled_rows) AS unlabelled_rows,
           sum(n_headlines) AS n_headlines, sum(feed_rows) AS feed_rows,
           sum(if(gold_rows > 0 AND ticker IS NOT NULL, feed_rows, 0)) AS matched_feed_rows
    FROM by_key GROUP BY date"""


@dataclass(frozen=True)
class LoadReport:
    """Target table, write mode and row count of a load."""

    table: str
    mode: str
    rows: int

    @classmethod
    def of(cls, table: StoredTable, mode: str, row_count: int) -> Self:
        """Create a report that identifies the table by its SQL view name, falling back to its path."""
        return cls(table.view or table.path, mode, row_count)


def write_rows(
    table: StoredTable, df: DataFrame, mode: str | None = None, tag: str | None = None
) -> LoadReport:
    """Overwrite the table (``truncate``, the default) or append to it (``append``)."""
    mode = (mode or TRUNCATE).strip().lower()
    if mode not in (TRUNCATE, APPEND):
        raise ValueError(f"The write mode must be {TRUNCATE} or {APPEND}, got {mode!r}")
    write_result = table.append(df) if mode == APPEND else table.replace(df, tag)
    logger.info(
        "Loaded %d rows into %s in %s mode", write_result.rows, table.path, mode
    )
    return LoadReport.of(table, mode, write_result.rows)


def load_table(
    lake: Lake, table_name: str, df: DataFrame, mode: str | None = None
) -> LoadReport:
    """Load a DataFrame into the named table using the DataFrame's schema. Only ``date`` is converted."""
    if "date" not in df.columns:
        return write_rows(lake.table(table_name), df, mode)
    return write_rows(
        lake.table(table_name, partitioning=lake.by_date),
        df.withColumn("date", read_date(df)),
        mode,
    )


def require_window(table: StoredTable, window: DateWindow) -> DataFrame:
    """Read the window's rows as stored, numbered in load order. Raise if there are none."""
    df = table.read(window, numbered=True)
    if df.isEmpty():
        raise FileNotFoundError(f"The table {table.path} has no rows from {window}")
    return df


def fetch_table(table: StoredTable, window: DateWindow | None = None) -> DataFrame:
    """Read the table, optionally filtered to a window, and sort it by ticker and date for output."""
    return table.read(window).orderBy(KEY_COLUMNS)


def summarize_daily_contents(
    spark: SparkSession, gold_table: str, feed_table: str
) -> DataFrame:
    """Query both tables by name in plain SQL and return per-date counts, including feed rows matched in gold."""
    return spark.sql(_DAILY_CONTENTS_SQL, {"gold": gold_table, "feed": feed_table})
