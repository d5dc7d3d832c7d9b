"""DuckDB reference SQL for the market queries."""

from tickerloom.queries.inputs_sql import (
    APPEND_START,
    END_DATE,
    LOOKBACK_START,
    BAR_VALUE_LIST,
    parse_local_date,
    for_each_column,
    number,
    trim,
)
from tickerloom.schemas import BAR_VALUE_COLUMNS


def deduplicate_by_key(source_sql: str, order: str) -> str:
    """Return SQL that keeps the first row per ticker and date when sorted by ``order``."""
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {order}) = 1"


def filled(bars_sql: str) -> str:
    """Return SQL that forward-fills, then backward-fills, missing bar values per ticker."""
    fill_exprs = for_each_column(
        "coalesce(last_value(@ IGNORE NULLS) OVER earlier, first_value(@ IGNORE NULLS) OVER later) AS @"
    )
    return f"""
        SELECT * REPLACE (coalesce(volume, 0) AS volume) FROM (
            SELECT * REPLACE ({fill_exprs}) FROM ({bars_sql})
            WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING),
                   later AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


TYPED_BARS = f"""
    SELECT * FROM (
        SELECT row_id, ticker, {parse_local_date("date")} AS date, {for_each_column(number("@") + " AS @")} FROM market_raw)
    WHERE ticker IS NOT NULL AND date IS NOT NULL"""

DEDUPLICATED_BARS = f"SELECT ticker, date, {BAR_VALUE_LIST} FROM ({deduplicate_by_key(TYPED_BARS, 'row_id DESC')})"

CLEAN_MARKET = filled(DEDUPLICATED_BARS)

PARSED_MARKET_PULLS = f"""
    WITH named AS (
        SELECT *, [replace(lower({trim("coalesce(h[1], '')")}), ' ', '_') FOR h IN headings] AS names
        FROM market_pulls),
    dated AS (
        SELECT *, coalesce(list_position(names, 'date'), list_position(names, 'datetime'), 1) AS date_place
        FROM named),
    others AS (SELECT *, [if(i = date_place, '', name) FOR name, i IN names] AS value_names FROM dated)
    SELECT *, NOT coalesce(len(cells) > 0 AND list_has_any(value_names, {BAR_VALUE_COLUMNS}), false) AS failed FROM others"""

VENDOR_BARS = f"""
    WITH entries AS (
        SELECT *, unnest(cells) AS entry, generate_subscripts(cells, 1) - 1 AS pos
        FROM ({PARSED_MARKET_PULLS}) WHERE NOT failed)
    SELECT pull_id, CAST(pos AS INT) AS pos, ticker, {parse_local_date("entry[date_place]")} AS date,
           {for_each_column(number("entry[list_position(value_names, '@')]") + " AS @")}
    FROM entries WHERE date IS NOT NULL"""

LATEST_VENDOR_BARS = f"""
    SELECT ticker, date, {BAR_VALUE_LIST}, pull_id FROM ({filled(deduplicate_by_key(VENDOR_BARS, "pull_id DESC, pos DESC"))})"""


def fetched_market(start_date: str, ticker_filter: str = "true") -> str:
    """Return SQL for the filled vendor bars from ``start_date`` through ``END_DATE`` that match ``ticker_filter``."""
    return f"SELECT * EXCLUDE (pull_id) FROM ({LATEST_VENDOR_BARS}) WHERE date BETWEEN {start_date} AND {END_DATE} AND {ticker_filter}"


def upserted_market(updates_sql: str) -> str:
    """Return SQL that upserts fetched bars into the raw market data."""
    return filled(f"""
        WITH old AS (SELECT *, true AS there FROM ({DEDUPLICATED_BARS})), new AS (SELECT *, true AS there FROM ({updates_sql}))
        SELECT ticker, date, {for_each_column("if(new.there, new.@, old.@) AS @")},
               CASE WHEN old.there IS NULL THEN 'inserted' WHEN new.there THEN 'replaced' ELSE 'kept' END AS origin
        FROM old FULL JOIN new USING (ticker, date)""")


FETCHED_MARKET = fetched_market(LOOKBACK_START)

UPSERTED_MARKET = upserted_market(fetched_market(APPEND_START))

REJECTED_CELLS = f"""
    WITH cells AS (
        SELECT row_id, unnest({["ticker", "date", *BAR_VALUE_COLUMNS]}) AS column_name,
               unnest([ticker, date, {BAR_VALUE_LIST}]) AS raw_text,
               ticker IS NULL OR {parse_local_date("date")} IS NULL AS row_dropped
        FROM market_raw)
    SELECT * FROM cells
    WHERE CASE column_name WHEN 'ticker' THEN raw_text IS NULL
                           WHEN 'date' THEN {parse_local_date("raw_text")} IS NULL
                           ELSE raw_text IS NOT NULL AND {number("raw_text")} IS NULL END"""

_COLUMN_QUALITY = f"""(
    '@',
    (SELECT count(*) FROM market_raw),
    (SELECT count(*) FROM clean),
    (SELECT count(*) FROM market_raw WHERE @ IS NULL),
    (SELECT count(@) FROM market_raw WHERE {number("@")} IS NULL),
    (SELECT count(@) FROM clean) - (SELECT count(@) FROM unfilled),
    (SELECT count(*) FROM clean WHERE @ IS NULL))"""

MARKET_QUALITY = f"""
    WITH unfilled AS ({DEDUPLICATED_BARS}), clean AS ({CLEAN_MARKET})
    SELECT * FROM (VALUES {for_each_column(_COLUMN_QUALITY)})
        AS quality(column_name, rows_before, rows_after, missing_before, unreadable, filled, missing_after)"""

REVISED_BARS = f"""
    SELECT ticker, date, count(*) AS versions, count(DISTINCT [{BAR_VALUE_LIST}]) AS distinct_versions,
           first(close ORDER BY row_id) AS first_close, last(close ORDER BY row_id) AS last_close,
           last_close IS NULL AND count(close) > 0 AS close_lost
    FROM ({TYPED_BARS}) GROUP BY ticker, date HAVING count(*) > 1"""

TRADING_GAPS = f"""
    WITH bars AS ({DEDUPLICATED_BARS}),
    steps AS (
        SELECT ticker, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous_date, date AS next_date FROM bars)
    SELECT ticker, previous_date, next_date, CAST(count(*) AS INT) AS missing_days
    FROM steps JOIN (SELECT DISTINCT date FROM bars) ON date > previous_date AND date < next_date
    GROUP BY ALL"""

FILLED_RUNS = f"""
    WITH bars AS (
        SELECT ticker, date, unfilled.close IS NULL AS missing, clean.close,
               row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
        FROM ({DEDUPLICATED_BARS}) AS unfilled JOIN ({CLEAN_MARKET}) AS clean USING (ticker, date)),
    runs AS (SELECT *, place - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM bars WHERE missing)
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INT) AS n_rows,
           CASE WHEN count(close) = 0 THEN 'none' WHEN min(place) = 1 THEN 'backward' ELSE 'forward' END AS direction,
           min(close) AS close
    FROM runs GROUP BY ticker, run"""
