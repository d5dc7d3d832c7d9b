"""DuckDB reference SQL for the gold and warehouse queries."""

from tickerloom.queries.inputs_sql import (
    APPEND_START,
    END_DATE,
    LOOKBACK_START,
    BAR_VALUE_LIST,
    parse_local_date,
    for_each_column,
    finite_or_null,
    trim,
)
from tickerloom.queries.market_sql import CLEAN_MARKET, deduplicate_by_key
from tickerloom.queries.news_sql import DAILY_HEADLINES

_QUOTED_STRING_PATTERN = r"""''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*["]"""

# Convert a quoted string ``q`` from a Python list literal to a JSON string.
_AS_JSON = r"""
    '"' || replace(replace(replace(replace(replace(
        q[2:-2], '\\', '\' || 'u005c'), '\''', ''''), '\"', '"'), '"', '\"'), '\x', '\' || 'u00') || '"' """


def with_labels(source_sql: str, partition_by: str = "ticker") -> str:
    """Return SQL that drops rows with a null close and adds both next-day labels."""
    return f"""
        SELECT * EXCLUDE (next), (next - close) / nullif(close, 0) * 100 AS next_day_price_change_pct,
               CASE WHEN close <> 0 THEN CAST(next_day_price_change_pct > 0 AS INT)
                    WHEN next > 0 THEN 1 WHEN next < 0 THEN 0 END AS target_up
        FROM (SELECT *, lead(close) OVER (PARTITION BY {partition_by} ORDER BY date) AS next
              FROM ({source_sql}) WHERE close IS NOT NULL)"""


def built_gold(bars_sql: str, headlines_sql: str) -> str:
    """Return SQL that builds gold from clean bars and daily headline lists."""
    return with_labels(f"""
        SELECT date, ticker, coalesce(headlines_list, []) AS headlines_list, {BAR_VALUE_LIST}
        FROM ({bars_sql}) LEFT JOIN ({headlines_sql}) USING (ticker, date)""")


NORMALIZED_GOLD = rf"""
    WITH latest AS (
        SELECT *, {trim("headlines_list")} AS text
        FROM ({deduplicate_by_key("SELECT * FROM gold_history WHERE ticker IS NOT NULL AND date IS NOT NULL", "row_id DESC")})),
    decoded AS (
        SELECT *, CASE WHEN json_valid(text) THEN json_extract_string(text, '$[*]')
                       WHEN regexp_full_match(text, '\[\s*(({_QUOTED_STRING_PATTERN})\s*,\s*)*({_QUOTED_STRING_PATTERN})?\s*\]')
                       THEN [json_extract_string({_AS_JSON}, '$') FOR q IN regexp_extract_all(text, '{_QUOTED_STRING_PATTERN}')]
                       ELSE [] END AS items
        FROM latest)
    SELECT ticker, date, [{trim("item")} FOR item IN items IF {trim("item")} <> ''] AS headlines_list,
           {for_each_column(finite_or_null("@") + " AS @")}
    FROM decoded"""


def upserted_gold(updates_sql: str) -> str:
    """Return SQL that upserts rows into the stored history and recomputes the labels."""
    return with_labels(
        f"""
        WITH new AS (SELECT date, ticker, headlines_list, {BAR_VALUE_LIST} FROM ({updates_sql}))
        SELECT * FROM new UNION ALL BY NAME SELECT * FROM ({NORMALIZED_GOLD}) ANTI JOIN new USING (ticker, date)"""
    )


def appended_gold(source_sql: str, start_date: str) -> str:
    """Return SQL that upserts source rows from ``start_date`` through ``END_DATE`` into the stored history."""
    return upserted_gold(
        f"SELECT * FROM ({source_sql}) WHERE date BETWEEN {start_date} AND {END_DATE}"
    )


BUILT_GOLD = built_gold(CLEAN_MARKET, DAILY_HEADLINES)

RELABELLED_GOLD = with_labels(
    f"SELECT date, ticker, headlines_list, {BAR_VALUE_LIST} FROM ({NORMALIZED_GOLD})"
)

REFRESHED_GOLD = (
    f"SELECT * FROM ({BUILT_GOLD}) WHERE date BETWEEN {LOOKBACK_START} AND {END_DATE}"
)

APPENDED_GOLD = appended_gold(BUILT_GOLD, APPEND_START)

TWICE_LOADED_GOLD = f"({RELABELLED_GOLD}) UNION ALL ({REFRESHED_GOLD})"

STORED_GOLD_WINDOW = (
    f"SELECT * FROM gold_history WHERE date BETWEEN {LOOKBACK_START} AND {END_DATE}"
)

LOADED_FEED_WINDOW = f"""
    SELECT * FROM (SELECT * REPLACE ({parse_local_date("date")} AS date) FROM tone_feed)
    WHERE date BETWEEN {LOOKBACK_START} AND {END_DATE}"""

GOLD_CHANGES = f"""
    SELECT ticker, date,
           CASE WHEN old.ticker IS NULL THEN 'inserted'
                WHEN [{for_each_column("old.@")}] IS DISTINCT FROM [{for_each_column("new.@")}]
                     OR old.headlines_list <> new.headlines_list THEN 'replaced'
                WHEN old.target_up IS DISTINCT FROM new.target_up
                     OR (old.next_day_price_change_pct IS NULL) <> (new.next_day_price_change_pct IS NULL)
                     OR abs(old.next_day_price_change_pct - new.next_day_price_change_pct) > 1e-9 THEN 'relabelled'
           END AS change_type,
           old.close AS old_close, new.close AS new_close,
           old.next_day_price_change_pct AS old_pct, new.next_day_price_change_pct AS new_pct,
           old.target_up AS old_target_up, new.target_up AS new_target_up
    FROM ({APPENDED_GOLD}) AS new LEFT JOIN ({RELABELLED_GOLD}) AS old USING (ticker, date)
    WHERE change_type IS NOT NULL"""

GOLD_RECONCILIATION = f"""
    SELECT ticker, count(old.close + new.close) AS shared_days,
           count(*) FILTER (new.ticker IS NULL) AS stored_only, count(*) FILTER (old.ticker IS NULL) AS rebuilt_only,
           max(abs(old.close - new.close)) AS max_close_gap,
           count(*) FILTER (old.target_up <> new.target_up) AS label_conflicts
    FROM ({RELABELLED_GOLD}) AS old FULL JOIN ({BUILT_GOLD}) AS new USING (ticker, date) GROUP BY ticker"""

NONCANONICAL_TICKERS = f"""
    WITH days AS (SELECT upper({trim("ticker")}) AS ticker, ticker AS stored_ticker, date FROM ({NORMALIZED_GOLD})),
    marked AS (SELECT *, bool_or(ticker = stored_ticker) OVER (PARTITION BY ticker, date) AS has_bar FROM days)
    SELECT ticker, stored_ticker, count(*) AS n_rows, count(*) FILTER (NOT has_bar) AS missing_bars,
           min(date) AS first_date, max(date) AS last_date
    FROM marked WHERE ticker NOT IN ('', stored_ticker) GROUP BY ALL"""

DISTORTED_LABELS = f"""
    SELECT ticker, date, next_day_price_change_pct, target_up,
           (lead(adj_close) OVER (PARTITION BY ticker ORDER BY date) / nullif(adj_close, 0) - 1) * 100
               AS adjusted_change_pct
    FROM ({RELABELLED_GOLD}) QUALIFY (adjusted_change_pct > 0) <> (target_up = 1)"""

_TABLE_AFTER_EACH_RUN = f"""
    SELECT run_date, ticker, date, arg_max(close, is_new) AS close
    FROM runs JOIN (SELECT *, true AS is_new FROM new UNION ALL SELECT *, false FROM old)
        ON NOT is_new OR date BETWEEN {APPEND_START} AND run_date
    GROUP BY ALL"""

BACKFILL_LOG = f"""
    WITH old AS (SELECT ticker, date, close FROM ({RELABELLED_GOLD})),
    new AS (SELECT ticker, date, close FROM ({BUILT_GOLD})),
    runs AS (SELECT CAST(unnest(generate_series({APPEND_START} - 1, {END_DATE}, INTERVAL 1 DAY)) AS DATE) AS run_date),
    states AS ({with_labels(_TABLE_AFTER_EACH_RUN, "run_date, ticker")})
    SELECT run_date,
           count(*) FILTER (earlier.close IS NULL) AS inserted,
           count(*) FILTER (date = run_date AND earlier.close IS NOT NULL AND new.close IS NOT NULL) AS replaced,
           count(states.target_up) FILTER (date <> run_date AND earlier.target_up IS NULL) AS labels_filled,
           count(*) AS table_rows, count(*) FILTER (states.target_up IS NULL) AS unlabelled_rows
    FROM states
    LEFT JOIN (SELECT * REPLACE (run_date + 1 AS run_date) FROM states) AS earlier USING (run_date, ticker, date)
    LEFT JOIN new USING (ticker, date)
    WHERE run_date >= {APPEND_START} GROUP BY run_date"""

_AFTER_FIRST_APPEND = upserted_gold(
    f"SELECT * FROM ({BUILT_GOLD}) WHERE date = DATE '2026-03-10'"
)

_SECOND_APPEND = f"""
    WITH new AS (SELECT date, ticker, headlines_list, {BAR_VALUE_LIST} FROM ({BUILT_GOLD})
                 WHERE date BETWEEN DATE '2026-03-09' AND DATE '2026-03-11')
    SELECT * FROM new
    UNION ALL SELECT date, ticker, headlines_list, {BAR_VALUE_LIST} FROM first_run ANTI JOIN new USING (ticker, date)"""

TWICE_APPENDED_GOLD = f"""
    WITH first_run AS MATERIALIZED ({_AFTER_FIRST_APPEND})
    SELECT second_run.*, first_run.close AS old_close, first_run.target_up AS old_target_up
    FROM ({with_labels(_SECOND_APPEND)}) AS second_run LEFT JOIN first_run USING (ticker, date)"""

DAILY_WAREHOUSE_CONTENTS = f"""
    WITH gold AS MATERIALIZED ({APPENDED_GOLD}),
    of_gold AS (
        SELECT date, count(*) AS gold_rows, count(*) FILTER (target_up = 1) AS up_rows,
               count(*) FILTER (target_up IS NULL) AS unlabelled_rows,
               CAST(sum(len(headlines_list)) AS BIGINT) AS n_headlines
        FROM gold GROUP BY date),
    of_feed AS (
        SELECT date, count(*) AS feed_rows, count(gold.close) AS matched_feed_rows
        FROM (SELECT ticker, {parse_local_date("date")} AS date FROM tone_feed) LEFT JOIN gold USING (ticker, date)
        WHERE date IS NOT NULL GROUP BY date)
    SELECT date, {for_each_column("coalesce(@, 0) AS @", ["gold_rows", "up_rows", "unlabelled_rows", "n_headlines"])},
           {for_each_column("coalesce(@, 0) AS @", ["feed_rows", "matched_feed_rows"])}
    FROM of_gold FULL JOIN of_feed USING (date)"""
