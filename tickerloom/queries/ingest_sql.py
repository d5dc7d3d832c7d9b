"""DuckDB reference SQL for the ingest queries."""

from tickerloom.queries import market_sql, news_sql
from tickerloom.queries.gold_sql import appended_gold, built_gold
from tickerloom.queries.inputs_sql import (
    APPEND_START,
    END_DATE,
    LOOKBACK_START,
    BAR_VALUE_LIST,
    market_date,
    trim,
)


def _gold_after_append(start_date: str, ticker_filter: str = "true") -> str:
    bars_sql = market_sql.upserted_market(
        market_sql.fetched_market(start_date, ticker_filter)
    )
    articles_sql = news_sql.appended_news(
        news_sql.fetched_news(start_date, ticker_filter)
    )
    return appended_gold(
        built_gold(
            bars_sql,
            news_sql.headline_lists(articles_sql, "origin DESC, source_id, pos"),
        ),
        start_date,
    )


GOLD_AFTER_FULL_INGEST = built_gold(
    market_sql.FETCHED_MARKET,
    news_sql.headline_lists(news_sql.FETCHED_NEWS, "pull_id, pos"),
)

GOLD_AFTER_APPEND_INGEST = _gold_after_append(APPEND_START)

GOLD_AFTER_TICKER_INGEST = _gold_after_append(
    f"{END_DATE} - 1", "ticker IN (SELECT ticker FROM watchlist WHERE NOT configured)"
)


def _extract_param(name: str, json_null_default: str) -> str:
    return trim(f"""
        CASE WHEN json_type(body, '$.{name}') IS NULL THEN arg_{name}
             WHEN json_type(body, '$.{name}') = 'NULL' THEN {json_null_default}
             ELSE json_extract_string(body, '$.{name}') END""")


RESOLVED_CALLS = f"""
    WITH bodies AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM ingest_calls),
    given AS (
        SELECT call_id, {market_date("received_at")} AS today,
               {_extract_param("append", "''")} AS append, {_extract_param("lookback_days", "NULL")} AS lookback,
               CASE coalesce(json_type(body, '$.tickers'), 'absent')
                    WHEN 'absent' THEN string_split(arg_tickers, ',')
                    WHEN 'VARCHAR' THEN string_split(json_extract_string(body, '$.tickers'), ',')
                    ELSE [json_extract_string(item, '$') FOR item IN json_extract(body, '$.tickers[*]')
                          IF json_type(item) = 'VARCHAR'] END AS names
        FROM bodies),
    counted AS (SELECT *, coalesce(if(append = '', '1', append), lookback, '29') AS digits FROM given),
    accepted AS (
        SELECT call_id,
               CASE WHEN append IS NOT NULL THEN 'append' WHEN lookback IS NOT NULL THEN 'full'
                    ELSE 'cached' END AS mode,
               TRY_CAST(digits AS INT) AS days, today,
               coalesce([{trim("name")} FOR name IN names IF {trim("name")} <> ''], []) AS tickers
        FROM counted
        WHERE (append IS NULL OR lookback IS NULL) AND regexp_full_match(digits, '[0-9]+') AND days BETWEEN 1 AND 99999)
    SELECT call_id, coalesce(mode, 'error') AS mode, days, today - (days - 1) AS start_date, today AS end_date, tickers
    FROM ingest_calls LEFT JOIN accepted USING (call_id)"""

_TICKER_DATE_RANGES = f"""
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days
    FROM ({market_sql.TYPED_BARS}) GROUP BY ticker"""

_ACTION = """
    CASE WHEN first_date IS NULL OR first_date > start_date THEN 'reload'
         WHEN last_date < end_date THEN 'append' ELSE 'complete' END"""

MARKET_COVERAGE = f"""
    SELECT ticker, first_date, last_date, coalesce(n_days, 0) AS n_days, {_ACTION} AS action,
           CASE WHEN action = 'append' THEN last_date + 1 END AS append_from
    FROM (SELECT ticker, {LOOKBACK_START} AS start_date, {END_DATE} AS end_date FROM watchlist)
    LEFT JOIN ({_TICKER_DATE_RANGES}) USING (ticker)"""


def _resolve_cache_actions(calls_sql: str) -> str:
    return f"""
        WITH calls AS ({calls_sql}), spans AS ({_TICKER_DATE_RANGES}),
        defaults AS (SELECT list(ticker) FROM watchlist WHERE configured),
        asked AS (SELECT *, unnest(if(len(tickers) > 0, tickers, (FROM defaults))) AS ticker FROM calls),
        market AS (
            SELECT call_id, bool_or(action = 'reload') AS reload, min(last_date + 1) FILTER (action = 'append') AS since
            FROM (SELECT *, {_ACTION} AS action FROM asked LEFT JOIN spans USING (ticker)) GROUP BY call_id),
        news AS (SELECT min(date) AS first_date, max(date) AS last_date FROM ({news_sql.DATED_NEWS})),
        rated AS (
            SELECT *, {_ACTION} AS news_action,
                   CASE WHEN reload OR NOT EXISTS (FROM spans) THEN 'reload'
                        WHEN since IS NOT NULL THEN 'append' ELSE 'complete' END AS market_action
            FROM (SELECT *, (SELECT first_date FROM news) AS first_date, (SELECT last_date FROM news) AS last_date
                  FROM calls)
            LEFT JOIN market USING (call_id))
        SELECT call_id, market_action, news_action,
               CASE WHEN market_action = 'reload' OR news_action = 'reload' THEN 'reload'
                    WHEN market_action = 'complete' AND news_action = 'complete' THEN 'complete'
                    ELSE 'append' END AS action,
               CASE WHEN action = 'append' THEN least(since, if(news_action = 'append', last_date + 1, NULL))
               END AS append_from
        FROM rated"""


CACHE_ACTIONS = _resolve_cache_actions(
    f"SELECT * FROM ({RESOLVED_CALLS}) WHERE mode = 'cached'"
)

_DEFAULT_CALL = f"SELECT 0 AS call_id, {LOOKBACK_START} AS start_date, {END_DATE} AS end_date, []::VARCHAR[] AS tickers"
_INCREMENTAL_START = f"greatest({LOOKBACK_START}, (SELECT append_from FROM verdict))"


def _select_by_action(columns: str, **sql_by_action: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {columns} FROM ({source_sql}) WHERE (SELECT action FROM verdict) = '{action}'"
        for action, source_sql in sql_by_action.items()
    )


_RESULTING_BARS = _select_by_action(
    f"ticker, date, {BAR_VALUE_LIST}",
    complete=market_sql.CLEAN_MARKET,
    reload=market_sql.FETCHED_MARKET,
    append=market_sql.upserted_market(market_sql.fetched_market(_INCREMENTAL_START)),
)
_RESULTING_NEWS = _select_by_action(
    "ticker, date",
    complete=news_sql.CLEAN_NEWS,
    reload=news_sql.FETCHED_NEWS,
    append=news_sql.appended_news(news_sql.fetched_news(_INCREMENTAL_START)),
)

RAW_AFTER_DEFAULT_INGEST = f"""
    WITH verdict AS MATERIALIZED ({_resolve_cache_actions(_DEFAULT_CALL)})
    SELECT ticker, date, {BAR_VALUE_LIST}, coalesce(news_rows, 0) AS news_rows,
           (SELECT action FROM verdict) AS action, (SELECT append_from FROM verdict) AS append_from
    FROM ({_RESULTING_BARS})
    LEFT JOIN (SELECT ticker, date, count(*) AS news_rows FROM ({_RESULTING_NEWS}) GROUP BY ALL) USING (ticker, date)
    WHERE date BETWEEN {LOOKBACK_START} AND {END_DATE}"""


def _summarize_fetch_outcomes(
    source: str, parsed_pulls_sql: str, records_column: str
) -> str:
    return f"""
        SELECT '{source}' AS source, ticker, count(pull_id) AS pulls, count(*) FILTER (failed) AS failed_pulls,
               CAST(coalesce(sum(len({records_column})) FILTER (NOT failed), 0) AS BIGINT) AS rows_returned,
               max(fetched_at) FILTER (NOT failed) AT TIME ZONE 'UTC' AS last_ok_at,
               coalesce(last(failed ORDER BY pull_id), true) AS failing
        FROM watchlist FULL JOIN ({parsed_pulls_sql}) USING (ticker) GROUP BY ticker"""


FETCH_OUTCOMES = f"""
    {_summarize_fetch_outcomes("market", market_sql.PARSED_MARKET_PULLS, "cells")}
    UNION ALL {_summarize_fetch_outcomes("news", news_sql.PARSED_NEWS_PULLS, "articles")}"""

NEWS_SEARCH_PLAN = f"""
    SELECT ticker, '"' || coalesce(company, ticker) || '" or "' || ticker || '"' AS search_phrase, last_date,
           CASE WHEN last_date >= {END_DATE} THEN NULL WHEN last_date >= {LOOKBACK_START} THEN last_date + 1
                ELSE {LOOKBACK_START} END AS from_date,
           {END_DATE} AS to_date
    FROM watchlist
    LEFT JOIN (SELECT ticker, max(date) AS last_date FROM ({news_sql.CLEAN_NEWS}) GROUP BY ticker) USING (ticker)"""
