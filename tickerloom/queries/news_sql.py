"""DuckDB reference SQL for the news queries."""

from tickerloom.operators.news_audit import OUTCOMES
from tickerloom.queries.inputs_sql import (
    APPEND_START,
    END_DATE,
    LOOKBACK_START,
    trim,
    parse_utc_date,
)
from tickerloom.queries.market_sql import CLEAN_MARKET

DATED_NEWS = f"SELECT row_id, {parse_utc_date('date')} AS date, ticker, headline, url FROM news_raw"

CLEAN_NEWS = f"SELECT * FROM ({DATED_NEWS}) WHERE date IS NOT NULL AND ticker IS NOT NULL AND headline IS NOT NULL"

PARSED_NEWS_PULLS = """
    WITH bodies AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM news_pulls)
    SELECT pull_id, ticker, fetched_at, json_extract_string(body, '$.status') IS DISTINCT FROM 'ok' AS failed,
           json_extract(body, '$.articles[*]') AS articles
    FROM bodies"""

VENDOR_ARTICLES = f"""
    WITH entries AS (
        SELECT pull_id, ticker, unnest(articles) AS article, generate_subscripts(articles, 1) - 1 AS pos
        FROM ({PARSED_NEWS_PULLS}) WHERE NOT failed),
    fields AS (
        SELECT *, json_extract_string(article, '$.publishedAt') AS published,
               json_extract_string(article, '$.title') AS headline, json_extract_string(article, '$.url') AS url
        FROM entries)
    SELECT pull_id, CAST(pos AS INT) AS pos, {parse_utc_date("published")} AS date, ticker, headline, url
    FROM fields WHERE headline IS NOT NULL AND date IS NOT NULL"""


def fetched_news(start_date: str, ticker_filter: str = "true") -> str:
    """Build SQL for the vendor articles from ``start_date`` to ``END_DATE`` that match ``ticker_filter``."""
    return f"SELECT * FROM ({VENDOR_ARTICLES}) WHERE date BETWEEN {start_date} AND {END_DATE} AND {ticker_filter}"


def appended_news(fetched_sql: str) -> str:
    """Build SQL for the raw news file with the fetched articles appended."""
    return f"""
        SELECT 'stored' AS origin, row_id AS source_id, 0 AS pos, date, ticker, headline, url FROM ({CLEAN_NEWS})
        UNION ALL
        SELECT 'fetched', pull_id, pos, date, ticker, headline, url FROM ({fetched_sql})"""


def headline_lists(news_sql: str, order: str) -> str:
    """Build SQL for distinct headlines, by first occurrence in ``order``, and row counts per ticker and date."""
    return f"""
        WITH placed AS (
            SELECT ticker, date, {trim("headline")} AS item, row_number() OVER (ORDER BY {order}) AS place
            FROM ({news_sql})),
        firsts AS (
            SELECT ticker, date, item, min(place) AS place, count(*) AS copies
            FROM placed WHERE item <> '' GROUP BY ALL)
        SELECT ticker, date, list(item ORDER BY place) AS headlines_list, CAST(sum(copies) AS BIGINT) AS deliveries
        FROM firsts GROUP BY ticker, date"""


FETCHED_NEWS = fetched_news(LOOKBACK_START)

APPENDED_NEWS = appended_news(fetched_news(APPEND_START))

DAILY_HEADLINES = (
    f"SELECT * EXCLUDE (deliveries) FROM ({headline_lists(CLEAN_NEWS, 'row_id')})"
)

COMPACTED_NEWS = f"""
    SELECT min(row_id) AS row_id, date, ticker, headline, url, count(*) AS copies FROM ({CLEAN_NEWS}) GROUP BY ALL"""

NEWS_OUTCOMES = f"""
    WITH news AS (SELECT * REPLACE ({trim("headline")} AS headline) FROM ({DATED_NEWS})),
    judged AS (
        SELECT ticker,
               CASE WHEN date IS NULL THEN 'bad_date'
                    WHEN ticker IS NULL THEN 'no_ticker'
                    WHEN headline IS NULL THEN 'no_headline'
                    WHEN headline = '' THEN 'blank_headline'
                    WHEN row_id > min(row_id) OVER (PARTITION BY ticker, date, headline) THEN 'repeat'
                    WHEN close IS NULL THEN 'no_bar'
                    ELSE 'in_gold' END AS outcome
        FROM news LEFT JOIN ({CLEAN_MARKET}) USING (ticker, date))
    SELECT outcome, count(judged.outcome) AS n_rows, count(DISTINCT ticker) AS n_tickers
    FROM (SELECT unnest({OUTCOMES}) AS outcome) LEFT JOIN judged USING (outcome) GROUP BY outcome"""

EXACT_DISTINCT_NEWS = f"""
    SELECT ticker, count(*) AS n_rows, count(DISTINCT nullif({trim("headline")}, '')) AS headlines,
           count(DISTINCT url) AS urls
    FROM ({CLEAN_NEWS}) GROUP BY ticker"""
