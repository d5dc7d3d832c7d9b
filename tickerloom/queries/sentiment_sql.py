"""DuckDB reference SQL for the sentiment queries."""

from tickerloom.queries.gold_sql import (
    BUILT_GOLD,
    NORMALIZED_GOLD,
    REFRESHED_GOLD,
    RELABELLED_GOLD,
)
from tickerloom.queries.inputs_sql import WHITESPACE_CHARS, parse_local_date, number
from tickerloom.queries.market_sql import CLEAN_MARKET
from tickerloom.queries.news_sql import CLEAN_NEWS, DAILY_HEADLINES


def _build_tokens_sql(headlines_sql: str) -> str:
    """Build SQL that tokenizes each ``(id, headline)`` and adds the modifier effects of the three preceding tokens."""
    return f"""
        WITH pieces AS (
            SELECT id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
            FROM (SELECT id, regexp_split_to_array(headline, '[{WHITESPACE_CHARS}]+') AS parts FROM ({headlines_sql}))),
        words AS (SELECT id, place, regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') AS word FROM pieces)
        SELECT id, place, word, lower(word) AS token,
               [lag(effect, 1) OVER text, lag(effect, 2) OVER text, lag(effect, 3) OVER text] AS effects,
               min(place) FILTER (lower(word) = 'but') OVER (PARTITION BY id) AS contrast
        FROM words LEFT JOIN lexicon_modifiers ON lexicon_modifiers.token = lower(word)
        WHERE word <> '' WINDOW text AS (PARTITION BY id ORDER BY place)"""


def scored(source_sql: str) -> str:
    """Build SQL that adds the sentiment ``score`` of each row's ``headline``."""
    return f"""
        WITH given AS MATERIALIZED ({source_sql}),
        texts AS MATERIALIZED (SELECT row_number() OVER () AS id, headline FROM (SELECT DISTINCT headline FROM given)),
        hits AS (
            SELECT *, [CASE effect WHEN 'boost' THEN 1 WHEN 'dampen' THEN -1 ELSE 0 END FOR effect IN effects] AS push
            FROM ({_build_tokens_sql("FROM texts")}) JOIN lexicon USING (token) JOIN texts USING (id)),
        sums AS (
            SELECT headline,
                   sum((valence + sign(valence) * (if(upper(headline) <> headline AND upper(word) = word, 0.733, 0)
                                                   + 0.293 * (push[1] + 0.95 * push[2] + 0.9 * push[3])))
                       * pow(-0.74, len([1 FOR effect IN effects IF effect = 'negate']))
                       * CASE WHEN place < contrast THEN 0.5 WHEN place > contrast THEN 1.5 ELSE 1 END) AS total
            FROM hits GROUP BY headline),
        stressed AS (
            SELECT headline,
                   total + sign(total) * (0.292 * least(len(regexp_extract_all(headline, '!')), 4)
                       + [0, 0, 0.36, 0.54, 0.96][least(len(regexp_extract_all(headline, '[?]')), 4) + 1]) AS s
            FROM sums WHERE abs(total) >= 1e-9)
        SELECT given.*, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS score
        FROM given LEFT JOIN stressed USING (headline)"""


SCORED_NEWS = f"SELECT * RENAME (score AS sentiment_compound) FROM ({scored('SELECT * FROM news_raw')})"

_TYPED_TONE = f"""
    SELECT row_id, ticker, {parse_local_date("date")} AS date,
           {number("tone")} AS tone, {number("relevance")} AS relevance
    FROM tone_feed"""

DAILY_TONE = f"""
    SELECT ticker, date, avg(tone) AS daily_avg_sentiment, count(*) AS n_scores
    FROM ({_TYPED_TONE}) WHERE ticker IS NOT NULL AND date IS NOT NULL AND tone IS NOT NULL GROUP BY ALL"""

PUBLISHED_OUTPUTS = f"""
    WITH articles AS (
        SELECT ticker, date, count(*) AS n_articles, avg(sentiment_compound) AS daily_avg_sentiment
        FROM (SELECT * REPLACE ({parse_local_date("date")} AS date) FROM ({SCORED_NEWS}))
        WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
    SELECT ticker, date, CAST(close IS NOT NULL AS BIGINT) AS gold_rows, coalesce(n_articles, 0) AS scored_rows,
           CAST(n_articles IS NOT NULL AS BIGINT) AS daily_rows, close, target_up, daily_avg_sentiment
    FROM ({REFRESHED_GOLD}) FULL JOIN articles USING (ticker, date)"""

MARKET_WITH_TONE = f"""
    SELECT m.row_id AS market_row_id, t.row_id AS tone_row_id, m.ticker, m.date, close,
           coalesce(tone, 0) AS tone, coalesce(relevance, 0) AS relevance
    FROM (SELECT row_id, ticker, {parse_local_date("date")} AS date, {number("close")} AS close FROM market_raw) AS m
    LEFT JOIN ({_TYPED_TONE}) AS t ON m.ticker IS NOT DISTINCT FROM t.ticker AND m.date IS NOT DISTINCT FROM t.date"""

DAILY_NEWS_SENTIMENT = f"""
    SELECT ticker, date, count(*) AS n_articles, avg(score) AS daily_avg_sentiment
    FROM ({scored(CLEAN_NEWS)}) GROUP BY ALL"""

SENTIMENT_PANEL = f"""
    SELECT * REPLACE (coalesce(n_articles, 0) AS n_articles, coalesce(daily_avg_sentiment, 0) AS daily_avg_sentiment)
    FROM ({CLEAN_MARKET}) LEFT JOIN ({DAILY_NEWS_SENTIMENT}) USING (ticker, date)"""

_HEADLINES_BY_SESSION = f"""
    SELECT bars.ticker, bars.date, headline, max(news.date) < bars.date AS carried
    FROM (SELECT ticker, date, unnest(headlines_list) AS headline FROM ({DAILY_HEADLINES})) AS news
    ASOF JOIN bars ON news.ticker = bars.ticker AND news.date <= bars.date
    GROUP BY bars.ticker, bars.date, headline"""

NEXT_SESSION_NEWS = f"""
    WITH bars AS (SELECT ticker, date FROM ({BUILT_GOLD}))
    SELECT ticker, date, count(headline) AS n_headlines, count(*) FILTER (carried) AS n_carried,
           coalesce(avg(score), 0) AS avg_sentiment
    FROM bars LEFT JOIN ({scored(_HEADLINES_BY_SESSION)}) USING (ticker, date) GROUP BY ticker, date"""

LEXICON_USAGE = f"""
    WITH found AS (
        SELECT token, id, ticker, effects
        FROM ({_build_tokens_sql("SELECT row_id AS id, headline FROM news_raw")}) JOIN news_raw ON id = row_id)
    SELECT token, valence, count(id) AS hits, count(*) FILTER (list_contains(effects, 'negate')) AS negated_hits,
           count(DISTINCT id) AS n_rows, count(DISTINCT ticker) AS n_tickers
    FROM lexicon LEFT JOIN found USING (token) GROUP BY token, valence"""


def build_list_sentiment_sql(gold_sql: str) -> str:
    """Build SQL for the headline count and mean sentiment score of each gold row."""
    return f"""
        WITH gold AS ({gold_sql})
        SELECT ticker, date, CAST(count(score) AS INT) AS n_headlines,
               coalesce(sum(round(score * 10000)) / (count(score) * 10000), 0) AS avg_sentiment_headlines
        FROM gold LEFT JOIN ({scored("SELECT ticker, date, unnest(headlines_list) AS headline FROM gold")})
            USING (ticker, date)
        GROUP BY ticker, date"""


GOLD_SENTIMENT = build_list_sentiment_sql(NORMALIZED_GOLD)

SENTIMENT_VS_RETURN = f"""
    WITH days AS (
        SELECT ticker, target_up, avg_sentiment_headlines AS mood, next_day_price_change_pct AS change
        FROM ({RELABELLED_GOLD}) JOIN ({GOLD_SENTIMENT}) USING (ticker, date)
        WHERE change IS NOT NULL AND n_headlines > 0)
    SELECT ticker, count(*) AS n_days,
           CASE WHEN count(DISTINCT mood) > 1 AND count(DISTINCT change) > 1 THEN corr(mood, change) END AS correlation,
           count(*) FILTER (mood > 1e-9) AS positive_days, count(*) FILTER (mood < -1e-9) AS negative_days,
           avg(target_up) FILTER (mood > 1e-9) AS up_rate_positive,
           avg(target_up) FILTER (mood < -1e-9) AS up_rate_negative
    FROM days GROUP BY ticker"""
