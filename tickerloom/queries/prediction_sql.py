"""DuckDB reference SQL for the prediction queries that use the deployed model or no model."""

from tickerloom.queries.features_sql import (
    FEATURE_LIST,
    FEATURE_TABLE,
    FEATURES_OF_ALL_BARS,
)
from tickerloom.queries.inputs_sql import (
    END_DATE,
    LOOKBACK_START,
    for_each_column,
    market_date,
    trim,
)
from tickerloom.queries.sentiment_sql import scored
from tickerloom.schemas import FEATURES

_TREE_TRAVERSAL_STEP = """
    SELECT id, coalesce(child.node_id, node.node_id) AS node_id
    FROM ({walks}) JOIN nodes AS node USING (node_id) JOIN inputs USING (id)
    LEFT JOIN forest_nodes AS child ON child.node_id = CASE
        WHEN node.feature IS NULL OR node.threshold IS NULL OR isnan(node.threshold) THEN NULL
        WHEN coalesce(vector[place], CAST(node.feature = indicator AS INT), 0) <= node.threshold THEN node.left_id
        ELSE node.right_id END"""


def with_predictions(features_sql: str, ticker_column: str) -> str:
    """Build SQL that adds the deployed forest's predicted class and probability to rows with the 25 features."""
    traversal_sql = "SELECT id, unnest((SELECT list(node_id) FROM nodes WHERE node_id = root_id)) AS node_id FROM inputs"
    for _ in range(8):
        traversal_sql = _TREE_TRAVERSAL_STEP.format(walks=traversal_sql)
    return f"""
        WITH examples AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({features_sql})),
        inputs AS MATERIALIZED (
            SELECT id, 'ticker_' || {ticker_column} AS indicator, [{for_each_column("CAST(@ AS DOUBLE)", FEATURES)}] AS vector
            FROM examples),
        nodes AS MATERIALIZED (SELECT *, list_position({FEATURES}, feature) AS place FROM forest_nodes),
        means AS (SELECT id, avg(share_up) AS mean FROM ({traversal_sql}) JOIN nodes USING (node_id) GROUP BY id)
        SELECT examples.*, CAST(mean > 0.5 AS INT) AS predicted_target_up, mean AS predicted_probability_up
        FROM examples JOIN means USING (id)"""


_CONTEXTS = f"""
    SELECT * FROM (
        SELECT upper({trim("ticker")}) AS ticker, ticker AS stored_ticker, date AS source_date,
               {FEATURE_LIST}, target_up
        FROM ({FEATURE_TABLE}))
    WHERE ticker <> ''"""

LATEST_FEATURES = f"""
    SELECT * EXCLUDE (target_up) FROM ({_CONTEXTS}) WHERE source_date BETWEEN {LOOKBACK_START} AND {END_DATE}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY source_date DESC, stored_ticker) = 1"""

_LATEST_BARS = f"""
    SELECT * FROM (
        SELECT upper({trim("ticker")}) AS ticker, ticker AS stored_ticker, date AS source_date, {FEATURE_LIST}
        FROM ({FEATURES_OF_ALL_BARS}))
    WHERE ticker <> '' AND source_date BETWEEN {LOOKBACK_START} AND {END_DATE}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY source_date DESC, stored_ticker) = 1"""

NEXT_DAY_FORECASTS = f"""
    SELECT ticker, stored_ticker, source_date, close, avg_sentiment_headlines,
           predicted_target_up, predicted_probability_up
    FROM ({with_predictions(_LATEST_BARS, "stored_ticker")})"""

_CLEAN_REQUESTS = f"""
    SELECT request_id, received_at, nullif(upper({trim("ticker")}), '') AS ticker,
           nullif({trim("headline")}, '') AS headline
    FROM scoring_requests"""

VALIDATED_DELIVERIES = f"""
    SELECT *, CASE WHEN ticker IS NULL THEN 'empty_ticker' WHEN headline IS NULL THEN 'empty_headline'
                   WHEN ticker NOT IN (SELECT ticker FROM ({LATEST_FEATURES})) THEN 'unknown_ticker'
                   ELSE 'ok' END AS status
    FROM ({_CLEAN_REQUESTS})"""

REQUEST_STATUSES = f"SELECT DISTINCT request_id, ticker, headline, status FROM ({VALIDATED_DELIVERIES})"

_SCORED_REQUESTS = scored(
    f"SELECT DISTINCT * FROM ({_CLEAN_REQUESTS}) WHERE ticker IS NOT NULL AND headline IS NOT NULL"
)
_REQUEST_INPUT_LIST = FEATURE_LIST.replace(
    "avg_sentiment_headlines", "score AS avg_sentiment_headlines"
)

REQUEST_INPUTS = f"""
    SELECT request_id, ticker, stored_ticker, source_date, headline, {_REQUEST_INPUT_LIST}
    FROM ({_SCORED_REQUESTS}) JOIN ({LATEST_FEATURES}) USING (ticker)"""

PREDICTION_RESPONSES = f"""
    SELECT request_id, ticker, source_date, headline, avg_sentiment_headlines AS sentiment_score,
           predicted_target_up, predicted_probability_up
    FROM ({with_predictions(REQUEST_INPUTS, "stored_ticker")})"""

_REPLAY_INPUTS = f"""
    SELECT request_id, asked.ticker, request_date, stored_ticker, source_date, {_REQUEST_INPUT_LIST}, target_up
    FROM (SELECT *, {market_date("received_at")} AS request_date FROM ({_SCORED_REQUESTS})) AS asked
    LEFT JOIN ({_CONTEXTS}) AS known
        ON asked.ticker = known.ticker AND source_date BETWEEN request_date - 28 AND request_date - 1
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY source_date DESC, stored_ticker) = 1"""

REPLAYED_RESPONSES = f"""
    SELECT request_id, ticker, request_date, source_date, avg_sentiment_headlines AS sentiment_score,
           {for_each_column("if(source_date IS NULL, NULL, @) AS @", ["predicted_target_up", "predicted_probability_up"])},
           target_up
    FROM ({with_predictions(_REPLAY_INPUTS, "stored_ticker")})"""
