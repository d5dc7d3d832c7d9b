"""Column names and table schemas shared by all jobs."""

KEY_COLUMNS = ["ticker", "date"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]

HEADLINES = "headlines_list"
CHANGE_PCT = "next_day_price_change_pct"
LABEL = "target_up"
GOLD_COLUMNS = ["date", "ticker", HEADLINES, *BAR_VALUE_COLUMNS, CHANGE_PCT, LABEL]

SENTIMENT = "avg_sentiment_headlines"
RETURN_FEATURES = [
    "close_lag_1",
    "close_lag_2",
    "close_lag_3",
    "return_1d",
    "return_3d",
    "return_5d",
    "close_to_lag_1",
]
TREND_FEATURES = ["ma_3", "ma_7", "ma_14", "price_vs_ma_7", "ma_ratio_3_7"]
RANGE_FEATURES = ["volatility_5", "intraday_range_pct", "day_of_week"]
VOLUME_FEATURES = ["volume_change_1d", "volume_ma_5", "volume_vs_ma_5"]
ROLLING_FEATURES = [
    *RETURN_FEATURES,
    *TREND_FEATURES,
    *RANGE_FEATURES,
    *VOLUME_FEATURES,
]
FEATURES = [*BAR_VALUE_COLUMNS, SENTIMENT, *ROLLING_FEATURES]

PREDICTED = "predicted_target_up"
PROBABILITY = "predicted_probability_up"

# Input table schemas. Within a table, a higher ``row_id`` or ``pull_id`` means the record arrived later.
INPUT_SCHEMAS = {
    "watchlist": "ticker string, company string, configured boolean",
    "market_raw": (
        "row_id bigint, date string, open string, high string, low string, close string, "
        "adj_close string, volume string, ticker string"
    ),
    "news_raw": "row_id bigint, date string, ticker string, headline string, url string",
    "market_pulls": (
        "pull_id bigint, ticker string, fetched_at timestamp, "
        "headings array<array<string>>, cells array<array<string>>"
    ),
    "news_pulls": "pull_id bigint, ticker string, fetched_at timestamp, payload string",
    "gold_history": (
        "row_id bigint, date date, ticker string, headlines_list string, open double, high double, "
        "low double, close double, adj_close double, volume double"
    ),
    "tone_feed": "row_id bigint, date string, ticker string, tone string, relevance string",
    "scoring_requests": "request_id bigint, received_at timestamp, ticker string, headline string",
    "ingest_calls": (
        "call_id bigint, received_at timestamp, arg_tickers string, arg_lookback_days string, "
        "arg_append string, payload string"
    ),
    "lexicon": "token string, valence double",
    "lexicon_modifiers": "token string, effect string",
    "forest_nodes": (
        "node_id bigint, root_id bigint, feature string, threshold double, "
        "left_id bigint, right_id bigint, share_up double"
    ),
}
