"""Tests that each query with an exact result matches its reference SQL on sample data with added edge cases."""

import pytest

from tests.support import assert_same_rows, run_sql
from tickerloom.queries import (
    features,
    features_sql,
    gold,
    gold_sql,
    ingest,
    ingest_sql,
    market,
    market_sql,
    monitoring,
    monitoring_sql,
    news,
    news_sql,
    prediction,
    prediction_sql,
    sentiment,
    sentiment_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)

SQL_BY_QUERY = {
    ingest.ingest_full: ingest_sql.GOLD_AFTER_FULL_INGEST,
    ingest.ingest_append: ingest_sql.GOLD_AFTER_APPEND_INGEST,
    ingest.ingest_append_tickers: ingest_sql.GOLD_AFTER_TICKER_INGEST,
    ingest.ingest_cached: ingest_sql.RAW_AFTER_DEFAULT_INGEST,
    ingest.ingest_call_modes: ingest_sql.RESOLVED_CALLS,
    ingest.cache_verdicts: ingest_sql.CACHE_ACTIONS,
    ingest.market_coverage: ingest_sql.MARKET_COVERAGE,
    ingest.fetch_failures: ingest_sql.FETCH_OUTCOMES,
    ingest.news_search_plan: ingest_sql.NEWS_SEARCH_PLAN,
    market.market_frames: market_sql.VENDOR_BARS,
    market.market_fetch: market_sql.FETCHED_MARKET,
    market.market_upsert: market_sql.UPSERTED_MARKET,
    market.market_clean: market_sql.CLEAN_MARKET,
    market.market_rejects: market_sql.REJECTED_CELLS,
    market.market_quality: market_sql.MARKET_QUALITY,
    market.market_revisions: market_sql.REVISED_BARS,
    market.market_gaps: market_sql.TRADING_GAPS,
    market.market_filled_runs: market_sql.FILLED_RUNS,
    news.news_fetch: news_sql.FETCHED_NEWS,
    news.news_append: news_sql.APPENDED_NEWS,
    news.news_clean: news_sql.CLEAN_NEWS,
    news.news_quality: news_sql.NEWS_OUTCOMES,
    news.news_compact: news_sql.COMPACTED_NEWS,
    news.daily_headlines: news_sql.DAILY_HEADLINES,
    gold.gold_build: gold_sql.BUILT_GOLD,
    gold.gold_normalize: gold_sql.NORMALIZED_GOLD,
    gold.gold_relabel: gold_sql.RELABELLED_GOLD,
    gold.gold_refresh: gold_sql.REFRESHED_GOLD,
    gold.gold_append: gold_sql.APPENDED_GOLD,
    gold.gold_append_twice: gold_sql.TWICE_APPENDED_GOLD,
    gold.gold_backfill: gold_sql.BACKFILL_LOG,
    gold.gold_append_changes: gold_sql.GOLD_CHANGES,
    gold.gold_reconcile: gold_sql.GOLD_RECONCILIATION,
    gold.gold_stray_spellings: gold_sql.NONCANONICAL_TICKERS,
    gold.gold_distorted_labels: gold_sql.DISTORTED_LABELS,
    gold.gold_table_load: gold_sql.TWICE_LOADED_GOLD,
    gold.gold_csv_export: gold_sql.BUILT_GOLD,
    gold.gold_window_scan: gold_sql.STORED_GOLD_WINDOW,
    gold.feed_table_load: gold_sql.LOADED_FEED_WINDOW,
    gold.warehouse_sql: gold_sql.DAILY_WAREHOUSE_CONTENTS,
    sentiment.news_sentiment: sentiment_sql.SCORED_NEWS,
    sentiment.daily_tone: sentiment_sql.DAILY_TONE,
    sentiment.publish_outputs: sentiment_sql.PUBLISHED_OUTPUTS,
    sentiment.tone_merge: sentiment_sql.MARKET_WITH_TONE,
    sentiment.sentiment_panel: sentiment_sql.SENTIMENT_PANEL,
    sentiment.news_next_session: sentiment_sql.NEXT_SESSION_NEWS,
    sentiment.lexicon_usage: sentiment_sql.LEXICON_USAGE,
    sentiment.gold_sentiment: sentiment_sql.GOLD_SENTIMENT,
    sentiment.sentiment_vs_return: sentiment_sql.SENTIMENT_VS_RETURN,
    features.price_returns: features_sql.PRICE_RETURNS,
    features.moving_averages: features_sql.MOVING_AVERAGES,
    features.volatility_range: features_sql.VOLATILITY_AND_RANGE,
    features.volume_features: features_sql.VOLUME_RATIOS,
    features.gold_features: features_sql.FEATURE_TABLE,
    features.features_csv_export: features_sql.FEATURE_TABLE,
    features.features_incremental: features_sql.UPDATED_FEATURE_TABLE,
    features.feature_medians: features_sql.FEATURE_MEDIANS,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.feature_window_effect: features_sql.WINDOW_EFFECT,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    training.training_matrix: training_sql.TRAINING_MATRIX,
    training.baseline_metrics: training_sql.BASELINE_METRICS,
    prediction.latest_features: prediction_sql.LATEST_FEATURES,
    prediction.request_validation: prediction_sql.REQUEST_STATUSES,
    prediction.request_features: prediction_sql.REQUEST_INPUTS,
    prediction.predict_requests: prediction_sql.PREDICTION_RESPONSES,
    prediction.next_day_forecast: prediction_sql.NEXT_DAY_FORECASTS,
    prediction.request_replay: prediction_sql.REPLAYED_RESPONSES,
    monitoring.forest_backtest: monitoring_sql.BACKTEST,
    monitoring.forest_metrics: monitoring_sql.MONTHLY_METRICS,
    monitoring.forest_calibration: monitoring_sql.CALIBRATION,
    monitoring.forest_top_picks: monitoring_sql.TOP_PICKS,
    monitoring.strategy_backtest: monitoring_sql.STRATEGY_RETURNS,
    monitoring.headline_impact: monitoring_sql.HEADLINE_IMPACT,
    streams.stream_market_upsert: market_sql.LATEST_VENDOR_BARS,
    streams.stream_news_ingest: streams_sql.VENDOR_HEADLINE_LISTS,
    streams.stream_gold_append: streams_sql.FULLY_APPENDED_GOLD,
    streams.stream_daily_sentiment: sentiment_sql.DAILY_NEWS_SENTIMENT,
    streams.stream_rolling_features: streams_sql.LATEST_ROLLING_FEATURES,
    streams.stream_predict: prediction_sql.PREDICTION_RESPONSES,
    streams.stream_request_counts: streams_sql.HOURLY_REQUEST_COUNTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(query(spark, data_dir), expected)
