"""DuckDB reference SQL for the final output of the streaming queries that have no batch equivalent."""

from tickerloom.queries.features_sql import with_rolling_features
from tickerloom.queries.gold_sql import BUILT_GOLD, NORMALIZED_GOLD, upserted_gold
from tickerloom.queries.news_sql import VENDOR_ARTICLES, headline_lists
from tickerloom.queries.prediction_sql import VALIDATED_DELIVERIES
from tickerloom.schemas import ROLLING_FEATURES

VENDOR_HEADLINE_LISTS = headline_lists(VENDOR_ARTICLES, "pull_id, pos")

FULLY_APPENDED_GOLD = upserted_gold(BUILT_GOLD)

LATEST_ROLLING_FEATURES = f"""
    SELECT ticker, date, close, volume, {", ".join(ROLLING_FEATURES)} FROM ({with_rolling_features(NORMALIZED_GOLD)})
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

HOURLY_REQUEST_COUNTS = f"""
    SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start, status,
           count(*) AS deliveries, count(DISTINCT request_id) AS requests
    FROM ({VALIDATED_DELIVERIES}) GROUP BY ALL"""
