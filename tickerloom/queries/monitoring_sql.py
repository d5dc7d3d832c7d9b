"""DuckDB reference SQL for the model monitoring queries."""

from tickerloom.queries.features_sql import FEATURE_TABLE
from tickerloom.queries.gold_sql import NORMALIZED_GOLD
from tickerloom.queries.inputs_sql import trim
from tickerloom.queries.news_sql import CLEAN_NEWS
from tickerloom.queries.prediction_sql import LATEST_FEATURES, with_predictions
from tickerloom.queries.sentiment_sql import scored
from tickerloom.queries.training_sql import CONFUSION_METRICS

_SCORED_HISTORY = with_predictions(FEATURE_TABLE, "ticker")

BACKTEST = f"SELECT ticker, date, target_up, predicted_target_up, predicted_probability_up FROM ({_SCORED_HISTORY})"

# ROC AUC is computed from the sum of the positive rows' mid-ranks (Mann-Whitney U).
MONTHLY_METRICS = f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY month_start ORDER BY predicted_probability_up)
                  + (count(*) OVER (PARTITION BY month_start, predicted_probability_up) - 1) / 2 AS mid_rank
        FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM ({BACKTEST})))
    SELECT month_start, {CONFUSION_METRICS},
           (sum(mid_rank * target_up) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_area
    FROM ranked GROUP BY month_start"""

CALIBRATION = f"""
    WITH placed AS MATERIALIZED (
        SELECT *, CAST(least(floor(100 * predicted_probability_up), 99) AS INT) AS bucket FROM ({BACKTEST}))
    SELECT bucket, count(*) AS n_rows, avg(predicted_probability_up) AS mean_probability, avg(target_up) AS up_rate,
           (SELECT avg(target_up) FROM placed WHERE bucket >= this.bucket) AS "precision",
           coalesce((SELECT avg(CAST(bucket >= this.bucket AS INT)) FROM placed WHERE target_up = 1), 0) AS recall
    FROM placed AS this GROUP BY bucket"""

TOP_PICKS = f"""
    SELECT date,
           CAST(row_number() OVER (PARTITION BY date ORDER BY predicted_probability_up DESC, ticker) AS INT) AS pick,
           ticker, predicted_probability_up, target_up, (next_close - close) / nullif(close, 0) * 100 AS realized_pct
    FROM ({_SCORED_HISTORY}) QUALIFY pick <= 10"""

STRATEGY_RETURNS = f"""
    WITH daily AS (
        SELECT date, count(*) AS n_tickers, count(*) FILTER (predicted_target_up = 1) AS n_held,
               coalesce(avg(next_close / bar.close - 1) FILTER (predicted_target_up = 1), 0) AS strategy_return,
               avg(next_close / bar.close - 1) AS market_return
        FROM ({_SCORED_HISTORY}) JOIN ({NORMALIZED_GOLD}) AS bar USING (ticker, date)
        WHERE bar.close > 0 AND next_close > 0 GROUP BY date),
    grown AS (
        SELECT *, product(1 + strategy_return) OVER (ORDER BY date) AS strategy_value,
               product(1 + market_return) OVER (ORDER BY date) AS market_value
        FROM daily)
    SELECT *, 1 - strategy_value / greatest(1, max(strategy_value) OVER (ORDER BY date)) AS drawdown FROM grown"""

_TICKER_HEADLINE_PAIRS = f"""
    SELECT * FROM (
        SELECT DISTINCT upper({trim("ticker")}) AS ticker, {trim("headline")} AS headline FROM ({CLEAN_NEWS}))
    WHERE headline <> ''"""

_IMPACT_INPUTS = f"""
    WITH latest AS MATERIALIZED ({LATEST_FEATURES})
    SELECT * REPLACE (score AS avg_sentiment_headlines)
    FROM (({scored(_TICKER_HEADLINE_PAIRS)}) UNION ALL SELECT ticker, NULL, 0 FROM latest) JOIN latest USING (ticker)"""

HEADLINE_IMPACT = f"""
    WITH impacts AS (
        SELECT *, predicted_probability_up
                  - max(predicted_probability_up) FILTER (headline IS NULL) OVER (PARTITION BY ticker) AS impact
        FROM ({with_predictions(_IMPACT_INPUTS, "stored_ticker")}))
    SELECT ticker,
           CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(abs(impact), 9) DESC, headline) AS INT) AS place,
           headline, score AS sentiment_score, predicted_probability_up, impact
    FROM impacts WHERE headline IS NOT NULL QUALIFY place <= 3"""
