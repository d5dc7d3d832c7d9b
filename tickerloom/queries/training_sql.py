"""DuckDB reference SQL for the training queries that involve no model fitting or randomness."""

from tickerloom.queries.features_sql import FEATURE_LIST, FEATURE_TABLE
from tickerloom.queries.inputs_sql import LOOKBACK_START

CONFUSION_METRICS = """
    count(*) FILTER (predicted_target_up = 1 AND target_up = 1) AS tp,
    count(*) FILTER (predicted_target_up = 1 AND target_up = 0) AS fp,
    count(*) FILTER (predicted_target_up = 0 AND target_up = 1) AS fn,
    count(*) FILTER (predicted_target_up = 0 AND target_up = 0) AS tn,
    (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

BASELINE_METRICS = f"""
    WITH guesses AS (
        SELECT target_up, unnest(['always_up', 'never_up', 'momentum', 'sentiment']) AS predictor,
               unnest([1, 0, CAST(return_1d > 1e-9 AS INT), CAST(avg_sentiment_headlines > 1e-9 AS INT)])
                   AS predicted_target_up
        FROM ({FEATURE_TABLE}))
    SELECT predictor, {CONFUSION_METRICS} FROM guesses GROUP BY predictor"""

TRAINING_MATRIX = f"""
    WITH features AS MATERIALIZED (
        SELECT *, if(date < {LOOKBACK_START}, 'train', 'test') AS split FROM ({FEATURE_TABLE})),
    train AS (SELECT * FROM features WHERE split = 'train'),
    indicators AS (
        SELECT ticker, CAST(row_number() OVER (ORDER BY ticker) - 1 AS INT) AS ticker_index FROM train GROUP BY ticker),
    weights AS (
        SELECT split, target_up, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
        FROM train GROUP BY split, target_up)
    SELECT ticker, date, split, {FEATURE_LIST}, ticker_index,
           CAST(25 + (SELECT count(*) FROM indicators) AS INT) AS feature_count, class_weight, target_up
    FROM features LEFT JOIN indicators USING (ticker) LEFT JOIN weights USING (split, target_up)"""
