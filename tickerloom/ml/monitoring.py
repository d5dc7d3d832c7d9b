"""Random forest monitoring: monthly metrics, calibration, backtesting and sensitivity analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, product, trunc

from tickerloom.functions.binding import evaluate_once
from tickerloom.functions.text import ticker_key
from tickerloom.ml.forest import Forest
from tickerloom.ml.metrics import metrics_with_roc
from tickerloom.operators.features import FeatureSet
from tickerloom.operators.news import trim_headlines
from tickerloom.operators.panel import restore_feature_names
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import KEY_COLUMNS, LABEL, PREDICTED, PROBABILITY, SENTIMENT


def _top_n_per_group(
    df: DataFrame, partition_by: str, order: str, n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark applies the limit within each task before the shuffle."""
    rank = expr(f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order})")
    return df.withColumn(rank_column, rank).filter(f"{rank_column} <= {n}")


def monthly_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute counts, classification metrics and ROC AUC for each calendar month."""
    return metrics_with_roc(
        scored_df.withColumn("month_start", trunc("date", "month")), ["month_start"]
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compute the observed up rate per 1% probability bucket, with precision and recall at that threshold."""
    buckets_df = scored_df.groupBy(
        expr(f"least(int(floor(100 * {PROBABILITY})), 99) AS bucket")
    ).agg(
        expr("count(*) AS n_rows"),
        expr(f"avg({PROBABILITY}) AS mean_probability"),
        expr(f"sum({LABEL}) AS ups"),
    )
    # An unpartitioned window is safe here: there are at most 100 rows.
    cumulative_window = "OVER (ORDER BY bucket DESC)"
    return buckets_df.selectExpr(
        "bucket",
        "n_rows",
        "mean_probability",
        "ups / n_rows AS up_rate",
        f"sum(ups) {cumulative_window} / sum(n_rows) {cumulative_window} AS precision",
        f"coalesce(try_divide(sum(ups) {cumulative_window}, sum(ups) OVER ()), 0D) AS recall",
    )


def top_picks(scored_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` tickers by predicted probability of a rise, with their realized returns."""
    return _top_n_per_group(
        scored_df, "date", f"{PROBABILITY} DESC, ticker", n, "pick"
    ).selectExpr(
        "date",
        "pick",
        "ticker",
        PROBABILITY,
        LABEL,
        "try_divide(next_close - close, close) * 100 AS realized_pct",
    )


def strategy_returns(scored_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Compute daily mean returns and cumulative growth for predicted-up and all tickers, plus strategy drawdown.

    Only rows with an observed, positive close and next close are included. Transaction costs and stock splits
    are not accounted for.
    """
    closes_df = gold_df.filter("close > 0").select(*KEY_COLUMNS, "close")
    prices_df = (
        scored_df.filter("next_close > 0").drop("close").join(closes_df, KEY_COLUMNS)
    )
    daily_df = prices_df.groupBy("date").agg(
        expr("count(*) AS n_tickers"),
        expr(f"count_if({PREDICTED} = 1) AS n_held"),
        expr(
            f"coalesce(avg(next_close / close - 1) FILTER (WHERE {PREDICTED} = 1), 0) AS strategy_return"
        ),
        expr("avg(next_close / close - 1) AS market_return"),
    )
    # An unpartitioned window is safe here: there is only one row per day.
    window = Window.orderBy("date")
    growth = {
        f"{name}_value": product(1 + col(f"{name}_return")).over(window)
        for name in ("strategy", "market")
    }
    peak = greatest(F.max("strategy_value").over(window), lit(1.0))
    return daily_df.withColumns(growth).withColumn(
        "drawdown", 1 - col("strategy_value") / peak
    )


def feature_sensitivity(forest: Forest, features: FeatureSet) -> DataFrame:
    """Measure how predictions change when each feature in turn is set to its median, in a single pass."""
    is_correct = f"int(int({{}} > 0.5D) = {LABEL})"
    changes_df = (
        forest.probabilities(features.rows, features.medians, "ticker")
        .selectExpr(
            LABEL,
            "probabilities[0] AS original",
            f"posexplode(slice(probabilities, 2, {len(features.medians)})) AS (place, blanked)",
        )
        .groupBy("place")
        .agg(
            expr("avg(abs(blanked - original)) AS mean_abs_change"),
            expr("count_if((blanked > 0.5D) != (original > 0.5D)) AS n_flipped"),
            expr(
                f"avg({is_correct.format('original')} - {is_correct.format('blanked')}) AS accuracy_drop"
            ),
        )
    )
    return restore_feature_names(changes_df, list(features.medians)).fillna(0)


def headline_impact(
    news_df: DataFrame,
    context_df: DataFrame,
    forest: Forest,
    lexicon: Lexicon,
    n: int = 3,
) -> DataFrame:
    """Return each ticker's top ``n`` stored headlines by absolute prediction change relative to neutral sentiment.

    Headlines with equal scores have equal impact, so only the first ``n`` per score need to be considered. Scores
    have four decimal places, which bounds the candidates per ticker regardless of its headline count.
    """
    headlines_df = trim_headlines(news_df).select(
        evaluate_once(ticker_key("ticker")).alias("ticker"), "headline"
    )
    scored_df = lexicon.score(headlines_df.distinct(), "headline", SENTIMENT)
    candidates_df = _top_n_per_group(
        scored_df, f"ticker, {SENTIMENT}", "headline", n, "place"
    ).drop("place")
    inputs_df = candidates_df.join(context_df.drop(SENTIMENT), "ticker")
    impacts_df = forest.probabilities(
        inputs_df, {SENTIMENT: 0.0}, "stored_ticker"
    ).selectExpr(
        "ticker",
        "headline",
        f"{SENTIMENT} AS sentiment_score",
        f"probabilities[0] AS {PROBABILITY}",
        "probabilities[0] - probabilities[1] AS impact",
    )
    ranked_df = _top_n_per_group(
        impacts_df, "ticker", "round(abs(impact), 9) DESC, headline", n, "place"
    )
    return ranked_df.select(
        "ticker", "place", "headline", "sentiment_score", PROBABILITY, "impact"
    )
