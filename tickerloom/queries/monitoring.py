"""Queries that evaluate the deployed model on the feature history."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.ml import monitoring
from tickerloom.operators.news import clean_news
from tickerloom.operators.requests import get_latest_context
from tickerloom.queries.inputs import LOOKBACK_WINDOW, Inputs
from tickerloom.schemas import KEY_COLUMNS, LABEL, PREDICTED, PROBABILITY


def _score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.forest().score(inputs.features().rows)


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and actual label for each feature row."""
    return _score_history(spark, data_dir).select(
        *KEY_COLUMNS, LABEL, PREDICTED, PROBABILITY
    )


def forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy, precision, recall, F1 and ROC AUC."""
    return monitoring.monthly_metrics(_score_history(spark, data_dir))


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report probability calibration and performance at each decision threshold."""
    return monitoring.calibration(_score_history(spark, data_dir))


def forest_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers most likely to rise each day, with their actual outcomes."""
    return monitoring.top_picks(_score_history(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily returns from holding the tickers predicted to rise with a benchmark of all tickers."""
    return monitoring.strategy_returns(
        _score_history(spark, data_dir), Inputs(spark, data_dir).gold()
    )


def forest_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's sensitivity to each feature."""
    inputs = Inputs(spark, data_dir)
    return monitoring.feature_sensitivity(inputs.forest(), inputs.features())


def headline_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stored headlines that would change each ticker's prediction the most."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    context_df = get_latest_context(inputs.features(lexicon).rows, LOOKBACK_WINDOW)
    return monitoring.headline_impact(
        clean_news(inputs.table("news_raw")), context_df, inputs.forest(), lexicon
    )
