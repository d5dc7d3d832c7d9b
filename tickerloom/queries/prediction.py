"""Queries that validate, prepare and score prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.features import build_labels
from tickerloom.operators.requests import (
    deduplicate_requests,
    get_latest_context,
    build_replay_inputs,
    build_request_inputs,
    with_context,
)
from tickerloom.plans import prediction
from tickerloom.plans.daily import run_daily
from tickerloom.plans.features import store_features
from tickerloom.plans.training import train_model
from tickerloom.queries.inputs import APPEND_DAYS, LOOKBACK_WINDOW, TODAY, Inputs
from tickerloom.schemas import FEATURES, LABEL, PREDICTED, PROBABILITY, SENTIMENT


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest feature row in the lookback window."""
    return prediction.require_context(
        Inputs(spark, data_dir).features().rows, LOOKBACK_WINDOW
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct request with its validation status: ``ok`` or the rejection reason."""
    inputs = Inputs(spark, data_dir)
    context = get_latest_context(
        build_labels(inputs.gold(LOOKBACK_WINDOW.start)), LOOKBACK_WINDOW
    )
    return prediction.validate_requests(
        inputs.lake(), inputs.table("scoring_requests"), context
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model inputs for each valid request."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    context = get_latest_context(inputs.features(lexicon).rows, LOOKBACK_WINDOW)
    features = build_request_inputs(
        with_context(deduplicate_requests(inputs.table("scoring_requests")), context),
        lexicon,
    )
    return features.select(
        "request_id", "ticker", "stored_ticker", "source_date", "headline", *FEATURES
    )


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the deployed model."""
    inputs = Inputs(spark, data_dir)
    lake, lexicon = inputs.lake(), inputs.lexicon()
    store_features(lake, inputs.gold(), lexicon)
    prediction.predict(
        lake, inputs.table("scoring_requests"), lexicon, TODAY, inputs.forest_path()
    )
    return lake.answers.read()


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticker's latest bar, which has no label yet, with the deployed model."""
    inputs = Inputs(spark, data_dir)
    return prediction.forecast(
        inputs.lake("gold"), inputs.lexicon(), TODAY, inputs.forest_path()
    ).data


def train_then_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then reload it and score the requests."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("gold")
    lexicon = inputs.lexicon()
    train_model(lake, lexicon, TODAY)
    prediction.predict(lake, inputs.table("scoring_requests"), lexicon, TODAY)
    return lake.answers.read()


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline (incremental ingest, training and prediction) and return the predictions."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news", "gold")
    run_daily(
        lake,
        inputs.feeds(),
        inputs.table("scoring_requests"),
        inputs.lexicon(),
        TODAY,
        append=APPEND_DAYS,
    )
    return lake.answers.read()


def request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score past requests with point-in-time features and return the predictions with the actual labels."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    features = build_replay_inputs(
        deduplicate_requests(inputs.table("scoring_requests")),
        inputs.features(lexicon).rows,
        lexicon,
    )
    prediction_exprs = [
        f"if(source_date IS NULL, NULL, {name}) AS {name}"
        for name in (PREDICTED, PROBABILITY)
    ]
    scored = inputs.forest().score(features, "stored_ticker")
    return scored.selectExpr(
        "request_id",
        "ticker",
        "request_date",
        "source_date",
        f"{SENTIMENT} AS sentiment_score",
        *prediction_exprs,
        LABEL,
    )
