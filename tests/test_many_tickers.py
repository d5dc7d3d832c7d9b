"""Tests that every job that fits a forest avoids dense one-hot encoding when ticker cardinality is high."""

from datetime import date
from pathlib import Path
from threading import Barrier

import pytest

from tests.support import to_sorted_tuples
from tickerloom.ml import forest_fit
from tickerloom.operators.requests import deduplicate_requests
from tickerloom.plans import daily, experiments, prediction, promotion, training
from tickerloom.queries.inputs import TODAY
from tickerloom.schemas import FEATURES, PROBABILITY

SMALL_FOREST = forest_fit.ForestSettings(trees=6, max_depth=2)


@pytest.fixture(autouse=True)
def many_tickers(monkeypatch):
    monkeypatch.setattr(forest_fit, "MAX_DENSE_TICKERS", 1)
    monkeypatch.setattr(
        forest_fit,
        "training_vectors",
        lambda *_: pytest.fail("Every row got a cell for every ticker"),
    )


def assert_varied_probabilities(df, column=PROBABILITY):
    values = [value for (value,) in to_sorted_tuples(df, column)]
    assert 0 <= values[0] < values[-1] <= 1


def test_daily_run_produces_varied_probabilities(inputs, lexicon):
    lake = inputs.lake("market", "news", "gold")
    daily.run_daily(
        lake,
        inputs.feeds(),
        inputs.table("scoring_requests"),
        lexicon,
        TODAY,
        settings=SMALL_FOREST,
    )
    assert_varied_probabilities(lake.answers.read())


@pytest.fixture
def trained(inputs, lexicon):
    lake = inputs.lake("gold")
    return lake, training.train_model(lake, lexicon, TODAY, settings=SMALL_FOREST)


def test_training_keeps_one_feature_per_ticker(trained):
    lake, report = trained
    ticker_count = (
        report.predictions.filter("split = 'train'").select("ticker").distinct().count()
    )
    assert (
        to_sorted_tuples(report.metrics, "feature_count") == [(25 + ticker_count,)] * 2
    )
    assert report.predictions.count() == lake.features.read().count()


def test_saved_model_scores_requests(trained, inputs, lexicon):
    lake, _ = trained
    report = prediction.predict(lake, inputs.table("scoring_requests"), lexicon, TODAY)
    assert_varied_probabilities(report.answered.data)


@pytest.fixture
def splits(features):
    is_train = features.rows["date"] < date(2026, 2, 13)
    return features.rows.filter(is_train), features.rows.filter(~is_train)


def test_candidate_is_evaluated_on_all_test_rows(lake, splits, inputs):
    paths = (
        inputs.forest_path(),
        lake.model_path("candidate"),
        lake.report_path("candidate"),
    )
    comparison = promotion.compare_with_deployed(lake, *splits, *paths, SMALL_FOREST)
    assert comparison.probabilities.count() == splits[1].count()
    assert_varied_probabilities(comparison.probabilities, "candidate_probability")


def test_train_on_splits_scores_both_splits(lake, splits, features):
    predictions_df = training.train_on_splits(
        lake, *splits, settings=SMALL_FOREST
    ).predictions
    assert to_sorted_tuples(predictions_df, "ticker", "date") == to_sorted_tuples(
        features.rows, "ticker", "date"
    )
    assert_varied_probabilities(predictions_df)


def test_grid_search_applies_hyperparameters_per_candidate(lake, splits):
    results_df = experiments.grid_search(
        lake, splits[0], date(2026, 1, 15), (1, 2), (4, 100_000), SMALL_FOREST
    )
    assert (
        to_sorted_tuples(results_df.filter("min_leaf_rows > 4"), "roc_area")
        == [(0.5,)] * 2
    )
    assert len(set(to_sorted_tuples(results_df, "roc_area"))) == 3


def test_walk_forward_trains_on_expanding_window(lake, features):
    features_df = features.rows
    months = [date(2026, 2, 1), date(2026, 3, 1)]
    predictions_df = experiments.walk_forward(lake, features_df, months, SMALL_FOREST)
    expected_sizes = {
        (month, features_df.filter(features_df["date"] < month).count())
        for month in months
    }
    assert (
        set(to_sorted_tuples(predictions_df, "month_start", "train_rows"))
        == expected_sizes
    )
    assert_varied_probabilities(predictions_df)


def test_ablated_model_ignores_sentiment(lake, splits):
    zeroed_splits = [
        df.withColumn("avg_sentiment_headlines", df["close"] * 0) for df in splits
    ]
    original_df, zeroed_df = (
        experiments.sentiment_ablation(lake, *split_pair, SMALL_FOREST)
        for split_pair in (splits, zeroed_splits)
    )
    columns = "ticker", "date", "probability_without"
    assert to_sorted_tuples(original_df, *columns) == to_sorted_tuples(
        zeroed_df, *columns
    )
    assert_varied_probabilities(original_df, "probability_with")


def test_training_leaves_no_feature_checkpoint(spark, inputs, lexicon):
    lake = inputs.lake("gold")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    report = training.train_model(lake, lexicon, TODAY, settings=SMALL_FOREST)
    assert {
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_checkpoints
    } == {"ranked", "forest"}
    assert report.predictions.count() == lake.features.read().count()


def test_requests_are_stored_without_feature_columns(
    spark, lake, features, inputs, lexicon
):
    lake.features.replace(features.rows)
    predictor = prediction.Predictor.load(lake, lexicon, TODAY, inputs.forest_path())
    validated_df = predictor.check(
        deduplicate_requests(inputs.table("scoring_requests"))
    )
    assert not set(spark.read.parquet(*validated_df.inputFiles()).columns) & set(
        FEATURES
    )
    responses_df = lake.answers.replace(predictor.answers(validated_df)).data
    assert to_sorted_tuples(responses_df, "request_id") == to_sorted_tuples(
        validated_df.filter("status = 'ok'"), "request_id"
    )
    assert_varied_probabilities(responses_df)


@pytest.fixture
def fits_in_pairs(monkeypatch):
    """Block each ``fit_forest`` call at a barrier until a second call is running concurrently."""
    barrier = Barrier(2, timeout=120)
    original_fit = experiments.fit_forest

    def fit_after_barrier(*args):
        barrier.wait()
        return original_fit(*args)

    monkeypatch.setattr(experiments, "fit_forest", fit_after_barrier)


@pytest.mark.usefixtures("fits_in_pairs")
def test_walk_forward_fits_monthly_models_concurrently(lake, features):
    features_df = features.rows
    months = [date(2026, 2, 1), date(2026, 3, 1)]
    predictions_df = experiments.walk_forward(lake, features_df, months, SMALL_FOREST)
    expected_df = features_df.selectExpr(
        "ticker", "date", "trunc(date, 'month') AS month_start"
    )
    assert to_sorted_tuples(predictions_df, *expected_df.columns) == to_sorted_tuples(
        expected_df.filter(expected_df["month_start"].isin(months))
    )


@pytest.mark.usefixtures("fits_in_pairs")
def test_sentiment_ablation_fits_both_models_concurrently(lake, splits):
    result_df = experiments.sentiment_ablation(lake, *splits, SMALL_FOREST)
    assert to_sorted_tuples(result_df, "ticker", "date") == to_sorted_tuples(
        splits[1], "ticker", "date"
    )
    assert_varied_probabilities(result_df, "probability_without")
