"""Queries that split and encode feature rows, train models and evaluate baselines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.ml import encoding, metrics
from tickerloom.ml.split import (
    IS_TEST,
    IS_TRAIN,
    split_by_date,
    split_by_hash,
    stratified_split,
)
from tickerloom.operators.features import build_labels
from tickerloom.plans import experiments, training
from tickerloom.plans.promotion import compare_with_deployed
from tickerloom.queries.inputs import LOOKBACK_WINDOW, TODAY, Inputs
from tickerloom.schemas import KEY_COLUMNS, LABEL, PREDICTED, PROBABILITY
from tickerloom.sources.scratch import materialize

TEST_START_DATE = LOOKBACK_WINDOW.start
VALIDATION_START_DATE = date(2026, 1, 15)
WALK_FORWARD_MONTHS = [date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)]


def _split_train_test(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Split the feature rows into train and test sets at the start of the lookback window."""
    features = split_by_date(inputs.features().rows, TEST_START_DATE)
    return features.filter(IS_TRAIN), features.filter(IS_TEST)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random stratified 80/20 split of the labelled rows, with exact class proportions."""
    return stratified_split(
        materialize(build_labels(Inputs(spark, data_dir).gold()), "labels")
    )


def train_test_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate 80/20 hash split whose row assignments are stable across daily appends."""
    return split_by_hash(build_labels(Inputs(spark, data_dir).gold()))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feature rows as model inputs and write the ordered input names to the ``input_names`` table."""
    inputs = Inputs(spark, data_dir)
    features = split_by_date(inputs.features().rows, TEST_START_DATE)
    encoder = encoding.FeatureEncoding.fit(features.filter(IS_TRAIN))
    inputs.lake().table("input_names").replace(encoder.input_names())
    return encoding.training_matrix(features, encoder)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four rule-based baselines on the full feature history."""
    return metrics.baseline_metrics(Inputs(spark, data_dir).features().rows)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the lookback window and return the train and test metrics."""
    inputs = Inputs(spark, data_dir)
    return training.train_model(inputs.lake("gold"), inputs.lexicon(), TODAY).metrics


def train_from_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the feature rows before the lookback window and return predictions for all rows."""
    inputs = Inputs(spark, data_dir)
    return training.train_on_splits(
        inputs.lake(), *_split_train_test(inputs)
    ).predictions


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with the deployed and candidate forests and flag whether to promote the candidate."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake()
    paths = (
        inputs.forest_path(),
        lake.model_path("candidate"),
        lake.report_path("candidate_metrics"),
    )
    result = compare_with_deployed(lake, *_split_train_test(inputs), *paths)
    auc_columns = {
        f"{model}_roc_area": lit(scores["roc_area"]).cast("double")
        for model, scores in result.metrics.items()
    }
    return result.probabilities.withColumns(
        {**auc_columns, "promote": lit(result.promote)}
    )


def train_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's walk-forward predictions, retraining the forest at the start of each month."""
    inputs = Inputs(spark, data_dir)
    return experiments.walk_forward(
        inputs.lake(), inputs.features().rows, WALK_FORWARD_MONTHS
    )


def train_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for two tree depths and two leaf sizes, holding out the test set."""
    inputs = Inputs(spark, data_dir)
    train, _ = _split_train_test(inputs)
    return experiments.grid_search(inputs.lake(), train, VALIDATION_START_DATE)


def train_sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set probabilities from the same forest with and without headline sentiment."""
    inputs = Inputs(spark, data_dir)
    return experiments.sentiment_ablation(inputs.lake(), *_split_train_test(inputs))


def train_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one small model per ticker and return the test set predictions."""
    inputs = Inputs(spark, data_dir)
    scored = experiments.train_per_ticker(inputs.lake(), *_split_train_test(inputs))
    return scored.select(
        *KEY_COLUMNS, "train_rows", "own_model", LABEL, PREDICTED, PROBABILITY
    )


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and return the test set predictions."""
    inputs = Inputs(spark, data_dir)
    return (
        experiments.train_boosted(inputs.lake(), *_split_train_test(inputs))
        .predictions.filter(IS_TEST)
        .drop("split")
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularized logistic regression and return each feature coefficient's sign and magnitude."""
    inputs = Inputs(spark, data_dir)
    train, _ = _split_train_test(inputs)
    return experiments.train_logistic(inputs.lake(), train).terms
