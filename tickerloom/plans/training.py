"""Training job that fits a random forest on the gold table's lookback window and saves the model and metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.ml.artifacts import load_forest, save_forest
from tickerloom.ml.encoding import FeatureEncoding, impute_train_medians
from tickerloom.ml.forest_fit import ForestSettings, fit_forest
from tickerloom.ml.metrics import COUNTS, METRICS, classification_metrics
from tickerloom.ml.split import IS_TEST, IS_TRAIN, TEST, TRAIN, stratified_split
from tickerloom.operators.gold import normalize_gold
from tickerloom.operators.panel import get_present_columns, require_columns
from tickerloom.operators.sentiment import Lexicon
from tickerloom.plans.features import store_features
from tickerloom.plans.warehouse import require_window
from tickerloom.schemas import FEATURES, KEY_COLUMNS, LABEL, PREDICTED, PROBABILITY
from tickerloom.settings import LOOKBACK_DAYS, TRAIN_RATIO, DateWindow
from tickerloom.sources.exports import write_export
from tickerloom.sources.formats import JSON
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import scratch_scope
from tickerloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

DEFAULT_FOREST = ForestSettings()

_SCORES = f"struct<{', '.join(f'{name}: double' for name in METRICS)}>"
_METRICS_SCHEMA = (
    f"train_metrics {_SCORES}, test_metrics {_SCORES}, "
    "train_rows bigint, test_rows bigint, feature_count int, train_ratio double"
)


@dataclass(frozen=True)
class TrainingReport:
    """Stored ``predictions``, per-split ``metrics`` and output paths of a training run."""

    predictions: DataFrame
    metrics: DataFrame
    model_path: str
    metrics_path: str
    features_path: str | None = None
    gold_table: str | None = None


def union_splits(
    train: DataFrame, test: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Validate and union both sets with a ``split`` column, imputing missing values with training set medians."""
    for split_name, split_df in {TRAIN: train, TEST: test}.items():
        require_columns(split_df, [*KEY_COLUMNS, LABEL], f"The {split_name} set")
        if split_df.isEmpty():
            raise ValueError(f"The {split_name} set is empty")
    combined_df = train.withColumn("split", lit(TRAIN)).unionByName(
        test.withColumn("split", lit(TEST)), allowMissingColumns=True
    )
    return impute_train_medians(combined_df, get_present_columns(train, features))


def report_training(
    lake: Lake,
    model_name: str,
    scored_df: DataFrame,
    model_path: str,
    feature_count: int,
    train_ratio: float | None = None,
    metrics_path: str | None = None,
) -> TrainingReport:
    """Store the predictions for both splits, then compute metrics from the stored rows and write them as JSON.

    If ``train_ratio`` is omitted, the actual fraction of training rows is reported.
    """
    columns = [*KEY_COLUMNS, "split", LABEL, PREDICTED, PROBABILITY]
    predictions_df = (
        lake.table(f"{model_name}_predictions").replace(scored_df.select(columns)).data
    )
    split_metrics_df = classification_metrics(predictions_df, ["split"]).selectExpr(
        "split", "tp + fp + fn + tn AS n_rows", "tp + fn AS n_up", *COUNTS, *METRICS
    )
    test_metrics, train_metrics = sorted(split_metrics_df.collect())
    if train_ratio is None:
        train_ratio = train_metrics.n_rows / (
            train_metrics.n_rows + test_metrics.n_rows
        )
    scores = [
        {metric: row[metric] for metric in METRICS}
        for row in (train_metrics, test_metrics)
    ]
    summary = (
        *scores,
        train_metrics.n_rows,
        test_metrics.n_rows,
        feature_count,
        train_ratio,
    )
    metrics_path = metrics_path or lake.report_path(f"{model_name}_metrics")
    write_result = write_export(
        create_local_dataframe(lake.spark, [summary], _METRICS_SCHEMA),
        metrics_path,
        JSON,
    )
    logger.info(
        "The %s model's metrics are in %s: train %s, test %s",
        model_name,
        write_result.path,
        *scores,
    )
    metrics_df = create_local_dataframe(
        lake.spark,
        [train_metrics, test_metrics],
        split_metrics_df.schema.simpleString(),
    ).withColumns(
        {"feature_count": lit(feature_count), "train_ratio": lit(train_ratio)}
    )
    return TrainingReport(predictions_df, metrics_df, model_path, write_result.path)


def train_on_splits(
    lake: Lake,
    train: DataFrame,
    test: DataFrame,
    *,
    model_path: str | None = None,
    metrics_path: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    features: Sequence[str] = FEATURES,
    train_ratio: float | None = None,
) -> TrainingReport:
    """Fit the random forest on the training set only, save it, and evaluate the saved model on both sets."""
    model_path = model_path or lake.model_path()
    combined_df = union_splits(train, test, features)
    encoding = FeatureEncoding.fit(
        combined_df.filter(IS_TRAIN), get_present_columns(train, features)
    )
    save_forest(
        model_path,
        fit_forest(combined_df.filter(IS_TRAIN), encoding, settings),
        encoding,
        settings,
    )
    scored_df = load_forest(lake.spark, model_path).score(combined_df)
    return report_training(
        lake,
        "forest",
        scored_df,
        model_path,
        encoding.feature_count,
        train_ratio,
        metrics_path,
    )


def train_on_features(
    lake: Lake,
    features: DataFrame,
    *,
    model_path: str | None = None,
    metrics_path: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    train_ratio: float = TRAIN_RATIO,
) -> TrainingReport:
    """Train on a stratified random split of the stored features, preserving exact class proportions."""
    split_df = stratified_split(features, train_ratio, settings.seed)
    train_df = split_df.filter(IS_TRAIN)
    test_df = split_df.filter(IS_TEST)
    paths = {"model_path": model_path, "metrics_path": metrics_path}
    return train_on_splits(
        lake, train_df, test_df, settings=settings, train_ratio=train_ratio, **paths
    )


def train_model(
    lake: Lake,
    lexicon: Lexicon,
    today: date,
    *,
    model_path: str | None = None,
    metrics_path: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    with_history: bool = False,
    settings: ForestSettings = DEFAULT_FOREST,
    train_ratio: float = TRAIN_RATIO,
) -> TrainingReport:
    """Build and store features, then train on a random split of the rows in the lookback window.

    Features are built only from gold rows in the window, or from all rows up to today if ``with_history`` is set.
    """
    window = DateWindow.ending(today, lookback_days)
    window_df = require_window(lake.gold, window)
    gold_df = (
        lake.gold.read(numbered=True).filter(col("date") <= today)
        if with_history
        else window_df
    )
    with scratch_scope():
        store_features(lake, normalize_gold(gold_df), lexicon)
    paths = {"model_path": model_path, "metrics_path": metrics_path}
    report = train_on_features(
        lake,
        lake.features.read(window),
        settings=settings,
        train_ratio=train_ratio,
        **paths,
    )
    logger.info(
        "Trained from %s by way of %s into %s",
        lake.gold.path,
        lake.features.path,
        report.model_path,
    )
    return replace(report, features_path=lake.features.path, gold_table=lake.gold.path)
