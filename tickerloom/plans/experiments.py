"""Training experiments on historical features. Models are evaluated only on dates after their training period."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, last_day, lit

from tickerloom.ml.artifacts import new_model, save_forest
from tickerloom.ml.challengers import (
    BoostingSettings,
    LogisticFit,
    fit_boosted,
    fit_logistic,
    score_boosted,
)
from tickerloom.ml.encoding import FeatureEncoding
from tickerloom.ml.forest import Forest, with_prediction
from tickerloom.ml.forest_fit import ForestSettings, fit_forest, fit_forests
from tickerloom.ml.metrics import (
    COUNTS,
    METRICS,
    classification_metrics,
    metrics_with_roc,
)
from tickerloom.ml.per_ticker import PerTickerSettings, fit_per_ticker, score_per_ticker
from tickerloom.ml.split import IS_TRAIN
from tickerloom.operators.panel import get_present_columns
from tickerloom.parallel import run_concurrently
from tickerloom.plans.training import (
    DEFAULT_FOREST,
    TrainingReport,
    union_splits,
    report_training,
)
from tickerloom.schemas import (
    FEATURES,
    KEY_COLUMNS,
    LABEL,
    PREDICTED,
    PROBABILITY,
    SENTIMENT,
)
from tickerloom.sources.exports import write_export
from tickerloom.sources.formats import JSON, PARQUET
from tickerloom.sources.lake import Lake
from tickerloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

DEFAULT_BOOSTING = BoostingSettings()
DEFAULT_PER_TICKER = PerTickerSettings()

# Concurrent fits use the cores left idle between tree levels, but each fit holds its trees in driver memory.
_MAX_CONCURRENT_FITS = 3


def walk_forward(
    lake: Lake,
    features: DataFrame,
    months: Sequence[date],
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run walk-forward validation, scoring each month with a forest fitted on all earlier rows.

    Months are identified by their first day, and those without rows are skipped. Monthly metrics are written
    to the ``walk_forward`` report.
    """

    def predict_month(month: date) -> DataFrame:
        train = features.filter(col("date") < month)
        encoding = FeatureEncoding.fit(train)
        forest = Forest.of(
            fit_forest(train, encoding, settings), encoding.features, settings.max_depth
        )
        metadata_exprs = [
            f"DATE '{month}' AS month_start",
            f"{encoding.train_rows}L AS train_rows",
        ]
        return forest.score(test_sets[month]).selectExpr(
            *KEY_COLUMNS, *metadata_exprs, LABEL, PREDICTED, PROBABILITY
        )

    test_sets = {
        month: features.filter(col("date").between(month, last_day(lit(month))))
        for month in months
    }
    nonempty_months = [month for month in months if not test_sets[month].isEmpty()]
    if not nonempty_months:
        raise ValueError("None of the months has feature rows")
    monthly_predictions = run_concurrently(
        lake.spark,
        [partial(predict_month, month) for month in nonempty_months],
        _MAX_CONCURRENT_FITS,
    )
    predictions = (
        lake.table("walk_forward")
        .replace(reduce(DataFrame.unionByName, monthly_predictions))
        .data
    )
    write_export(
        classification_metrics(predictions, ["month_start"]),
        lake.report_path("walk_forward"),
        JSON,
    )
    return predictions


def grid_search(
    lake: Lake,
    train: DataFrame,
    validation_start: date,
    depths: Sequence[int] = (4, 8),
    leaf_sizes: Sequence[int] = (4, 32),
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Evaluate each depth and leaf size on dates from ``validation_start`` and save the best model as ``tuned``.

    Each candidate is identical to a forest fitted independently. The best model has the highest ROC AUC, with
    ties broken by smaller depth, then larger leaf size.
    """
    train_split = train.filter(col("date") < validation_start)
    validation_split = train.filter(col("date") >= validation_start)
    if validation_split.isEmpty():
        raise ValueError(f"There are no validation rows from {validation_start} on")
    encoding = FeatureEncoding.fit(train_split)
    param_grid = {
        (depth, leaf_size): replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        for depth in depths
        for leaf_size in leaf_sizes
    }
    nodes = dict(
        zip(
            param_grid,
            fit_forests(train_split, encoding, list(param_grid.values())),
            strict=True,
        )
    )
    predictions = [
        Forest.of(nodes[depth, leaf_size], encoding.features, depth)
        .score(validation_split)
        .selectExpr(
            f"{depth} AS max_depth",
            f"{leaf_size} AS min_leaf_rows",
            LABEL,
            PREDICTED,
            PROBABILITY,
        )
        for depth, leaf_size in param_grid
    ]
    param_columns = ["max_depth", "min_leaf_rows"]
    row_count_exprs = [
        f"{encoding.train_rows}L AS fit_rows",
        "tp + fp + fn + tn AS validation_rows",
    ]
    metrics = metrics_with_roc(
        reduce(DataFrame.unionByName, predictions), param_columns
    )
    results = (
        lake.table("grid_search")
        .replace(
            metrics.selectExpr(
                *param_columns, *row_count_exprs, *COUNTS, *METRICS, "roc_area"
            )
        )
        .data
    )
    depth, leaf_size = (
        results.orderBy(desc("roc_area"), "max_depth", desc("min_leaf_rows"))
        .select(param_columns)
        .first()
    )
    save_forest(
        lake.model_path("tuned"),
        nodes[depth, leaf_size],
        encoding,
        param_grid[depth, leaf_size],
    )
    return results.withColumn(
        "is_best", expr(f"max_depth = {depth} AND min_leaf_rows = {leaf_size}")
    )


def sentiment_ablation(
    lake: Lake,
    train: DataFrame,
    test: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return test set probabilities from two forests that differ only in using the headline sentiment feature.

    Metrics for both are written to the ``sentiment_ablation`` report.
    """

    def fit_variant(encoding: FeatureEncoding) -> Forest:
        return Forest.of(
            fit_forest(train, encoding, settings), encoding.features, settings.max_depth
        )

    full_encoding = FeatureEncoding.fit(train)
    ablated_encoding = replace(
        full_encoding,
        features=[name for name in full_encoding.features if name != SENTIMENT],
    )
    scored = test
    variants = {
        "probability_with": full_encoding,
        "probability_without": ablated_encoding,
    }
    forests = run_concurrently(
        lake.spark, [partial(fit_variant, encoding) for encoding in variants.values()]
    )
    for column, forest in zip(variants, forests, strict=True):
        scored = forest.score(scored).withColumnRenamed(PROBABILITY, column)
    result = (
        lake.table("ablation")
        .replace(scored.select(*KEY_COLUMNS, LABEL, *variants))
        .data
    )
    predictions = with_prediction(
        result.unpivot([*KEY_COLUMNS, LABEL], None, "model", "value"), col("value")
    )
    write_export(
        metrics_with_roc(predictions, ["model"]),
        lake.report_path("sentiment_ablation"),
        JSON,
    )
    return result


def train_per_ticker(
    lake: Lake,
    train: DataFrame,
    test: DataFrame,
    settings: PerTickerSettings = DEFAULT_PER_TICKER,
) -> DataFrame:
    """Fit per-ticker models, save them as a table, and score the test set with the saved models."""
    features = get_present_columns(train, FEATURES)
    models = fit_per_ticker(train, features, settings)
    with new_model(
        lake.spark, lake.model_path("per_ticker"), features, asdict(settings)
    ) as model_dir:
        PARQUET.write(models, f"{model_dir}/models")
    saved_models = PARQUET.read(lake.spark, f"{model_dir}/models", models.schema)
    if unconverged_count := saved_models.filter("NOT converged").count():
        logger.warning(
            "The models of %d tickers did not converge in %d steps",
            unconverged_count,
            settings.max_steps,
        )
    return score_per_ticker(saved_models, test, features, settings)


def train_boosted(
    lake: Lake,
    train: DataFrame,
    test: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> TrainingReport:
    """Fit and save gradient-boosted trees, and return a training report in the same format as the forest's."""
    features = get_present_columns(train, FEATURES)
    path = lake.model_path("boosted")
    dataset = union_splits(train, test)
    model = fit_boosted(dataset.filter(IS_TRAIN), features, settings)
    with new_model(lake.spark, path, features, asdict(settings)) as model_dir:
        model.save(f"{model_dir}/pipeline")
    return report_training(
        lake, "boosted", score_boosted(model, dataset), path, len(features)
    )


def train_logistic(lake: Lake, train: DataFrame) -> LogisticFit:
    """Fit the logistic regression baseline and write its iteration count and final loss to the ``logistic`` report."""
    fit = fit_logistic(train, get_present_columns(train, FEATURES))
    summary = create_local_dataframe(
        lake.spark,
        [(fit.iterations, fit.final_loss)],
        "iterations int, final_loss double",
    )
    write_export(summary, lake.report_path("logistic"), JSON)
    logger.info(
        "The logistic model took %d iterations to reach a loss of %.6f",
        fit.iterations,
        fit.final_loss,
    )
    return fit
