"""Challenger models for the forest: boosted trees and an interpretable logistic regression. Neither uses the ticker."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, spark_partition_id, stddev_pop, when

from tickerloom.ml.forest import with_prediction
from tickerloom.operators.panel import get_present_columns, require_columns
from tickerloom.schemas import KEY_COLUMNS, LABEL
from tickerloom.settings import SEED
from tickerloom.sources.tables import create_local_dataframe

# For every level of every tree, a task reads about 700 bytes per row from MLlib's caches.
BOOSTING_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Trees are few and shallow to avoid overfitting noisy next-day moves."""

    trees: int = 15
    max_depth: int = 2
    min_leaf_rows: int = 20
    learning_rate: float = 0.1
    seed: int = SEED


def _limit_partition_size(rows: DataFrame) -> DataFrame:
    """Hash-repartition on all columns if any partition exceeds ``BOOSTING_ROWS_PER_TASK`` rows."""
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    total_rows, max_partition_rows = partition_sizes.selectExpr(
        "sum(count)", "coalesce(max(count), 0)"
    ).first()
    if max_partition_rows <= BOOSTING_ROWS_PER_TASK:
        return rows
    return rows.repartition(
        ceil(total_rows / BOOSTING_ROWS_PER_TASK), *rows.columns
    ).sortWithinPartitions(rows.columns)


def fit_boosted(
    train: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> PipelineModel:
    """Fit gradient-boosted trees on training rows with no missing values."""
    classifier = GBTClassifier(
        labelCol=LABEL,
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    rows = _limit_partition_size(
        train.select(*get_present_columns(train, KEY_COLUMNS), *features, LABEL)
    )
    return Pipeline(stages=[assembler, classifier]).fit(rows)


def score_boosted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the predicted probability and class to each row."""
    scored = with_prediction(model.transform(rows), vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class LogisticFit:
    """The standardization statistics and ``coefficient`` of each ``term``, plus solver diagnostics."""

    terms: DataFrame
    iterations: int
    final_loss: float


def fit_logistic(
    train: DataFrame, features: Sequence[str], penalty: float = 0.005
) -> LogisticFit:
    """Minimize the mean log loss plus ``penalty`` times the squared coefficients of standardized features."""
    require_columns(train, [*features, LABEL], "The train set")
    scales = [f"greatest(double(max(abs({name}))), 1D)" for name in features]
    has_both_classes, *scales = train.selectExpr(
        f"min({LABEL}) < max({LABEL})", *scales
    ).first()
    if not has_both_classes:
        raise ValueError("A logistic model needs train rows of both classes")
    # Apply max-abs scaling first so that squaring very large values cannot overflow.
    scaled_cols = [
        F.col(name) / scale for name, scale in zip(features, scales, strict=True)
    ]
    moments = train.select(
        *(
            array(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
            for col in scaled_cols
        )
    ).first()
    standardized = [
        ((col - mean) / std if std else lit(0.0)).alias(name)
        for name, col, (mean, std) in zip(features, scaled_cols, moments, strict=True)
    ]
    feature_stats = [
        (mean * scale, (std or 0.0) * scale)
        for (mean, std), scale in zip(moments, scales, strict=True)
    ]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    # MLlib's penalty is half of ``regParam`` times the squared coefficients.
    classifier = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
        tol=1e-8,
    )
    model = classifier.fit(assembler.transform(train.select(*standardized, LABEL)))
    terms = [
        (name, *stats, float(coefficient))
        for name, stats, coefficient in zip(
            features, feature_stats, model.coefficients.toArray(), strict=True
        )
    ]
    schema = "term string, feature_mean double, feature_std double, coefficient double"
    return LogisticFit(
        terms=create_local_dataframe(
            train.sparkSession,
            [*terms, ("intercept", None, None, model.intercept)],
            schema,
        ),
        iterations=model.summary.totalIterations,
        final_loss=model.summary.objectiveHistory[-1],
    )
