"""Per-ticker models, for when there are too many tickers to one-hot encode.

A ticker has at most one feature row per day, so its rows always fit in a single task. The models are stored in
a table and applied with a join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.ml.forest import with_prediction
from tickerloom.ml.kernels import fit_ridge_logistic
from tickerloom.schemas import LABEL

_MODEL_SCHEMA = (
    "ticker string, train_rows bigint, up_rows bigint, "
    "means array<double>, scales array<double>, weights array<double>, intercept double, converged boolean"
)


@dataclass(frozen=True)
class PerTickerSettings:
    """Hyperparameters for the per-ticker models.

    A ticker needs at least ``min_rows`` training rows, with both classes present. ``penalty`` is the L2
    regularization strength. Prices drift outside the range of a short history, so features are clipped to
    ``max_deviations`` standard deviations from the mean in both training and scoring. Each model records
    whether its solver ``converged`` within ``max_steps``.
    """

    min_rows: int = 30
    penalty: float = 50.0
    max_deviations: float = 3.0
    max_steps: int = 25


def fit_per_ticker(
    train_df: DataFrame, features: Sequence[str], settings: PerTickerSettings
) -> DataFrame:
    """Return one row per ticker with its row counts and, given enough data, a fitted ridge logistic regression."""
    schema = StructType.fromDDL(_MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    min_rows = settings.min_rows
    solver_args = (settings.penalty, settings.max_deviations, settings.max_steps)

    def fit_ticker(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        labels = table[LABEL].to_numpy()
        model = {
            "ticker": table["ticker"][0].as_py(),
            "train_rows": len(labels),
            "up_rows": int(labels.sum()),
        }
        if len(labels) >= min_rows and 0 < model["up_rows"] < len(labels):
            feature_matrix = np.column_stack(
                [table[name].to_numpy() for name in features]
            ).astype(float)
            model.update(fit_ridge_logistic(feature_matrix, labels, *solver_args))
        return pa.Table.from_pylist([model], arrow_schema)

    return (
        train_df.select("ticker", "date", *features, LABEL)
        .groupBy("ticker")
        .applyInArrow(fit_ticker, schema)
    )


def score_per_ticker(
    models_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    settings: PerTickerSettings,
) -> DataFrame:
    """Score each row with its ticker's model, falling back to the base rate of the full training set."""
    base_rate = models_df.selectExpr(
        "coalesce(try_divide(sum(up_rows), sum(train_rows)), 0D)"
    ).first()[0]
    clip_limit = lit(settings.max_deviations)
    logit = col("intercept")
    for i, name in enumerate(features):
        z_score = expr(f"({name} - means[{i}]) / scales[{i}]")
        logit += col("weights")[i] * greatest(least(z_score, clip_limit), -clip_limit)
    model_probability = 1 / (1 + exp(-logit))
    joined_df = df.join(models_df, "ticker", "left").fillna(0, ["train_rows"])
    scored_df = with_prediction(joined_df, coalesce(model_probability, lit(base_rate)))
    return scored_df.withColumn("own_model", isnotnull("intercept")).drop(
        "up_rows", "means", "scales", "weights", "intercept", "converged"
    )
