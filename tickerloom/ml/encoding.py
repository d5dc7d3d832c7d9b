"""Feature encoding: the numeric features followed by the one-hot encoded ticker, fitted on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tickerloom.functions.parsing import finite_sql
from tickerloom.ml.split import IS_TRAIN
from tickerloom.operators.panel import (
    get_present_columns,
    require_columns,
    with_position,
)
from tickerloom.operators.quantiles import compute_exact_medians
from tickerloom.schemas import FEATURES, KEY_COLUMNS, LABEL
from tickerloom.sources.tables import create_local_dataframe

INDICATOR_PREFIX = "ticker_"
INPUT_NAMES_SCHEMA = "position int, name string"


def impute_train_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute null, NaN and infinite feature values in every split with the training set medians.

    Rows from the feature table have no missing values and are returned unchanged after a single scan.
    """
    missing_flags = df.selectExpr(
        *(f"any({finite_sql(name)} IS NULL)" for name in features)
    ).first()
    to_impute = [
        name
        for name, has_missing in zip(features, missing_flags, strict=True)
        if has_missing
    ]
    if not to_impute:
        return df
    df = df.withColumns(
        {name: expr(f"double({finite_sql(name)})") for name in to_impute}
    )
    return df.fillna(
        {
            name: median.value
            for name, median in compute_exact_medians(
                df.filter(IS_TRAIN), to_impute
            ).items()
        }
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """The encoding fitted on the training set. Tickers stay in a materialized table regardless of cardinality."""

    features: list[str]
    tickers: DataFrame
    ticker_count: int
    train_rows: int
    up_rows: int

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str] = FEATURES
    ) -> FeatureEncoding:
        """Index the tickers in code point order and count the rows in each class."""
        require_columns(train, ["ticker", LABEL], "The train set")
        counts = train.groupBy("ticker").agg(
            expr("count(*) AS n_rows"), expr(f"count_if({LABEL} = 1) AS n_up")
        )
        tickers = with_position(counts, ["ticker"], "position")
        ticker_count, train_rows, up_rows = tickers.selectExpr(
            "count(*)", "sum(n_rows)", "sum(n_up)"
        ).first()
        return cls(
            features=get_present_columns(train, features),
            tickers=tickers.selectExpr("ticker", "int(position) AS ticker_index"),
            ticker_count=ticker_count,
            train_rows=train_rows or 0,
            up_rows=up_rows or 0,
        )

    @property
    def feature_count(self) -> int:
        """The number of model inputs."""
        return len(self.features) + self.ticker_count

    def input_names(self) -> DataFrame:
        """Return the ``name`` of the input at each ``position``; the indicator for ticker X is ``ticker_X``."""
        numeric = create_local_dataframe(
            self.tickers.sparkSession, enumerate(self.features), INPUT_NAMES_SCHEMA
        )
        indicators = self.tickers.selectExpr(
            f"ticker_index + {len(self.features)} AS position",
            f"concat('{INDICATOR_PREFIX}', ticker) AS name",
        )
        return numeric.unionByName(indicators)

    def with_ticker_index(self, df: DataFrame) -> DataFrame:
        """Add each row's one-hot ``ticker_index``. Unseen tickers get null, meaning all indicators are 0."""
        return df.join(self.tickers, "ticker", "left")

    def class_weights(self) -> list[float]:
        """Return the balanced class weights as ``[down, up]``."""
        class_counts = [self.train_rows - self.up_rows, self.up_rows]
        num_classes = sum(count > 0 for count in class_counts)
        return [
            self.train_rows / (num_classes * count) if count else 0.0
            for count in class_counts
        ]

    def class_weight(self) -> Column:
        """Return a column with the balanced class weight of each training row."""
        down_weight, up_weight = self.class_weights()
        return when(col(LABEL) == 1, up_weight).otherwise(down_weight)


def training_matrix(df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Encode feature rows with an assigned split as model inputs. Only training rows have a ``class_weight``."""
    weighted = df.withColumn(
        "class_weight", when(expr(IS_TRAIN), encoding.class_weight())
    )
    return encoding.with_ticker_index(weighted).selectExpr(
        *KEY_COLUMNS,
        "split",
        *encoding.features,
        "ticker_index",
        f"{encoding.feature_count} AS feature_count",
        "class_weight",
        LABEL,
    )
