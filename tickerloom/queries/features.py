"""Queries for model features: feature groups, the full feature table, imputation and statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import feature_stats
from tickerloom.operators.features import (
    build_features,
    forward_fill_features,
    build_imputation_report,
    compute_unfilled_features,
)
from tickerloom.operators.quantiles import estimate_quartiles
from tickerloom.operators.rolling import with_rolling_features
from tickerloom.plans.features import (
    export_features,
    read_feature_export,
    store_features,
    update_features,
)
from tickerloom.plans.gold import append_gold
from tickerloom.queries.inputs import (
    APPEND_DAYS,
    APPEND_WINDOW,
    LOOKBACK_WINDOW,
    TODAY,
    Inputs,
)
from tickerloom.schemas import (
    FEATURES,
    KEY_COLUMNS,
    LABEL,
    RANGE_FEATURES,
    RETURN_FEATURES,
    TREND_FEATURES,
    VOLUME_FEATURES,
)


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged close prices and 1-, 3- and 5-day returns."""
    return with_rolling_features(Inputs(spark, data_dir).gold()).select(
        *KEY_COLUMNS, *RETURN_FEATURES
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 3-, 7- and 14-day moving averages of the close price and the derived trend ratios."""
    return with_rolling_features(Inputs(spark, data_dir).gold()).select(
        *KEY_COLUMNS, *TREND_FEATURES
    )


def volatility_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-day volatility, intraday range and day of week."""
    return with_rolling_features(Inputs(spark, data_dir).gold()).select(
        *KEY_COLUMNS, *RANGE_FEATURES
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in volume and the volume relative to its 5-day average."""
    return with_rolling_features(Inputs(spark, data_dir).gold()).select(
        *KEY_COLUMNS, *VOLUME_FEATURES
    )


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the feature table for the full gold history: 25 non-null features and the next-day label."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake()
    store_features(lake, inputs.gold(), inputs.lexicon())
    return lake.features.read()


def features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table to CSV, overwrite it with a second export, and read it back."""
    features_df = gold_features(spark, data_dir)
    path = Inputs(spark, data_dir).lake().export_path("features")
    export_features(features_df, path)
    return read_feature_export(spark, export_features(features_df, path).path)


def features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one week to gold, then incrementally update and return the feature table."""
    inputs = Inputs(spark, data_dir)
    lake = inputs.lake("market", "news", "gold")
    lexicon = inputs.lexicon()
    store_features(lake, inputs.gold().filter("close IS NOT NULL"), lexicon)
    append_gold(lake, TODAY, APPEND_DAYS)
    update_features(lake, lexicon, APPEND_WINDOW.start)
    return lake.features.read()


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact median and the number of missing values filled by each imputation method."""
    inputs = Inputs(spark, data_dir)
    return build_imputation_report(inputs.gold(), inputs.lexicon())


def feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median and quartiles in a single pass."""
    inputs = Inputs(spark, data_dir)
    return estimate_quartiles(
        forward_fill_features(
            compute_unfilled_features(inputs.gold(), inputs.lexicon())
        ),
        FEATURES,
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift in the lookback window relative to its earlier history."""
    return feature_stats.compute_drift(
        Inputs(spark, data_dir).features().rows, FEATURES, LOOKBACK_WINDOW.start
    )


def feature_window_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare features built from the lookback window only, as in training, with those built from the full history."""
    inputs = Inputs(spark, data_dir)
    lexicon = inputs.lexicon()
    window_features = build_features(
        inputs.gold().filter(LOOKBACK_WINDOW.holds()), lexicon
    )
    return feature_stats.compare_features(
        window_features.rows, inputs.features(lexicon).rows, FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among all features and the label."""
    return feature_stats.compute_correlations(
        Inputs(spark, data_dir).features().rows, [*FEATURES, LABEL]
    )
