"""Build the model's feature table: bars, headline sentiment and rolling statistics, imputed and labelled.

Nulls are forward-filled per ticker, then imputed with the feature's median across all tickers. The label
requires the next day's close, so each ticker's latest bar is excluded.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from tickerloom.operators.panel import (
    TICKER_WINDOW,
    forward_fill,
    get_present_columns,
    require_columns,
)
from tickerloom.operators.quantiles import compute_exact_medians
from tickerloom.operators.rolling import HISTORY_ROWS, with_rolling_features
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import (
    BAR_VALUE_COLUMNS,
    FEATURES,
    HEADLINES,
    KEY_COLUMNS,
    LABEL,
    SENTIMENT,
)
from tickerloom.sources.formats import ZSTD_PARQUET
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class FeatureSet:
    """Feature rows, without headline text, and the medians used for imputation."""

    rows: DataFrame
    medians: dict[str, float]


def with_label(bars: DataFrame) -> DataFrame:
    """Add the ticker's ``next_close`` and the label: 1 if it exceeds the current close, otherwise 0."""
    return bars.withColumn(
        "next_close", expr(f"lead(close) OVER ({TICKER_WINDOW})")
    ).withColumn(LABEL, expr("if(next_close > close, 1, 0)"))


def build_labels(gold: DataFrame) -> DataFrame:
    """Return the feature table's keys and labels, for jobs that do not need feature values."""
    return (
        with_label(gold.select(*KEY_COLUMNS, "close"))
        .filter("next_close IS NOT NULL")
        .select(*KEY_COLUMNS, LABEL)
    )


def _score_bars(gold: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Reduce each headline list to its mean sentiment while rows are still partitioned by ticker and date."""
    return lexicon.mean_score(gold, HEADLINES, SENTIMENT).select(
        *KEY_COLUMNS, *get_present_columns(gold, BAR_VALUE_COLUMNS), SENTIMENT
    )


def compute_unfilled_features(gold: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute the features and label for every normalized gold row, without filling nulls."""
    require_columns(gold, [*KEY_COLUMNS, "close", "volume"], "The gold data")
    return with_rolling_features(with_label(_score_bars(gold, lexicon)))


def forward_fill_features(unfilled: DataFrame) -> DataFrame:
    """Forward-fill null feature values within each ticker."""
    return forward_fill(unfilled, get_present_columns(unfilled, FEATURES))


def _impute_medians(
    forward_filled: DataFrame, medians: Mapping[str, float]
) -> DataFrame:
    return forward_filled.fillna(dict(medians)).selectExpr(
        *KEY_COLUMNS, *medians, "next_close", LABEL
    )


def build_features_for_all_bars(gold: DataFrame, lexicon: Lexicon) -> FeatureSet:
    """Build imputed features for every normalized gold row, including rows with no next close yet."""
    forward_filled = materialize(
        forward_fill_features(compute_unfilled_features(gold, lexicon)),
        "features",
        ZSTD_PARQUET,
    )
    medians = {
        name: median.value
        for name, median in compute_exact_medians(
            forward_filled, get_present_columns(forward_filled, FEATURES)
        ).items()
    }
    return FeatureSet(_impute_medians(forward_filled, medians), medians)


def build_features(gold: DataFrame, lexicon: Lexicon) -> FeatureSet:
    """Build labelled feature rows from normalized gold. The medians also include unlabelled rows."""
    all_features = build_features_for_all_bars(gold, lexicon)
    return FeatureSet(
        all_features.rows.filter("next_close IS NOT NULL"), all_features.medians
    )


def with_headlines(features: DataFrame, gold: DataFrame) -> DataFrame:
    """Add the headline lists from normalized gold after the key columns, matching the stored feature schema.

    Features and lists are combined in date-range partitions that match the storage layout, so wide rows shuffle only once.
    """
    value_columns = [column for column in features.columns if column not in KEY_COLUMNS]
    headline_lists = gold.select(*KEY_COLUMNS, HEADLINES).filter(size(HEADLINES) > 0)
    headlines_sql = f"first({HEADLINES}, true) OVER (PARTITION BY date, ticker)"
    return (
        features.withColumn("_has_features", lit(True))
        .unionByName(headline_lists, allowMissingColumns=True)
        .repartitionByRange("date", "ticker")
        .withColumn(HEADLINES, expr(f"coalesce({headlines_sql}, array())"))
        .filter("_has_features")
        .selectExpr(*KEY_COLUMNS, HEADLINES, *value_columns)
    )


def build_imputation_report(gold: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Report each feature's exact median and how many nulls are forward-filled or left for median imputation."""
    unfilled = materialize(compute_unfilled_features(gold, lexicon), "unfilled")
    feature_names = get_present_columns(unfilled, FEATURES)
    n_rows, *non_null_counts = unfilled.selectExpr(
        "count(*)", *(f"count({name})" for name in feature_names)
    ).first()
    medians = compute_exact_medians(
        materialize(forward_fill_features(unfilled).select(feature_names), "carried"),
        feature_names,
    )
    report = [
        (
            name,
            median.value,
            median.count,
            median.count - n_non_null,
            n_rows - median.count,
        )
        for (name, median), n_non_null in zip(
            medians.items(), non_null_counts, strict=True
        )
    ]
    schema = "feature string, median_value double, n_values bigint, n_forward_filled bigint, n_still_missing bigint"
    return create_local_dataframe(gold.sparkSession, report, schema)


def build_incremental_features(
    gold: DataFrame, since: date, stored: FeatureSet, lexicon: Lexicon
) -> DataFrame:
    """Recompute the feature rows affected by changes to labelled gold dated ``since`` or later.

    Affected rows start at a ticker's last bar before that date. Rolling features only need a lookback of the
    longest window frame. One stored feature row per ticker seeds the forward fill in place of its earlier history.
    """
    bars = gold.select(*KEY_COLUMNS, *get_present_columns(gold, BAR_VALUE_COLUMNS))
    recent = bars.filter(col("date") >= since).withColumn("age", lit(0))
    lookback = (
        bars.filter(col("date") < since)
        .join(recent, "ticker", "left_semi")
        .withColumn(
            "age", expr("row_number() OVER (PARTITION BY ticker ORDER BY date DESC)")
        )
        .filter(f"age <= {HISTORY_ROWS}")
    )
    recomputed = materialize(
        with_rolling_features(with_label(lookback.unionByName(recent))).filter(
            "age <= 2"
        ),
        "edge",
    )
    changed = recomputed.filter("age <= 1")
    date_filter = col("date") >= (recomputed.agg(F.min("date")).first()[0] or since)
    headline_lists = (
        gold.filter(date_filter)
        .select(*KEY_COLUMNS, HEADLINES)
        .join(changed, KEY_COLUMNS, "left_semi")
    )
    seed_rows = (
        stored.rows.filter(date_filter)
        .join(recomputed.filter("age = 2"), KEY_COLUMNS, "left_semi")
        .select(*KEY_COLUMNS, *stored.medians)
    )
    unfilled = changed.join(
        lexicon.mean_score(headline_lists, HEADLINES, SENTIMENT).drop(HEADLINES),
        KEY_COLUMNS,
    )
    # Seed rows have no ``next_close``, so they are filtered out along with the unlabelled rows.
    forward_filled = forward_fill_features(
        unfilled.unionByName(seed_rows, allowMissingColumns=True)
    )
    return with_headlines(
        _impute_medians(
            forward_filled.filter("next_close IS NOT NULL"), stored.medians
        ),
        headline_lists,
    )
