"""Feature statistics: drift, pairwise correlation and correlation with next-day returns."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from tickerloom.operators.gold import label_bars
from tickerloom.operators.panel import long_form, restore_feature_names
from tickerloom.operators.sentiment import Lexicon
from tickerloom.schemas import CHANGE_PCT, HEADLINES, KEY_COLUMNS, LABEL, SENTIMENT
from tickerloom.settings import EPSILON
from tickerloom.sources.tables import create_local_dataframe


def compute_drift(
    features_df: DataFrame, columns: Sequence[str], recent_from: date
) -> DataFrame:
    """Compare each column's mean and standard deviation before and since ``recent_from``.

    The mean shift is measured in standard deviations of the earlier period.
    """
    unpivoted_df = long_form(
        features_df.withColumn("recent", col("date") >= recent_from), columns, "recent"
    )
    aggregations = [
        expr(f"{aggregate}(value) FILTER (WHERE {condition}) AS {name}_{period}")
        for name, aggregate in {
            "n": "count",
            "mean": "avg",
            "std": "stddev_samp",
        }.items()
        for period, condition in {"earlier": "NOT recent", "recent": "recent"}.items()
    ]
    mean_shift = f"if(std_earlier >= {EPSILON}, try_divide(mean_recent - mean_earlier, std_earlier), NULL)"
    return (
        restore_feature_names(unpivoted_df.groupBy("place").agg(*aggregations), columns)
        .fillna(0, ["n_earlier", "n_recent"])
        .withColumn("mean_shift", expr(mean_shift))
    )


def compare_features(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's mismatch count and mean absolute difference between two builds of the same feature rows."""
    joined_df = left_df.alias("one").join(right_df.alias("other"), KEY_COLUMNS)
    diff_stats_df = (
        long_form(
            joined_df.selectExpr(
                *(f"abs(one.{name} - other.{name}) AS {name}" for name in columns)
            ),
            columns,
        )
        .groupBy("place")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count_if(value >= {EPSILON}) AS n_different"),
            expr("avg(value) AS mean_abs_difference"),
        )
    )
    return restore_feature_names(diff_stats_df, columns).fillna(0)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of columns with no missing values; null if either column is constant."""
    columns = sorted(columns)
    ranges = df.selectExpr(
        *(f"array(double(min({name})), double(max({name})))" for name in columns)
    ).first()
    # MLlib treats a column with tiny variance as constant, so min-max scale every column to [0, 1].
    # Halving first prevents overflow on very wide ranges.
    scaled = {
        name: ((col(name) / 2 - low / 2) / (high / 2 - low / 2)).alias(name)
        for name, (low, high) in zip(columns, ranges, strict=True)
        if low != high
    }
    coefficients = {}
    if len(scaled) > 1:
        assembler = VectorAssembler(inputCols=list(scaled), outputCol="vector")
        vectors_df = assembler.transform(df.select(*scaled.values()))
        matrix = (
            Correlation.corr(vectors_df, "vector").first()[0].toArray().clip(-1.0, 1.0)
        )
        coefficients = {
            (a, b): float(matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(scaled), 2)
        }
    rows = [(*pair, coefficients.get(pair)) for pair in combinations(columns, 2)]
    return create_local_dataframe(
        df.sparkSession, rows, "column_a string, column_b string, correlation double"
    )


def score_gold_sentiment(gold_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the headlines array in normalized gold rows with the headline count and mean sentiment."""
    with_counts_df = gold_df.withColumn("n_headlines", size(HEADLINES))
    return lexicon.mean_score(with_counts_df, HEADLINES, SENTIMENT).drop(HEADLINES)


def correlate_sentiment_with_returns(gold_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Correlate sentiment with next-day returns for each ticker, using only days with news."""
    labelled_df = label_bars(
        score_gold_sentiment(gold_df, lexicon).select(
            *KEY_COLUMNS, "close", "n_headlines", SENTIMENT
        )
    )
    # Spark's ``corr`` divides by zero on a constant column, which is an error in ANSI mode.
    std_product = f"stddev_pop({SENTIMENT}) * stddev_pop({CHANGE_PCT})"
    has_variance = (
        f"min({SENTIMENT}) < max({SENTIMENT}) AND min({CHANGE_PCT}) < max({CHANGE_PCT})"
    )
    filters = {
        "positive": f"{SENTIMENT} > {EPSILON}",
        "negative": f"{SENTIMENT} < -{EPSILON}",
    }
    return (
        labelled_df.filter(f"{CHANGE_PCT} IS NOT NULL AND n_headlines > 0")
        .groupBy("ticker")
        .agg(
            expr("count(*) AS n_days"),
            expr(
                f"if({has_variance}, try_divide(covar_pop({SENTIMENT}, {CHANGE_PCT}), {std_product}), NULL) AS correlation"
            ),
            *(
                expr(f"count_if({condition}) AS {polarity}_days")
                for polarity, condition in filters.items()
            ),
            *(
                expr(f"avg({LABEL}) FILTER (WHERE {condition}) AS up_rate_{polarity}")
                for polarity, condition in filters.items()
            ),
        )
    )
