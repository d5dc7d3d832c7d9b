"""Evaluation metrics against ``target_up``. An up move is the positive class; a zero denominator gives 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, try_divide

from tickerloom.schemas import LABEL, PREDICTED, PROBABILITY, SENTIMENT
from tickerloom.settings import EPSILON

# The (predicted, actual) classes of each confusion matrix cell.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

# Each metric's numerator and denominator.
_RATIOS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "precision": ("tp", "tp + fp"),
    "recall": ("tp", "tp + fn"),
    "f1": ("2 * tp", "2 * tp + fp + fn"),
}
COUNTS = list(_CONFUSION_CELLS)
METRICS = list(_RATIOS)

BASELINES = {
    "always_up": "1",
    "never_up": "0",
    "momentum": f"int(return_1d > {EPSILON})",
    "sentiment": f"int({SENTIMENT} > {EPSILON})",
}

_SCORE_BINS = 1 << 16


def _confusion_count_exprs(pred_expr: str) -> list[str]:
    return [
        f"count_if({pred_expr} = {pred} AND {LABEL} = {actual}) AS {name}"
        for name, (pred, actual) in _CONFUSION_CELLS.items()
    ]


def _with_metrics(counts: DataFrame) -> DataFrame:
    ratios = [
        f"coalesce(try_divide({numer}, {denom}), 0D) AS {name}"
        for name, (numer, denom) in _RATIOS.items()
    ]
    return counts.selectExpr("*", *ratios)


def classification_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts, accuracy, precision, recall and F1 for each group."""
    return _with_metrics(
        scored.groupBy(*group_cols).agg(*map(expr, _confusion_count_exprs(PREDICTED)))
    )


def metrics_with_roc(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute :func:`classification_metrics` plus the exact ROC AUC (``roc_area``), null for single-class groups.

    The AUC counts, for each positive row, the negative rows with a lower probability. That cumulative sum is computed
    in two stages, within narrow probability bins and then across bins, so no task has to sort a whole group.
    """
    count_sums = [expr(f"sum({name}) AS {name}") for name in COUNTS]
    num_pos = expr("double(tp + fn)")
    num_neg = expr("double(fp + tn)")
    lower_neg_in_bin = (
        F.sum(num_neg).over(
            Window.partitionBy(*group_cols, "band").orderBy(PROBABILITY)
        )
        - num_neg / 2
    )
    neg_in_lower_bins = (
        F.sum(num_neg).over(Window.partitionBy(*group_cols).orderBy("band")) - num_neg
    )
    totals = (
        scored.groupBy(*group_cols, PROBABILITY)
        .agg(*map(expr, _confusion_count_exprs(PREDICTED)))
        .withColumn("band", floor(col(PROBABILITY) * _SCORE_BINS))
        .withColumn("wins", num_pos * lower_neg_in_bin)
        .groupBy(*group_cols, "band")
        .agg(*count_sums, expr("sum(wins) AS wins"))
        .withColumn("wins", col("wins") + num_pos * neg_in_lower_bins)
        .groupBy(*group_cols)
        .agg(*count_sums, expr("sum(wins) AS wins"))
    )
    return (
        _with_metrics(totals)
        .withColumn("roc_area", try_divide("wins", num_pos * num_neg))
        .drop("wins")
    )


def baseline_metrics(features: DataFrame) -> DataFrame:
    """Compute, in a single pass, the metrics of the rule-based baselines that a trained model should outperform."""
    rules = [
        f"struct('{name}' AS predictor, {', '.join(_confusion_count_exprs(rule))})"
        for name, rule in BASELINES.items()
    ]
    return _with_metrics(
        features.selectExpr(f"array({', '.join(rules)}) AS rules").selectExpr(
            "inline(rules)"
        )
    )
