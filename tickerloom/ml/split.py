"""Train/test splits by date, hash or stratification. Each adds a ``split`` column without shuffling the rows."""

from collections.abc import Mapping
from datetime import date
from fractions import Fraction
from math import floor, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickerloom.operators.panel import require_columns
from tickerloom.schemas import KEY_COLUMNS, LABEL
from tickerloom.settings import SEED, TRAIN_RATIO

TRAIN, TEST = "train", "test"
IS_TRAIN = f"split = '{TRAIN}'"
IS_TEST = f"split = '{TEST}'"

_HASH_RANGE = 1 << 32


def _with_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))


def _seeded_key_hash(seed: int) -> Column:
    """Hash the seed and the row key into a pseudorandom value that is stable across task retries."""
    return xxhash64(lit(seed), *KEY_COLUMNS)


def _validate_ratio(ratio: float) -> None:
    if not 0 < ratio < 1:
        raise ValueError(f"The train ratio must lie between 0 and 1, got {ratio}")


def split_by_date(df: DataFrame, test_from: date) -> DataFrame:
    """Assign rows before ``test_from`` to the training set and the rest to the test set."""
    return _with_split(df, col("date") < test_from)


def split_by_hash(
    df: DataFrame, ratio: float = TRAIN_RATIO, seed: int = SEED
) -> DataFrame:
    """Split by key hash. The ratio is approximate, but assignments are stable as other rows are added or removed."""
    _validate_ratio(ratio)
    return _with_split(
        df, pmod(_seeded_key_hash(seed), lit(_HASH_RANGE)) < ratio * _HASH_RANGE
    )


def allocate_class_quotas(
    class_counts: Mapping[int, int], ratio: float
) -> dict[int, int]:
    """Allocate ``floor(ratio * total)`` training rows to classes by largest remainder; ties go to the lower label."""
    total = sum(class_counts.values())
    n_train = floor(Fraction(str(ratio)) * total)
    quotas = {label: n_train * count // total for label, count in class_counts.items()}
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(n_train * class_counts[label] % total), label),
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, ratio: float = TRAIN_RATIO, seed: int = SEED
) -> DataFrame:
    """Split randomly with exact class proportions. Expects materialized input with one row per ticker and date.

    The first rows of each class, in hash order, form the training set. Ranking a whole class would sort half the
    table in one task, so only the cutoff row is located: a histogram identifies its bucket, and only that bucket
    is ranked. For n input rows, the histogram and the bucket each hold about sqrt(n) rows.
    """
    _validate_ratio(ratio)
    require_columns(df, [*KEY_COLUMNS, LABEL], "The table to split")
    total, n_down, n_up = df.selectExpr(
        "count(*)", f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)"
    ).first()
    if total < 2:
        raise ValueError(f"A train/test split needs at least 2 rows, got {total}")
    if n_down + n_up != total:
        raise ValueError(f"{LABEL} must be 0 or 1 on every row")
    quotas = allocate_class_quotas({0: n_down, 1: n_up}, ratio)

    sort_key = struct(
        pmod(_seeded_key_hash(seed), lit(isqrt(total))).alias("bucket"),
        _seeded_key_hash(seed).alias("draw"),
        *KEY_COLUMNS,
    )
    bucketed_df = df.select(LABEL, sort_key.alias("order")).withColumn(
        "bucket", col("order.bucket")
    )
    preceding_count = f"sum(count) OVER (PARTITION BY {LABEL} ORDER BY bucket) - count"
    # One row per class, so this is safe to broadcast.
    cutoff_buckets_df = (
        bucketed_df.groupBy(LABEL, "bucket")
        .count()
        .withColumn(
            "places_left",
            expr(f"if({LABEL} = 1, {quotas[1]}, {quotas[0]}) - ({preceding_count})"),
        )
        .filter("places_left BETWEEN 1 AND count")
    )
    cutoffs_df = (
        bucketed_df.join(broadcast(cutoff_buckets_df), [LABEL, "bucket"])
        .withColumn(
            "place",
            expr(f"row_number() OVER (PARTITION BY {LABEL}, bucket ORDER BY `order`)"),
        )
        .filter("place = places_left")
    )
    is_train = lit(False)
    for label, cutoff in cutoffs_df.select(LABEL, "order").collect():
        cutoff_key = struct(
            *(lit(value).alias(name) for name, value in cutoff.asDict().items())
        )
        is_train |= (col(LABEL) == label) & (sort_key <= cutoff_key)
    return _with_split(df, is_train)
