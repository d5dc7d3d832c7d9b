"""Train/test splits, feature encoding and classification metrics."""

import random
from collections import Counter
from math import sqrt

import pytest

from tests.support import march_date, to_records, run_sql, to_sorted_tuples
from tickerloom.ml.encoding import FeatureEncoding, impute_train_medians
from tickerloom.ml.metrics import METRICS, classification_metrics, metrics_with_roc
from tickerloom.ml.split import allocate_class_quotas, split_by_hash, stratified_split
from tickerloom.queries.features_sql import FEATURE_TABLE
from tickerloom.queries.training import train_test_split, train_test_split_approx
from tickerloom.schemas import KEY_COLUMNS, LABEL, PREDICTED, PROBABILITY
from tickerloom.sources.tables import create_local_dataframe


def make_labelled_rows(spark, labels):
    rows = [
        (f"T{i // 20}", march_date(1 + i % 20), label) for i, label in enumerate(labels)
    ]
    return create_local_dataframe(spark, rows, f"ticker string, date date, {LABEL} int")


@pytest.mark.parametrize(
    ("class_rows", "ratio", "expected"),
    [
        ({0: 48, 1: 42}, 0.8, {0: 38, 1: 34}),
        ({0: 1, 1: 1}, 0.8, {0: 1, 1: 0}),
        ({0: 0, 1: 7}, 0.8, {0: 0, 1: 5}),
        ({0: 100, 1: 0}, 0.29, {0: 29, 1: 0}),
    ],
)
def test_class_quotas(class_rows, ratio, expected):
    assert allocate_class_quotas(class_rows, ratio) == expected


def test_stratified_split_depends_on_seed_not_row_order(spark):
    df = make_labelled_rows(spark, [1] * 42 + [0] * 48)
    split = to_sorted_tuples(stratified_split(df))
    assert Counter(row[2:] for row in split) == {
        (1, "train"): 34,
        (0, "train"): 38,
        (1, "test"): 8,
        (0, "test"): 10,
    }
    assert to_sorted_tuples(stratified_split(df.repartition(5))) == split
    assert to_sorted_tuples(stratified_split(df, seed=12)) != split


@pytest.mark.parametrize(
    ("labels", "ratio"), [([1], 0.8), ([0, None], 0.8), ([0, 1], 1.0)]
)
def test_stratified_split_rejects_invalid_input(spark, labels, ratio):
    with pytest.raises(ValueError):
        stratified_split(make_labelled_rows(spark, labels), ratio)


def test_hash_split_assignments_are_stable_when_data_changes(spark):
    small, large = (
        to_sorted_tuples(
            split_by_hash(make_labelled_rows(spark, labels)), *KEY_COLUMNS, "split"
        )
        for labels in ([0] * 50, [1] * 200)
    )
    assert set(small) < set(large)


def test_split_queries_cover_all_feature_rows_at_expected_ratio(spark, data_dir):
    keys = sorted(
        (row["ticker"], row["date"], row[LABEL])
        for row in run_sql(data_dir, FEATURE_TABLE)
    )
    exact, approximate = (
        to_sorted_tuples(query(spark, data_dir))
        for query in (train_test_split, train_test_split_approx)
    )
    quotas = allocate_class_quotas(Counter(label for _, _, label in keys), 0.8)
    assert Counter(label for _, _, label, split in exact if split == "train") == quotas
    for rows in (exact, approximate):
        assert [row[:3] for row in rows] == keys
        for column in range(3):
            train_counts = Counter(row[column] for row in rows if row[3] == "train")
            for group, size in Counter(row[column] for row in rows).items():
                assert abs(train_counts[group] - 0.8 * size) <= 3 * sqrt(size) + 1


def test_tickers_are_indexed_in_code_point_order_across_partitions(spark):
    tickers = [f"T{i}" for i in range(200)] + [
        " a",
        "b",
        "É",
        "\N{ROCKET}",
        "\N{FULLWIDTH TILDE}",
    ]
    train = create_local_dataframe(
        spark,
        [(ticker, 1.0, 1) for ticker in tickers * 2],
        f"ticker string, close double, {LABEL} int",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        encoding = FeatureEncoding.fit(train.repartition(3))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert to_sorted_tuples(encoding.input_names()) == list(
        enumerate(["close", *(f"ticker_{name}" for name in sorted(tickers))])
    )
    assert train.select(encoding.class_weight()).first()[0] == 1.0
    with pytest.raises(ValueError, match=LABEL):
        FeatureEncoding.fit(train.drop(LABEL))


def test_missing_values_are_imputed_with_train_median(spark):
    values = [
        ("train", 1.0),
        ("train", 4.0),
        ("train", float("inf")),
        ("test", None),
        ("test", 99.0),
    ]
    imputed = impute_train_medians(
        create_local_dataframe(spark, values, "split string, close double"), ["close"]
    )
    assert [row.close for row in imputed.collect()] == [1.0, 4.0, 2.5, 2.5, 99.0]


def test_metrics_match_known_confusion_matrices(spark):
    counts = {"test": (5, 5, 3, 5), "train": (31, 3, 3, 35), "silent": (0, 0, 2, 2)}
    cells = [(1, 1), (1, 0), (0, 1), (0, 0)]
    rows = [
        (name, *cell)
        for name in counts
        for cell, n in zip(cells, counts[name], strict=True)
        for _ in range(n)
    ]
    metrics = classification_metrics(
        create_local_dataframe(
            spark, rows, f"name string, {PREDICTED} int, {LABEL} int"
        ),
        ["name"],
    )
    assert {
        row["name"]: [round(row[metric], 4) for metric in METRICS]
        for row in to_records(metrics)
    } == {
        "test": [0.5556, 0.5, 0.625, 0.5556],
        "train": [0.9167, 0.9118, 0.9118, 0.9118],
        "silent": [0.5, 0.0, 0.0, 0.0],
    }


def test_roc_auc_equals_fraction_of_concordant_pairs(spark):
    rng = random.Random(1)
    scores = [
        0.0,
        1.0,
        *(0.5 + step * 1e-7 for step in range(5)),
        *(rng.random() for _ in range(20)),
    ]
    mixed_rows = [
        ("mixed", rng.choice(scores), rng.randrange(2), 0) for _ in range(300)
    ]
    schema = f"name string, {PROBABILITY} double, {LABEL} int, {PREDICTED} int"
    metrics = metrics_with_roc(
        create_local_dataframe(spark, [*mixed_rows, ("one class", 0.5, 1, 0)], schema),
        ["name"],
    )
    positives, negatives = (
        [score for _, score, label, _ in mixed_rows if label == target]
        for target in (1, 0)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    assert to_sorted_tuples(metrics, "name", "roc_area") == [
        ("mixed", pytest.approx(auc, abs=1e-12)),
        ("one class", None),
    ]
