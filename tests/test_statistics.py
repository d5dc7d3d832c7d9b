"""Exact medians, sketches and feature statistics."""

import random
from statistics import median

import numpy as np
import pytest

from tests.support import march_date, to_records, run_sql, to_sorted_tuples
from tickerloom.operators.feature_stats import compute_correlations, compute_drift
from tickerloom.operators.news import estimate_distinct
from tickerloom.operators.quantiles import (
    Median,
    estimate_quartiles,
    compute_exact_medians,
)
from tickerloom.queries.features import feature_medians_approx
from tickerloom.queries.features_sql import FORWARD_FILLED_FEATURES
from tickerloom.queries.news import news_distinct_approx
from tickerloom.queries.news_sql import EXACT_DISTINCT_NEWS
from tickerloom.schemas import FEATURES
from tickerloom.sources.tables import create_local_dataframe


@pytest.mark.parametrize("buckets", [8, 1 << 14])
def test_exact_medians_match_sort_based_reference(spark, buckets):
    rng, size = random.Random(7), 2000
    columns = {
        "spread": [rng.gauss(0, 1) for _ in range(size)],
        "odd_count": [None] + [rng.expovariate(1) for _ in range(size - 1)],
        "crowded": [100 + rng.random() * 1e-9 for _ in range(size)],
        "negative": [-5 - rng.random() * 1e-3 for _ in range(size)],
        "mostly_zero": [0.0 if i % 3 else rng.gauss(0, 1) for i in range(size)],
        "two_far_values": [-1e308, 1e308] * (size // 2),
        "all_magnitudes": [
            rng.choice([-1, 1, 1]) * 10.0 ** rng.uniform(-320, 308) for _ in range(size)
        ],
        "empty": [None] * size,
    }
    df = create_local_dataframe(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    non_null = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    expected = {
        name: Median(median(values or [0.0]), len(values))
        for name, values in non_null.items()
    }
    assert compute_exact_medians(df.repartition(3), list(columns), buckets) == expected


def test_estimated_quartiles_are_within_rank_error(spark, data_dir):
    filled_rows = run_sql(data_dir, FORWARD_FILLED_FEATURES)
    estimates = to_records(feature_medians_approx(spark, data_dir))
    assert sorted(row["feature"] for row in estimates) == sorted(FEATURES)
    for row in estimates:
        values = np.array(
            [
                record[row["feature"]]
                for record in filled_rows
                if record[row["feature"]] is not None
            ]
        )
        assert row["n_values"] == len(values)
        for quantile, estimate in {
            0.25: row["q25"],
            0.5: row["median_value"],
            0.75: row["q75"],
        }.items():
            assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(
                values
            ) + 1
            assert (values > estimate + 1e-9).sum() <= (1.001 - quantile) * len(
                values
            ) + 1


def test_quartiles_are_zero_for_empty_input(spark):
    assert to_sorted_tuples(
        estimate_quartiles(create_local_dataframe(spark, [], "x double"), ["x"])
    ) == [("x", 0, 0.0, 0.0, 0.0)]


def test_distinct_estimates_are_within_tolerance_on_sample_data(spark, data_dir):
    exact = {row["ticker"]: row for row in run_sql(data_dir, EXACT_DISTINCT_NEWS)}
    estimates = {
        row["ticker"]: row for row in to_records(news_distinct_approx(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for ticker, expected in exact.items():
        assert estimates[ticker]["n_rows"] == expected["n_rows"]
        for column in ("headlines", "urls"):
            assert estimates[ticker][f"approx_{column}"] == pytest.approx(
                expected[column], rel=0.05
            )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark):
    def compute_estimates(copies: int, partitions: int) -> list[tuple]:
        news = spark.range(0, 60_000 * copies, 1, partitions).selectExpr(
            "string(floor(log2(id % 60000 + 1))) AS ticker",
            "string(id % 60000) AS headline",
            "string(NULL) AS url",
        )
        return to_sorted_tuples(
            estimate_distinct(news), "ticker", "approx_headlines", "approx_urls"
        )

    baseline = compute_estimates(1, 1)
    assert baseline == compute_estimates(3, 7)
    assert {ticker: count for ticker, count, _ in baseline}["14"] == pytest.approx(
        1 << 14, rel=0.05
    )


def test_correlations_are_null_only_for_constant_or_empty_columns(spark):
    df = create_local_dataframe(
        spark,
        [(step, step * -1e-12, 0.1) for step in (1.0, 2.0, 3.0)],
        "b double, a double, c double",
    )
    expected = [("a", "b", pytest.approx(-1)), ("a", "c", None), ("b", "c", None)]
    assert to_sorted_tuples(compute_correlations(df, df.columns)) == expected
    assert to_sorted_tuples(compute_correlations(df.limit(0), ["a", "b"])) == [
        ("a", "b", None)
    ]


def test_drift_requires_nonzero_baseline_stddev(spark):
    values = [
        (march_date(1), 1.0, 5.0),
        (march_date(2), 3.0, 5.0),
        (march_date(3), 4.0, 9.0),
    ]
    df = create_local_dataframe(spark, values, "date date, moving double, flat double")
    assert to_sorted_tuples(compute_drift(df, ["moving", "flat"], march_date(3))) == [
        ("flat", 2, 1, 5.0, 9.0, 0.0, None, None),
        ("moving", 2, 1, 2.0, 4.0, pytest.approx(2**0.5), None, pytest.approx(2**0.5)),
    ]
