"""Random forest training with high-cardinality tickers. All test data is synthetic."""

import re
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, to_records, to_sorted_tuples
from tickerloom.ml import forest_fit, sparse_fit
from tickerloom.ml.encoding import FeatureEncoding
from tickerloom.ml.forest import Forest
from tickerloom.ml.forest_fit import ForestSettings, fit_forest
from tickerloom.schemas import KEY_COLUMNS, LABEL, PROBABILITY, SENTIMENT
from tickerloom.sources.tables import create_local_dataframe


def panel(spark, num_tickers: int, num_days: int):
    """Generate panel data where the probability of an up label depends on sentiment, close price and ticker."""
    rng, rows = np.random.default_rng(5), []
    for ticker_index, bias in enumerate(rng.normal(0, 1, num_tickers)):
        for day in range(num_days):
            close = float(rng.integers(20))
            sentiment = rng.integers(-5, 6) / 5
            label = int(bias + sentiment + close / 20 + rng.normal() > 0.8)
            rows.append(
                (
                    f"T{ticker_index:04d}",
                    date(2026, 1, 1) + timedelta(days=day),
                    close,
                    sentiment,
                    label,
                )
            )
    return create_local_dataframe(
        spark,
        rows,
        f"ticker string, date date, close double, {SENTIMENT} double, {LABEL} int",
    )


def test_sparse_fit_matches_mllib_without_sampling(spark, monkeypatch):
    train = panel(spark, 13, 300)
    encoding = FeatureEncoding.fit(train)
    settings = ForestSettings(
        trees=2, max_depth=5, min_leaf_rows=30, inputs_per_split="all", bootstrap=False
    )
    dense = fit_forest(train, encoding, settings)
    monkeypatch.setattr(forest_fit, "MAX_DENSE_TICKERS", 0)
    sparse = fit_forest(train, encoding, settings)
    assert_same_rows(
        sparse.select("root_id", "feature", "threshold"),
        dense.select("root_id", "feature", "threshold"),
    )
    assert {"close", "avg_s", "ticke"} == {
        name[:5] for (name,) in to_sorted_tuples(sparse, "feature") if name
    }
    actual, expected = (
        to_sorted_tuples(Forest.of(nodes).score(train), *KEY_COLUMNS, PROBABILITY)
        for nodes in (sparse, dense)
    )
    # The class weights passed to MLlib are rounded to 14 bits.
    np.testing.assert_allclose(
        [row[-1] for row in actual], [row[-1] for row in expected], atol=2**-14
    )


def test_high_cardinality_fit_is_deterministic_and_avoids_dense_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(
        forest_fit,
        "training_vectors",
        lambda *_: pytest.fail("Every row got a cell for every ticker"),
    )
    train = panel(spark, 400, 10)
    settings = ForestSettings(trees=40, max_depth=2)
    encoding = FeatureEncoding.fit(train)
    nodes = fit_forest(train, encoding, settings)
    assert to_sorted_tuples(
        fit_forest(train.repartition(5), encoding, settings)
    ) == to_sorted_tuples(nodes)
    assert to_sorted_tuples(
        fit_forest(train, encoding, replace(settings, seed=12))
    ) != to_sorted_tuples(nodes)
    root_probs = [
        prob
        for (prob,) in to_sorted_tuples(nodes.where("node_id = root_id"), "share_up")
    ]
    assert len(root_probs) == 40 and np.mean(root_probs) == pytest.approx(
        0.5, abs=0.005
    )
    assert np.std(root_probs) == pytest.approx(0.5 / 4000**0.5, rel=0.4)


def test_row_size_is_independent_of_ticker_count(spark, monkeypatch):
    monkeypatch.setattr(sparse_fit, "ROWS_PER_BLOCK", 500)
    train = panel(spark, 1000, 6)
    encoding = FeatureEncoding.fit(train)
    blocks = to_records(
        sparse_fit.build_training_blocks(
            train, encoding, sparse_fit.block_layout(train, encoding, 32, 1)
        )
    )
    assert len(blocks) == 12 and max(len(block["labels"]) for block in blocks) == 504
    assert sum(len(block["cells"]) for block in blocks) == 6000 * 2


@pytest.mark.parametrize(
    ("choice", "count"),
    [("sqrt", 32), ("all", 1000), ("log2", 10), ("7", 7), ("0.25", 250)],
)
def test_feature_subset_size_matches_mllib(choice, count):
    assert (
        sparse_fit.feature_subset_size(ForestSettings(inputs_per_split=choice), 1000)
        == count
    )


@pytest.mark.parametrize(
    ("column", "value", "error"),
    [("close", "NULL", "gap in close"), (LABEL, "2", "0 or 1")],
)
def test_rejects_null_features_and_non_binary_labels(spark, column, value, error):
    train = panel(spark, 200, 2)
    other_columns = [name for name in train.columns if name != column]
    invalid_df = train.selectExpr(
        *other_columns, f"if(ticker = 'T0007', {value}, {column}) AS {column}"
    )
    with pytest.raises(PySparkException, match=error):
        fit_forest(invalid_df, FeatureEncoding.fit(invalid_df), ForestSettings(trees=1))


@pytest.mark.usefixtures("shuffle_joins")
@pytest.mark.parametrize("max_bins", [32, 300])
def test_rows_are_binned_before_any_shuffle(spark, plan, max_bins):
    train = panel(spark, 200, 3).withColumn(
        "close", expr("close + pmod(xxhash64(ticker, date), 100) / 100")
    )
    encoding = FeatureEncoding.fit(train)
    layout = sparse_fit.block_layout(train, encoding, max_bins, 1)
    blocks = sparse_fit.build_training_blocks(train, encoding, layout)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan(blocks, "formatted")
    )
    assert shuffle_inputs and not any(
        name in columns for columns in shuffle_inputs for name in encoding.features
    )

    train_pdf = encoding.with_ticker_index(train).orderBy(KEY_COLUMNS).toPandas()
    for block in to_records(blocks):
        block_pdf = train_pdf[train_pdf.ticker_index % layout.blocks == block["block"]]
        cells = [
            2 * np.searchsorted(edges, block_pdf[name]) + block_pdf[LABEL]
            for name, edges in layout.edges.items()
        ]
        assert block["cells"] == np.array(cells, layout.cell_type).tobytes()


def test_class_counts_skip_out_of_bag_rows_and_match_totals(spark, monkeypatch):
    train = panel(spark, 200, 10)
    seed = (11, 0, 1)
    weights = []
    original_bincount = np.bincount
    encoding = FeatureEncoding.fit(train)
    layout = sparse_fit.block_layout(train, encoding, 32, 1)
    blocks = (
        sparse_fit.build_training_blocks(train, encoding, layout).toArrow().to_batches()
    )

    def spy_bincount(cells, sample_weights, min_length):
        weights.extend(sample_weights.tolist())
        return original_bincount(cells, sample_weights, min_length)

    def sum_by_class(batches):
        return np.sum(
            [
                (row["down"], row["up"])
                for batch in batches
                for row in batch.to_pylist()
            ],
            axis=0,
        ).tolist()

    totals = sum_by_class(layout.class_totals(blocks, [seed]))
    monkeypatch.setattr(np, "bincount", spy_bincount)
    assert (
        sum_by_class(
            layout.class_counts(
                blocks, [(0, seed, [], np.array([[0, *totals]]), np.array([[0]]))]
            )
        )
        == totals
    )
    assert min(weights) == 1 and sum(weights) == sum(totals)


def test_fit_forests_reuses_levels_across_depths_and_matches_separate_fits(
    spark, monkeypatch
):
    train = panel(spark, 120, 20)
    split_calls = []
    original_best_splits = sparse_fit._best_splits

    def spy_best_splits(counts, weights, min_leaf_rows):
        split_calls.append(min_leaf_rows)
        return original_best_splits(counts, weights, min_leaf_rows)

    monkeypatch.setattr(sparse_fit, "_best_splits", spy_best_splits)
    encoding = FeatureEncoding.fit(train)
    grid = [(3, 4), (1, 32), (2, 4)]
    candidates = [
        ForestSettings(trees=10, max_depth=depth, min_leaf_rows=leaf_rows)
        for depth, leaf_rows in grid
    ]
    forests = forest_fit.fit_forests(train, encoding, candidates)
    assert sorted(split_calls) == [4, 4, 4, 32]
    for nodes, settings in zip(forests, candidates, strict=True):
        assert to_sorted_tuples(nodes) == to_sorted_tuples(
            fit_forest(train, encoding, settings)
        )
