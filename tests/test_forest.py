"""Tests for forest scoring from a node table, compared with a reference tree traversal."""

from math import isnan
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    march_date,
    to_records,
    run_sql,
    to_sorted_tuples,
    write_inputs,
)
from tickerloom.ml.artifacts import load_forest, new_model
from tickerloom.ml.forest import BroadcastForest, Forest, BatchedForest
from tickerloom.plans.features import export_features, store_features
from tickerloom.plans.prediction import Predictor, predict
from tickerloom.queries.features_sql import FEATURE_MEDIANS, FEATURE_TABLE
from tickerloom.queries.monitoring import forest_reliance
from tickerloom.schemas import FEATURES, INPUT_SCHEMAS, LABEL, PREDICTED, PROBABILITY
from tickerloom.sources.tables import create_local_dataframe


def reference_probability(nodes: dict[int, dict], row: dict) -> float:
    feature_values = {
        **{name: row[name] for name in FEATURES},
        f"ticker_{row['ticker']}": 1,
    }

    def traverse_tree(node: dict) -> dict:
        for _ in range(8):
            if (
                node["feature"] is None
                or node["threshold"] is None
                or isnan(node["threshold"])
            ):
                break
            child_key = (
                "left_id"
                if feature_values.get(node["feature"], 0) <= node["threshold"]
                else "right_id"
            )
            node = nodes.get(node[child_key], node)
        return node

    return fmean(
        traverse_tree(node)["share_up"]
        for node_id, node in nodes.items()
        if node_id == node["root_id"]
    )


@pytest.fixture(scope="module")
def few_nodes(data_dir):
    """Return the nodes of the edge-case trees and the first few deployed trees, keyed by node ID."""
    nodes = pq.read_table(f"{data_dir}/forest_nodes.parquet").to_pylist()
    return {node["node_id"]: node for node in nodes if node["root_id"] < 150}


def make_node_table(spark, rows):
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS["forest_nodes"])


@pytest.mark.parametrize(
    ("limit", "kind"), [(10_000, BroadcastForest), (10, BatchedForest)]
)
def test_both_scorers_match_reference_traversal(
    spark, features, few_nodes, limit, kind
):
    forest = Forest.of(
        make_node_table(spark, [node.values() for node in few_nodes.values()]),
        max_broadcast_nodes=limit,
    )
    assert isinstance(forest, kind)
    rows = to_records(forest.probabilities(features.rows, {"close": 4.5}, "ticker"))
    assert len(rows) == features.rows.count()
    for row in rows:
        assert row["probabilities"] == pytest.approx(
            [
                reference_probability(few_nodes, row),
                reference_probability(few_nodes, {**row, "close": 4.5}),
            ]
        )


def test_reliance_matches_brute_force_feature_ablation(
    spark, data_dir, few_nodes, tmp_path
):
    table_names = ["gold_history", "lexicon", "lexicon_modifiers"]
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
    input_dir = write_inputs(tmp_path, forest_nodes=list(few_nodes.values()), **tables)
    rows = [
        {**row, "original": reference_probability(few_nodes, row)}
        for row in run_sql(input_dir, FEATURE_TABLE)
    ]
    expected = []
    for median_row in run_sql(input_dir, FEATURE_MEDIANS):
        overrides = {median_row["feature"]: median_row["median_value"]}
        results = [
            (
                row["original"],
                reference_probability(few_nodes, {**row, **overrides}),
                row[LABEL],
            )
            for row in rows
        ]
        expected.append(
            {
                "feature": median_row["feature"],
                "mean_abs_change": fmean(abs(new - old) for old, new, _ in results),
                "n_flipped": sum((new > 0.5) != (old > 0.5) for old, new, _ in results),
                "accuracy_drop": fmean(
                    ((old > 0.5) == label) - ((new > 0.5) == label)
                    for old, new, label in results
                ),
            }
        )
    assert_same_rows(forest_reliance(spark, input_dir), expected)


@pytest.mark.parametrize("limit", [100, 1])
def test_resolves_child_nodes_regardless_of_root_id(spark, limit):
    nodes = [
        (1, 1, "close", 5.0, 20, None, 0.5),
        (2, 2, None, None, None, None, 0.8),
        (20, 2, "close", 5.0, 30, None, 0.6),
        (30, 99, None, None, None, None, 1.0),
    ]
    forest = Forest.of(make_node_table(spark, nodes), max_broadcast_nodes=limit)
    scored_df = forest.score(
        create_local_dataframe(spark, [("A", 1.0)], "ticker string, close double")
    )
    assert to_sorted_tuples(scored_df, PROBABILITY) == [(0.9,)]


def test_label_is_not_used_as_feature(spark):
    leaves = [(2, 1, None, None, None, None, 0.5), (3, 1, None, None, None, None, 1.0)]
    forest = Forest.of(make_node_table(spark, [(1, 1, LABEL, 0.5, 2, 3, 0.0), *leaves]))
    scored_df = forest.score(
        create_local_dataframe(spark, [("A", 1)], f"ticker string, {LABEL} int")
    )
    assert to_sorted_tuples(scored_df, PROBABILITY, PREDICTED) == [(0.5, 0)]


@pytest.mark.parametrize("limit", [10, 1])
def test_rejects_model_without_trees(spark, limit):
    orphan_nodes = [(node_id, 1, None, None, None, None, 0.5) for node_id in (2, 3)]
    with pytest.raises(ValueError, match="no trees"):
        Forest.of(make_node_table(spark, orphan_nodes), max_broadcast_nodes=limit)


def test_load_fails_if_model_is_missing_incomplete_or_lacks_input_names(spark, lake):
    with pytest.raises(ZeroDivisionError), new_model(
        spark, lake.model_path(), FEATURES, {}
    ):
        raise ZeroDivisionError
    for path in (lake.model_path(), f"{lake.root}/missing.parquet"):
        with pytest.raises(FileNotFoundError):
            load_forest(spark, path)
    with new_model(spark, lake.model_path(), FEATURES, {}):
        pass
    with pytest.raises(ValueError, match="input names"):
        load_forest(spark, lake.model_path())


def test_exported_and_stored_features_produce_same_predictions(
    inputs, lexicon, lake, tmp_path
):
    populated_lake = inputs.lake()
    export_path = str(tmp_path / "features")
    export_features(
        store_features(populated_lake, inputs.gold(), lexicon).data, export_path
    )
    job_args = (
        inputs.table("scoring_requests"),
        lexicon,
        march_date(13),
        inputs.forest_path(),
    )
    assert to_sorted_tuples(
        predict(lake, *job_args, features_path=export_path).answered.data
    ) == to_sorted_tuples(predict(populated_lake, *job_args).answered.data)


def test_scores_requests_using_available_stored_features(spark, lake, inputs, lexicon):
    schema = f"ticker string, date date, close double, volume double, {LABEL} int"
    lake.features.replace(
        create_local_dataframe(
            spark, [("ACME", march_date(10), 100.0, 10.0, 1)], schema
        )
    )
    with pytest.raises(ValueError, match="2026-02-09 to 2026-03-09"):
        Predictor.load(lake, lexicon, march_date(9), inputs.forest_path())

    predictor = Predictor.load(lake, lexicon, march_date(13), inputs.forest_path())
    response = predictor.answer(" acme", "Acme announces strong quarterly earnings ")
    assert list(response) == [
        "ticker",
        "source_date",
        "headline",
        "sentiment_score",
        PREDICTED,
        PROBABILITY,
    ]
    assert (response["ticker"], response["source_date"]) == ("ACME", march_date(10))
    with pytest.raises(ValueError, match="unknown_ticker"):
        predictor.answer("OTHER", "news")

    request_rows = [
        (1, "acme", "news"),
        (1, "acme", "news"),
        (2, " ", " "),
        (3, "OTHER", None),
        (4, "OTHER", "news"),
    ]
    requests_df = create_local_dataframe(
        spark, request_rows, "request_id bigint, ticker string, headline string"
    )
    assert (
        predict(
            lake, requests_df, lexicon, march_date(13), inputs.forest_path()
        ).answered.rows
        == 1
    )
    expected_rejections = [
        (2, "empty_ticker"),
        (3, "empty_headline"),
        (4, "unknown_ticker"),
    ]
    assert (
        to_sorted_tuples(lake.refused_requests.read(), "request_id", "status")
        == expected_rejections
    )
