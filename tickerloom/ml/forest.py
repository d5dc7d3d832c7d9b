"""Scoring with a forest that is stored as a table of nodes.

Each node whose ``node_id`` equals its ``root_id`` is the root of a tree. Traversal follows ``left_id`` if the input
named by ``feature`` is at most ``threshold``, and ``right_id`` otherwise. It stops at the step limit, or where a
feature, a threshold or the selected child is missing. The probability of an up move is the mean ``share_up`` of the
terminal nodes.

The input ``ticker_X`` is 1 for rows with ticker X. Missing inputs default to 0.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id

from tickerloom.ml.encoding import INDICATOR_PREFIX
from tickerloom.ml.kernels import forest_probabilities
from tickerloom.operators.panel import get_present_columns, require_columns
from tickerloom.schemas import FEATURES, PREDICTED, PROBABILITY
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import create_local_dataframe

MAX_STEPS = 8
NODE_COLUMNS = [
    "node_id",
    "root_id",
    "feature",
    "threshold",
    "left_id",
    "right_id",
    "share_up",
]

# Forests with up to this many nodes (about 10 MB) are broadcast whole; larger ones are broadcast in batches.
MAX_BROADCAST_NODES = 500_000


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the probability of an up move and the corresponding predicted class."""
    return df.withColumn(PROBABILITY, probability).withColumn(
        PREDICTED, expr(f"int({PROBABILITY} > 0.5D)")
    )


class Forest(ABC):
    """A loaded forest. Only the columns listed in ``features`` are read as numeric inputs."""

    def __init__(self, features: Sequence[str], max_steps: int):
        self.features = list(features)
        self.max_steps = max_steps

    @staticmethod
    def of(
        nodes: DataFrame,
        features: Sequence[str] = FEATURES,
        max_steps: int = MAX_STEPS,
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
    ) -> Forest:
        """Create a scorer based on the size of the node table. Raise ``ValueError`` if it contains no trees."""
        require_columns(nodes, NODE_COLUMNS, "The model")
        nodes = nodes.select(NODE_COLUMNS).withColumn(
            "feature", expr("if(threshold IS NULL OR isnan(threshold), NULL, feature)")
        )
        head = nodes.limit(max_broadcast_nodes + 1).toArrow()
        if head.num_rows > max_broadcast_nodes:
            return BatchedForest(nodes, features, max_steps, max_broadcast_nodes)
        return BroadcastForest(
            nodes.sparkSession, head.to_pylist(), features, max_steps
        )

    def score(self, df: DataFrame, ticker_column: str = "ticker") -> DataFrame:
        """Add the predicted probability and class to each row."""
        scored = self.probabilities(df, {}, ticker_column)
        return with_prediction(scored, expr("probabilities[0]")).drop("probabilities")

    @abstractmethod
    def probabilities(
        self, df: DataFrame, replacements: Mapping[str, float], ticker_column: str
    ) -> DataFrame:
        """Add ``probabilities``: the baseline prediction, then one for each replacement applied individually."""


def _require_trees(count: int) -> None:
    if not count:
        raise ValueError("The model has no trees")


def _build_nested_tree(root: dict, nodes: Mapping[int, dict], max_steps: int) -> tuple:
    """Convert a tree to the nested tuples that tasks evaluate, with a leaf wherever traversal can stop."""
    leaf_values, used_inputs = [], set()

    def visit(node: dict, remaining_steps: int) -> tuple | int:
        if not remaining_steps or node["feature"] is None:
            leaf_values.append(node["share_up"])
            return len(leaf_values) - 1
        used_inputs.add(node["feature"])
        left, right = (
            (
                visit(nodes[child_id], remaining_steps - 1)
                if child_id in nodes
                else visit(node, 0)
            )
            for child_id in (node["left_id"], node["right_id"])
        )
        return node["feature"], node["threshold"], left, right

    return visit(root, max_steps), np.array(leaf_values), used_inputs


class BroadcastForest(Forest):
    """Broadcasts the trees and scores each Arrow batch without a shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        nodes: list[dict],
        features: Sequence[str],
        max_steps: int,
    ):
        super().__init__(features, max_steps)
        by_id = {node["node_id"]: node for node in nodes}
        trees = [
            _build_nested_tree(node, by_id, max_steps)
            for node_id, node in sorted(by_id.items())
            if node_id == node["root_id"]
        ]
        _require_trees(len(trees))
        self._trees = spark.sparkContext.broadcast(trees)
        self._used_inputs = set().union(*(used_inputs for _, _, used_inputs in trees))

    def probabilities(
        self, df: DataFrame, replacements: Mapping[str, float], ticker_column: str
    ) -> DataFrame:
        trees = self._trees
        used_inputs = self._used_inputs
        feature_names = get_present_columns(df, self.features)
        replacement_values = {
            name: float(value) for name, value in replacements.items()
        }

        @arrow_udf("array<double>")
        def predict_batch(tickers: pa.Array, *columns: pa.Array) -> pa.Array:
            inputs = {
                name: column.fill_null(0).to_numpy()
                for name, column in zip(feature_names, columns, strict=True)
            }
            encoded = tickers.dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy()
            for code, ticker in enumerate(encoded.dictionary.to_pylist()):
                if INDICATOR_PREFIX + ticker in used_inputs:
                    inputs[INDICATOR_PREFIX + ticker] = codes == code
            probs = forest_probabilities(
                trees.value, inputs, len(tickers), replacement_values
            )
            return pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, len(probs)), probs.T.ravel()
            )

        feature_cols = [expr(f"double(`{name}`)") for name in feature_names]
        return df.withColumn(
            "probabilities", predict_batch(ticker_column, *feature_cols)
        )


class BatchedForest(Forest):
    """Scores with batches of whole trees sequentially, so that only one batch is in memory at a time.

    A batch exceeds the node limit by less than one tree, plus any child nodes that have a different ``root_id``.
    The input rows are materialized once, and each batch materializes only its partial sums of the probabilities.
    """

    def __init__(
        self,
        nodes: DataFrame,
        features: Sequence[str],
        max_steps: int,
        nodes_per_batch: int,
    ):
        super().__init__(features, max_steps)
        tree_sizes = nodes.groupBy("root_id").agg(
            expr("count(*) AS size"), expr("any(node_id = root_id) AS rooted")
        )
        # This unpartitioned window has only one row per tree.
        batch_expr = (
            f"(sum(size) OVER (ORDER BY root_id) - size) DIV {nodes_per_batch} AS batch"
        )
        batches = tree_sizes.filter("rooted").selectExpr("root_id", batch_expr)
        self._nodes = materialize(nodes.join(batches, "root_id", "left"), "nodes")
        self._tree_counts = dict(
            self._nodes.filter("node_id = root_id").groupBy("batch").count().collect()
        )
        _require_trees(len(self._tree_counts))

    def probabilities(
        self, df: DataFrame, replacements: Mapping[str, float], ticker_column: str
    ) -> DataFrame:
        # Materialize so that every batch sees the same row ids even if a task is retried.
        indexed = materialize(
            df.withColumn("_row", monotonically_increasing_id()), "unscored"
        )
        partial_sums = []
        for batch, num_trees in sorted(self._tree_counts.items()):
            batch_forest = BroadcastForest(
                df.sparkSession, self._reachable(batch), self.features, self.max_steps
            )
            sums_expr = f"struct({batch}L AS batch, transform(probabilities, mean -> mean * {num_trees}) AS sums) AS share"
            scored = batch_forest.probabilities(indexed, replacements, ticker_column)
            partial_sums.append(
                materialize(scored.selectExpr("_row", sums_expr), "tree-sums")
            )
        # Sum in batch order so that floating-point rounding does not depend on task order.
        means_expr = f"""
            aggregate(sort_array(collect_list(share)), array_repeat(0D, {1 + len(replacements)}),
                      (totals, next) -> zip_with(totals, next.sums, (total, more) -> total + more),
                      totals -> transform(totals, total -> total / {sum(self._tree_counts.values())}))"""
        row_probs = (
            reduce(DataFrame.union, partial_sums)
            .groupBy("_row")
            .agg(expr(means_expr).alias("probabilities"))
        )
        return indexed.join(row_probs, "_row").drop("_row")

    def _reachable(self, batch: int) -> list[dict]:
        """Collect a batch's nodes, plus reachable nodes outside the batch, which are never treated as roots."""
        nodes = {
            node["node_id"]: node
            for node in self._nodes.filter(col("batch") == batch).toArrow().to_pylist()
        }
        frontier = list(nodes.values())
        for _ in range(self.max_steps):
            missing_ids = {
                node[side] for node in frontier for side in ("left_id", "right_id")
            } - {None, *nodes}
            if not missing_ids:
                break
            ids_df = create_local_dataframe(
                self._nodes.sparkSession, zip(missing_ids), "node_id bigint"
            )
            frontier = (
                self._nodes.join(ids_df, "node_id", "left_semi").toArrow().to_pylist()
            )
            nodes |= {node["node_id"]: {**node, "root_id": None} for node in frontier}
        return list(nodes.values())
