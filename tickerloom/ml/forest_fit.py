"""Fitting the random forest and exporting it as the node table that all scoring jobs use.

Every tree may split on any input, regardless of ticker cardinality. Trees are independent, so MLlib fits the
forest in a fixed number of groups, all from the same assembled rows, and their node tables are unioned.

MLlib bins every input of every row, sparse or not, so it needs four bytes per row per ticker. For larger numbers
of tickers, :mod:`tickerloom.ml.sparse_fit` applies the same algorithm and settings without that memory cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from math import ceil

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from tickerloom.ml.encoding import FeatureEncoding
from tickerloom.ml.forest import NODE_COLUMNS
from tickerloom.ml.sparse_fit import fit_sparse
from tickerloom.parallel import run_concurrently
from tickerloom.schemas import KEY_COLUMNS, LABEL
from tickerloom.settings import SEED
from tickerloom.sources.scratch import cached, materialize, create_scratch_folder

# With up to this many tickers, a row binned by MLlib takes at most about 500 bytes.
MAX_DENSE_TICKERS = 100

# Limits a task's binned rows to about 130 MB.
CELLS_PER_TASK = 32_000_000
_MIN_TASKS = 2
_TREES_PER_GROUP = 75
_WEIGHT_STEPS = 1 << 14

# The subset of MLlib's saved tree schema needed to build a node table.
_MLLIB_NODE_SCHEMA = """
    treeID int,
    nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
                    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Balanced class weights are always applied."""

    trees: int = 300
    max_depth: int = 8
    min_leaf_rows: int = 4
    inputs_per_split: str = "sqrt"
    bootstrap: bool = True
    seed: int = SEED
    max_bins: int = 32


def tree_groups(settings: ForestSettings) -> list[range]:
    """Return the tree indices of each separately fitted group. The grouping does not depend on the data."""
    num_groups = ceil(settings.trees / _TREES_PER_GROUP)
    return [range(group, settings.trees, num_groups) for group in range(num_groups)]


def _num_tasks(encoding: FeatureEncoding) -> int:
    return max(
        _MIN_TASKS, ceil(encoding.train_rows * encoding.feature_count / CELLS_PER_TASK)
    )


def _as_nominal(column: Column, name: str, num_values: int) -> Column:
    """Mark a column as nominal with categories 0 to ``num_values - 1``, so MLlib skips a pass to infer them."""
    return column.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": num_values}}
    )


def assemble_vectors(rows: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Add the sparse ``features``, the ``label`` and the class ``weight`` to training rows with a ``ticker_index``."""
    # Quantize the weights so their sums are exact and task completion order cannot affect near-tied splits.
    weight = (rint(encoding.class_weight() * _WEIGHT_STEPS) / _WEIGHT_STEPS).alias(
        "weight"
    )
    # OneHotEncoder drops the last category, so add an extra one that no ticker uses.
    ticker_category = _as_nominal(
        col("ticker_index"), "slot", encoding.ticker_count + 1
    )
    rows = rows.select(
        "*", ticker_category, weight, _as_nominal(col(LABEL), "label", 2)
    )
    rows = (
        OneHotEncoder(inputCol="slot", outputCol="indicators").fit(rows).transform(rows)
    )
    return VectorAssembler(
        inputCols=[*encoding.features, "indicators"], outputCol="features"
    ).transform(rows)


def training_vectors(train: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Build MLlib's training input. Fixed partitioning and order make seeded sampling reproducible on any cluster."""
    indexed = encoding.with_ticker_index(
        train.select(*KEY_COLUMNS, *encoding.features, LABEL)
    )
    partitioned = indexed.repartition(
        _num_tasks(encoding), *KEY_COLUMNS
    ).sortWithinPartitions(KEY_COLUMNS)
    return assemble_vectors(partitioned, encoding).select("features", "label", "weight")


def fit_group(
    vectors: DataFrame, group: range, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit one group of trees."""
    classifier = RandomForestClassifier(
        numTrees=len(group),
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=settings.inputs_per_split,
        bootstrap=settings.bootstrap,
        # MLlib adds the partition index to the seed, so space the groups' seeds far apart to avoid collisions.
        seed=settings.seed + (group.start << 32),
        maxBins=settings.max_bins,
        weightCol="weight",
    )
    return classifier.fit(vectors)


def export_nodes(
    spark: SparkSession, model: RandomForestClassificationModel, group: range
) -> DataFrame:
    """Export a group's trees as a node table by saving the MLlib model and reading its Parquet files."""
    model_path = f"{create_scratch_folder(spark, 'trees')}/model"
    model.save(model_path)
    # MLlib splits an indicator by listing the categories that go left, whereas a threshold always sends 0 left.
    swap_children = "split.numCategories > 0 AND array_contains(split.leftCategoriesOrThreshold, 1D)"
    return (
        spark.read.schema(_MLLIB_NODE_SCHEMA)
        .parquet(f"{model_path}/data")
        .selectExpr(
            f"shiftleft({group.start}L + treeID * {group.step}, 32) AS root_id",
            "nodeData.*",
        )
        .selectExpr(
            "root_id + id AS node_id",
            "root_id",
            "split.featureIndex AS position",
            "if(split.numCategories > 0, 0.5D, get(split.leftCategoriesOrThreshold, 0)) AS threshold",
            f"root_id + nullif(if({swap_children}, rightChild, leftChild), -1) AS left_id",
            f"root_id + nullif(if({swap_children}, leftChild, rightChild), -1) AS right_id",
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5D) AS share_up",
        )
    )


def resolve_feature_names(nodes: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Replace the input ``position`` of exported nodes with the input's name."""
    feature_names = encoding.input_names().withColumnRenamed("name", "feature")
    return nodes.join(feature_names, "position", "left").select(NODE_COLUMNS)


def _fit_dense(
    train: DataFrame, encoding: FeatureEncoding, choices: Sequence[ForestSettings]
) -> list[DataFrame]:
    spark = train.sparkSession

    def fit_and_export(group: range, settings: ForestSettings) -> DataFrame:
        return export_nodes(spark, fit_group(vectors, group, settings), group)

    with cached(training_vectors(train, encoding)) as vectors:
        # Fit enough groups concurrently to use the cores that a single fit would leave idle.
        concurrency = ceil(spark.sparkContext.defaultParallelism / _num_tasks(encoding))
        fit_jobs = [
            partial(fit_and_export, group, settings)
            for settings in choices
            for group in tree_groups(settings)
        ]
        node_tables = iter(run_concurrently(spark, fit_jobs, concurrency))
    return [
        reduce(DataFrame.unionByName, islice(node_tables, len(tree_groups(settings))))
        for settings in choices
    ]


def fit_forests(
    train: DataFrame, encoding: FeatureEncoding, choices: Sequence[ForestSettings]
) -> list[DataFrame]:
    """Fit one forest per entry in ``choices`` on training rows with no missing values, and return the node tables."""
    if not encoding.train_rows:
        raise ValueError("The train set is empty")
    fit = _fit_dense if encoding.ticker_count <= MAX_DENSE_TICKERS else fit_sparse
    return [
        materialize(resolve_feature_names(nodes, encoding), "forest")
        for nodes in fit(train, encoding, choices)
    ]


def fit_forest(
    train: DataFrame, encoding: FeatureEncoding, settings: ForestSettings
) -> DataFrame:
    """Fit the forest on training rows with no missing values and return its node table."""
    return fit_forests(train, encoding, [settings])[0]
