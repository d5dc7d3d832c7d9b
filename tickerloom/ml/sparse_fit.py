"""Sparse random forest training for many tickers, with cost proportional to rows rather than rows times tickers.

The algorithm follows MLlib: binned features, a Poisson bootstrap, feature subsampling at every node, and splits
chosen by weighted Gini gain. The difference is that a ticker indicator is counted only over that ticker's rows.

All trees are grown together, one level per Spark job: tasks count classes by node, feature and bin, then a shuffle
aggregates the counts and selects each node's split. A ticker never spans blocks and has at most one row per
calendar day.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil, log2, sqrt
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tickerloom.ml.encoding import FeatureEncoding
from tickerloom.ml.sparse_kernels import (
    BINNED_SCHEMA,
    BLOCK_SCHEMA,
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    BlockLayout,
)
from tickerloom.parallel import run_concurrently
from tickerloom.schemas import KEY_COLUMNS, LABEL
from tickerloom.sources.scratch import cached
from tickerloom.sources.tables import create_local_dataframe

if TYPE_CHECKING:
    from tickerloom.ml.forest_fit import ForestSettings

# A block uses one byte per row per feature, so a task holds about 20 MB.
ROWS_PER_BLOCK = 100_000
_BLOCKS_PER_TASK = 8
_MIN_BLOCKS = 4

# As in MLlib, bin edges are quantiles of a sample of about this many rows. The trees are trained on all rows.
_BIN_SAMPLE_ROWS = 10_000

_NODE_SCHEMA = "node_id bigint, root_id bigint, position int, threshold double, left_id bigint, right_id bigint, share_up double"


def feature_subset_size(settings: ForestSettings, inputs: int) -> int:
    """Resolve an MLlib feature subset strategy (a name, count or fraction) to the number of features per node."""
    sizes = {
        "all": inputs,
        "sqrt": sqrt(inputs),
        "log2": max(1, log2(inputs)),
        "onethird": inputs / 3,
    }
    sizes["auto"] = sizes["sqrt" if settings.trees > 1 else "all"]
    strategy = settings.inputs_per_split.lower()
    size = ceil(
        sizes.get(strategy)
        or (
            min(int(strategy), inputs)
            if strategy.isdigit()
            else float(strategy) * inputs
        )
    )
    if not 0 < size <= inputs:
        raise ValueError(f"A split cannot try {strategy} of the inputs")
    return size


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, or those nearest evenly spaced quantiles if too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    upper_idx = np.searchsorted(
        counts.cumsum() - counts / 2, np.arange(1, max_bins) * len(values) / max_bins
    )
    return np.unique(midpoints[upper_idx.clip(1, len(midpoints)) - 1])


def block_layout(
    train: DataFrame, encoding: FeatureEncoding, max_bins: int, seed: int
) -> BlockLayout:
    """Compute the bin edges and block count. They depend on the data and the seed, never on the cluster."""
    sample_df = train.filter(
        pmod(xxhash64(*KEY_COLUMNS, lit(seed)), lit(encoding.train_rows))
        < _BIN_SAMPLE_ROWS
    )
    values = sample_df.selectExpr(
        LABEL, *(f"double(`{name}`) AS `{name}`" for name in encoding.features)
    ).toArrow()
    edges = {
        name: _compute_bin_edges(values[name].to_numpy(), max_bins)
        for name in encoding.features
    }
    return BlockLayout(
        edges,
        encoding.ticker_count,
        max(_MIN_BLOCKS, ceil(encoding.train_rows / ROWS_PER_BLOCK)),
    )


def build_training_blocks(
    train: DataFrame, encoding: FeatureEncoding, layout: BlockLayout
) -> DataFrame:
    """Bin the training data and pack it into one row per block. Missing values and non-binary labels raise an error.

    Binning happens map-side, so the shuffles move one byte per feature instead of the raw value.
    """
    features = [
        f"coalesce(nanvl(double(`{name}`), NULL), raise_error('The train set has a gap in {name}')) AS `{name}`"
        for name in encoding.features
    ]
    label = f"if({LABEL} IN (0, 1), int({LABEL}), raise_error('{LABEL} must be 0 or 1 on every row')) AS label"
    schema = f"{train.select(KEY_COLUMNS).schema.toDDL()}, {BINNED_SCHEMA}"
    binned_df = train.selectExpr(*KEY_COLUMNS, *features, label).mapInArrow(
        lambda batches: layout.binned(batches), schema
    )
    indexed_df = encoding.with_ticker_index(binned_df).drop("ticker")
    n_cores = train.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        layout.blocks, n_cores * ceil(layout.blocks / _BLOCKS_PER_TASK / n_cores)
    )
    return (
        indexed_df.withColumn("block", col("ticker_index") % layout.blocks)
        .repartitionById(layout.blocks, "block")
        .groupBy("block")
        .applyInArrow(lambda block: layout.pack(block), BLOCK_SCHEMA)
        .repartitionById(n_partitions, "block")
    )


@dataclass
class _Node:
    """A tree node with its per-class sample counts. It is a leaf until it is split."""

    number: int
    down: int
    up: int
    position: int | None = None
    threshold: float | None = None
    left: int | None = None


class _Tree:
    """A tree under construction. ``open`` maps row slots to the nodes that may be split at the next level."""

    def __init__(self, tree_id: int, settings: ForestSettings):
        self.number, self.settings = tree_id, settings
        seed = settings.seed % (1 << 64)
        self.bootstrap_seed = (seed, tree_id, 1) if settings.bootstrap else None
        self._generator = np.random.default_rng((seed, tree_id, 2))
        self.nodes: list[_Node] = []
        self.splits: list[tuple[int, int, int]] = []
        self.open: dict[int, _Node] = {}
        self._asked: dict[int, _Node] = {}

    def add(self, slot: int, down: int, up: int) -> None:
        """Add a node, marking it open if it has both classes and enough samples for two leaves."""
        self.nodes.append(_Node(len(self.nodes), down, up))
        if down and up and down + up >= 2 * self.settings.min_leaf_rows:
            self.open[slot] = self.nodes[-1]

    def next_level(self, inputs: int) -> tuple:
        """Sample candidate features for each open node and return the tree state to broadcast to tasks."""
        self._asked, self.open, size = (
            self.open,
            {},
            feature_subset_size(self.settings, inputs),
        )
        nodes = np.array(
            [(slot, node.down, node.up) for slot, node in self._asked.items()]
        )
        candidates = np.array(
            [
                self._generator.choice(inputs, size, replace=False, shuffle=False)
                for _ in nodes
            ],
            np.int32,
        )
        return self.number, self.bootstrap_seed, list(self.splits), nodes, candidates

    def split(
        self,
        edges: Sequence[np.ndarray],
        slot: int,
        position: int,
        last_bin: int,
        down: int,
        up: int,
    ) -> None:
        """Split a node, given the class counts in a feature's bins up to ``last_bin``, or where an indicator is 1."""
        node = self._asked[slot]
        is_numeric = position < len(edges)
        node.position, node.left = position, len(self.nodes)
        node.threshold = float(edges[position][last_bin]) if is_numeric else 0.5
        self.splits.append((slot, position, last_bin))
        split_counts = (down, up)
        remaining_counts = (node.down - down, node.up - up)
        self.add(slot, *(split_counts if is_numeric else remaining_counts))
        self.add(len(self.splits), *(remaining_counts if is_numeric else split_counts))

    def rows(self, weights: Sequence[float], node_idx: int = 0) -> list[tuple]:
        """Flatten a subtree into node table rows. As in MLlib, sibling leaves predicting the same class are merged."""
        root_id = self.number << 32
        node = self.nodes[node_idx]
        down = weights[0] * node.down
        up = weights[1] * node.up
        share_up = up / (down + up) if down + up else 0.5
        if node.left is not None:
            descendants = self.rows(weights, node.left) + self.rows(
                weights, node.left + 1
            )
            if len({share > 0.5 for *_, share in descendants}) > 1:
                left = root_id + node.left
                return [
                    (
                        root_id + node_idx,
                        root_id,
                        node.position,
                        node.threshold,
                        left,
                        left + 1,
                        share_up,
                    ),
                    *descendants,
                ]
        return [(root_id + node_idx, root_id, None, None, None, None, share_up)]


def _best_splits(
    counts: DataFrame, weights: Sequence[float], min_leaf_rows: int
) -> DataFrame:
    """Select each node's best split with positive gain, breaking ties by lowest feature position, then lowest bin."""
    node_keys = ["tree", "slot"]
    class_columns = ["down", "up"]
    cumulative_window = (
        "PARTITION BY tree, slot, position ORDER BY bin ROWS UNBOUNDED PRECEDING"
    )
    split_weight = f"{weights[0]}D * down + {weights[1]}D * up"
    remaining_weight = (
        f"{weights[0]}D * (node_down - down) + {weights[1]}D * (node_up - up)"
    )
    # Binary Gini gain, up to a factor that is constant across a node's splits.
    gain = f"try_divide(pow(double(down) * node_up - double(up) * node_down, 2), ({split_weight}) * ({remaining_weight}))"
    return (
        counts.repartition(*node_keys)
        .groupBy(*node_keys, "node_down", "node_up", "position", "bin")
        .agg(*(F.sum(name).alias(name) for name in class_columns))
        .withColumns(
            {
                name: expr(f"sum({name}) OVER ({cumulative_window})")
                for name in class_columns
            }
        )
        .withColumn("gain", expr(gain))
        .filter(
            f"gain > 0 AND least(down + up, node_down + node_up - down - up) >= {min_leaf_rows}"
        )
        .groupBy(node_keys)
        .agg(expr("min(struct(-gain, position, bin, down, up)) AS best"))
        .select(*node_keys, "best.position", "best.bin", "best.down", "best.up")
    )


def _bigint_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _grow_forests(
    blocks: DataFrame,
    layout: BlockLayout,
    encoding: FeatureEncoding,
    settings: ForestSettings,
    depths: set[int],
) -> dict[ForestSettings, DataFrame]:
    """Return a forest for each depth. Sampling is independent of depth, so deeper forests extend shallower ones."""
    spark = blocks.sparkSession
    edges = list(layout.edges.values())
    weights = encoding.class_weights()
    trees = [_Tree(tree_id, settings) for tree_id in range(settings.trees)]
    seeds = [tree.bootstrap_seed for tree in trees]
    totals = blocks.mapInArrow(
        lambda batches: layout.class_totals(batches, seeds),
        _bigint_schema(TOTAL_COLUMNS),
    )
    for tree_id, down, up in totals.groupBy("tree").sum("down", "up").collect():
        trees[tree_id].add(0, down, up)

    def split_level(active_trees: list[_Tree]) -> None:
        level = spark.sparkContext.broadcast(
            [tree.next_level(encoding.feature_count) for tree in active_trees]
        )
        counts = blocks.mapInArrow(
            lambda batches: layout.class_counts(batches, level.value),
            _bigint_schema(COUNT_COLUMNS),
        )
        best_splits = _best_splits(counts, weights, settings.min_leaf_rows).toArrow()
        level.unpersist()
        for tree_id, *split in sorted(
            zip(*best_splits.to_pydict().values(), strict=True)
        ):
            trees[tree_id].split(edges, *split)

    forests = {}
    for previous_depth, depth in pairwise([0, *sorted(depths)]):
        for _ in range(previous_depth, depth):
            if active_trees := [tree for tree in trees if tree.open]:
                split_level(active_trees)
        nodes = [row for tree in trees for row in tree.rows(weights)]
        forests[replace(settings, max_depth=depth)] = create_local_dataframe(
            spark, nodes, _NODE_SCHEMA
        )
    return forests


def fit_sparse(
    train: DataFrame, encoding: FeatureEncoding, choices: Sequence[ForestSettings]
) -> list[DataFrame]:
    """Fit one forest per entry in ``choices`` and return the node tables. ``position`` is the split feature's index."""
    forests = {}
    for binning in dict.fromkeys(
        (settings.max_bins, settings.seed) for settings in choices
    ):
        depths = defaultdict(set)
        for settings in choices:
            if (settings.max_bins, settings.seed) == binning:
                depths[replace(settings, max_depth=0)].add(settings.max_depth)
        layout = block_layout(train, encoding, *binning)
        with cached(build_training_blocks(train, encoding, layout)) as blocks:
            # Materialize the cache first so that concurrent fits do not each rebuild the blocks.
            blocks.count()
            fit_jobs = [
                partial(_grow_forests, blocks, layout, encoding, *fit_args)
                for fit_args in depths.items()
            ]
            for fitted_forests in run_concurrently(train.sparkSession, fit_jobs, 2):
                forests |= fitted_forests
    return [forests[settings] for settings in choices]
