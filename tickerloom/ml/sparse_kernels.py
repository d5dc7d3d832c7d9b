"""NumPy kernels for sparse forest training. They run inside Spark tasks, one block of training rows at a time."""

import sys
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BINNED_SCHEMA = "label int, cells binary"
BLOCK_SCHEMA = "block int, cells binary, labels binary, starts binary"
TOTAL_COLUMNS = ["tree", "down", "up"]
COUNT_COLUMNS = [
    "tree",
    "slot",
    "node_down",
    "node_up",
    "position",
    "bin",
    "down",
    "up",
]

# Inverse CDF lookup table that maps 16 random bits to a Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def _to_record_batch(chunks, columns):
    return pa.RecordBatch.from_arrays(list(np.hstack(chunks).astype(np.int64)), columns)


class BlockLayout:
    """Layout of the binned training data. Tickers are assigned to blocks round-robin, each as a contiguous row range.

    A cell encodes a feature's bin and the row's label as ``2 * bin + label``. Ticker indicators are not stored:
    each is implicitly 1 over its ticker's row range.
    """

    def __init__(self, edges, tickers, blocks):
        self.edges = edges
        self.tickers = tickers
        self.blocks = blocks
        self.bins = 1 + max(map(len, edges.values()), default=0)
        self.cell_type = np.min_scalar_type(2 * self.bins - 1)

    def binned(self, batches):
        """Yield batches with the key and label columns, and the features encoded as a binary ``cells`` column."""
        for batch in batches:
            labels = batch["label"].to_numpy()
            cells = [
                2 * np.searchsorted(edges, batch[name].to_numpy()) + labels
                for name, edges in self.edges.items()
            ]
            offsets = (
                np.arange(len(labels) + 1, dtype=np.int32)
                * len(cells)
                * self.cell_type.itemsize
            )
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(np.array(cells, self.cell_type).T.tobytes()),
            ]
            packed_cells = pa.Array.from_buffers(pa.binary(), len(labels), buffers)
            yield batch.select(["ticker", "date", "label"]).append_column(
                "cells", packed_cells
            )

    def pack(self, table):
        """Serialize a block's binned rows into a single row. The result is independent of input order."""
        table = table.sort_by(
            [(name, "ascending") for name in ("ticker_index", "date", "label", "cells")]
        )
        labels = table["label"].to_numpy().astype(np.uint8)
        ticker_idx = table["ticker_index"].to_numpy()
        cells = np.frombuffer(
            b"".join(table["cells"].to_numpy()), self.cell_type
        ).reshape(len(labels), len(self.edges))
        starts = np.searchsorted(
            ticker_idx // self.blocks, np.arange(self.tickers // self.blocks + 2)
        )
        arrays = {"cells": cells.T, "labels": labels, "starts": starts.astype(np.int64)}
        return pa.table(
            {
                "block": table["block"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    def _unpack(self, batches):
        for batch in batches:
            for block_id, cells, labels, starts in zip(*batch.columns, strict=True):
                labels = np.frombuffer(labels.as_py(), np.uint8)
                cells = np.frombuffer(cells.as_py(), self.cell_type).reshape(
                    len(self.edges), len(labels)
                )
                yield block_id.as_py(), cells, labels, np.frombuffer(
                    starts.as_py(), np.int64
                )

    @staticmethod
    def _draws(seed, block_id, size):
        """Return a tree's bootstrap weight for each row in a block, or all ones if ``seed`` is None."""
        if seed is None:
            return np.ones(size, np.uint8)
        return _POISSON_LOOKUP.take(
            np.random.PCG64([*seed, block_id])
            .random_raw(size // 4 + 1)
            .view(np.uint16)[:size]
        )

    def class_totals(self, batches, seeds):
        """Yield per-class sample counts for each block and tree."""
        for block_id, _, labels, _ in self._unpack(batches):
            totals = []
            for tree_id, seed in enumerate(seeds):
                weights = self._draws(seed, block_id, len(labels))
                n_samples = weights.sum()
                n_up = (weights * labels).sum()
                totals.append(np.vstack([tree_id, n_samples - n_up, n_up]))
            yield _to_record_batch(totals, TOTAL_COLUMNS)

    def class_counts(self, batches, trees):
        """Yield per-class sample counts by block, open node, candidate feature and bin, omitting empty bins.

        Each tree is ``(tree_id, seed, splits, nodes, candidates)``. The last two have one row per open node:
        ``nodes`` holds its slot and class totals, and ``candidates`` the positions of its candidate features.
        For an indicator, only the bin for value 1 is counted.
        """
        for block_id, cells, labels, starts in self._unpack(batches):
            chunks = []
            for tree_id, seed, splits, nodes, candidates in trees:
                weights = self._draws(seed, block_id, len(labels))
                slots = self._slots(block_id, cells, starts, splits)
                for node_idx, *histogram in (
                    self._feature_counts(
                        cells, weights, slots, nodes[:, 0], candidates
                    ),
                    self._indicator_counts(
                        block_id,
                        labels,
                        starts,
                        weights,
                        slots,
                        nodes[:, 0],
                        candidates,
                    ),
                ):
                    chunks.append(
                        np.vstack(
                            [
                                np.full(len(node_idx), tree_id),
                                nodes[node_idx].T,
                                *histogram,
                            ]
                        )
                    )
            yield _to_record_batch(chunks, COUNT_COLUMNS)

    def _slots(self, block_id, cells, starts, splits):
        """Return the slot of each row's current node. At the n-th split, rows routed right move to slot n."""
        slots = np.zeros(cells.shape[1], np.min_scalar_type(len(splits)))
        for right_slot, (slot, position, last_bin) in enumerate(splits, start=1):
            range_idx, ticker_block = divmod(position - len(cells), self.blocks)
            if range_idx < 0:
                slots += (
                    (slots == slot) & (cells[position] > 2 * last_bin + 1)
                ) * slots.dtype.type(right_slot - slot)
            elif ticker_block == block_id:
                ticker_slots = slots[starts[range_idx] : starts[range_idx + 1]]
                ticker_slots[ticker_slots == slot] = right_slot
        return slots

    def _feature_counts(self, cells, weights, slots, open_slots, candidates):
        node_idx, candidate_idx = np.nonzero(candidates < len(cells))
        positions = candidates[node_idx, candidate_idx]
        counts = np.zeros((len(node_idx), 2 * self.bins))
        current_slot = None
        for i, (slot, position) in enumerate(
            zip(open_slots[node_idx].tolist(), positions, strict=True)
        ):
            if slot != current_slot:
                # Skip out-of-bag rows: they make up over a third of the data and contribute to no bin.
                current_slot = slot
                row_idx = np.flatnonzero((slots == slot) & (weights > 0))
                row_weights = weights.take(row_idx).astype(np.float64)
            counts[i] = np.bincount(
                cells[position].take(row_idx), row_weights, 2 * self.bins
            )
        counts = counts.reshape(len(node_idx), self.bins, 2)
        pair_idx, bins = np.nonzero(counts.any(axis=2))
        return node_idx[pair_idx], positions[pair_idx], bins, counts[pair_idx, bins].T

    def _indicator_counts(
        self, block_id, labels, starts, weights, slots, open_slots, candidates
    ):
        range_idx, ticker_blocks = np.divmod(candidates - len(self.edges), self.blocks)
        node_idx, candidate_idx = np.nonzero(
            (range_idx >= 0) & (ticker_blocks == block_id)
        )
        range_idx = range_idx[node_idx, candidate_idx]
        sizes = starts[range_idx + 1] - starts[range_idx]
        row_idx = np.arange(sizes.sum()) + np.repeat(
            starts[range_idx + 1] - sizes.cumsum(), sizes
        )
        row_weights = weights.take(row_idx) * (
            slots.take(row_idx) == np.repeat(open_slots[node_idx], sizes)
        )
        cells = np.repeat(2 * np.arange(len(range_idx)), sizes) + labels.take(row_idx)
        counts = np.bincount(cells, row_weights, 2 * len(range_idx)).reshape(
            len(range_idx), 2
        )
        pair_idx = np.flatnonzero(counts.any(axis=1))
        return (
            node_idx[pair_idx],
            candidates[node_idx, candidate_idx][pair_idx],
            np.ones(len(pair_idx)),
            counts[pair_idx].T,
        )


# Pickle this module by value so that executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
