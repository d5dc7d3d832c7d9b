"""Shuffle records of a few bytes each, such as shingles, in packed blocks instead of individual rows.

Each task sorts a batch of records by target bucket and emits one row per bucket, with one binary value per column.
With millions of buckets, blocks would degenerate to a single record each. The fan-out of each shuffle round (hop)
is therefore capped at a few thousand bucket ranges, which later hops subdivide as in a radix sort.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tickerloom.llm.ragged import Ragged, run_starts

BITS_PER_HOP = 13


def unpack(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode one binary column of multiple blocks into a flat array."""
    return Ragged.from_binary(cells, dtype).values


class BlockShuffle:
    """A multi-hop shuffle of records with the given NumPy ``columns`` into approximately ``n_buckets`` buckets."""

    def __init__(self, n_buckets: int, **columns: type):
        self.columns = columns
        # Number of low-order bucket id bits still unresolved after each hop.
        self.open_bits = [
            *range((n_buckets - 1).bit_length() - BITS_PER_HOP, 0, -BITS_PER_HOP),
            0,
        ]

    def schema(self, hop: int = 0) -> str:
        """Return the Spark schema of the blocks at the given hop."""
        return ", ".join(
            ["bucket bigint", *(f"{name} binary" for name in self._carried(hop))]
        )

    def pack(
        self, target_buckets: np.ndarray, *columns: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack records into blocks, grouped by the high-order bits of ``target_buckets`` resolved at this hop."""
        buckets = target_buckets >> self.open_bits[hop]
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        offsets = np.flatnonzero(run_starts(buckets[order]))
        sizes = np.diff(offsets, append=len(order))
        arrays = zip(self._carried(hop), [*columns, target_buckets], strict=False)
        binary_columns = {
            name: Ragged(values[order], sizes).to_binary() for name, values in arrays
        }
        return pa.record_batch({"bucket": buckets[order[offsets]], **binary_columns})

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Decode blocks into one NumPy array per column."""
        return [unpack(blocks[name], dtype) for name, dtype in self.columns.items()]

    def by_bucket(self, blocks: DataFrame) -> GroupedData:
        """Shuffle packed blocks through all hops and group them by final bucket."""
        for hop in range(1, len(self.open_bits)):
            shuffled = blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")
            blocks = shuffled.mapInArrow(partial(self._relay, hop), self.schema(hop))
        return blocks.groupBy("bucket")

    def _relay(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self.pack(unpack(batch["targets"], np.int64), *self.unpack(batch), hop=hop)
            for batch in batches
        )

    def _carried(self, hop: int) -> list[str]:
        return [*self.columns, "targets"] if self.open_bits[hop] else list(self.columns)
