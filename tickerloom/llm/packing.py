"""Pack documents into training sequences using first-fit decreasing within independent random groups.

Each document is split into full-length sequences, and its remainder is bin-packed with other remainders. A group
of a few thousand documents has enough variety in length to need almost no padding, and fits in a single task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tickerloom.llm.ragged import (
    Ragged,
    positions_in_runs,
    concat_ranges,
    to_contiguous_array,
)
from tickerloom.llm.rows import document_id
from tickerloom.llm.staging import stage
from tickerloom.llm.tasks import WorkerBroadcast, estimated_row_bytes, normalized_text
from tickerloom.llm.tokenizer import Encoder
from tickerloom.operators.joins import lookup_join

GROUP_BYTES = 8 << 20

SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self.capacity = capacity
        self.first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self.room = [capacity] * (2 * self.first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the first bin that fits it, in logarithmic time, and return ``(bin, offset)``."""
        remaining, node = self.room, 1
        if size > remaining[node]:
            raise ValueError(f"No bin has room for {size}")
        while node < self.first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self.first_leaf, self.capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return ``(bin, offset)`` for each item. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    placements = {
        i: tree.place(sizes[i])
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i])
    }
    return [placements[i] for i in range(len(sizes))]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    sequence_length: int,
    end_id: int,
    *,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per packed sequence with its ``token_ids``, non-padding token count and document ``pieces``.

    ``token_ids`` holds ``sequence_length`` little-endian unsigned 32-bit integers. Sequence IDs are unique but
    not consecutive. Each document ends with ``end_id``; null or empty text encodes to that token alone. All rows
    are packed, including duplicates and rows with null IDs. Empty input yields no sequences.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, got {sequence_length}")
    broadcast_encoder = WorkerBroadcast(encoder)

    def encode_and_pack(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        token_ids = broadcast_encoder.get().encode(group["text"], end_id)
        return _pack_group(
            key[0].as_py(),
            to_contiguous_array(group["doc_id"]),
            token_ids,
            sequence_length,
            pad_id,
        )

    texts = docs.select(document_id(), normalized_text().alias("text"))
    return (
        _with_random_group(texts, group_bytes, seed)
        .groupBy("group")
        .applyInArrow(encode_and_pack, SEQUENCE_SCHEMA)
    )


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its own slice of ``token_ids``."""
    return sequences.select("sequence_id", "token_ids", inline("pieces")).withColumn(
        "token_ids", expr("substring(token_ids, int(4 * offset + 1), int(4 * length))")
    )


def _with_random_group(texts: DataFrame, group_bytes: int, seed: int) -> DataFrame:
    """Assign each row to a group by hashing its ID, so assignments are stable across reruns and task retries.

    Skewed IDs (such as null) whose rows alone exceed ``group_bytes`` are salted with each row's input position.
    """
    id_hash = xxhash64(lit(seed), "doc_id").alias("draw")
    key_sizes = stage(
        texts.groupBy(id_hash).agg(
            F.sum(estimated_row_bytes()).alias("load"), count("*").alias("rows")
        ),
        "loads",
    )
    n_groups = max(
        1, math.ceil((key_sizes.agg(F.sum("load")).first()[0] or 0) / group_bytes)
    )
    hot_keys = key_sizes.filter((col("load") > group_bytes) & (col("rows") > 1)).select(
        "draw", lit(True).alias("hot")
    )
    hashed = texts.select("*", id_hash)
    if not hot_keys.isEmpty():
        flagged = lookup_join(hashed, hot_keys, "draw", "left")
        salted = flagged.filter("hot").withColumn(
            "draw", xxhash64("draw", monotonically_increasing_id())
        )
        # Materialize the salted keys so they are stable across task retries.
        hashed = flagged.filter("hot IS NULL").unionByName(stage(salted, "hot-rows"))
    return hashed.select("doc_id", "text", pmod("draw", lit(n_groups)).alias("group"))


def _pack_group(
    group_id: int, doc_ids: pa.Array, token_ids: Ragged, capacity: int, pad_id: int
) -> pa.Table:
    doc_indices = np.repeat(np.arange(len(token_ids)), -(-token_ids.sizes // capacity))
    starts = positions_in_runs(doc_indices) * capacity
    lengths = np.minimum(token_ids.sizes[doc_indices] - starts, capacity)
    bins, offsets = np.array(first_fit_decreasing(lengths.tolist(), capacity)).T

    n_sequences = bins.max() + 1
    packed_tokens = np.full(n_sequences * capacity, pad_id, "<u4")
    packed_tokens[concat_ranges(bins * capacity + offsets, lengths)] = token_ids.values
    pieces = pa.StructArray.from_arrays(
        [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            token_ids.sizes[doc_indices],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    piece_indices = Ragged(np.lexsort((offsets, bins)), np.bincount(bins))
    return pa.table(
        {
            "sequence_id": (group_id << 32) + np.arange(n_sequences),
            "n_tokens": piece_indices.total(lengths[piece_indices.values]),
            "token_ids": Ragged(
                packed_tokens, np.full(n_sequences, capacity)
            ).to_binary(),
            "pieces": pa.ListArray.from_arrays(
                piece_indices.offsets, pieces.take(piece_indices.values)
            ),
        }
    )
