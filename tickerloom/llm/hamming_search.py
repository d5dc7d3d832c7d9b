"""Exact top-k search over binary codes using incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into ``m`` segments, each with its own hash table. Search step ``t`` probes table ``t mod m`` at a
Hamming radius of exactly ``t div m``. Any code not found by step ``t`` differs from the query in more than
``t`` bits, so the search stops as soon as the k-th verified distance is at most ``t``.

Rows are hash-partitioned into blocks of bounded size. Each task indexes one row block and searches it for one
query block. Blocks are searched in rounds of increasing size, and a query's current k-th distance bounds its radius
in the next round. Most blocks are therefore probed only to about the true neighbor distance and return no hits.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickerloom.llm.ragged import (
    Ragged,
    positions_in_runs,
    concat_ranges,
    to_contiguous_array,
)
from tickerloom.llm.staging import stage
from tickerloom.sources.tables import create_local_dataframe

BLOCK_ROWS = 1 << 20
BLOCK_QUERIES = 1 << 16

# Batch size for probes and candidates.
_CELLS_PER_STEP = 1 << 20
_NO_HIT = np.iinfo(np.int64).max

# Each round multiplies the number of searched blocks by this factor.
_ROUND_GROWTH_FACTOR = 8

_HIT_SCHEMA = "query_id bigint, neighbor_id bigint, distance int"


def binary_quantize(vector: Column | str) -> Column:
    """Quantize a vector to a binary code with a 1 for each positive value, zero-padded to whole bytes.

    Null and NaN values map to 0. A null or empty vector returns null.
    """
    vector = col(vector) if isinstance(vector, str) else vector

    def quantize_bit(position: Column) -> Column:
        value = get(vector, position)
        return when((value > 0) & ~isnan(value), 1).otherwise(0)

    def encode_hex_byte(start: Column) -> Column:
        return lpad(
            F.hex(
                sum(
                    quantize_bit(start + offset) * (128 >> offset)
                    for offset in range(8)
                )
            ),
            2,
            "0",
        )

    hex_bytes = transform(sequence(lit(0), size(vector) - 1, lit(8)), encode_hex_byte)
    return when(size(vector) > 0, unhex(array_join(hex_bytes, "")))


def find_nearest_neighbors(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``k`` nearest rows per query as ``query_id``, ``rank``, ``neighbor_id`` and Hamming ``distance``.

    Both inputs need an integer ``id`` and a binary ``code``; shorter codes are zero-padded. Ties go to the smaller
    id. A query that is also in ``rows`` matches itself. Rows and queries with a null id or code are dropped, and
    duplicate ids keep only their smallest code. If there are fewer than ``k`` rows, all are returned.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    (rows, n_rows, row_bytes), (queries, n_queries, query_bytes) = _deduplicate_codes(
        rows
    ), _deduplicate_codes(queries)
    code_bytes = max(row_bytes, query_bytes, 1)
    n_row_blocks = max(1, math.ceil(n_rows / block_rows))
    rows, spark = _assign_blocks(rows, "row_block", n_row_blocks), rows.sparkSession

    def search_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(row_block, query_block, k, code_bytes)

    nearest = _top_k_hits(create_local_dataframe(spark, [], _HIT_SCHEMA), k)
    for block_ids in _search_rounds(n_row_blocks):
        cores_per_block = spark.sparkContext.defaultParallelism // len(block_ids)
        n_query_blocks = max(
            1, math.ceil(n_queries / block_queries), min(cores_per_block, n_queries)
        )
        max_distances = nearest.filter(col("rank") == k).selectExpr(
            "query_id AS id", "distance AS max_distance"
        )
        probes = queries.join(max_distances, "id", "left").fillna(
            {"max_distance": 8 * code_bytes}
        )
        round_rows = rows.filter(col("row_block").between(block_ids[0], block_ids[-1]))
        row_tiles = _replicate_to_tiles(
            round_rows, "query_block", range(n_query_blocks)
        )
        query_tiles = _replicate_to_tiles(
            _assign_blocks(probes, "query_block", n_query_blocks),
            "row_block",
            block_ids,
        )
        hits = row_tiles.cogroup(query_tiles).applyInArrow(search_tile, _HIT_SCHEMA)
        nearest = stage(
            _top_k_hits(hits.unionByName(nearest.drop("rank")), k), "nearest"
        )
    return nearest


class MultiIndex:
    """Per-segment hash tables for one block of codes, given as a byte matrix. Segments have about log2(rows) bits.

    ``verified`` counts the distance computations across all searches.
    """

    def __init__(self, codes: np.ndarray):
        self.n_codes = len(codes)
        self.n_bits = 8 * codes.shape[1]
        n_segments = math.ceil(self.n_bits / max(4, self.n_codes.bit_length()))
        self.segments = np.array_split(np.arange(self.n_bits), n_segments)
        self.words = _as_words(codes)
        self.tables = [
            Ragged(
                np.argsort(keys, kind="stable"),
                np.bincount(keys, minlength=1 << len(bits)),
            )
            for bits, keys in zip(self.segments, self._keys(codes), strict=True)
        ]
        self.verified = 0

    def search(
        self, queries: np.ndarray, k: int, limits: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and positions of each query's ``k`` nearest codes. Ties go to the lower position.

        ``limits`` sets a maximum search distance per query; results beyond that distance must be ignored.
        """
        keys = self._keys(queries)
        words = _as_words(queries)
        limits = np.full(len(queries), self.n_bits) if limits is None else limits
        # Hits are encoded as distance * n_codes + position, so they sort by distance and then position.
        top_k = np.full((len(queries), min(k, self.n_codes)), _NO_HIT)
        active = np.arange(len(queries))
        for step in range(self.n_bits + 1):
            radius, segment = divmod(step, len(self.segments))
            for query_idx, code_idx in self._probe(
                self.tables[segment], keys[segment], active, radius
            ):
                distances = np.bitwise_count(
                    words[query_idx] ^ self.words[code_idx]
                ).sum(axis=1, dtype=np.int64)
                self.verified += len(code_idx)
                _merge_top_k(top_k, query_idx, distances * self.n_codes + code_idx)
            active = active[
                np.minimum(top_k[active, -1] // self.n_codes, limits[active]) > step
            ]
            if not len(active):
                break
        return np.divmod(top_k, self.n_codes)

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        def get_bit(index: int) -> np.ndarray:
            return (codes[:, index // 8] >> (index % 8) & 1).astype(np.int64)

        return [
            sum(get_bit(index) << shift for shift, index in enumerate(bits.tolist()))
            for bits in self.segments
        ]

    @staticmethod
    def _probe(
        table: Ragged, keys: np.ndarray, active: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded batches of (query, code) index pairs whose keys differ in exactly ``radius`` bits."""
        flip_masks = np.flatnonzero(np.bitwise_count(np.arange(len(table))) == radius)
        for query_batch in np.array_split(
            active, len(active) * len(flip_masks) // _CELLS_PER_STEP + 1
        ):
            buckets = (keys[query_batch, None] ^ flip_masks).ravel()
            query_idx = np.repeat(query_batch, len(flip_masks))
            sizes = table.sizes[buckets]
            split_points = np.searchsorted(
                np.cumsum(sizes),
                np.arange(_CELLS_PER_STEP, sizes.sum(), _CELLS_PER_STEP),
            )
            for chunk in np.split(np.arange(len(buckets)), split_points):
                member_idx = concat_ranges(table.offsets[buckets[chunk]], sizes[chunk])
                yield np.repeat(query_idx[chunk], sizes[chunk]), table.values[
                    member_idx
                ]


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, hits: np.ndarray) -> None:
    """Merge hits into each query's sorted row of ``top_k`` in place, dropping duplicates."""
    is_better = hits < top_k[query_idx, -1]
    updated_queries = np.unique(query_idx[is_better])
    query_idx = np.concatenate(
        [np.repeat(updated_queries, top_k.shape[1]), query_idx[is_better]]
    )
    hits = np.concatenate([top_k[updated_queries].ravel(), hits[is_better]])
    order = np.lexsort((hits, query_idx))
    query_idx, hits = query_idx[order], hits[order]
    is_distinct = (positions_in_runs(query_idx) == 0) | (positions_in_runs(hits) == 0)
    query_idx = query_idx[is_distinct]
    hits = hits[is_distinct]
    ranks = positions_in_runs(query_idx)
    in_top_k = ranks < top_k.shape[1]
    top_k[query_idx[in_top_k], ranks[in_top_k]] = hits[in_top_k]


def _search_block(
    block: pa.Table, queries: pa.Table, k: int, code_bytes: int
) -> pa.Table:
    block = block.sort_by("id")
    ids = to_contiguous_array(block["id"]).to_numpy()
    codes = _as_matrix(block["code"], code_bytes)
    query_ids, limits = (
        to_contiguous_array(queries[name]).to_numpy() for name in ("id", "max_distance")
    )
    distances = positions = np.empty((len(queries), 0), np.int64)
    if len(block) and len(queries):
        # Only the k smallest ids per code can reach the top k. Drop the rest so a hot code cannot skew a bucket.
        groups = np.unique(codes.view(f"V{code_bytes}").ravel(), return_inverse=True)[1]
        group_order = np.argsort(groups, kind="stable")
        eligible = np.sort(group_order[positions_in_runs(groups[group_order]) < k])
        distances, positions = MultiIndex(codes[eligible]).search(
            _as_matrix(queries["code"], code_bytes), k, limits
        )
        ids = ids[eligible]
    within_limit = distances <= limits[:, None]
    return pa.table(
        {
            "query_id": np.repeat(query_ids, within_limit.sum(axis=1)),
            "neighbor_id": ids[positions[within_limit]],
            "distance": distances[within_limit].astype(np.int32),
        }
    )


def _as_matrix(column: pa.ChunkedArray, code_bytes: int) -> np.ndarray:
    codes = Ragged.from_binary(column)
    matrix = np.zeros((len(codes), code_bytes), np.uint8)
    matrix[np.arange(code_bytes) < codes.sizes[:, None]] = codes.values
    return matrix


def _as_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _deduplicate_codes(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Stage the smallest code per id and return the staged DataFrame, its row count and the maximum code length."""
    non_null_rows = rows.select(col("id").cast("long"), "code").dropna()
    codes = stage(non_null_rows.groupBy("id").agg(F.min("code").alias("code")), "codes")
    count, max_length = codes.agg(F.count("*"), F.max(length("code"))).first()
    return codes, count, max_length or 0


def _search_rounds(n_blocks: int) -> Iterator[range]:
    start, end = 0, 1
    while start < n_blocks:
        yield range(start, min(end, n_blocks))
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _assign_blocks(codes: DataFrame, block_column: str, n_blocks: int) -> DataFrame:
    return codes.withColumn(
        block_column, pmod(xxhash64("id"), lit(n_blocks)).cast("int")
    )


def _replicate_to_tiles(
    codes: DataFrame, block_column: str, block_ids: range
) -> GroupedData:
    """Replicate each code across the given blocks of the other cogroup side, and group by tile."""
    replicated = codes.withColumn(
        block_column, explode(sequence(lit(block_ids[0]), lit(block_ids[-1])))
    )
    return replicated.groupBy("row_block", "query_block")


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = "row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank"
    return hits.selectExpr("query_id", rank, "neighbor_id", "distance").filter(
        col("rank") <= k
    )
