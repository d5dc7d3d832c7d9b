"""Tests for multi-index hashing, checked against brute-force Hamming search."""

import numpy as np
import pytest

from tests.support import to_sorted_tuples
from tickerloom.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbors,
    binary_quantize,
)
from tickerloom.sources.tables import create_local_dataframe


def table(spark, rows):
    return create_local_dataframe(spark, rows, "id bigint, code binary")


def brute_force_search(
    codes: np.ndarray, query: np.ndarray, k: int
) -> list[tuple[int, int]]:
    return sorted(
        zip(
            np.bitwise_count(codes ^ query).sum(axis=1).tolist(),
            range(len(codes)),
            strict=True,
        )
    )[:k]


@pytest.mark.parametrize(
    ("rows", "code_bytes", "k"),
    [(1, 1, 3), (40, 1, 50), (300, 3, 7), (5000, 8, 10), (99, 17, 1)],
)
def test_index_search_matches_brute_force(rows, code_bytes, k):
    codes, queries = (
        np.random.default_rng(n).integers(256, size=(n, code_bytes), dtype=np.uint8)
        for n in (rows, 20)
    )
    queries[0] = ~codes[0]
    for query, distances, positions in zip(
        queries, *MultiIndex(codes).search(queries, k), strict=True
    ):
        assert list(zip(distances, positions, strict=True)) == brute_force_search(
            codes, query, k
        )


def test_search_terminates_early_once_top_k_is_final():
    codes = np.random.default_rng(0).integers(256, size=(20_000, 8), dtype=np.uint8)
    codes[1:4] = codes[0] ^ np.eye(3, 8, dtype=np.uint8)
    index = MultiIndex(codes)
    assert index.search(codes[:1], 4)[0].tolist() == [[0, 1, 1, 1]]
    assert index.verified < 100


def test_distance_limit_prunes_search_without_losing_matches():
    codes = np.random.default_rng(0).integers(256, size=(20_000, 8), dtype=np.uint8)
    queries, limits = codes[:16], np.arange(16)
    limited = MultiIndex(codes)
    unlimited = MultiIndex(codes)
    for query, limit, distances, positions in zip(
        queries, limits, *limited.search(queries, 10, limits), strict=True
    ):
        hits = [
            hit for hit in zip(distances, positions, strict=True) if hit[0] <= limit
        ]
        assert hits == [
            hit for hit in brute_force_search(codes, query, 10) if hit[0] <= limit
        ]
    unlimited.search(queries, 10)
    assert limited.verified < unlimited.verified / 4


@pytest.mark.parametrize("block_rows", [100, 3])
def test_blocked_search_matches_brute_force_with_ties_and_skew(spark, block_rows):
    codes = np.random.default_rng(1).integers(256, size=(600, 2), dtype=np.uint8)
    codes[::3] = codes[0]
    codes_df = table(
        spark, [(position, code.tobytes()) for position, code in enumerate(codes)]
    )
    neighbors_df = find_nearest_neighbors(
        codes_df,
        codes_df.filter("id % 50 = 0"),
        5,
        block_rows=block_rows,
        block_queries=5,
    )
    assert to_sorted_tuples(neighbors_df) == [
        (query_id, rank, position, distance)
        for query_id in range(0, 600, 50)
        for rank, (distance, position) in enumerate(
            brute_force_search(codes, codes[query_id], 5), start=1
        )
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_cases = [
        (1, b"\x01"),
        (1, b"\x01"),
        (1, b"\xff"),
        (2, b"\x01\x03"),
        (3, None),
        (None, b"\x01"),
        (4, b""),
    ]
    df = table(spark, edge_cases).selectExpr("*", "0 AS distance", "0 AS row_block")
    empty_df = table(spark, [])
    assert to_sorted_tuples(
        find_nearest_neighbors(df, df.filter("id IN (1, 3)"), 9)
    ) == [(1, 1, 1, 0), (1, 2, 4, 1), (1, 3, 2, 2)]
    assert (
        find_nearest_neighbors(df, empty_df, 1).isEmpty()
        and find_nearest_neighbors(empty_df, df, 1).isEmpty()
    )
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbors(df, df, 0)


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 0.5, 2.0, 3.0],
        [],
        None,
    ]
    df = create_local_dataframe(
        spark, list(enumerate(vectors)), "id int, vector array<float>"
    )
    assert to_sorted_tuples(df.select("id", binary_quantize("vector"))) == [
        (0, bytes([0b10000111, 128])),
        (1, None),
        (2, None),
    ]
