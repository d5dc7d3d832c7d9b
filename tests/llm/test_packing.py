"""Tests for sequence packing, using a naive first-fit decreasing reference and document round trips."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, multisets_equal
from tests.support import to_records, to_sorted_tuples
from tickerloom.llm.packing import (
    TournamentTree,
    first_fit_decreasing,
    pack_documents,
    packed_pieces,
)


@pytest.mark.parametrize("count", [0, 1, 2, 64, 65, 500])
def test_tournament_tree_selects_same_bin_as_linear_scan(count):
    sizes = random.Random(count).choices(range(1, 101), k=count)
    bin_loads, expected = [0] * count, [None] * count
    for item in sorted(range(count), key=lambda item: -sizes[item]):
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + sizes[item] <= 100
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert first_fit_decreasing(sizes, 100) == expected


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="No bin"):
        TournamentTree(4, 10).place(11)


@pytest.mark.parametrize("group_bytes", [1 << 20, 300])
def test_every_token_is_packed_exactly_once(odd, encoder, library_ids, group_bytes):
    sequences_df = pack_documents(
        odd, encoder, 64, end_id=1, pad_id=7, group_bytes=group_bytes
    )
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = [*library_ids(text), 1]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    pieces = to_sorted_tuples(
        packed_pieces(sequences_df), "doc_id", "start", "doc_tokens", "token_ids"
    )
    assert multisets_equal(
        [(*piece[:3], np.frombuffer(piece[3], "<u4").tolist()) for piece in pieces],
        expected,
    )

    rows = to_records(sequences_df)
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    for row in rows:
        offsets = np.cumsum([0, *(piece["length"] for piece in row["pieces"])]).tolist()
        assert [
            *(piece["offset"] for piece in row["pieces"]),
            row["n_tokens"],
        ] == offsets
        assert np.frombuffer(row["token_ids"], "<u4")[offsets[-1] :].tolist() == [7] * (
            64 - offsets[-1]
        )


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark, encoder):
    docs = make_documents(
        spark, [(doc_id, prose(doc_id, 1 + doc_id**2 % 150)) for doc_id in range(1500)]
    )
    first_df, second_df = (
        pack_documents(docs.repartition(n), encoder, 256, 1, group_bytes=400_000)
        for n in (2, 5)
    )
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df)
    assert first_df.selectExpr("avg(n_tokens) / 256").first()[0] > 0.98


def test_duplicate_rows_do_not_skew_packing_groups(spark, encoder):
    docs = make_documents(spark, [(None, "the same row")] * 2000)
    pieces_df = packed_pieces(pack_documents(docs, encoder, 64, 1, group_bytes=30_000))
    group_counts = Counter(
        sequence_id >> 32
        for (sequence_id,) in to_sorted_tuples(pieces_df, "sequence_id")
    )
    assert sum(group_counts.values()) == 2000 and max(group_counts.values()) < 400


def test_empty_input_yields_no_sequences(empty, encoder):
    assert packed_pieces(pack_documents(empty, encoder, 64, 1)).isEmpty()
