"""Round-trip tests for Arrow token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, multisets_equal
from tests.support import to_sorted_tuples
from tickerloom.llm.token_files import (
    TokenLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tickerloom.session import temporarily

SMALL_LAYOUT = TokenLayout(
    end_id=0, pad_id=9, sequence_length=16, sequences_per_batch=4
)


def read_tokenized_documents(spark, token_dir) -> list[tuple]:
    """Return each document's ID and token IDs, asserting that the token ranges are contiguous."""
    rows = to_sorted_tuples(
        read_token_files(spark, str(token_dir)),
        "start",
        "n_tokens",
        "doc_id",
        "token_ids",
    )
    assert [row[0] for row in rows] == list(
        accumulate((row[1] for row in rows), initial=0)
    )[:-1]
    return [
        (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for *_, doc_id, token_bytes in rows
    ]


@pytest.mark.parametrize(
    "layout",
    [
        TokenLayout(end_id=0, sequence_length=100, sequences_per_batch=7),
        TokenLayout(70_000),
    ],
)
def test_round_trip_preserves_all_rows_in_id_order(
    spark, odd, encoder, library_ids, tmp_path, layout
):
    assert (
        write_token_files(
            odd, encoder, str(tmp_path / "a b"), layout, shard_bytes=100_000
        ).count()
        > 1
    )
    stored_docs = read_tokenized_documents(spark, tmp_path / "a b")
    assert multisets_equal(
        stored_docs,
        [
            (doc_id, [*library_ids(text), layout.end_id])
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert [doc_id for doc_id, _ in stored_docs] == [
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
        None,
        None,
    ]


def test_shard_is_arrow_stream_with_zero_copy_random_access(
    spark, encoder, library_ids, tmp_path
):
    texts = ["!!! the end id is a token too !", prose(1, 100)]
    shard = write_token_files(
        make_documents(spark, list(enumerate(texts))),
        encoder,
        str(tmp_path),
        SMALL_LAYOUT,
    ).first()
    expected_ids = [token for text in texts for token in [*library_ids(text), 0]]
    assert pa.ipc.open_stream(tmp_path / shard.file).schema.field(
        "input_ids"
    ).type == pa.list_(pa.uint16(), 16)

    allocated_before = pa.total_allocated_bytes()
    sequences = TokenFile(str(tmp_path / shard.file))
    input_ids = sequences[5]["input_ids"].to_numpy(zero_copy_only=True)
    assert pa.total_allocated_bytes() <= allocated_before
    assert (len(sequences), input_ids.tolist()) == (
        shard.n_sequences,
        expected_ids[80:96],
    )
    unpadded_length = len(expected_ids) - 16 * (len(sequences) - 1)
    assert sequences[-1]["input_ids"].to_pylist() == expected_ids[-unpadded_length:] + [
        9
    ] * (16 - unpadded_length)
    assert sequences[-1]["attention_mask"].to_pylist() == [True] * unpadded_length + [
        False
    ] * (16 - unpadded_length)
    assert [
        token
        for _, tokens in read_tokenized_documents(spark, tmp_path)
        for token in tokens
    ] == expected_ids


def test_task_failure_during_write_does_not_commit_partial_shard(
    spark, encoder, library_ids, tmp_path
):
    class FlakyEncoder:
        vocabulary_size = encoder.vocabulary_size

        def encode(self, texts, end_id):
            if texts[0].as_py() == "fatal" and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost for the test")
            return encoder.encode(texts, end_id)

    texts = [prose(1, 100), "fatal"]
    with temporarily(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        write_token_files(
            make_documents(spark, list(enumerate(texts))),
            FlakyEncoder(),
            str(tmp_path),
            SMALL_LAYOUT,
        )
    assert (
        len(list(tmp_path.glob(".shard*"))) == len(list(tmp_path.glob("shard*"))) == 1
    )
    assert read_tokenized_documents(spark, tmp_path) == [
        (doc_id, [*library_ids(text), 0]) for doc_id, text in enumerate(texts)
    ]


def test_empty_input_writes_empty_manifest_and_rejects_overwrite(
    spark, empty, encoder, tmp_path
):
    assert write_token_files(empty, encoder, str(tmp_path), SMALL_LAYOUT).isEmpty()
    assert read_tokenized_documents(spark, tmp_path) == []
    with pytest.raises(FileExistsError, match="new or empty"):
        write_token_files(empty, encoder, str(tmp_path), SMALL_LAYOUT)
