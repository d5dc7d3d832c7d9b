"""Tests for token counting with a cache keyed by content digest."""

from functools import partial

import pytest
from pyspark.sql.functions import lower

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, multisets_equal
from tests.support import to_sorted_tuples
from tickerloom.llm import token_counts
from tickerloom.llm.sieve import MAX_WORDS, sieve
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.tokenizer import load_encoder, tokenizer_path


@pytest.mark.parametrize("max_words", [MAX_WORDS, 1])
def test_token_counts_match_reference_tokenizer(
    odd, encoder, library_ids, tmp_path, monkeypatch, max_words
):
    monkeypatch.setattr(token_counts, "sieve", partial(sieve, max_words=max_words))
    result = count_tokens(odd, encoder, str(tmp_path / "cache"))
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert multisets_equal(to_sorted_tuples(result.counts), expected)
    assert result.encoded_texts == len({text or "" for _, text, *_ in EDGE_CASE_ROWS})


@pytest.mark.parametrize(
    "prefilter", [sieve, lambda df, keys: df], ids=["sparse filter", "full filter"]
)
def test_only_cache_misses_are_encoded_and_appended(
    spark, encoder, tmp_path, monkeypatch, prefilter
):
    monkeypatch.setattr(token_counts, "sieve", prefilter)
    cache_path = str(tmp_path / "cache")
    count_tokens(
        make_documents(spark, [(1, "one two"), (2, "three")]), encoder, cache_path
    )
    next_batch_df = make_documents(spark, [(3, "one two"), (4, "a b c"), (5, "a b c")])
    for misses in (1, 0):
        result = count_tokens(next_batch_df, encoder, cache_path)
        assert (result.encoded_texts, to_sorted_tuples(result.counts)) == (
            misses,
            [(3, 7, 2), (4, 5, 3), (5, 5, 3)],
        )
        assert spark.read.parquet(cache_path).count() == 3
    assert (
        count_tokens(
            next_batch_df,
            load_encoder(tokenizer_path("piece_bpe_32k.model")),
            cache_path,
        ).encoded_texts
        == 2
    )


def test_cache_hit_returns_cached_count_despite_duplicate_entries(
    spark, encoder, tmp_path
):
    cache_df = spark.range(2).selectExpr(
        "unhex(sha2('text', 256)) AS content_digest",
        "99L AS n_tokens",
        f"'{encoder.version}' AS tokenizer_digest",
    )
    cache_df.write.partitionBy("tokenizer_digest").parquet(str(tmp_path / "cache"))
    result = count_tokens(
        make_documents(spark, [(1, "TEXT")]),
        encoder,
        str(tmp_path / "cache"),
        normalize=lower,
    )
    assert to_sorted_tuples(result.counts) == [(1, 4, 99)]


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, encoder, library_ids, tmp_path
):
    corrupted_df = spark.sql(
        "SELECT 1 AS doc_id, string(X'6120FF') AS text"
    )  # Synthetic test data
    assert to_sorted_tuples(
        count_tokens(corrupted_df, encoder, str(tmp_path)).counts
    ) == [(1, 5, len(library_ids("a �")))]


def test_empty_input_does_not_create_cache(empty, encoder, tmp_path):
    assert count_tokens(empty, encoder, str(tmp_path / "cache")).counts.isEmpty()
    assert not (tmp_path / "cache").exists()
