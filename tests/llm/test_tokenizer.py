"""Tests that encoders produce the same token IDs as their underlying libraries."""

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose
from tickerloom.llm.tokenizer import (
    TokenizersEncoder,
    WordwiseEncoder,
    load_encoder,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85\xa0   　.,;:!?'aZ7é\x00😀あ",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join) | st.text()
)


def encode_texts(encoder, texts: list[str]) -> list[list[int]]:
    return [row.tolist() for row in encoder.encode(pa.array(texts, pa.string()))]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, max_size=8))
def test_wordwise_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert isinstance(encoder, WordwiseEncoder)
    assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


def test_cache_eviction_preserves_token_ids(library_ids):
    encoder = load_encoder(tokenizer_path())
    encoder.memory_bytes = 2000
    for seed in range(20):
        assert encode_texts(encoder, [prose(seed, 50)]) == [
            library_ids(prose(seed, 50))
        ]
        assert len(encoder.known_words) < 150


def test_non_wordwise_encoders_encode_full_texts():
    texts = ["Hello,  World!\n", "", "naïve 😀"]
    word_bpe_path = tokenizer_path("word_bpe_49k.json")
    piece_bpe_path = tokenizer_path("piece_bpe_32k.model")
    assert type(load_encoder(word_bpe_path)) is TokenizersEncoder
    expected = tokenizers.Tokenizer.from_file(word_bpe_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(load_encoder(word_bpe_path), texts) == [
        encoding.ids for encoding in expected
    ]
    assert encode_texts(
        load_encoder(piece_bpe_path), texts
    ) == sentencepiece.SentencePieceProcessor(piece_bpe_path).encode(texts)


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match=".json or .model"):
        load_encoder(tokenizer_path("byte_bpe_50k.tiktoken"))
