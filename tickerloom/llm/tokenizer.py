"""Batch text encoding with a public tokenizer file: ``.json`` for tokenizers, ``.model`` for sentencepiece."""

import hashlib
import json
import os
from abc import ABC, abstractmethod
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tickerloom.llm.ragged import Ragged, to_contiguous_array
from tickerloom.llm.tasks import text_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit of each worker's word cache. Above it, the newer half is evicted, since those words tend to be rarer.
MEMORY_BYTES = 64 << 20

_WHITE_SPACE = b" \t\n\r"
_PUNCTUATION = b".,;:!?"


def tokenizer_path(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder(ABC):
    """Base class for encoders that match the library's token ids, without added special tokens, truncation or padding.

    ``version`` is a digest of everything that determines those ids: the tokenizer file and the library version.
    """

    def __init__(self, definition: bytes, library_version: str, vocabulary_size: int):
        self.version = hashlib.sha256(
            library_version.encode() + b"\0" + definition
        ).hexdigest()
        self.vocabulary_size = vocabulary_size

    @abstractmethod
    def _encode_slice(self, texts: pa.Array) -> Ragged:
        """Return the token ids for one slice of texts, typically a few megabytes."""

    def encode(
        self, texts: pa.Array | pa.ChunkedArray, end_id: int | None = None
    ) -> Ragged:
        """Return the uint32 token ids of each text, appending ``end_id`` if given."""
        texts = to_contiguous_array(texts)
        parts = [
            Ragged.of([], np.uint32),
            *(self._encode_slice(texts[rows]) for rows in text_slices(texts)),
        ]
        ids = Ragged(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )
        return (
            ids
            if end_id is None
            else Ragged(np.insert(ids.values, ids.offsets[1:], end_id), ids.sizes + 1)
        )


class SentencePieceEncoder(Encoder):
    """Encoder backed by a SentencePiece model."""

    def __init__(self, definition: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        super().__init__(
            definition,
            f"sentencepiece {sentencepiece.__version__}",
            self.processor.get_piece_size(),
        )

    def _encode_slice(self, texts: pa.Array) -> Ragged:
        return Ragged.of(
            self.processor.encode(texts.to_pylist(), num_threads=1), np.uint32
        )


class TokenizersEncoder(Encoder):
    """Encoder for any ``tokenizers`` tokenizer. Encodes one text at a time, so each task uses a single core."""

    def __init__(self, definition: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary_size = max(self.tokenizer.get_vocab().values()) + 1
        super().__init__(
            definition, f"tokenizers {tokenizers.__version__}", vocabulary_size
        )

    def _library_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_slice(self, texts: pa.Array) -> Ragged:
        return Ragged.of(
            [self._library_ids(text) for text in texts.to_pylist()], np.uint32
        )


class WordwiseEncoder(TokenizersEncoder):
    """Byte-level BPE encoder that caches token ids per distinct word, which makes it several times faster.

    Byte-level BPE pre-tokenizes with a fixed regex and never merges across those boundaries. Texts are split only
    where that regex is guaranteed to split too, so concatenating the words' ids gives the ids of the full text.
    """

    def __init__(self, definition: bytes, memory_bytes: int = MEMORY_BYTES):
        super().__init__(definition)
        self.memory_bytes = memory_bytes
        self.token_bytes = np.zeros(self.vocabulary_size, np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(token)
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.binary())

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether the tokenizer encodes words independently and maps each input byte to one character."""
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        separators = set((_WHITE_SPACE + _PUNCTUATION).decode())
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
            and model.get("type") == "BPE"
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and all(
                char in model["vocab"]
                for char in tokenizers.pre_tokenizers.ByteLevel.alphabet()
            )
            and all(
                token["content"].isascii()
                and separators.isdisjoint(token["content"])
                and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
                for token in config.get("added_tokens", [])
            )
        )

    def _encode_slice(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.from_binary(texts)
        word_offsets = _word_bounds(text_bytes)
        words = pc.dictionary_encode(
            Ragged(text_bytes.values, np.diff(word_offsets)).to_binary()
        )
        ids = Ragged.from_binary(
            self._recall(words.dictionary).take(words.indices), np.uint32
        )
        return Ragged(
            ids.values,
            np.diff(ids.offsets[np.searchsorted(word_offsets, text_bytes.offsets)]),
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, one binary value per word. Cache misses are encoded and cached."""
        while self.known_words.nbytes + self.known_ids.nbytes > self.memory_bytes:
            n_retained = len(self.known_words) // 2
            self.known_words, self.known_ids = (
                self.known_words[:n_retained],
                self.known_ids[:n_retained],
            )
        word_indices = pc.index_in(self.known_words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.known_words) + np.arange(len(misses))
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._encode_words(words.take(misses))]
        )
        self.known_words = pa.concat_arrays([self.known_words, words.take(misses)])
        return self.known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids back into words using each token's byte length."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        encodings = (
            self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(strings, 256)
        )
        ids = Ragged.of([encoding.ids for encoding in encodings], np.uint32).values
        offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]),
            Ragged.from_binary(words).offsets,
            side="right",
        )
        return Ragged(ids, np.diff(offsets)).to_binary()


def _word_bounds(texts: Ragged) -> np.ndarray:
    """Return the byte offsets to split at: between texts, before whitespace, and between a letter and punctuation."""
    data = texts.values
    # Non-ASCII whitespace is encoded in UTF-8 as C2 xx or E1..E3 xx xx. Never split after a character in those ranges.
    non_space = data > 0x20
    non_space[1:] &= data[:-1] != 0xC2
    non_space[2:] &= (data[:-2] - np.uint8(0xE1)) > 2
    is_letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = non_space[:-1] & _isin(data[1:], _WHITE_SPACE) | is_letter[
        :-1
    ] & _isin(data[1:], _PUNCTUATION)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _isin(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def load_encoder(path: str) -> Encoder:
    """Load the fastest exact encoder for a tokenizer file. The file only needs to exist on the driver."""
    definition = Path(path).read_bytes()
    suffix = Path(path).suffix
    if suffix == ".model":
        return SentencePieceEncoder(definition)
    if suffix != ".json":
        raise ValueError(f"A tokenizer file ends in .json or .model, got {path}")
    return (
        WordwiseEncoder
        if WordwiseEncoder.suits(json.loads(definition))
        else TokenizersEncoder
    )(definition)
