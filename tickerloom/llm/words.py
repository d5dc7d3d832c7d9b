"""Word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.ragged import Ragged

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize the texts and return the vocabulary and each text as vocabulary indices.

    Dictionary encoding lets callers compute a value once per distinct word and look it up by index.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(token_lists.flatten())
    word_ids = Ragged(
        encoded.indices.to_numpy(), np.diff(token_lists.offsets.to_numpy())
    )
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        word_ids if empty_id < 0 else word_ids.keep(word_ids.values != empty_id)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single hash."""
    mixed = first * _GOLDEN_RATIO + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    return mixed
