"""Feature extraction for the quality classifier: hashed bag-of-words features and structural text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.ragged import Ragged, run_starts, to_contiguous_array
from tickerloom.llm.words import combine_hashes, hash_strings, split_words

FEATURE_TYPE = "struct<slots: binary, values: binary, dense: binary>"

# Character classes whose relative frequencies in a text are used as features.
CHARACTER_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "exclamations": b"!",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}


@dataclass(frozen=True)
class Features:
    """Sparse word features (hash buckets in ``slots``, with their ``values``) and ``dense`` features for a batch."""

    slots: Ragged
    values: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: list[pa.Array], hash_bits: int) -> Features:
        """Extract features. Sparse values are square roots of relative term frequencies, giving unit L2 norm."""
        vocabulary, words = split_words(texts)
        hashes = hash_strings(pc.utf8_lower(vocabulary))[words.values]
        buckets, counts = _count_distinct_hashes(words, hashes, hash_bits)
        values = np.sqrt(
            counts / np.repeat(words.sizes, buckets.sizes), dtype=np.float32
        )
        columns = [
            *_structural_features(texts, words, hashes, buckets, counts),
            *map(_signed_log_scale, metadata),
        ]
        return cls(buckets, values, np.column_stack(columns).astype(np.float32))

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> Features:
        """Deserialize from a non-empty Arrow column of :data:`FEATURE_TYPE`."""
        buckets, values, dense = to_contiguous_array(column).flatten()
        return cls(
            Ragged.from_binary(buckets, np.int32),
            Ragged.from_binary(values, np.float32).values,
            Ragged.from_binary(dense, np.float32).values.reshape(len(column), -1),
        )

    def to_arrow(self) -> pa.StructArray:
        """Serialize to an Arrow column of :data:`FEATURE_TYPE`."""
        dense = Ragged(
            self.dense.ravel(), np.full(len(self.dense), self.dense.shape[1])
        )
        fields = [self.slots, Ragged(self.values, self.slots.sizes), dense]
        return pa.StructArray.from_arrays(
            [field.to_binary() for field in fields], ["slots", "values", "dense"]
        )

    def take(self, indices: np.ndarray) -> Features:
        """Return the features of the documents at the given indices."""
        values = Ragged(self.values, self.slots.sizes).take(indices).values
        return Features(self.slots.take(indices), values, self.dense[indices])


def _count_distinct_hashes(
    words: Ragged, hashes: np.ndarray, bits: int
) -> tuple[Ragged, np.ndarray]:
    """Bucket hashes by their top ``bits`` and return each text's distinct buckets with their counts."""
    buckets = (hashes >> np.uint64(64 - bits)).view(np.int64)
    keys, counts = np.unique(words.owners() << bits | buckets, return_counts=True)
    return (
        Ragged(
            (keys & (1 << bits) - 1).astype(np.int32),
            np.bincount(keys >> bits, minlength=len(words)),
        ),
        counts,
    )


def _structural_features(
    texts: pa.Array,
    words: Ragged,
    hashes: np.ndarray,
    buckets: Ragged,
    counts: np.ndarray,
) -> list[np.ndarray]:
    """Compute log word count, log bytes per word, four repetition ratios and a ratio for each character class."""
    text_bytes = Ragged.from_binary(texts)
    n_words = np.maximum(words.sizes, 1)
    doc_starts = words.offsets[:-1][words.sizes > 0]
    prev_hashes = np.roll(hashes, 1)
    is_run_start = run_starts(hashes)
    prev_hashes[doc_starts], is_run_start[doc_starts] = 0, True
    bigrams, _ = _count_distinct_hashes(words, combine_hashes(prev_hashes, hashes), 31)

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_KINDS.values(), start=1):
        byte_to_class[list(characters)] = class_id
    char_classes = Ragged(byte_to_class.take(text_bytes.values), text_bytes.sizes)
    matched = char_classes.keep(char_classes.values > 0)
    n_bytes = np.maximum(text_bytes.sizes, 1)
    class_ratios = [
        matched.total(matched.values == i + 1) / n_bytes
        for i in range(len(CHARACTER_KINDS))
    ]
    return [
        np.log1p(words.sizes),
        np.log1p(text_bytes.sizes / n_words),
        (words.sizes - buckets.sizes) / n_words,
        (words.sizes - bigrams.sizes) / n_words,
        words.total(~is_run_start) / n_words,
        (buckets.reduce(np.maximum, counts, 1) - 1) / n_words,
        *class_ratios,
    ]


def _signed_log_scale(column: pa.Array) -> np.ndarray:
    """Apply a signed log transform (arcsinh) to a numeric column. Null and non-finite values become NaN."""
    values = column.to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), np.arcsinh(values), np.nan)
