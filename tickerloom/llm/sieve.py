"""A DataFrame-based Bloom filter that drops unneeded rows at scan time, before they are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tickerloom.functions.binding import evaluate_once

# Size cap in 64-bit words, since the filter is broadcast. Enough to reject most non-matching rows at 20 million keys.
MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 3

# Above this many keys per word, the false positive rate would be about 75% or more, so the filter is skipped.
_KEYS_PER_FULL_WORD = 64


def sieve(rows: DataFrame, keys: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Filter ``rows`` with a Bloom filter built from ``keys``, without shuffling ``rows``.

    ``keys`` has a single column, named after the key column of ``rows``, and is scanned twice. Every matching row
    is kept. False positives increase with the number of keys per filter word, so callers must match exactly afterwards.
    """
    (key,), n_keys = keys.columns, keys.count()
    if n_keys > max_words * _KEYS_PER_FULL_WORD:
        return rows
    n_words = min(n_keys // _KEYS_PER_WORD + 1, max_words)
    word_index = pmod(shiftrightunsigned(xxhash64(key), 12), lit(n_words)).alias(
        "_word"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
            for shift in (0, 6)
        )
    )
    bloom_filter = keys.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    probes = rows.withColumn(key, evaluate_once(col(key))).select(
        "*", word_index, bitmask.alias("_wanted")
    )
    candidates = probes.join(broadcast(bloom_filter), "_word").filter(
        "(_bits & _wanted) = _wanted"
    )
    return candidates.drop("_word", "_bits", "_wanted")
