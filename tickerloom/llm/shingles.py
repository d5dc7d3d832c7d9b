"""Word shingles as 64-bit hashes, and their document frequencies across the corpus.

A corpus has about as many shingles as words, so they are shuffled in blocks, across enough buckets to keep each
bucket small. Shingles are recomputed on each pass because they are larger than the source text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, desc, expr

from tickerloom.llm.blocks import BlockShuffle, unpack
from tickerloom.llm.ragged import Ragged, concat_ranges, run_starts
from tickerloom.llm.staging import stage
from tickerloom.llm.tasks import WorkerBroadcast, map_text, split_batches
from tickerloom.llm.words import combine_hashes, hash_strings, split_words

# Buckets skewed by very frequent shingles are salted. Those outside the top N hold too small a share to need it.
MAX_HOT_BUCKETS = 100_000


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    vocabulary, words = split_words(pc.ascii_lower(texts))
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    word_hashes = hash_strings(vocabulary)[words.values]
    padded = Ragged(
        np.insert(word_hashes, np.repeat(words.offsets[1:], pad_sizes), 0),
        words.sizes + pad_sizes,
    )
    ngram_hashes = padded.values
    for offset in range(1, width):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], padded.values[offset:])
    counts = np.maximum(padded.sizes - width + 1, 0)
    shingles = Ragged(ngram_hashes[concat_ranges(padded.offsets[:-1], counts)], counts)
    for row in shingles:
        row.sort()
    distinct_mask = run_starts(shingles.values)
    distinct_mask[shingles.offsets[:-1][counts > 0]] = True
    return shingles.keep(distinct_mask)


def set_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Replace each row's ``text`` with the ``size`` and a 128-bit ``digest`` of its shingle set."""

    def compute_profiles(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, width)
        digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
        return pa.StructArray.from_arrays([sets.sizes, digests], ["size", "digest"])

    profiled = texts.withColumn(
        "profile",
        map_text(compute_profiles, "struct<size: bigint, digest: binary>", "text"),
    )
    return profiled.select("*", "profile.*").drop("text", "profile")


def shared_shingles(
    texts: DataFrame, width: int, n_buckets: int, bucket_size: int
) -> tuple[GroupedData, BlockShuffle]:
    """Find the shingles that may occur in more than one row.

    Returns (key, shingle, count) entries grouped by :func:`hash_bucket` of the key, and the ``BlockShuffle`` that
    unpacks them. ``texts`` must have ``key`` and ``text`` columns and at most ``n_buckets * bucket_size`` shingles.
    Shingles are counted by a short fingerprint, so collisions can inflate a count but never lower it. Every
    occurrence of a shingle gets the same count.
    """
    bits = max(1, (n_buckets - 1).bit_length())
    fingerprint_counts = stage(
        _repeated_fingerprints(texts, width, bits, bucket_size), "shingle-counts"
    )
    skewed_buckets = fingerprint_counts.select("bucket", "salts").filter("salts > 1")
    skewed_buckets = skewed_buckets.orderBy(desc("salts"), "bucket").limit(
        MAX_HOT_BUCKETS
    )
    skewed_buckets_broadcast = WorkerBroadcast(
        skewed_buckets.toArrow().combine_chunks()
    )
    shingle_shuffle = BlockShuffle(1 << bits, keys=np.int64, shingles=np.uint64)
    key_shuffle = BlockShuffle(n_buckets, **shingle_shuffle.columns, counts=np.int64)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skewed_bucket_ids, salt_counts = skewed_buckets_broadcast.get().columns
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], width)
            keys = np.repeat(batch["key"].to_numpy(), sets.sizes)
            buckets = _bucket(sets.values, bits)
            n_salts = (
                salt_counts.take(pc.index_in(buckets, value_set=skewed_bucket_ids))
                .fill_null(1)
                .to_numpy()
            )
            yield shingle_shuffle.pack(
                buckets + (hash_bucket(keys, n_salts) << bits), keys, sets.values
            )

    def look_up_counts(postings: pa.Table, lookup: pa.Table) -> pa.Table:
        keys, shingles = shingle_shuffle.unpack(postings)
        idx = pc.index_in(
            _fingerprint(shingles, bits),
            value_set=pa.array(unpack(lookup["fingerprints"], np.uint32)),
        )
        hits = pc.indices_nonzero(idx.is_valid()).to_numpy()
        counts = unpack(lookup["counts"], np.int64)[idx.drop_null().to_numpy()]
        return pa.table(
            key_shuffle.pack(
                hash_bucket(keys[hits], n_buckets), keys[hits], shingles[hits], counts
            )
        )

    salted_counts = (
        fingerprint_counts.drop("salts")
        .join(broadcast(skewed_buckets), "bucket", "left")
        .withColumn("salt", expr("explode(sequence(0, coalesce(salts, 1) - 1))"))
        .selectExpr(
            f"bucket + shiftleft(salt, {bits}) AS bucket", "fingerprints", "counts"
        )
    )
    blocks = shingle_shuffle.by_bucket(
        texts.select("key", "text").mapInArrow(emit_postings, shingle_shuffle.schema())
    )
    shared = blocks.cogroup(salted_counts.groupBy("bucket")).applyInArrow(
        look_up_counts, key_shuffle.schema()
    )
    return key_shuffle.by_bucket(stage(shared, "shared-shingles")), key_shuffle


def hash_bucket(keys: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit keys uniformly into ``n_buckets`` buckets."""
    return (combine_hashes(keys.view(np.uint64), np.uint64(0)) >> np.uint64(16)).view(
        np.int64
    ) % n_buckets


def _repeated_fingerprints(
    texts: DataFrame, width: int, bits: int, bucket_size: int
) -> DataFrame:
    """Return each bucket's repeated fingerprints and their counts, pre-aggregating each batch before the shuffle."""
    shuffle = BlockShuffle(1 << bits, fingerprints=np.uint32, counts=np.uint32)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, counts = np.unique(
                shingle_sets(batch["text"], width).values, return_counts=True
            )
            yield shuffle.pack(
                _bucket(shingles, bits),
                _fingerprint(shingles, bits),
                counts.astype(np.uint32),
            )

    def merge_counts(key: tuple, blocks: pa.Table) -> pa.Table:
        # Pack the fingerprint into the high 32 bits and the count into the low 32, so one sort groups by fingerprint.
        fingerprints, counts = shuffle.unpack(blocks)
        entries = np.sort(fingerprints.astype(np.uint64) << np.uint64(32) | counts)
        fingerprints = (entries >> np.uint64(32)).astype(np.uint32)
        starts = np.flatnonzero(run_starts(fingerprints))
        counts = np.add.reduceat(entries.astype(np.uint32), starts, dtype=np.int64)
        return pa.table(
            {
                "bucket": [key[0].as_py()],
                "salts": [max(1, round(counts.sum() / bucket_size))],
                "fingerprints": [fingerprints[starts[counts > 1]].tobytes()],
                "counts": [counts[counts > 1].tobytes()],
            }
        )

    partial_counts = shuffle.by_bucket(
        texts.select("text").mapInArrow(count_shingles, shuffle.schema())
    )
    return partial_counts.applyInArrow(
        merge_counts, "bucket bigint, salts bigint, fingerprints binary, counts binary"
    )


def _bucket(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (shingles >> np.uint64(64 - bits)).view(np.int64)


def _fingerprint(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Return the 32 bits of each shingle hash that follow its bucket prefix."""
    return (shingles >> np.uint64(32 - bits)).astype(np.uint32)
