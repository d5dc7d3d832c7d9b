"""Token counts cached by content digest, so the same tokenizer never encodes a text twice.

The cache is an append-only Parquet dataset of (content digest, count), partitioned by the tokenizer's version
digest. Duplicate entries written by concurrent runs are harmless.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, unhex

from tickerloom.llm.rows import document_id
from tickerloom.llm.sieve import sieve
from tickerloom.llm.staging import stage
from tickerloom.llm.tasks import map_text, normalized_text
from tickerloom.llm.tokenizer import Encoder
from tickerloom.operators.joins import lookup_join
from tickerloom.sources import files

CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"


@dataclass(frozen=True)
class TokenCounts:
    """Per-row ``doc_id``, ``n_bytes`` and ``n_tokens``, plus the number of distinct texts encoded on a cache miss."""

    counts: DataFrame
    encoded_texts: int


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    cache_path: str,
    normalize: Callable[[Column], Column] | None = None,
) -> TokenCounts:
    """Count the tokens in each full text, encoding only cache misses and appending their counts to the cache.

    Null text is treated as empty and has zero tokens. If ``normalize`` is given, the digest, byte count and token
    count are computed on its output. Each input row produces one output row, even with a null or duplicate id.
    Duplicate texts are encoded once. Empty input leaves the cache unchanged.
    """
    text = (
        normalized_text(normalize(normalized_text()))
        if normalize
        else normalized_text()
    )
    texts = docs.select(document_id(), text.alias("text")).withColumn(
        "content_digest", unhex(sha2("text", 256))
    )
    metadata = stage(
        texts.selectExpr(
            "doc_id", "content_digest", "bigint(octet_length(text)) AS n_bytes"
        ),
        "digests",
    )

    digests = metadata.select("content_digest")
    cached_counts = _read_cached_counts(digests, encoder, cache_path)
    lookups = stage(
        digests.distinct().join(cached_counts, "content_digest", "left"), "lookups"
    )
    counts = lookups.filter("n_tokens IS NOT NULL")
    misses = lookups.filter("n_tokens IS NULL").select("content_digest")
    n_new = misses.count()
    if n_new:
        new_counts = stage(_encode_cache_misses(texts, misses, encoder), "new-counts")
        entries = new_counts.withColumn("tokenizer_digest", lit(encoder.version))
        entries.write.mode("append").partitionBy("tokenizer_digest").parquet(cache_path)
        counts = counts.unionByName(new_counts)
    return TokenCounts(
        lookup_join(metadata, counts, "content_digest").select(
            "doc_id", "n_bytes", "n_tokens"
        ),
        n_new,
    )


def _read_cached_counts(
    digests: DataFrame, encoder: Encoder, cache_path: str
) -> DataFrame:
    """Read the cached counts for ``digests``, plus a few false positives.

    The cache is Bloom-filtered so that a small batch does not shuffle a large cache.
    """
    spark = digests.sparkSession
    paths = [cache_path] if files.exists(spark, cache_path) else []
    entries = (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(*paths)
        .filter(col("tokenizer_digest") == encoder.version)
    )
    return (
        sieve(entries, digests)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _encode_cache_misses(
    texts: DataFrame, misses: DataFrame, encoder: Encoder
) -> DataFrame:
    """Count the tokens of each distinct uncached text.

    A Bloom filter drops cached texts at scan time. Partial aggregation removes duplicates, so they cause no skew.
    """
    candidates = sieve(texts.drop("doc_id"), misses)
    uncached_texts = candidates.dropDuplicates(["content_digest"]).join(
        misses, "content_digest", "left_semi"
    )
    n_tokens = map_text(
        lambda batch: pa.array(encoder.encode(batch).sizes), "bigint", "text"
    )
    return uncached_texts.select("content_digest", n_tokens.alias("n_tokens"))
