"""Exact deduplication by 128-bit content hash, with a byte comparison within each hash group.

Only identical texts are duplicates; null text is treated as empty. The smallest id in each group is kept by
default, or optionally the largest. A null id is kept only if the group has no non-null id. Rows with the same id and
text are one document: each counts towards ``group_size``, and :func:`drop_exact_duplicates` returns it once.

Text is shuffled at most once, after map-side aggregation, so even a heavily skewed text reaches its reducer only
once per task. Empty input produces empty output.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    md5,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tickerloom.llm.rows import document_id, unpack_rows, pack_row
from tickerloom.llm.sieve import sieve
from tickerloom.llm.staging import stage
from tickerloom.operators.joins import lookup_join

KeepPolicy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest as binary. Forged collisions are harmless because content is also compared."""
    return unhex(md5(content))


def exact_copies(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Report each row's duplicate group as ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts with a unique hash cannot be duplicates, so they are filtered out before content is shuffled.
    """
    keep_id = _get_keep_aggregate(keep)("doc_id").alias("keep_id")
    hashed = _hash_documents(docs, content_hash).withColumn(
        "text_sha256", sha2("content", 256)
    )
    digests = stage(hashed.drop("content"), "digests")
    duplicate_hashes = stage(
        digests.groupBy("hash").count().filter("count > 1").select("hash"),
        "repeated-hashes",
    )
    candidates = sieve(hashed, duplicate_hashes)
    groups = candidates.groupBy("hash", "content").agg(
        keep_id, count("*").alias("group_size")
    )
    # Almost every hash maps to one distinct text, so the hash alone can serve as the join key.
    hash_groups = groups.groupBy("hash").agg(
        count("*").alias("texts"),
        F.min("keep_id").alias("keep_id"),
        F.min("group_size").alias("group_size"),
    )
    hash_groups = stage(
        hash_groups.filter("texts > 1 OR group_size > 1"), "hash-groups"
    )
    report = (
        lookup_join(digests, hash_groups, "hash", "left")
        .filter("texts IS NULL OR texts = 1")
        .drop("texts")
    )

    collisions = hash_groups.filter("texts > 1").select("hash")
    if not collisions.isEmpty():
        collision_groups = stage(
            groups.join(collisions, "hash", "left_semi"), "collisions"
        )
        report = report.unionByName(
            candidates.join(collision_groups, ["hash", "content"]).drop("content")
        )
    report = report.withColumn("keep_id", coalesce("keep_id", "doc_id")).fillna(
        {"group_size": 1}
    )
    return report.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return one row per distinct text, with all columns. Ties on id are broken by a hash of the other columns."""
    metadata_json = to_json(struct("*").withField("text", lit("")))
    doc_id = col("doc_id").cast("long")
    id_sort_key = doc_id if _get_keep_aggregate(keep) is F.min else bitwise_not(doc_id)
    rank = struct(
        doc_id.isNull(), id_sort_key, col("text").isNull(), xxhash64(metadata_json)
    )
    # Shuffle the text only as the grouping key; the packed row just records whether it was null.
    blank = when(col("text").isNotNull(), lit(""))
    hashed = _hash_documents(
        docs,
        content_hash,
        rank.alias("rank"),
        pack_row().withField("text", blank).alias("row"),
    )
    deduplicated = hashed.groupBy("hash", "content").agg(
        min_by("row", "rank").alias("row")
    )
    text = when(col("row.text").isNotNull(), col("content").cast("string"))
    return unpack_rows(
        deduplicated.select(col("row").withField("text", text).alias("row"))
    )


def _hash_documents(
    docs: DataFrame, content_hash: ContentHash, *extra_columns: Column
) -> DataFrame:
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return docs.select(
        document_id(),
        content_hash(content).alias("hash"),
        content.alias("content"),
        *extra_columns,
    )


def _get_keep_aggregate(keep: KeepPolicy) -> Callable[[str], Column]:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', got {keep!r}")
    return F.min if keep == "smallest" else F.max
