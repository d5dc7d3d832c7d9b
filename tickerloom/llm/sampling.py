"""Fold assignment and size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, struct, xxhash64

from tickerloom.llm.rows import document_id
from tickerloom.llm.staging import stage, uniform
from tickerloom.llm.tasks import estimated_row_bytes, normalized_text
from tickerloom.operators.joins import lookup_join
from tickerloom.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class SampleLimit:
    """Maximum document count and total text bytes of a sample. Texts are never truncated to fit."""

    max_rows: int = 20_000
    max_bytes: int = 96 << 20


def fold(n_folds: int) -> Column:
    """Return a row's zero-based fold index: the CRC-32 of ``doc_id`` cast to string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit,
    *extra_cols: Column,
    balanced: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Return a reproducible random sample of documents with ``doc_id``, ``label``, ``text`` and ``extra_cols``.

    ``labels`` has two columns, an id and a label. Rows with a null in either are dropped, and each id takes its
    maximum label. Documents are deduplicated by id, keeping the maximum text, and then by text. With ``balanced``,
    the sample is stratified to have roughly equal counts per label, provided each label has enough examples.
    """
    labelled = labels.toDF("doc_id", "label").select(document_id(), "label").dropna()
    labelled = labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled = labelled.join(
        docs.select(document_id()).distinct(), "doc_id", "left_semi"
    )
    labelled = stage(
        labelled.withColumn("stratum", xxhash64("label") if balanced else lit(0)),
        "labelled",
    )
    # Expected rank of a row in its randomly ordered stratum. Filtering before the limit avoids sorting all labels.
    rank = (uniform(seed, "doc_id") * col("count")).alias("place")
    ranked = lookup_join(
        labelled, labelled.groupBy("stratum").count(), "stratum"
    ).select("doc_id", "label", rank)
    sampled = (
        ranked.filter(col("place") <= limit.max_rows)
        .orderBy("place", "doc_id")
        .limit(limit.max_rows)
    )

    texts = docs.select(
        document_id(),
        struct(normalized_text().alias("text"), *extra_cols).alias("document"),
    )
    sampled_docs = texts.join(broadcast(sampled), "doc_id")
    examples = sampled_docs.groupBy("doc_id", "label", "place").agg(
        F.max("document").alias("document")
    )
    examples = stage(
        examples.select("doc_id", "label", "place", "document.*"), "examples"
    )

    ids_by_text_hash = {}
    remaining_bytes = limit.max_bytes
    metadata = examples.select(
        "place", "doc_id", xxhash64("text"), estimated_row_bytes()
    )
    for _, doc_id, text_hash, row_bytes in sorted(metadata.collect()):
        if row_bytes <= remaining_bytes and text_hash not in ids_by_text_hash:
            ids_by_text_hash[text_hash] = (doc_id,)
            remaining_bytes -= row_bytes
    selected_ids = create_local_dataframe(
        docs.sparkSession, ids_by_text_hash.values(), "doc_id bigint"
    )
    return examples.join(broadcast(selected_ids), "doc_id", "left_semi").drop("place")
