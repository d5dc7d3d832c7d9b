"""Pipeline from raw documents to training sequences: quality filtering, exact and near dedup, mixing and packing.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of name. See each stage's operator for how it handles nulls, duplicate
rows and empty tables; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.exact_dedup import drop_exact_duplicates
from tickerloom.llm.jaccard import JaccardJoin
from tickerloom.llm.queries import (
    QUALITY_THRESHOLD,
    read_corpus_table,
    quality_classifier,
    source_mix,
    training_pieces,
)
from tickerloom.llm.staging import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If no document is labelled, all are kept."""
    return quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs, QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Rows with no words or a null id are kept."""
    return JaccardJoin(docs).one_per_group()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their original id."""
    return source_mix(docs).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return one row per piece with its token ids and position."""
    return training_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
