"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for
a subset of documents, and ``embeddings`` (vec_id, embedding). Each classifier holds out one fold for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickerloom.llm.exact_dedup import exact_copies
from tickerloom.llm.hamming_search import find_nearest_neighbors, binary_quantize
from tickerloom.llm.jaccard import JaccardJoin
from tickerloom.llm.language import fit_language, predict_language
from tickerloom.llm.mixing import CorpusMix, MixSettings, cyclic_weights
from tickerloom.llm.packing import pack_documents, packed_pieces
from tickerloom.llm.quality import QualityClassifier, QualitySettings, fit_quality
from tickerloom.llm.sampling import fold
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.token_files import TokenLayout, read_token_files, write_token_files
from tickerloom.llm.tokenizer import load_encoder, tokenizer_path
from tickerloom.llm.toxicity import fit_toxicity, toxicity_score
from tickerloom.sources.formats import PARQUET
from tickerloom.sources.scratch import create_scratch_folder
from tickerloom.sources.tables import get_table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 1024
NEIGHBORS = 10


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full corpus table from Parquet."""
    return PARQUET.read(spark, get_table_path(data_dir, table_name))


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the production quality classifier on four of five folds, using document length as a metadata feature."""
    train_labels = labels.filter(~_is_held_out(5, 0)).select("doc_id", "quality")
    return fit_quality(docs, train_labels, QualitySettings(metadata=("n_chars",)))


def source_mix(docs: DataFrame) -> CorpusMix:
    """Build the production mix: cyclic weights 5, 2, 1, a target of 150% of corpus words, and a 2x cap per source."""
    return CorpusMix(
        docs, MixSettings(cyclic_weights([5, 2, 1]), share=1.5, max_copies=2)
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents with production settings (2048-token sequences, end token ID 1) and return one row per piece."""
    sequences = pack_documents(
        docs, load_encoder(tokenizer_path()), SEQUENCE_LENGTH, end_id=1
    )
    return packed_pieces(sequences).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir)
    classifier = quality_classifier(docs, read_corpus_table(spark, data_dir, "labels"))
    return _predict_held_out(
        docs, _is_held_out(5, 0), classifier.score(), QUALITY_THRESHOLD
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    return source_mix(read_corpus_table(spark, data_dir)).report()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's location in the packed sequences and a checksum of its token IDs."""
    return training_pieces(read_corpus_table(spark, data_dir)).drop("token_ids")


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest vectors, by Hamming distance on sign bits, for each vector whose ID is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codes = vectors.select(
        col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return find_nearest_neighbors(codes, codes.filter("id % 100 = 0"), NEIGHBORS)


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back and return each document's offset and checksum.

    If ``folder`` is omitted, the files are temporary and last only for the lifetime of the application.
    """
    folder = folder or create_scratch_folder(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir),
        load_encoder(tokenizer_path()),
        folder,
        TokenLayout(end_id=0),
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels supply positive examples and the class prior, but no negative examples."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(3, 1)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
        .dropna()
    )
    doc_labels = labels.groupBy("doc_id").agg(expr("max(toxic = 1) AS is_toxic"))
    prior = doc_labels.selectExpr("avg(int(is_toxic))").first()[0] or 0.0
    model = fit_toxicity(
        docs.filter(~held_out), doc_labels.filter("is_toxic").select("doc_id"), prior
    )
    return _predict_held_out(docs, held_out, toxicity_score(model), TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text and return the prediction with its probability."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = fit_language(docs, docs.filter(~held_out).select("doc_id", "lang"))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(model).alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, using a temporary cache if ``cache_path`` is omitted."""
    cache_path = cache_path or create_scratch_folder(spark, "token-cache")
    result = count_tokens(
        read_corpus_table(spark, data_dir), load_encoder(tokenizer_path()), cache_path
    )
    return result.counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose five-word shingles have Jaccard similarity of at least 0.8."""
    return JaccardJoin(read_corpus_table(spark, data_dir)).groups()


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text, marking the largest ID in each group as the one to keep."""
    return exact_copies(read_corpus_table(spark, data_dir), keep="largest")


def _is_held_out(n_folds: int, fold_index: int) -> Column:
    return fold(n_folds).eqNullSafe(fold_index)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
