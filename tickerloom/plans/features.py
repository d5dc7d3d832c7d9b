"""Jobs that build and incrementally update the feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.functions.json_text import decode_list, encode_list
from tickerloom.operators.features import (
    FeatureSet,
    build_features,
    build_incremental_features,
    with_headlines,
)
from tickerloom.operators.panel import require_columns
from tickerloom.operators.sentiment import Lexicon
from tickerloom.parallel import run_concurrently
from tickerloom.plans.gold import read_gold
from tickerloom.schemas import HEADLINES, KEY_COLUMNS, LABEL
from tickerloom.sources.exports import write_export
from tickerloom.sources.formats import WIDE_CSV, ZSTD_PARQUET, WriteResult
from tickerloom.sources.lake import Lake
from tickerloom.sources.outside import read_csv
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import create_local_dataframe

# All other columns of an exported feature table are doubles.
_EXPORT_TYPES = {
    "ticker": "string",
    "date": "date",
    HEADLINES: "string",
    "day_of_week": "int",
    LABEL: "int",
}


def store_features(lake: Lake, gold: DataFrame, lexicon: Lexicon) -> WriteResult:
    """Rebuild the feature table from normalized gold data and save the medians used for imputation."""
    gold = materialize(gold, "normalized-gold", ZSTD_PARQUET)
    features = build_features(gold, lexicon)
    medians = create_local_dataframe(
        lake.spark, features.medians.items(), "feature string, median_value double"
    )
    df = with_headlines(features.rows, gold)
    writes = [
        lambda: lake.features.replace(df, in_ranges=True),
        lambda: lake.feature_medians.replace(medians),
    ]
    return run_concurrently(lake.spark, writes)[0]


def read_features(lake: Lake) -> FeatureSet:
    """Read the feature table and the per-feature medians from its last full build."""
    return FeatureSet(lake.features.read(), dict(lake.feature_medians.read().collect()))


def update_features(lake: Lake, lexicon: Lexicon, start_date: date) -> DataFrame:
    """Upsert and return the feature rows that may be affected by a gold append starting at ``start_date``.

    The medians from the last full build are reused, so older rows remain valid.
    """
    updates = materialize(
        build_incremental_features(
            read_gold(lake.gold), start_date, read_features(lake), lexicon
        ),
        "changed",
    )
    lake.features.upsert(updates)
    return updates


def export_features(features: DataFrame, path: str) -> WriteResult:
    """Export the feature table to ``path`` as CSV with JSON-encoded arrays, overwriting the previous export."""
    return write_export(
        features.withColumn(HEADLINES, encode_list(features, HEADLINES)), path, WIDE_CSV
    )


def read_feature_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table from its CSV export. The round trip is lossless."""
    raw_df = read_csv(spark, path)
    require_columns(raw_df, [*KEY_COLUMNS, HEADLINES], f"The feature file {path}")
    typed_df = raw_df.select(
        *(col(name).cast(_EXPORT_TYPES.get(name, "double")) for name in raw_df.columns)
    )
    return typed_df.withColumn(HEADLINES, decode_list(HEADLINES))
