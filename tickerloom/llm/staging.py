"""Staging of intermediate tables for corpus jobs, and deterministic random numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tickerloom.session import temporarily
from tickerloom.sources.formats import FileFormat
from tickerloom.sources.scratch import materialize

# A single value can hold a block of hashes, so row groups are kept small enough for a read batch to fit in memory.
_COMPACT_PARQUET = FileFormat(
    "parquet",
    {
        "compression": "zstd",
        "parquet.block.size": str(16 << 20),
        "parquet.enable.dictionary": "false",
    },
)

_STAGE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back to truncate its lineage.

    The write runs with adaptive skew join handling. Shuffle files are cleaned up as soon as it completes,
    so a multi-step job only needs enough shuffle disk space for its largest step.
    """
    with temporarily(df.sparkSession, _STAGE_SETTINGS):
        return materialize(df, purpose, _COMPACT_PARQUET)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash ``seed`` and ``columns`` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )
