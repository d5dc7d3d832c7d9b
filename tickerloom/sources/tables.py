"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import INPUT_SCHEMAS
from tickerloom.sources import files
from tickerloom.sources.formats import PARQUET
from tickerloom.sources.outside import read_in_order

# Jobs check which columns these tables have, so their schemas are inferred from the files.
_RAW_TABLES = {"market_raw", "news_raw", "gold_history", "tone_feed"}

# Target Parquet input size per task, for tables that cost far more to process than to read.
_KB_PER_TASK = {
    "market_pulls": 192,
    "news_pulls": 256,
    "market_raw": 384,
    "news_raw": 512,
    "tone_feed": 512,
    "gold_history": 2048,
}
_ROW_GROUP_KB = 128 * 1024

# Cap the micro-batch size so that a stream interrupted during a large backlog loses little work.
_MAX_BATCH_BYTES = 256 << 30


def get_table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning for parallelism if needed. Raw tables first get a ``row_id`` if missing."""
    if name in _RAW_TABLES:
        return _repartition_small_table(
            read_in_order(spark, get_table_path(input_dir, name)), input_dir, name
        )
    return _repartition_small_table(
        PARQUET.read(spark, get_table_path(input_dir, name), INPUT_SCHEMAS[name]),
        input_dir,
        name,
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return _repartition_small_table(
        reader.parquet(f"{input_dir}/{{{name}.parquet}}"), input_dir, name
    )


def _repartition_small_table(df: DataFrame, input_dir: str, name: str) -> DataFrame:
    """Repartition a table with too few row groups (one task each) to use the available cores during parsing.

    Large tables already have enough input splits and are never shuffled here.
    """
    if name not in _KB_PER_TASK:
        return df
    file_count, size_bytes = files.get_disk_usage(
        df.sparkSession, get_table_path(input_dir, name)
    )
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // 1024 // _KB_PER_TASK[name],
    )
    num_splits = max(1, file_count, size_bytes // 1024 // _ROW_GROUP_KB)
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions >= 2 * num_splits
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, from local rows. Reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)
