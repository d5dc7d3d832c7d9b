"""Read external files and assign row IDs that preserve the source order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tickerloom.sources.exports import is_export
from tickerloom.sources.formats import CSV, PARQUET, build_external_csv_format
from tickerloom.sources.scratch import materialize


def read_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV file or directory with a header, keeping all columns as strings.

    ``line_breaks`` allows multiline fields but requires one task per file. Otherwise files are splittable.
    """
    return (
        CSV
        if line_breaks and is_export(spark, path)
        else build_external_csv_format(line_breaks)
    ).read(spark, path)


def read_in_order(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read raw rows with a ``row_id``, as Parquet if the path ends in ``.parquet`` and as CSV otherwise."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    return with_row_id(
        PARQUET.read(spark, path) if is_parquet else read_csv(spark, path, line_breaks)
    )


def with_row_id(scan_df: DataFrame) -> DataFrame:
    """Cast a file scan's ``row_id`` to bigint or, if it has none, generate one ordered by file path and position.

    Positions are captured at scan time, before any shuffle, and the result is materialized to keep the IDs stable.
    """
    if "row_id" not in scan_df.columns:
        position_sql = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS _place"
        sorted_df = scan_df.selectExpr("*", position_sql).orderBy("_place")
        return materialize(
            sorted_df.withColumn("row_id", monotonically_increasing_id()).drop(
                "_place"
            ),
            "numbered",
        )
    if dict(scan_df.dtypes)["row_id"] == "bigint":
        return scan_df
    parsed_id = col("row_id").cast("string").try_cast("bigint")
    if invalid_row := scan_df.filter(parsed_id.isNull()).select("row_id").first():
        raise ValueError(f"A row_id must be a whole number, got {invalid_row.row_id!r}")
    return scan_df.withColumn("row_id", parsed_id)
