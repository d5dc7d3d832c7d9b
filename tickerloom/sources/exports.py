"""Exports written to a fixed path, so consumers can read the latest output without tracking versions."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources import files
from tickerloom.sources.formats import CSV, FileFormat, WriteResult

_EXPORT_MARKER = "_TICKERLOOM_EXPORT"


def is_export(spark: SparkSession, path: str) -> bool:
    """Return whether the directory was written by :func:`write_export`."""
    return files.exists(spark, f"{path}/{_EXPORT_MARKER}")


def write_export(
    df: DataFrame, path: str, file_format: FileFormat = CSV
) -> WriteResult:
    """Write ``df`` to the directory ``path``, replacing any previous export. Raise if the path holds other data.

    The new files are fully staged before being renamed into place. The previous export is archived in the
    hidden sibling directory ``.<name>.history``, where it can be restored or deleted manually.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if files.list_child_names(spark, path) and not is_export(spark, path):
        raise FileExistsError(f"{path} is no export of this library and is left alone")
    parent, separator, name = path.rpartition("/")
    run_prefix = f"{parent}{separator}.{name}.history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    files.create_text_file(spark, f"{run_prefix}-draft/{_EXPORT_MARKER}")
    file_format.write(df, f"{run_prefix}-draft")
    if files.exists(spark, path):
        files.rename(spark, path, f"{run_prefix}-replaced")
    files.rename(spark, f"{run_prefix}-draft", path)
    return WriteResult(path, spark, file_format, df.schema)
