"""Helpers for passing input columns through a job without name collisions with its intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the input columns from the struct created by :func:`pack_row`."""
    return df.select("row.*")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")
