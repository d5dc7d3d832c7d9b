"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources import files
from tickerloom.sources.formats import PARQUET, FileFormat

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory, deleted when the enclosing :func:`scratch_scope` or else the application exits."""
    path, cleanup = files.create_temporary_folder(
        spark, _get_checkpoint_root(spark), prefix
    )
    if scope := _scope.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Long-running streams need this for each batch."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame, prefix: str, parquet_format: FileFormat = PARQUET
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so downstream steps do not recompute them.

    Unlike ``checkpoint()``, a Parquet copy supports column pruning and predicate pushdown, and gives
    the planner accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, prefix)
    parquet_format.write(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
