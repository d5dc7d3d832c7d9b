"""Directory layout of the data lake."""

import re

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import KEY_COLUMNS
from tickerloom.sources.formats import CSV, JSON, ZSTD_PARQUET
from tickerloom.sources.store import DATE_PARTITION_EXPR, Partitioning, StoredTable

PARTITION_DAYS = 7

_TABLE_NAME = re.compile(r"\w+(\.\w+)*")


class Lake:
    """Raw files, warehouse tables, models and reports stored under ``root``.

    ``market``, ``news`` and ``gold`` seed those tables with existing data. The seed data is read-only:
    the first job that modifies a seeded table writes the new state under ``root``.

    Each date partition spans ``partition_days`` days and is the smallest unit that an update rewrites.
    If ``dataset`` is set, each warehouse table is exposed as the SQL view ``dataset.name``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        market: DataFrame | None = None,
        news: DataFrame | None = None,
        gold: DataFrame | None = None,
        partition_days: int = PARTITION_DAYS,
        dataset: str | None = None,
        gold_name: str = "gold",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dataset = dataset
        self.by_date = Partitioning(DATE_PARTITION_EXPR, partition_days)
        self.market = StoredTable(spark, f"{self.root}/raw/market", CSV, initial=market)
        self.news = StoredTable(spark, f"{self.root}/raw/news", CSV, initial=news)
        self.gold = self.panel(gold_name, initial=gold)
        self.features = self.panel("features", file_format=ZSTD_PARQUET)
        self.feature_medians = self.table("feature_medians")
        self.answers = self.table("answers")
        self.refused_requests = self.quarantine("requests")

    def table(self, name: str, **table_options) -> StoredTable:
        """Return a warehouse table. ``table_options`` are passed to :class:`StoredTable`."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"A table name consists of words joined by dots, got {name!r}"
            )
        view = f"{self.dataset}.{name.replace('.', '_')}" if self.dataset else None
        return StoredTable(
            self.spark, f"{self.root}/warehouse/{name}", view=view, **table_options
        )

    def panel(self, name: str, **table_options) -> StoredTable:
        """Return a warehouse table keyed by ticker and date, and partitioned by date."""
        return self.table(
            name, key=KEY_COLUMNS, partitioning=self.by_date, **table_options
        )

    def quarantine(self, name: str, **table_options) -> StoredTable:
        """Return a quarantine table for rejected input records."""
        return StoredTable(
            self.spark, f"{self.root}/quarantine/{name}", **table_options
        )

    def log(self, name: str) -> StoredTable:
        """Return a JSON log table that each run appends to."""
        return StoredTable(self.spark, f"{self.root}/logs/{name}", JSON)

    def export_path(self, name: str) -> str:
        """Return the default path of a CSV export for use outside Spark."""
        return f"{self.root}/exports/{name}"

    def report_path(self, name: str) -> str:
        """Return the default path of the JSON report for a job's latest run."""
        return f"{self.root}/reports/{name}"

    def model_path(self, name: str = "forest") -> str:
        """Return the path of a saved model."""
        return f"{self.root}/models/{name}"

    def stream_path(self, name: str) -> str:
        """Return the directory for a streaming job's checkpoint and state tables."""
        return f"{self.root}/streams/{name}"
