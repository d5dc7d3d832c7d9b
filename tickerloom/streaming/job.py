"""Base class and idempotent write helpers for streaming jobs.

Arbitrarily late data is accepted, so a watermark cannot bound a state store. Jobs keep their state in stored
tables instead, with one row per key, and a micro-batch reads and rewrites only the affected partitions. Every
write records its micro-batch and is skipped on replay after a restart, so each row is applied exactly once.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sources import files
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize, scratch_scope
from tickerloom.sources.store import IdempotencyKey, StoredTable


class StreamJob(ABC):
    """Incrementally updates ``table`` from a stream. The checkpoint and state tables are in the lake under ``name``.

    The table records which checkpoint wrote to it and rejects any other, because its batch IDs would restart.
    """

    def __init__(self, lake: Lake, name: str, table: StoredTable):
        self.lake = lake
        self.name = name
        self.table = table
        self.checkpoint = f"{lake.stream_path(name)}/checkpoint"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        """Process one micro-batch. Write ``table`` last; earlier steps may be rerun on replay."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``; if omitted, process available input and stop."""
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(self._process_once).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the table."""
        self.start(stream_df).awaitTermination()
        return self.table.read()

    def working_table(self, name: str, **table_options) -> StoredTable:
        """Return a state table private to this job."""
        return StoredTable(
            self.lake.spark,
            f"{self.lake.stream_path(self.name)}/{name}",
            **table_options,
        )

    def _process_once(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(self.lake.spark, f"{self.checkpoint}/metadata")
        )["id"]
        batch_key = IdempotencyKey(f"stream {self.name}", batch_id, query_id)
        if not self.table.has(batch_key):
            with scratch_scope():
                self.process(batch_df, batch_key)


def append_idempotently(
    table: StoredTable, df: DataFrame, batch_key: IdempotencyKey
) -> None:
    """Append a micro-batch's rows unless the batch is already committed."""
    if not table.has(batch_key):
        table.append(df, batch_key)


def merge_idempotently(
    table: StoredTable,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_key: IdempotencyKey,
) -> None:
    """Merge ``df`` (one row per key) into the table using ``merge_fn``, unless the batch is already committed."""
    if not table.has(batch_key):
        table.merge(
            df, lambda existing_df: merge_fn(existing_df.unionByName(df)), batch_key
        )


def add_to_totals(
    table: StoredTable,
    increments_df: DataFrame,
    sum_columns: Sequence[str],
    batch_key: IdempotencyKey,
    derived_exprs: Sequence[str] = (),
) -> None:
    """Add increments to the table's totals per key, and evaluate the SQL ``derived_exprs`` on the new totals."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(table.key)
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
            .selectExpr("*", *derived_exprs)
        )

    totals_df = sum_by_key(increments_df)
    merge_idempotently(
        table,
        materialize(totals_df, "increments") if table.exists() else totals_df,
        sum_by_key,
        batch_key,
    )
