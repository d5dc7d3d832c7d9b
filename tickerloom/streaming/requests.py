"""Streaming jobs that respond to and count prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tickerloom.functions.clock import utc_hour
from tickerloom.operators.requests import (
    clean_requests,
    deduplicate_requests,
    refusals,
    with_status,
)
from tickerloom.plans.prediction import Predictor
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import Partitioning, IdempotencyKey, StoredTable
from tickerloom.streaming.job import StreamJob, add_to_totals, append_idempotently

# Partition by ranges of about 16 million IDs. The modulo caps the partition count at 256, even for sparse IDs.
_REQUEST_ID_PARTITIONING = Partitioning(f"pmod(request_id, {1 << 32})", 1 << 24)
_SECONDS_PER_DAY = 86_400


def _flag_new_requests(
    requests_df: DataFrame, table: StoredTable, predicate: str = "true"
) -> DataFrame:
    """Add ``is_new``, which is true unless a stored row matching ``predicate`` has the same request ID."""
    if not table.exists():
        return requests_df.withColumn("is_new", lit(True))
    existing_df = (
        table.read_beside(requests_df)
        .filter(predicate)
        .selectExpr("request_id", "false AS is_new")
        .distinct()
    )
    return requests_df.join(existing_df, "request_id", "left").fillna(True, ["is_new"])


class PredictionResponseJob(StreamJob):
    """Appends a response to ``streamed_answers`` for each new request, and quarantines rejected requests.

    Each request is processed once, no matter how late a duplicate arrives.
    """

    def __init__(self, lake: Lake, predictor: Predictor):
        super().__init__(
            lake,
            "streamed_answers",
            lake.table("streamed_answers", partitioning=_REQUEST_ID_PARTITIONING),
        )
        self.refused = lake.quarantine(
            "streamed_requests", partitioning=_REQUEST_ID_PARTITIONING
        )
        self.predictor = predictor

    def process(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        checked_df = self.predictor.check(deduplicate_requests(batch_df))
        for table, build_output in (
            (self.refused, refusals),
            (self.table, self.predictor.answers),
        ):
            append_idempotently(
                table,
                build_output(_flag_new_requests(checked_df, table).filter("is_new")),
                batch_key,
            )


class RequestCountsJob(StreamJob):
    """Maintains delivery and distinct request counts per hour and status in ``request_counts``."""

    def __init__(self, lake: Lake, context_df: DataFrame):
        time_partitioning = Partitioning(
            "unix_seconds(hour_start)", lake.by_date.width * _SECONDS_PER_DAY
        )
        table = lake.table(
            "request_counts",
            key=["hour_start", "status"],
            partitioning=time_partitioning,
        )
        super().__init__(lake, "request_counts", table)
        self.seen = self.working_table("seen", partitioning=_REQUEST_ID_PARTITIONING)
        self.context = context_df

    def process(self, batch_df: DataFrame, batch_key: IdempotencyKey) -> None:
        requests_df = (
            with_status(clean_requests(batch_df), self.context)
            .groupBy(
                "request_id", utc_hour("received_at").alias("hour_start"), "status"
            )
            .agg(expr("count(*) AS deliveries"))
        )
        # Check only earlier batches, so a replay does not treat the IDs from its first attempt as duplicates.
        flagged_df = _flag_new_requests(
            materialize(requests_df, "requests"),
            self.seen,
            f"batch < {batch_key.number}",
        )
        append_idempotently(
            self.seen,
            flagged_df.filter("is_new").selectExpr(
                "request_id", f"{batch_key.number}L AS batch"
            ),
            batch_key,
        )
        add_to_totals(
            self.table,
            flagged_df.selectExpr("*", "int(is_new) AS requests"),
            ["deliveries", "requests"],
            batch_key,
        )
