"""Backfill missed daily appends to the gold table in date order."""

import logging
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.operators.gold import get_gold_tail, label_bars
from tickerloom.plans.gold import (
    build_gold_from_raw,
    ensure_labelled_gold,
    require_gold,
    encode_gold,
)
from tickerloom.schemas import CHANGE_PCT, GOLD_COLUMNS, KEY_COLUMNS, LABEL
from tickerloom.settings import DateWindow
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize
from tickerloom.sources.store import IdempotencyKey, StoredTable
from tickerloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

_LOG_SCHEMA = "run_date date, inserted bigint, replaced bigint, labels_filled bigint, table_rows bigint, unlabelled_rows bigint"


@dataclass(frozen=True)
class _RunLogEntry:
    """Change counts and resulting table totals for one backfilled day."""

    run_date: date
    inserted: int
    replaced: int
    labels_filled: int
    table_rows: int
    unlabelled_rows: int


def _upsert_closes(closes: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Upsert one day's closes into the gold tail and recompute labels, keeping the old labels for comparison."""
    return label_bars(
        closes.join(
            new_bars.selectExpr(*KEY_COLUMNS, "close AS new_close"), KEY_COLUMNS, "full"
        ).selectExpr(
            *KEY_COLUMNS,
            "coalesce(new_close, close) AS close",
            "new_close IS NOT NULL AS arrived",
            "new_close IS NOT NULL OR from_raw AS from_raw",
            "close IS NOT NULL AS was_stored",
            f"{CHANGE_PCT} AS old_change",
            f"{LABEL} AS old_label",
        )
    )


def _get_changed_rows(closes: DataFrame, full_rows: DataFrame) -> DataFrame:
    changed = closes.filter(
        f"arrived OR NOT ({CHANGE_PCT} <=> old_change AND {LABEL} <=> old_label)"
    )
    return changed.join(
        full_rows.drop("close", CHANGE_PCT, LABEL), [*KEY_COLUMNS, "from_raw"]
    )


def _summarize_run(
    closes: DataFrame, run_date: date, table_rows: int, unlabelled_rows: int
) -> _RunLogEntry:
    inserted, replaced, filled, unlabelled_delta = closes.selectExpr(
        "count_if(NOT was_stored)",
        "count_if(was_stored AND arrived)",
        f"count_if(NOT arrived AND old_label IS NULL AND {LABEL} IS NOT NULL)",
        f"count_if({LABEL} IS NULL) - count_if(was_stored AND old_label IS NULL)",
    ).first()
    return _RunLogEntry(
        run_date,
        inserted,
        replaced,
        filled,
        table_rows + inserted,
        unlabelled_rows + unlabelled_delta,
    )


def _get_log_table(lake: Lake, job_name: str) -> StoredTable:
    return lake.table(f"{job_name}_log", key=["run_date"])


def read_completed_runs(
    lake: Lake, window: DateWindow, job_name: str = "backfill"
) -> DataFrame:
    """Return the log entries for days whose changes have been committed to the gold table."""
    completed_days = [
        day
        for day in window.days()
        if lake.gold.has(IdempotencyKey(f"{job_name} {day}"))
    ]
    return (
        _get_log_table(lake, job_name)
        .read()
        .filter(col("run_date").isin(completed_days))
    )


def backfill_gold(
    lake: Lake, window: DateWindow, job_name: str = "backfill"
) -> DataFrame:
    """Append each day in the window to the gold table in order and return the run log.

    Each run processes only the table's tail and rewrites only the affected partitions. Its log entry is
    written first but counts as complete only once the gold rows are committed, so a restart with the same
    ``job_name`` resumes from the first incomplete day.
    """
    pending_days = [
        day
        for day in window.days()
        if not lake.gold.has(IdempotencyKey(f"{job_name} {day}"))
    ]
    if not pending_days:
        return read_completed_runs(lake, window, job_name)
    require_gold(lake)
    new_rows = encode_gold(
        build_gold_from_raw(lake, DateWindow(pending_days[0], window.end))
    ).withColumn("from_raw", lit(True))
    gold = ensure_labelled_gold(lake).selectExpr(*GOLD_COLUMNS, "false AS from_raw")
    totals = gold.selectExpr("count(*)", f"count_if({LABEL} IS NULL)").first()
    full_rows = materialize(
        get_gold_tail(gold, pending_days[0]).unionByName(new_rows), "backfill"
    )

    closes = full_rows.filter("NOT from_raw")
    for day in pending_days:
        changes = new_bars = full_rows.filter(col("from_raw") & (col("date") == day))
        log_entry = _RunLogEntry(day, 0, 0, 0, *totals)
        if not new_bars.isEmpty():
            closes = materialize(_upsert_closes(closes, new_bars), "closes")
            changes = _get_changed_rows(closes, full_rows)
            log_entry = _summarize_run(closes, day, *totals)
        _get_log_table(lake, job_name).upsert(
            create_local_dataframe(lake.spark, [astuple(log_entry)], _LOG_SCHEMA)
        )
        lake.gold.upsert(
            changes.select(GOLD_COLUMNS), IdempotencyKey(f"{job_name} {day}")
        )
        logger.info("Backfilled gold: %s", log_entry)
        totals = log_entry.table_rows, log_entry.unlabelled_rows
    return read_completed_runs(lake, window, job_name)
