"""Scheduled daily pipeline: incremental ingestion, then training, then prediction."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from tickerloom.ml.forest_fit import ForestSettings
from tickerloom.operators.sentiment import Lexicon
from tickerloom.plans.ingest import Feeds, ingest
from tickerloom.plans.prediction import predict
from tickerloom.plans.training import DEFAULT_FOREST, train_model
from tickerloom.sources.lake import Lake
from tickerloom.sources.store import IdempotencyKey
from tickerloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

# Ingest a full week to pick up late-arriving revisions and cover a few missed runs.
APPEND_DAYS = 7

_LOG_SCHEMA = "run_date date, stage string, status string, error string"


class StageFailed(RuntimeError):
    """Raised when a stage of the daily run fails. Earlier stages are not rolled back."""

    def __init__(self, stage: str, today: date):
        super().__init__(f"The {stage} stage of the daily run for {today} failed")
        self.stage = stage


def run_daily(
    lake: Lake,
    feeds: Feeds,
    requests: DataFrame,
    lexicon: Lexicon,
    today: date,
    *,
    append: int = APPEND_DAYS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> list[str]:
    """Run the pending stages for ``today`` and return their names.

    Stages exchange data only through the lake. Each outcome is appended to the ``daily_runs`` log, and a
    restart resumes after the last completed stage.
    """
    stages = {
        "ingest": lambda: ingest(lake, feeds, today, append=append),
        "train": lambda: train_model(lake, lexicon, today, settings=settings),
        "predict": lambda: predict(lake, requests, lexicon, today),
    }
    log = lake.log("daily_runs")
    pending_stages = [
        stage for stage in stages if not log.has(IdempotencyKey(f"{stage} {today}"))
    ]
    for stage in pending_stages:
        try:
            stages[stage]()
        except Exception as error:
            log.append(
                create_local_dataframe(
                    lake.spark, [(today, stage, "failed", repr(error))], _LOG_SCHEMA
                )
            )
            raise StageFailed(stage, today) from error
        log.append(
            create_local_dataframe(
                lake.spark, [(today, stage, "finished", None)], _LOG_SCHEMA
            ),
            IdempotencyKey(f"{stage} {today}"),
        )
        logger.info("The %s stage for %s finished", stage, today)
    return pending_stages
