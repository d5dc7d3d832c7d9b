"""Publish the files that downstream consumers outside the lake depend on."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickerloom.functions.parsing import with_parsed_date
from tickerloom.operators.market import HAS_KEY
from tickerloom.operators.sentiment import Lexicon
from tickerloom.operators.tone import SCORE_COLUMN
from tickerloom.parallel import run_concurrently
from tickerloom.plans.gold import export_gold, build_gold_from_raw
from tickerloom.plans.sentiment_files import aggregate_scored_file
from tickerloom.schemas import KEY_COLUMNS, LABEL
from tickerloom.settings import DateWindow
from tickerloom.sources.exports import write_export
from tickerloom.sources.formats import WriteResult
from tickerloom.sources.lake import Lake

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """The path and row count of each output."""

    gold: WriteResult
    scored: WriteResult
    daily: WriteResult


def publish_outputs(
    lake: Lake,
    lexicon: Lexicon,
    today: date,
    gold_path: str,
    scored_path: str,
    daily_path: str,
) -> PublishReport:
    """Publish gold for the lookback window, the scored raw news, and daily mean sentiment from the scored export."""
    gold_df = build_gold_from_raw(lake, DateWindow.ending(today))
    write_tasks = [
        lambda: export_gold(gold_df, gold_path),
        lambda: write_export(
            lexicon.score(lake.news.read(), "headline", SCORE_COLUMN), scored_path
        ),
    ]
    gold_result, scored_result = run_concurrently(lake.spark, write_tasks)
    report = PublishReport(
        gold_result,
        scored_result,
        aggregate_scored_file(lake.spark, scored_result.path, daily_path),
    )
    logger.info("Published %s", report)
    return report


def reconcile(report: PublishReport) -> DataFrame:
    """Read back the outputs and return their row counts, close, label and mean sentiment per (ticker, date)."""
    gold_df = report.gold.data.selectExpr(
        *KEY_COLUMNS, "'gold' AS output", "close", LABEL
    )
    scored_df = with_parsed_date(report.scored.data).selectExpr(
        *KEY_COLUMNS, "'scored' AS output"
    )
    daily_df = report.daily.data.selectExpr(
        *KEY_COLUMNS, "'daily' AS output", "daily_avg_sentiment"
    )
    combined_df = gold_df.unionByName(scored_df, allowMissingColumns=True).unionByName(
        daily_df, allowMissingColumns=True
    )
    count_aggs = [
        expr(f"count_if(output = '{name}') AS {name}_rows")
        for name in ("gold", "scored", "daily")
    ]
    value_aggs = [
        F.max(name).alias(name) for name in ("close", LABEL, "daily_avg_sentiment")
    ]
    return (
        combined_df.filter(HAS_KEY).groupBy(KEY_COLUMNS).agg(*count_aggs, *value_aggs)
    )
