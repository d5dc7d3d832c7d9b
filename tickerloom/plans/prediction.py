"""Prediction job that scores (ticker, headline) requests using stored features and a saved random forest."""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from tickerloom.ml.artifacts import load_forest
from tickerloom.ml.forest import Forest
from tickerloom.operators.features import build_features_for_all_bars
from tickerloom.operators.gold import normalize_gold
from tickerloom.operators.requests import (
    deduplicate_requests,
    get_latest_context,
    refusals,
    build_request_inputs,
    with_context,
    with_status,
)
from tickerloom.operators.sentiment import Lexicon
from tickerloom.parallel import run_concurrently
from tickerloom.plans.features import read_feature_export
from tickerloom.plans.warehouse import require_window
from tickerloom.schemas import PREDICTED, PROBABILITY, SENTIMENT
from tickerloom.settings import DateWindow
from tickerloom.sources.formats import WriteResult
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)


def require_context(features_df: DataFrame, window: DateWindow) -> DataFrame:
    """Return each ticker's latest feature row in the window. Raise if there are none, as scoring requires them."""
    context_df = get_latest_context(features_df, window)
    if context_df.isEmpty():
        raise ValueError(f"The feature table has no rows from {window}")
    return context_df


@dataclass(frozen=True)
class Predictor:
    """A random forest and each ticker's latest features, loaded and validated once for reuse across requests."""

    forest: Forest
    context: DataFrame
    lexicon: Lexicon

    @classmethod
    def load(
        cls,
        lake: Lake,
        lexicon: Lexicon,
        today: date,
        model_path: str | None = None,
        features_path: str | None = None,
    ) -> Self:
        """Load a predictor. Raise if the model is missing or has no trees, or if the window has no feature rows.

        ``features_path`` points to a CSV export to use instead of the lake's feature table.
        """
        forest = load_forest(lake.spark, model_path or lake.model_path())
        window = DateWindow.ending(today)
        features_df = (
            read_feature_export(lake.spark, features_path)
            if features_path
            else lake.features.read(window)
        )
        return cls(forest, require_context(features_df, window), lexicon)

    def check(self, requests_df: DataFrame) -> DataFrame:
        """Validate and materialize cleaned requests, omitting the context to avoid duplicating it per request."""
        return materialize(with_status(requests_df, self.context), "requests")

    def answers(self, validated_df: DataFrame) -> DataFrame:
        """Return predictions for the requests that passed validation."""
        valid_df = with_context(validated_df.filter("status = 'ok'"), self.context)
        scored_df = self.forest.score(
            build_request_inputs(valid_df, self.lexicon), "stored_ticker"
        )
        return scored_df.selectExpr(
            "request_id",
            "ticker",
            "source_date",
            "headline",
            f"{SENTIMENT} AS sentiment_score",
            PREDICTED,
            PROBABILITY,
        )

    def answer(self, ticker: str, headline: str) -> dict:
        """Return the prediction for a single request, or raise ``ValueError`` with the rejection reason."""
        schema = "request_id bigint, ticker string, headline string"
        validated_df = self.check(
            deduplicate_requests(
                create_local_dataframe(
                    self.context.sparkSession, [(0, ticker, headline)], schema
                )
            )
        )
        if rejected_row := refusals(validated_df).first():
            raise ValueError(
                f"The request for {ticker!r} is refused: {rejected_row.status}"
            )
        return self.answers(validated_df).drop("request_id").first().asDict()


@dataclass(frozen=True)
class PredictionReport:
    """Output paths and row counts for the scored and rejected requests."""

    answered: WriteResult
    refused: WriteResult


def predict(
    lake: Lake,
    requests_df: DataFrame,
    lexicon: Lexicon,
    today: date,
    model_path: str | None = None,
    features_path: str | None = None,
) -> PredictionReport:
    """Score deduplicated requests into ``lake.answers`` and write rejected ones to ``lake.refused_requests``."""
    predictor = Predictor.load(lake, lexicon, today, model_path, features_path)
    validated_df = predictor.check(deduplicate_requests(requests_df))
    write_tasks = [
        lambda: lake.answers.replace(predictor.answers(validated_df)),
        lambda: lake.refused_requests.replace(refusals(validated_df)),
    ]
    scored_result, rejected_result = run_concurrently(lake.spark, write_tasks)
    logger.info(
        "Answered %d requests and refused %d", scored_result.rows, rejected_result.rows
    )
    return PredictionReport(scored_result, rejected_result)


def forecast(
    lake: Lake, lexicon: Lexicon, today: date, model_path: str | None = None
) -> WriteResult:
    """Predict each ticker's next move from its latest bar in the lookback window and write it to ``forecasts``.

    The latest bar has no label yet and is not in the feature table, so its features are built from gold.
    """
    forest = load_forest(lake.spark, model_path or lake.model_path())
    window = DateWindow.ending(today)
    require_window(lake.gold, window)
    features = build_features_for_all_bars(
        normalize_gold(lake.gold.read(numbered=True)), lexicon
    )
    scored_df = forest.score(get_latest_context(features.rows, window), "stored_ticker")
    columns = [
        "ticker",
        "stored_ticker",
        "source_date",
        "close",
        SENTIMENT,
        PREDICTED,
        PROBABILITY,
    ]
    return lake.table("forecasts").replace(scored_df.select(columns))


def validate_requests(
    lake: Lake, requests_df: DataFrame, context_df: DataFrame
) -> DataFrame:
    """Return the status of each deduplicated request and store the rejected ones. No model is required."""
    validated_df = materialize(
        with_status(deduplicate_requests(requests_df), context_df), "requests"
    )
    lake.refused_requests.replace(refusals(validated_df))
    return validated_df.select("request_id", "ticker", "headline", "status")
