"""Model promotion: decide whether a newly trained random forest should replace the deployed one."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickerloom.ml.artifacts import load_forest
from tickerloom.ml.forest import with_prediction
from tickerloom.ml.forest_fit import ForestSettings
from tickerloom.ml.metrics import metrics_with_roc
from tickerloom.ml.split import IS_TEST
from tickerloom.plans.training import DEFAULT_FOREST, train_on_splits
from tickerloom.schemas import KEY_COLUMNS, LABEL, PROBABILITY
from tickerloom.sources import files
from tickerloom.sources.exports import write_export
from tickerloom.sources.formats import JSON
from tickerloom.sources.lake import Lake
from tickerloom.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelComparison:
    """Test set ``probabilities`` and ``metrics`` for both models, and the promotion decision."""

    probabilities: DataFrame
    metrics: dict[str, dict]
    promote: bool


def compare_with_deployed(
    lake: Lake,
    train_df: DataFrame,
    test_df: DataFrame,
    deployed_path: str,
    candidate_path: str,
    metrics_path: str,
    settings: ForestSettings = DEFAULT_FOREST,
) -> ModelComparison:
    """Train and save a candidate, and flag it for promotion only if its test ROC AUC exceeds the deployed model's.

    The deployed model is not modified. Both models' metrics and the decision go to the ``model_promotion`` report.
    """
    if files.get_qualified_uri(lake.spark, candidate_path) == files.get_qualified_uri(
        lake.spark, deployed_path
    ):
        raise ValueError(
            "The candidate needs a path of its own, or saving it would deploy it"
        )
    deployed_model = load_forest(lake.spark, deployed_path)
    training_report = train_on_splits(
        lake,
        train_df,
        test_df,
        model_path=candidate_path,
        metrics_path=metrics_path,
        settings=settings,
    )
    deployed_scores_df = deployed_model.score(test_df).selectExpr(
        *KEY_COLUMNS, LABEL, f"{PROBABILITY} AS deployed"
    )
    candidate_scores_df = training_report.predictions.filter(IS_TEST).selectExpr(
        *KEY_COLUMNS, f"{PROBABILITY} AS candidate"
    )
    joined_df = (
        lake.table("model_promotion")
        .replace(deployed_scores_df.join(candidate_scores_df, KEY_COLUMNS))
        .data
    )

    unpivoted_df = with_prediction(
        joined_df.unpivot([*KEY_COLUMNS, LABEL], None, "model", "value"), col("value")
    )
    metrics_df = metrics_with_roc(unpivoted_df, ["model"])
    candidate, deployed = sorted(metrics_df.collect())
    should_promote = (
        None not in (candidate.roc_area, deployed.roc_area)
        and candidate.roc_area > deployed.roc_area
    )
    report_df = create_local_dataframe(
        lake.spark, [candidate, deployed], metrics_df.schema.simpleString()
    )
    write_result = write_export(
        report_df.withColumn("promote", lit(should_promote)),
        lake.report_path("model_promotion"),
        JSON,
    )
    logger.info("Promote the candidate: %s; see %s", should_promote, write_result.path)
    probabilities_df = joined_df.withColumnsRenamed(
        {model: f"{model}_probability" for model in ("deployed", "candidate")}
    )
    return ModelComparison(
        probabilities_df,
        {row.model: row.asDict() for row in (deployed, candidate)},
        should_promote,
    )
