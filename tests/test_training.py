"""Tests for model training, persistence and evaluation, and for the daily pipeline."""

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from tests.support import to_records, run_sql, to_sorted_tuples
from tickerloom.ml import forest_fit
from tickerloom.ml.artifacts import load_input_names, find_latest_model
from tickerloom.ml.challengers import fit_logistic
from tickerloom.ml.encoding import FeatureEncoding
from tickerloom.ml.forest import Forest
from tickerloom.ml.forest_fit import ForestSettings, fit_forest
from tickerloom.ml.metrics import metrics_with_roc
from tickerloom.ml.per_ticker import PerTickerSettings
from tickerloom.operators.feature_stats import compute_correlations
from tickerloom.plans import daily, experiments
from tickerloom.plans.promotion import compare_with_deployed
from tickerloom.plans.training import train_model, train_on_splits
from tickerloom.queries import prediction, training
from tickerloom.queries.features_sql import FEATURE_TABLE
from tickerloom.queries.gold_sql import STORED_GOLD_WINDOW
from tickerloom.queries.ingest_sql import GOLD_AFTER_APPEND_INGEST
from tickerloom.queries.inputs import LOOKBACK_WINDOW, TODAY
from tickerloom.queries.prediction_sql import REQUEST_INPUTS
from tickerloom.schemas import (
    FEATURES,
    INPUT_SCHEMAS,
    KEY_COLUMNS,
    LABEL,
    PREDICTED,
    PROBABILITY,
    SENTIMENT,
)
from tickerloom.sources.tables import create_local_dataframe

SMALL_FOREST = ForestSettings(
    trees=4, max_depth=4, min_leaf_rows=1, inputs_per_split="all"
)
START = date(2026, 1, 1)


def roc_area(pdf: pd.DataFrame, score_col: str) -> float:
    n_pos = pdf[LABEL].sum()
    return (pdf[score_col].rank()[pdf[LABEL] == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(pdf) - n_pos)
    )


def assert_matches_sentiment_baseline(
    predictions: pd.DataFrame, held_out: pd.DataFrame, score_col: str = PROBABILITY
):
    """Assert that predictions cover exactly the held-out rows, with ROC AUC near or above the sentiment baseline."""
    assert (
        len(predictions)
        == len(held_out)
        == len(predictions.merge(held_out, on=[*KEY_COLUMNS, LABEL]))
        >= 500
    )
    assert predictions[score_col].between(0, 1).all()
    assert roc_area(predictions, score_col) >= roc_area(held_out, SENTIMENT) - 0.05
    if PREDICTED in predictions:
        assert (predictions[PREDICTED] == (predictions[score_col] > 0.5)).all()


def assert_consistent_predictions(predictions: pd.DataFrame):
    assert predictions["request_id"].is_unique
    assert predictions[PROBABILITY].between(0, 1).all()
    assert (predictions[PREDICTED] == (predictions[PROBABILITY] > 0.5)).all()
    assert (
        predictions.groupby(["ticker", "sentiment_score"])[PROBABILITY].nunique().max()
        == 1
    )


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(to_records(df))


@pytest.fixture(scope="module")
def history(larger_dir):
    return pd.DataFrame(run_sql(larger_dir, FEATURE_TABLE))


@pytest.fixture(scope="module")
def held_out(history):
    return history[history["date"] >= training.TEST_START_DATE]


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic rows labelled by sentiment sign, except that ticker UP is always 1 and DOWN is always 0."""
    rng = np.random.default_rng(4)
    rows = [
        (
            ticker,
            START + timedelta(days=day),
            1.0,
            sentiment,
            {"UP": 1, "DOWN": 0}.get(ticker, int(sentiment > 0)),
        )
        for ticker in ("A", "B", "C", "DOWN", "E", "UP")
        for day, sentiment in enumerate(rng.choice([-0.6, -0.2, 0.3, 0.7], 60).tolist())
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"ticker string, date date, close double, {SENTIMENT} double, {LABEL} int",
    )


def test_every_tree_can_use_all_features_with_over_1000_tickers(spark):
    """Only the first and last tickers have positive labels, so every tree needs both one-hot features."""
    tickers = [f"T{i:04d}" for i in range(1100)]
    rows = [(ticker, START, 1.0, 0) for ticker in tickers[1:-1]]
    rows += [
        (ticker, START + timedelta(days=day), 1.0, 1)
        for ticker in (tickers[0], tickers[-1])
        for day in range(20)
    ]
    train = create_local_dataframe(
        spark, rows, f"ticker string, date date, close double, {LABEL} int"
    )
    nodes = fit_forest(
        train,
        FeatureEncoding.fit(train),
        ForestSettings(trees=76, max_depth=2, inputs_per_split="all"),
    )
    tree_features = (
        nodes.where("feature IS NOT NULL").select("feature", "root_id").distinct()
    )
    assert to_sorted_tuples(tree_features.groupBy("feature").count()) == [
        ("ticker_T0000", 76),
        ("ticker_T1099", 76),
    ]


@pytest.mark.parametrize(("cells_per_task", "tasks"), [(10_000, 2), (600, 5)])
def test_exported_trees_match_fitted_model_predictions(
    spark, planted, monkeypatch, cells_per_task, tasks
):
    monkeypatch.setattr(forest_fit, "CELLS_PER_TASK", cells_per_task)
    encoding = FeatureEncoding.fit(planted)
    tree_ids = range(6)
    vectors = forest_fit.training_vectors(planted, encoding)
    assert vectors.selectExpr("spark_partition_id()").distinct().count() == tasks
    model = forest_fit.fit_group(
        vectors, tree_ids, ForestSettings(inputs_per_split="all")
    )
    nodes = forest_fit.resolve_feature_names(
        forest_fit.export_nodes(spark, model, tree_ids), encoding
    )
    assert {"ticker_UP", "ticker_DOWN"} <= {row.feature for row in nodes.collect()}
    scored = model.transform(
        forest_fit.assemble_vectors(encoding.with_ticker_index(planted), encoding)
    )
    scores = to_pandas(
        Forest.of(nodes)
        .score(scored)
        .select(vector_to_array("probability")[1].alias("own"), PROBABILITY)
    )
    np.testing.assert_allclose(scores[PROBABILITY], scores["own"], atol=1e-12)


def test_logistic_regression_and_correlations_handle_extreme_values(spark):
    df = create_local_dataframe(
        spark,
        [(1e200, 1), (-1.7e308, 0), (1.7e308, 1), (1.0, 0)],
        f"close double, {LABEL} int",
    )
    close_term = fit_logistic(df, ["close"]).terms.first()
    assert np.isfinite(close_term[1:]).all() and close_term.coefficient > 0
    assert compute_correlations(
        df, ["close", LABEL]
    ).first().correlation == pytest.approx(0.5**0.5)


def test_per_ticker_models_save_clip_threshold_and_convergence_flag(
    spark, lake, planted
):
    for steps, converged in ((1, False), (25, True)):
        experiments.train_per_ticker(
            lake,
            planted,
            planted,
            PerTickerSettings(max_deviations=1.0, max_steps=steps),
        )
        model_dir, metadata = find_latest_model(spark, lake.model_path("per_ticker"))
        assert metadata["settings"]["max_deviations"] == 1.0
        assert set(
            to_sorted_tuples(spark.read.parquet(f"{model_dir}/models"), "converged")
        ) == {(None,), (converged,)}


def test_promotes_candidate_only_if_better_than_deployed(
    spark, lake, planted, tmp_path
):
    train = planted.where("ticker != 'E'")
    test = planted.where("ticker = 'E'")
    stump, first, second, metrics = (
        str(tmp_path / name) for name in ("stump.parquet", "first", "second", "metrics")
    )
    create_local_dataframe(
        spark, [(1, 1, None, None, None, None, 0.4)], INPUT_SCHEMAS["forest_nodes"]
    ).write.parquet(stump)
    report = compare_with_deployed(
        lake, train, test, stump, first, metrics, SMALL_FOREST
    )
    assert [scores["roc_area"] for scores in report.metrics.values()] == [
        0.5,
        1.0,
    ] and report.promote
    assert (
        to_sorted_tuples(report.probabilities, "deployed_probability") == [(0.4,)] * 60
    )
    assert not compare_with_deployed(
        lake, train, test, first, second, metrics, SMALL_FOREST
    ).promote
    assert spark.read.json(metrics).count() == 1
    with pytest.raises(ValueError, match="path of its own"):
        compare_with_deployed(lake, train, test, first, first, metrics)


def test_training_saves_reproducible_model_with_feature_names_and_metrics(
    spark, lake, planted
):
    train = planted.where("ticker != 'E'")
    test = planted.where("ticker = 'E'")
    report = train_on_splits(lake, train, test, settings=SMALL_FOREST)
    feature_names = [
        "close",
        SENTIMENT,
        "ticker_A",
        "ticker_B",
        "ticker_C",
        "ticker_DOWN",
        "ticker_UP",
    ]
    assert to_sorted_tuples(load_input_names(spark, report.model_path)) == list(
        enumerate(feature_names)
    )
    perfect_metrics = dict.fromkeys(["accuracy", "precision", "recall", "f1"], 1.0)
    assert json.loads(
        next(Path(report.metrics_path).glob("part-*.json")).read_text()
    ) == {
        "train_metrics": perfect_metrics,
        "test_metrics": perfect_metrics,
        "train_rows": 300,
        "test_rows": 60,
        "feature_count": 7,
        "train_ratio": 300 / 360,
    }
    mislabelled = test.withColumn(LABEL, 1 - test[LABEL])
    rerun = train_on_splits(
        lake, train.repartition(3), mislabelled, settings=SMALL_FOREST
    )
    assert to_sorted_tuples(
        rerun.predictions, *KEY_COLUMNS, PROBABILITY
    ) == to_sorted_tuples(report.predictions, *KEY_COLUMNS, PROBABILITY)


def test_training_rejects_invalid_datasets(lake, planted, inputs, lexicon):
    with pytest.raises(ValueError, match="test set is empty"):
        train_on_splits(lake, planted, planted.limit(0))
    with pytest.raises(ValueError, match=f"train set lacks.*{LABEL}"):
        train_on_splits(lake, planted.drop(LABEL), planted)
    with pytest.raises(FileNotFoundError, match="2020-01-01 to 2020-01-29"):
        train_model(inputs.lake("gold"), lexicon, date(2020, 1, 29))
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(planted.where("ticker = 'UP'"), [SENTIMENT])


def test_training_with_history_includes_earlier_rows_in_moving_averages(
    inputs, lexicon, features
):
    lake = inputs.lake("gold")
    report = train_model(lake, lexicon, TODAY, with_history=True, settings=SMALL_FOREST)
    assert to_sorted_tuples(report.predictions, "date")[0] == (LOOKBACK_WINDOW.start,)
    is_first_day = f"date = DATE '{LOOKBACK_WINDOW.start}'"
    assert to_sorted_tuples(
        lake.features.read().where(is_first_day), "ma_14"
    ) == to_sorted_tuples(features.rows.where(is_first_day), "ma_14")


def test_grid_search_selects_and_saves_simpler_forest_on_tie(spark, lake, planted):
    df = planted.where("ticker < 'D'")
    results = experiments.grid_search(
        lake, df, START + timedelta(days=40), (1, 3), (1, 2), SMALL_FOREST
    )
    assert to_sorted_tuples(
        results.where("is_best"), "max_depth", "min_leaf_rows", "roc_area"
    ) == [(1, 2, 1.0)]
    model_dir, metadata = find_latest_model(spark, lake.model_path("tuned"))
    saved_nodes = spark.read.parquet(f"{model_dir}/nodes")
    assert (metadata["settings"]["max_depth"], saved_nodes.count()) == (
        1,
        3 * SMALL_FOREST.trees,
    )
    rescored = Forest.of(saved_nodes).score(
        df.where(df["date"] >= START + timedelta(days=40))
    )
    metrics = metrics_with_roc(rescored, ["close"]).drop("close")
    assert to_sorted_tuples(metrics) == to_sorted_tuples(
        results.where("is_best"), *metrics.columns
    )


def test_training_job_accuracy_matches_sentiment_baseline(spark, larger_dir, held_out):
    test, train = sorted(
        to_records(training.train_model(spark, larger_dir)),
        key=lambda row: row["split"],
    )
    assert (train["n_rows"], train["n_rows"] + test["n_rows"]) == (
        len(held_out) * 4 // 5,
        len(held_out),
    )
    assert train["n_up"] + test["n_up"] == held_out[LABEL].sum()
    assert 25 < train["feature_count"] <= 25 + held_out["ticker"].nunique()
    assert (
        train["accuracy"]
        >= ((held_out[SENTIMENT] > 1e-9) == held_out[LABEL]).mean() - 0.06
    )


def test_forest_matches_baseline_on_held_out_data(spark, larger_dir, history, held_out):
    predictions = to_pandas(training.train_from_splits(spark, larger_dir))
    assert len(predictions) == len(history)
    assert_matches_sentiment_baseline(
        predictions[predictions["split"] == "test"], held_out
    )


def test_promotion_compares_candidate_and_deployed_roc_auc(spark, larger_dir, held_out):
    pdf = to_pandas(training.model_promotion(spark, larger_dir))
    assert_matches_sentiment_baseline(pdf, held_out, "candidate_probability")
    deployed_auc, candidate_auc = (
        roc_area(pdf, f"{model}_probability") for model in ("deployed", "candidate")
    )
    np.testing.assert_allclose(
        pdf[["deployed_roc_area", "candidate_roc_area"]],
        [[deployed_auc, candidate_auc]] * len(pdf),
    )
    assert (pdf["promote"] == (candidate_auc > deployed_auc)).all()


def test_walk_forward_trains_only_on_prior_months(spark, larger_dir, history):
    predictions = to_pandas(training.train_walk_forward(spark, larger_dir))
    assert_matches_sentiment_baseline(predictions, history[history["date"] >= START])
    expected_sizes = {
        (month, (history["date"] < month).sum())
        for month in training.WALK_FORWARD_MONTHS
    }
    assert (
        set(zip(predictions["month_start"], predictions["train_rows"], strict=True))
        == expected_sizes
    )


def test_grid_search_evaluates_on_validation_set(spark, larger_dir, history):
    results = to_pandas(training.train_grid_search(spark, larger_dir))
    validation = history[
        (history["date"] >= training.VALIDATION_START_DATE)
        & (history["date"] < training.TEST_START_DATE)
    ]
    grid = sorted(zip(results["max_depth"], results["min_leaf_rows"], strict=True))
    assert grid == [(4, 4), (4, 32), (8, 4), (8, 32)]
    assert (results["validation_rows"] == len(validation)).all()
    assert (results["tp"] + results["fn"] == validation[LABEL].sum()).all()
    (best_auc,) = results.loc[results["is_best"], "roc_area"]
    assert (
        best_auc == results["roc_area"].max() >= roc_area(validation, SENTIMENT) - 0.05
    )


def test_sentiment_features_improve_roc_auc(spark, larger_dir, held_out):
    predictions = to_pandas(training.train_sentiment_ablation(spark, larger_dir))
    assert_matches_sentiment_baseline(predictions, held_out, "probability_with")
    assert roc_area(predictions, "probability_with") > roc_area(
        predictions, "probability_without"
    )


def test_boosted_trees_match_baseline_on_held_out_data(spark, larger_dir, held_out):
    assert_matches_sentiment_baseline(
        to_pandas(training.train_boosted(spark, larger_dir)), held_out
    )


def test_tickers_with_enough_history_get_their_own_model(
    spark, larger_dir, history, held_out
):
    predictions = to_pandas(training.train_per_ticker(spark, larger_dir))
    train = history[history["date"] < training.TEST_START_DATE]
    counts = (
        train.groupby("ticker")[LABEL]
        .agg(["size", "nunique"])
        .reindex(predictions["ticker"], fill_value=0)
    )
    assert len(predictions) == len(held_out)
    assert predictions["train_rows"].tolist() == counts["size"].tolist()
    assert (
        predictions["own_model"].tolist()
        == ((counts["size"] >= 30) & (counts["nunique"] == 2)).tolist()
    )
    np.testing.assert_allclose(
        predictions.loc[~predictions["own_model"], PROBABILITY], train[LABEL].mean()
    )
    assert roc_area(predictions, PROBABILITY) > 0.53


def test_logistic_regression_converges_to_l2_regularized_optimum(spark, data_dir):
    terms = (
        to_pandas(training.train_logistic(spark, data_dir))
        .set_index("term")
        .loc[[*FEATURES, "intercept"]]
    )
    features_pdf = pd.DataFrame(run_sql(data_dir, FEATURE_TABLE))
    train = features_pdf[features_pdf["date"] < training.TEST_START_DATE]
    values = train[FEATURES].to_numpy(float)
    np.testing.assert_allclose(
        terms["feature_mean"][:-1], values.mean(axis=0), rtol=1e-9
    )
    np.testing.assert_allclose(terms["feature_std"][:-1], values.std(axis=0), rtol=1e-9)
    design = np.column_stack(
        [(values - values.mean(axis=0)) / values.std(axis=0), np.ones(len(values))]
    )
    weights = np.zeros(26)
    penalty = np.array([0.01] * 25 + [0])
    labels = train[LABEL].to_numpy()
    for _ in range(10_000):
        weights -= 0.3 * (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) / len(labels)
            + penalty * weights
        )
    np.testing.assert_allclose(terms["coefficient"], weights, atol=0.001)


def test_saved_model_scores_every_valid_request(spark, data_dir):
    predictions = to_pandas(prediction.train_then_predict(spark, data_dir))
    assert_consistent_predictions(predictions)
    request_inputs = run_sql(
        data_dir, f"WITH gold_history AS ({STORED_GOLD_WINDOW}) FROM ({REQUEST_INPUTS})"
    )
    expected = {
        (row["request_id"], row["source_date"], row[SENTIMENT])
        for row in request_inputs
    }
    assert (
        set(
            zip(
                predictions["request_id"],
                predictions["source_date"],
                predictions["sentiment_score"],
                strict=True,
            )
        )
        == expected
    )


def test_daily_run_predicts_from_ingested_bars(spark, sample_dir):
    predictions = to_pandas(prediction.daily_cycle(spark, sample_dir))
    assert_consistent_predictions(predictions)
    gold = pd.DataFrame(run_sql(sample_dir, GOLD_AFTER_APPEND_INGEST))
    gold = gold[gold["date"] >= LOOKBACK_WINDOW.start].sort_values("date")
    labelled = gold[gold.duplicated("ticker", keep="last")]
    source_dates = labelled.groupby(labelled["ticker"].str.strip().str.upper())[
        "date"
    ].max()
    assert len(predictions) > 100
    assert (
        predictions["source_date"].tolist()
        == source_dates[predictions["ticker"]].tolist()
    )


def test_daily_run_logs_and_resumes_from_failed_stage(lake, monkeypatch):
    completed_stages = []
    failures = [OSError("disk full")]

    def fake_train(*_, **__):
        if failures:
            raise failures.pop()
        completed_stages.append("train")

    monkeypatch.setattr(
        daily, "ingest", lambda *_, **__: completed_stages.append("ingest")
    )
    monkeypatch.setattr(daily, "train_model", fake_train)
    monkeypatch.setattr(
        daily, "predict", lambda *_, **__: completed_stages.append("predict")
    )
    with pytest.raises(daily.StageFailed, match="train stage"):
        daily.run_daily(lake, None, None, None, TODAY)
    assert completed_stages == ["ingest"]
    assert daily.run_daily(lake, None, None, None, TODAY) == ["train", "predict"]
    assert daily.run_daily(lake, None, None, None, TODAY) == []
    assert completed_stages == ["ingest", "train", "predict"]
    failed_runs = lake.log("daily_runs").read().where("status = 'failed'")
    assert to_sorted_tuples(failed_runs, "stage", "error") == [
        ("train", "OSError('disk full')")
    ]
