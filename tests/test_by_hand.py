"""Tests for report queries against hand-calculated results on a small synthetic dataset."""

from datetime import UTC, date, datetime
from statistics import correlation

import pytest

from tests.support import assert_same_rows, march_date, write_inputs
from tickerloom.queries import (
    features,
    gold,
    ingest,
    market,
    monitoring,
    news,
    prediction,
    sentiment,
    training,
)
from tickerloom.schemas import SENTIMENT

FEB_12 = date(2026, 2, 12)
FEB_13 = date(2026, 2, 13)
NOON = datetime(2026, 3, 12, 12)


def table(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by ``columns``, padding short rows with nulls."""
    column_names = columns.split()
    return [
        dict.fromkeys(column_names) | dict(zip(column_names, row, strict=False))
        for row in rows
    ]


def assert_rows(actual_df, columns: str, *rows: tuple) -> None:
    assert_same_rows(actual_df.select(*columns.split()), table(columns, *rows))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write inputs with a single-tree forest. The headlines "good", "great" and "bad" score 0.25, 0.875 and -0.25."""
    return write_inputs(
        tmp_path_factory.mktemp("by-hand"),
        watchlist=table(
            "ticker company configured",
            ("A", "Acme", True),
            ("B", None, False),
            ("C",),
            ("D",),
        ),
        lexicon=table(
            "token valence",
            ("good", 1.0),
            ("great", 7.0),
            ("bad", -1.0),
            ("dull", -0.5),
        ),
        lexicon_modifiers=table("token effect", ("not", "negate")),
        market_raw=table(
            "row_id ticker date close",
            (1, "A", "2026-02-13"),
            (2, "A", "2026-03-05", "10"),
            (3, "A", "2026-03-06", "11"),
            (4, "A", "2026-03-06", "11.0"),
            (5, "A", "2026-03-06T10:00:00", "junk"),
            (6, "A", "2026-03-09", "20"),
            (7, "B", "2026-03-05"),
            (8, "B", "2026-03-13", ""),
            (9, None, "soon", "1"),
            (10, "D", "2026-02-13", "1"),
            (11, "D", "2026-03-13", "1"),
        ),
        news_raw=table(
            "row_id ticker date headline",
            (1, "A", "2026-03-05", "good"),
            (2, "A", "2026-03-05", " good "),
            (3, "A", "2026-03-05", " "),
            (4, "A", "2026-03-06T23:00:00-05:00", "great"),
            (5, "A", "2026-03-09", "bad"),
            (6, "A", "never", "not very good, GOOD"),
            (7, None, "2026-03-09", "good"),
            (8, "B", "2026-03-13", "calm"),
            (9, "B", "2026-03-14"),
        ),
        gold_history=table(
            "row_id ticker date close adj_close headlines_list",
            (1, "A", FEB_12, 8.0, 8.0),
            (2, "A", march_date(4), 10.0, 10.0, '["good"]'),
            (3, "A", march_date(5), 20.0, 20.0, '["bad"]'),
            (4, "A", march_date(6), 10.0, 22.0, '["great"]'),
            (5, "A", march_date(9), 25.0, 55.0),
            (6, "a ", march_date(6), 1.0),
            (7, "a ", march_date(3), 1.0),
            (8, "D", FEB_13, 0.25),
            (9, "D", march_date(2), 0.5),
        ),
        forest_nodes=table(
            "node_id root_id share_up feature threshold left_id right_id",
            (1, 1, 0.0, SENTIMENT, -0.1, 2, 3),
            (2, 1, 0.125),
            (3, 1, 0.0, SENTIMENT, 0.1, 4, 5),
            (4, 1, 0.5),
            (5, 1, 0.75),
        ),
        scoring_requests=table(
            "request_id received_at ticker headline",
            *[(1, datetime(2026, 3, 6, 3, tzinfo=UTC), " a", "bad")] * 2,
            (2, datetime(2026, 3, 14, 12, tzinfo=UTC), "D", "good"),
            (3, datetime(2026, 3, 13, 12, tzinfo=UTC), "D", "good"),
            (4, NOON, "A", " "),
        ),
        market_pulls=table(
            "pull_id ticker fetched_at headings cells",
            (
                *(1, "A", NOON),
                [["Close", "A"], [" DATE "], ["close"], ["Adj Close"]],
                [
                    ["1", "2026-03-02T23:00:00-05:00", "9", "4"],
                    ["2", "never"],
                    ["x", "2026-03-03"],
                ],
            ),
            (2, "A", datetime(2026, 3, 13)),
            (3, "Z", NOON, [["when"], ["Volume"]], [["2026-03-02", "5"]]),
            (4, "B", NOON, [["Date"], ["Note"]], [["2026-03-02", "1"]]),
        ),
        news_pulls=table(
            "pull_id ticker fetched_at payload",
            (1, "A", NOON, '{"status": "ok", "articles": [{}, {}]}'),
            (2, "B", NOON, '{"status": "ok"}'),
            (3, "C", NOON, '{"status": "error"}'),
        ),
        ingest_calls=table(
            "call_id received_at payload arg_tickers arg_lookback_days arg_append",
            (1, datetime(2026, 3, 14, 3, tzinfo=UTC)),
            (2, NOON, '{"append": null, "tickers": [" a ", "", 5, "a"]}', "B"),
            (3, NOON, '{"lookback_days": null}', "B, ,b", "9", " 2 "),
            (4, NOON, '{"append": 1', None, "3"),
            (5, NOON, '{"lookback_days": 3}', None, None, ""),
            (6, NOON, '{"append": 2.0}'),
            (7, NOON, None, None, "100000"),
        ),
    )


def test_ingest_call_modes(spark, folder):
    assert_rows(
        ingest.ingest_call_modes(spark, folder),
        "call_id mode days start_date end_date tickers",
        (1, "cached", 29, FEB_13, march_date(13), []),
        (2, "append", 1, march_date(12), march_date(12), ["a", "a"]),
        (3, "append", 2, march_date(11), march_date(12), ["B", "b"]),
        (4, "full", 3, march_date(10), march_date(12), []),
        *((call_id, "error") for call_id in (5, 6, 7)),
    )


def test_market_coverage_and_news_search_plan(spark, folder):
    assert_rows(
        ingest.market_coverage(spark, folder),
        "ticker first_date last_date n_days action append_from",
        ("A", FEB_13, march_date(9), 4, "append", march_date(10)),
        ("B", march_date(5), march_date(13), 2, "reload"),
        ("C", None, None, 0, "reload"),
        ("D", FEB_13, march_date(13), 2, "complete"),
    )
    assert_rows(
        ingest.news_search_plan(spark, folder),
        "ticker search_phrase last_date from_date",
        ("A", '"Acme" or "A"', march_date(9), march_date(10)),
        ("B", '"B" or "B"', march_date(13), None),
        ("C", '"C" or "C"', None, FEB_13),
        ("D", '"D" or "D"', None, FEB_13),
    )


def test_vendor_responses(spark, folder):
    assert_rows(
        market.market_frames(spark, folder),
        "pull_id pos ticker date close adj_close volume",
        (1, 0, "A", march_date(2), 1.0, 4.0),
        (1, 2, "A", march_date(3)),
        (3, 0, "Z", march_date(2), None, None, 5.0),
    )
    assert_rows(
        ingest.fetch_failures(spark, folder),
        "source ticker pulls failed_pulls rows_returned failing last_ok_at",
        ("market", "A", 2, 1, 3, True, NOON),
        ("market", "B", 1, 1, 0, True),
        ("market", "C", 0, 0, 0, True),
        ("market", "D", 0, 0, 0, True),
        ("market", "Z", 1, 0, 1, False, NOON),
        ("news", "A", 1, 0, 2, False, NOON),
        ("news", "B", 1, 0, 0, False, NOON),
        ("news", "C", 1, 1, 0, True),
        ("news", "D", 0, 0, 0, True),
    )


def test_market_rejects_and_revisions(spark, folder):
    assert_rows(
        market.market_rejects(spark, folder),
        "row_id column_name raw_text row_dropped",
        (5, "close", "junk", False),
        (8, "close", "", False),
        (9, "ticker", None, True),
        (9, "date", "soon", True),
    )
    assert_rows(
        market.market_revisions(spark, folder),
        "ticker date versions distinct_versions first_close last_close close_lost",
        ("A", march_date(6), 3, 2, 11.0, None, True),
    )


def test_market_gaps_and_filled_runs(spark, folder):
    assert_rows(
        market.market_gaps(spark, folder),
        "ticker previous_date next_date missing_days",
        ("B", march_date(5), march_date(13), 2),
        ("D", FEB_13, march_date(13), 3),
    )
    assert_rows(
        market.market_filled_runs(spark, folder),
        "ticker first_date last_date n_rows direction close",
        ("A", FEB_13, FEB_13, 1, "backward", 10.0),
        ("A", march_date(6), march_date(6), 1, "forward", 10.0),
        ("B", march_date(5), march_date(13), 2, "none"),
    )


def test_news_quality_and_lexicon_usage(spark, folder):
    assert_rows(
        news.news_quality(spark, folder),
        "outcome n_rows n_tickers",
        *(
            (outcome, 1, 1)
            for outcome in ("bad_date", "no_headline", "blank_headline", "repeat")
        ),
        ("no_ticker", 1, 0),
        ("no_bar", 2, 2),
        ("in_gold", 2, 1),
    )
    assert_rows(
        sentiment.lexicon_usage(spark, folder),
        "token hits negated_hits n_rows n_tickers",
        ("good", 5, 2, 4, 1),
        ("great", 1, 0, 1, 1),
        ("bad", 1, 0, 1, 1),
        ("dull", 0, 0, 0, 0),
    )


def test_sentiment_per_bar_and_correlation_with_returns(spark, folder):
    keys_without_news = [
        ("A", FEB_13),
        ("A", march_date(6)),
        ("D", FEB_13),
        ("D", march_date(13)),
    ]
    assert_rows(
        sentiment.news_next_session(spark, folder),
        "ticker date n_headlines n_carried avg_sentiment",
        ("A", march_date(5), 1, 0, 0.25),
        ("A", march_date(9), 2, 1, 0.3125),
        *((*key, 0, 0, 0.0) for key in keys_without_news),
    )
    assert_rows(
        sentiment.sentiment_panel(spark, folder),
        "ticker date n_articles daily_avg_sentiment",
        ("A", march_date(5), 3, 0.5 / 3),
        ("A", march_date(9), 1, -0.25),
        ("B", march_date(13), 1, 0.0),
        *((*key, 0, 0.0) for key in [*keys_without_news, ("B", march_date(5))]),
    )
    assert_rows(
        sentiment.sentiment_vs_return(spark, folder),
        "ticker n_days correlation positive_days negative_days up_rate_positive up_rate_negative",
        ("A", 3, correlation([0.25, -0.25, 0.875], [100, -50, 150]), 2, 1, 1.0, 0.0),
    )


def test_gold_append_changes_and_reconciliation(spark, folder):
    assert_rows(
        gold.gold_append_changes(spark, folder),
        "ticker date change_type old_close new_close old_pct new_pct old_target_up new_target_up",
        ("A", march_date(6), "relabelled", 10.0, 10.0, 150.0, 100.0, 1, 1),
        ("A", march_date(9), "replaced", 25.0, 20.0),
        ("D", march_date(2), "relabelled", 0.5, 0.5, None, 100.0, None, 1),
        ("D", march_date(13), "inserted", None, 1.0),
    )
    assert_rows(
        gold.gold_reconcile(spark, folder),
        "ticker shared_days stored_only rebuilt_only max_close_gap label_conflicts",
        ("A", 3, 2, 1, 10.0, 0),
        ("a ", 0, 2, 0, None, 0),
        ("D", 1, 1, 1, 0.75, 1),
    )


def test_gold_ticker_variants_and_distorted_labels(spark, folder):
    assert_rows(
        gold.gold_stray_spellings(spark, folder),
        "ticker stored_ticker n_rows missing_bars first_date last_date",
        ("A", "a ", 2, 1, march_date(3), march_date(6)),
    )
    assert_rows(
        gold.gold_distorted_labels(spark, folder),
        "ticker date next_day_price_change_pct adjusted_change_pct target_up",
        ("A", march_date(5), -50.0, 10.0, 0),
    )


def test_feature_window_effect(spark, folder):
    """Excluding A's first bar raises the median lag from 9 to 10, which also replaces that bar's lagged close of 8."""
    effects_df = features.feature_window_effect(spark, folder).filter(
        "feature IN ('close', 'close_lag_1')"
    )
    assert_rows(
        effects_df,
        "feature n_rows n_different mean_abs_difference",
        ("close", 5, 0, 0.0),
        ("close_lag_1", 5, 3, 0.8),
    )


def test_baseline_metrics(spark, folder):
    """Each ticker's first return is imputed with the median (0.625), so the momentum baseline predicts up."""
    assert_rows(
        training.baseline_metrics(spark, folder),
        "predictor tp fp fn tn accuracy precision recall f1",
        ("always_up", 4, 2, 0, 0, 4 / 6, 4 / 6, 1.0, 0.8),
        ("never_up", 0, 0, 4, 2, 2 / 6, 0.0, 0.0, 0.0),
        ("momentum", 3, 2, 1, 0, 0.5, 0.6, 0.75, 6 / 9),
        ("sentiment", 2, 0, 2, 2, 4 / 6, 1.0, 0.5, 4 / 6),
    )


def test_request_replay_uses_preceding_28_days(spark, folder):
    assert_rows(
        prediction.request_replay(spark, folder),
        "request_id ticker request_date sentiment_score source_date predicted_probability_up target_up",
        (1, "A", march_date(5), -0.25, march_date(4), 0.125, 1),
        (2, "D", march_date(14), 0.25),
        (3, "D", march_date(13), 0.25, FEB_13, 0.75, 1),
    )


def test_calibration_and_headline_impact(spark, folder):
    assert_rows(
        monitoring.forest_calibration(spark, folder),
        "bucket n_rows mean_probability up_rate precision recall",
        (75, 2, 0.75, 1.0, 1.0, 0.5),
        (50, 3, 0.5, 2 / 3, 0.8, 1.0),
        (12, 1, 0.125, 0.0, 4 / 6, 1.0),
    )
    assert_rows(
        monitoring.headline_impact(spark, folder),
        "ticker place headline sentiment_score predicted_probability_up impact",
        ("A", 1, "bad", -0.25, 0.125, -0.375),
        ("A", 2, "good", 0.25, 0.75, 0.25),
        ("A", 3, "great", 0.875, 0.75, 0.25),
    )


def test_next_day_forecast_and_strategy_backtest(spark, folder):
    assert_rows(
        prediction.next_day_forecast(spark, folder),
        "ticker stored_ticker source_date close predicted_target_up predicted_probability_up",
        ("A", "A", march_date(9), 25.0, 0, 0.5),
        ("D", "D", march_date(2), 0.5, 0, 0.5),
    )
    assert_rows(
        monitoring.strategy_backtest(spark, folder),
        "date n_held strategy_return market_return strategy_value market_value drawdown",
        (FEB_12, 0, 0.0, 0.25, 1.0, 1.25, 0.0),
        (FEB_13, 0, 0.0, 1.0, 1.0, 2.5, 0.0),
        (march_date(3), 0, 0.0, 0.0, 1.0, 2.5, 0.0),
        (march_date(4), 1, 1.0, 1.0, 2.0, 5.0, 0.0),
        (march_date(5), 0, 0.0, -0.5, 2.0, 2.5, 0.0),
        (march_date(6), 1, 1.5, 1.5, 5.0, 6.25, 0.0),
    )


def test_top_ten_picks_are_ranked_by_probability_then_ticker(spark, tmp_path):
    closes = {**dict.fromkeys("aABCDEFGHI", 1.0), "A": 0.0, "z": 4.0}
    bars = [
        (1, ticker, march_date(day), price)
        for ticker, close in closes.items()
        for day, price in ((2, close), (3, 2.0))
    ]
    tree = [(1, 1, 0.0, "close", 3.0, 2, 3), (2, 1, 0.25), (3, 1, 0.5)]
    input_dir = write_inputs(
        tmp_path,
        gold_history=table("row_id ticker date close", *bars),
        forest_nodes=table(
            "node_id root_id share_up feature threshold left_id right_id", *tree
        ),
    )
    assert_rows(
        monitoring.forest_top_picks(spark, input_dir),
        "pick ticker predicted_probability_up target_up realized_pct",
        (1, "z", 0.5, 0, -50.0),
        (2, "A", 0.25, 1, None),
        *(
            (rank, ticker, 0.25, 1, 100.0)
            for rank, ticker in enumerate("BCDEFGHI", start=3)
        ),
    )
