"""Tests for operators on small DataFrames: hand-computed results, optional columns and input validation."""

import pytest

from tests.support import assert_same_rows, march_date, to_sorted_tuples
from tickerloom.operators import coverage
from tickerloom.operators.features import build_features
from tickerloom.operators.gold import (
    build_gold,
    label_bars,
    normalize_gold,
    relabel_gold,
)
from tickerloom.operators.market import clean_market, upsert_market
from tickerloom.operators.market_audit import build_quality_report
from tickerloom.operators.news import clean_news, compact_news, build_daily_headlines
from tickerloom.operators.rolling import with_rolling_features
from tickerloom.operators.tone import merge_sentiment
from tickerloom.schemas import CHANGE_PCT, HEADLINES, INPUT_SCHEMAS, LABEL, SENTIMENT
from tickerloom.sources.tables import create_local_dataframe


def make_price_series(spark, closes, volumes=None):
    values = zip(closes, volumes or [1.0] * len(closes), strict=True)
    rows = [("A", march_date(day), *pair) for day, pair in enumerate(values, start=1)]
    return create_local_dataframe(
        spark, rows, "ticker string, date date, close double, volume double"
    )


def by_date(df, *columns):
    return [row[1:] for row in to_sorted_tuples(df, "date", *columns)]


def test_clean_market_handles_missing_optional_columns(spark):
    raw_df = create_local_dataframe(
        spark,
        [
            ("2026-03-01", "A", None),
            ("2026-03-02", "A", "1"),
            ("2026-03-03", "A", "9"),
            ("2026-03-03", "A", "x"),
        ],
        "date string, ticker string, close string",
    )
    assert to_sorted_tuples(clean_market(raw_df)) == [
        ("A", march_date(day), 1.0) for day in (1, 2, 3)
    ]
    assert to_sorted_tuples(build_quality_report(raw_df)) == [
        ("close", 4, 3, 1, 1, 2, 0)
    ]


def test_clean_market_is_idempotent(inputs):
    clean_df = clean_market(inputs.table("market_raw"))
    assert_same_rows(clean_market(clean_df), clean_df)


def test_upsert_matches_columns_by_name_and_replaces_entire_rows(spark):
    updates_df = create_local_dataframe(
        spark,
        [(7.0, march_date(2), "A"), (8.0, march_date(3), "A")],
        "volume double, date date, ticker string",
    )
    merged_df = upsert_market(make_price_series(spark, [1.0, 2.0]), updates_df)
    expected = [(1.0, 1.0, "kept"), (1.0, 7.0, "replaced"), (1.0, 8.0, "inserted")]
    assert by_date(merged_df, "close", "volume", "origin") == expected


def test_compact_news_preserves_daily_headlines(inputs):
    news_df = clean_news(inputs.table("news_raw"))
    assert_same_rows(
        build_daily_headlines(compact_news(news_df)), build_daily_headlines(news_df)
    )


def test_label_bars_handles_zero_and_negative_closes(spark):
    labelled_df = label_bars(
        make_price_series(spark, [0.0, 0.0, None, 5.0, 5.0, -2.0, -1.0, 0.0, -1.0])
    )
    assert by_date(labelled_df, CHANGE_PCT, LABEL) == [
        (None, None),
        (None, 1),
        (0.0, 0),
        (-140.0, 0),
        (-50.0, 0),
        (-100.0, 0),
        (None, 0),
        (None, None),
    ]


def test_build_gold_handles_empty_news(spark):
    gold_df = build_gold(
        make_price_series(spark, [1.0, 2.0]),
        create_local_dataframe(spark, [], INPUT_SCHEMAS["news_raw"]),
    )
    assert by_date(gold_df, HEADLINES, LABEL) == [([], 1), ([], None)]


def test_normalize_gold_accepts_arrays_and_drops_extra_columns(spark):
    stored_df = create_local_dataframe(
        spark,
        [("A", "2026-03-01", "stray", [" a ", None, "", "a"])],
        "ticker string, date string, headline string, headlines_list array<string>",
    )
    assert to_sorted_tuples(normalize_gold(stored_df)) == [
        ("A", march_date(1), ["a", "a"])
    ]
    with pytest.raises(ValueError, match="close"):
        relabel_gold(normalize_gold(stored_df))


def test_rolling_features_require_complete_window(spark):
    rolling_df = with_rolling_features(
        make_price_series(spark, [1.0, 2.0, 3.0, None, 0.0, 1e-308, 1e308])
    )
    assert by_date(rolling_df, "ma_3", "return_1d") == [
        (None, None),
        (None, 1.0),
        (2.0, 0.5),
        (None, None),
        (None, None),
        (None, None),
        (1e308 / 3, None),
    ]


def test_build_features_with_minimal_schema(spark, lexicon):
    gold_df = make_price_series(spark, [None, 2.0, None, 8.0, 4.0]).selectExpr(
        "*", "0.9 AS daily_avg_sentiment"
    )
    features_df = build_features(normalize_gold(gold_df), lexicon).rows
    assert not {"intraday_range_pct", "daily_avg_sentiment", "open"} & set(
        features_df.columns
    )
    # The first close is imputed with the median of the forward-filled closes (2, 2, 8, 4); labels use unfilled closes.
    expected = [
        (3.0, 0.0, 0.0, 2.0, 0),
        (2.0, 0.0, 0.0, 8.0, 0),
        (8.0, 0.0, 0.0, 4.0, 0),
    ]
    assert (
        by_date(features_df, "close", "ma_14", SENTIMENT, "next_close", LABEL)
        == expected
    )


@pytest.mark.parametrize("column", ["ticker", "date", "close", "volume"])
def test_build_features_rejects_missing_required_column(spark, lexicon, column):
    with pytest.raises(ValueError, match=column):
        build_features(
            normalize_gold(make_price_series(spark, [1.0]).drop(column)), lexicon
        )


def test_merge_sentiment_validates_both_schemas(spark):
    bars_df = make_price_series(spark, [1.0])
    with pytest.raises(ValueError, match="market data lacks.*ticker"):
        merge_sentiment(bars_df.drop("ticker"), bars_df)
    with pytest.raises(ValueError, match="sentiment data lacks.*date"):
        merge_sentiment(bars_df, bars_df.drop("date"))
    with pytest.raises(ValueError, match="no value column"):
        merge_sentiment(bars_df, bars_df.select("ticker", "date"))


def test_resolve_cache_actions_without_configured_tickers(spark):
    calls_df = create_local_dataframe(
        spark,
        [(1, march_date(1), march_date(2), [])],
        "call_id bigint, start_date date, end_date date, tickers array<string>",
    )
    empty_tickers_df = create_local_dataframe(spark, [], "ticker string")
    bars_df = make_price_series(spark, [1.0])
    assert to_sorted_tuples(
        coverage.resolve_cache_actions(calls_df, empty_tickers_df, bars_df, bars_df)
    ) == [(1, "complete", "append", "append", march_date(2))]
    empty_bars_df = bars_df.limit(0)
    assert to_sorted_tuples(
        coverage.resolve_cache_actions(
            calls_df, empty_tickers_df, empty_bars_df, empty_bars_df
        )
    ) == [(1, "reload", "reload", "reload", None)]
