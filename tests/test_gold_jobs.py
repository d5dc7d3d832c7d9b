"""Tests for jobs on the gold table and other warehouse tables."""

import pytest

from tests.support import assert_same_rows, march_date, to_sorted_tuples
from tickerloom.operators.gold import normalize_gold
from tickerloom.plans.backfill import backfill_gold, read_completed_runs
from tickerloom.plans.features import store_features, update_features
from tickerloom.plans.gold import append_gold, load_gold, read_gold, refresh_gold
from tickerloom.plans.warehouse import (
    LoadReport,
    fetch_table,
    load_table,
    require_window,
)
from tickerloom.schemas import (
    GOLD_COLUMNS,
    HEADLINES,
    INPUT_SCHEMAS,
    KEY_COLUMNS,
    LABEL,
)
from tickerloom.settings import DateWindow
from tickerloom.sources.lake import Lake
from tickerloom.sources.tables import create_local_dataframe


def bars(spark, *rows):
    """Build a DataFrame of price bars from ``(ticker, day of March, close)`` tuples."""
    dated_rows = [(ticker, march_date(day), close, 1.0) for ticker, day, close in rows]
    return create_local_dataframe(
        spark, dated_rows, "ticker string, date date, close double, volume double"
    )


def make_lake(spark, root, market_df, gold_df=None):
    return Lake(
        spark,
        str(root),
        market=market_df,
        news=create_local_dataframe(spark, [], INPUT_SCHEMAS["news_raw"]),
        gold=gold_df,
    )


def test_load_gold_enforces_schema_and_latest_load_takes_precedence(spark, lake):
    with pytest.raises(ValueError, match="truncate or append"):
        load_gold(lake, bars(spark), "merge")
    assert not lake.gold.exists()
    assert load_gold(lake, bars(spark, ("A", 1, 1.0)), " Append ") == LoadReport(
        lake.gold.path, "append", 1
    )
    load_gold(lake, bars(spark, ("A", 1, 2.0)), "append")
    assert read_gold(lake.gold).columns == GOLD_COLUMNS
    assert to_sorted_tuples(lake.gold.read(), "close", "open", HEADLINES) == [
        (1.0, None, "[]"),
        (2.0, None, "[]"),
    ]
    assert to_sorted_tuples(normalize_gold(lake.gold.read(numbered=True)), "close") == [
        (2.0,)
    ]
    assert load_gold(lake, bars(spark)).mode == "truncate"
    assert lake.gold.read().isEmpty()


def test_named_table_keeps_all_rows_and_returns_them_sorted(spark, lake):
    df = create_local_dataframe(
        spark,
        [("B", "2026-03-01"), ("A", "2026-03-02"), ("A", "never")],
        "ticker string, date string",
    )
    assert load_table(lake, "feed", df).rows == 3
    assert fetch_table(lake.table("feed")).collect() == [
        ("A", None),
        ("A", march_date(2)),
        ("B", march_date(1)),
    ]
    with pytest.raises(FileNotFoundError, match="2026-03-03 to 2026-03-04"):
        require_window(lake.table("feed"), DateWindow(march_date(3), march_date(4)))


def test_gold_jobs_reject_invalid_parameters_and_inputs(spark, lake):
    bars_df = bars(spark, ("A", 1, 1.0))
    empty_df = bars(spark)
    for job in (refresh_gold, append_gold):
        with pytest.raises(ValueError, match="at least 1"):
            job(make_lake(spark, lake.root, bars_df, bars_df), march_date(1), 0)
        with pytest.raises(FileNotFoundError, match="news"):
            job(Lake(spark, lake.root, market=bars_df, gold=bars_df), march_date(1), 1)
        with pytest.raises(ValueError, match="is empty"):
            job(make_lake(spark, lake.root, empty_df, bars_df), march_date(1), 1)
    with pytest.raises(FileNotFoundError, match="gold table"):
        append_gold(make_lake(spark, lake.root, bars_df, empty_df), march_date(1), 1)


def test_incremental_appends_rewrite_only_recent_rows_and_match_batch_append(
    spark, tmp_path
):
    market_df = bars(
        spark, ("A", 10, 2.0), ("A", 11, 1.0), ("B", 11, 9.0), ("C", 11, 1.0)
    )
    gold_df = bars(
        spark,
        *(("A", day, float(day)) for day in [*range(1, 10), 9, 12]),
        ("B", 1, 3.0),
        ("B", 2, None)
    )
    daily_lake, batch_lake = (
        make_lake(spark, tmp_path / name, market_df, gold_df)
        for name in ("daily", "at-once")
    )
    assert append_gold(daily_lake, march_date(10)).mode == "truncate"
    assert append_gold(daily_lake, march_date(11)) == LoadReport(
        daily_lake.gold.path, "upsert", 5
    )
    assert daily_lake.gold.read().columns == GOLD_COLUMNS
    append_gold(batch_lake, march_date(11), 2)
    assert_same_rows(read_gold(daily_lake.gold), read_gold(batch_lake.gold))

    load_gold(daily_lake, bars(spark, ("A", 1, 7.0)), "append")
    append_gold(daily_lake, march_date(11))
    assert to_sorted_tuples(read_gold(daily_lake.gold), *KEY_COLUMNS, "close", LABEL)[
        :2
    ] == [("A", march_date(1), 7.0, 0), ("A", march_date(2), 2.0, 1)]


def test_append_relabels_old_row_without_rewriting_intervening_weeks(spark, tmp_path):
    gold_df = bars(
        spark, ("HALTED", 1, 1.0), *(("A", day, 1.0) for day in range(1, 30))
    )
    lake = make_lake(
        spark,
        tmp_path,
        bars(spark, ("A", 30, 2.0), ("A", 31, 3.0), ("HALTED", 31, 2.0)),
        gold_df,
    )
    append_gold(lake, march_date(30))
    intervening_window = DateWindow(march_date(9), march_date(22))
    files_before = lake.gold.read(intervening_window).inputFiles()
    append_gold(lake, march_date(31))
    assert to_sorted_tuples(
        lake.gold.read().filter("ticker = 'HALTED'"), "date", LABEL
    ) == [(march_date(1), 1), (march_date(31), None)]
    assert sorted(lake.gold.read(intervening_window).inputFiles()) == sorted(
        files_before
    )


def test_interrupted_backfill_resumes_and_matches_batch_append(
    spark, tmp_path, monkeypatch
):
    market_df = bars(spark, ("A", 2, 2.0), ("A", 3, 1.0), ("B", 3, 5.0))
    gold_df = bars(spark, ("A", 1, 1.0), ("B", 1, 0.0), ("B", 3, 0.0))
    lake = make_lake(spark, tmp_path / "daily", market_df, gold_df)
    window = DateWindow(march_date(2), march_date(4))
    original_upsert = lake.gold.upsert
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            lake.gold,
            "upsert",
            lambda rows, step: (
                1 / 0 if "03-03" in step.job else original_upsert(rows, step)
            ),
        )
        backfill_gold(lake, window)
    assert to_sorted_tuples(read_completed_runs(lake, window), "run_date") == [
        (march_date(2),)
    ]
    expected_log = [
        (march_date(2), 1, 0, 1, 4, 3),
        (march_date(3), 1, 1, 2, 5, 2),
        (march_date(4), 0, 0, 0, 5, 2),
    ]
    assert to_sorted_tuples(backfill_gold(lake, window)) == expected_log
    state_before = lake.gold.state()
    backfill_gold(lake, window)
    assert lake.gold.state() == state_before

    batch_lake = make_lake(spark, tmp_path / "at-once", market_df, gold_df)
    for _ in range(2):
        append_gold(batch_lake, window.end, len(window))
    assert_same_rows(read_gold(lake.gold), read_gold(batch_lake.gold))


def test_feature_update_is_incremental_and_idempotent(spark, lake, lexicon):
    history_df = bars(
        spark, *((ticker, day, float(day)) for ticker in "AB" for day in range(1, 21))
    )
    lake = make_lake(
        spark, lake.root, bars(spark, ("A", 21, 1.0), ("A", 22, 2.0)), history_df
    )
    store_features(lake, normalize_gold(history_df), lexicon)
    append_gold(lake, march_date(22), 2)
    assert update_features(lake, lexicon, march_date(21)).count() == 2
    updated_df = lake.features.read()
    update_features(lake, lexicon, march_date(21))
    assert_same_rows(lake.features.read(), updated_df)
