"""Tests for the ingest job's modes, validation and recovery, using synthetic vendor responses."""

import json
from datetime import date
from pathlib import Path

import pytest

from tests.odd_rows import NOON
from tests.support import march_date, to_sorted_tuples
from tickerloom.plans import raw_files
from tickerloom.plans.gold import read_gold
from tickerloom.plans.ingest import Feeds, ingest
from tickerloom.schemas import HEADLINES, INPUT_SCHEMAS, KEY_COLUMNS, LABEL
from tickerloom.sources.lake import Lake
from tickerloom.sources.tables import create_local_dataframe

TODAY = march_date(13)
FIRST_DAY = date(2026, 2, 13)


@pytest.fixture(scope="module")
def feeds(spark):
    headers = [["Date"], ["Close"]]
    market_pulls = [
        (1, "A", NOON, headers, [["2026-03-12", "2"], ["2026-03-13", "3"]]),
        (2, "B", NOON, headers, [["2026-03-13", "5"]]),
        (3, "DOWN", NOON, None, None),
    ]
    articles = [
        {"title": title, "publishedAt": "2026-03-13T09:00:00Z"}
        for title in ("second", "first")
    ]
    news_pulls = [
        (1, "A", NOON, json.dumps({"status": "ok", "articles": articles})),
        (2, "B", NOON, "timed out"),
    ]
    watchlist = [("A", None, True), ("B", None, False)]
    tables = {
        "market_pulls": market_pulls,
        "news_pulls": news_pulls,
        "watchlist": watchlist,
    }
    return Feeds(
        *(
            create_local_dataframe(spark, rows, INPUT_SCHEMAS[name])
            for name, rows in tables.items()
        )
    )


def seed_lake(lake: Lake, *dates: date) -> Lake:
    """Return a lake seeded with one bar, article and gold row for ticker A on each date."""
    rows = [(row_id, "A", day, 1.0, "first") for row_id, day in enumerate(dates)]
    seed_df = create_local_dataframe(
        lake.spark,
        rows,
        "row_id bigint, ticker string, date date, close double, headline string",
    )
    return Lake(lake.spark, lake.root, market=seed_df, news=seed_df, gold=seed_df)


def has_no_commits(lake: Lake) -> bool:
    return not any(
        table.state().version for table in (lake.market, lake.news, lake.gold)
    )


@pytest.mark.parametrize(
    "parameters",
    [
        {"lookback_days": 0},
        {"lookback_days": ""},
        {"append": "-1"},
        {"append": "1.5"},
        {"append": "", "lookback_days": 3},
    ],
)
def test_ingest_rejects_invalid_parameters(lake, feeds, parameters):
    with pytest.raises(ValueError, match="append|lookback_days"):
        ingest(lake, feeds, TODAY, **parameters)
    assert has_no_commits(lake)


def test_full_ingest_overwrites_all_tables_and_reports_results(lake, feeds):
    lake = seed_lake(lake, march_date(11))
    report = ingest(lake, feeds, TODAY, lookback_days="5", tickers=" B, ,DOWN,UNKNOWN")
    assert (report.action, report.market.rows, report.news.rows, report.gold.rows) == (
        "reload",
        1,
        0,
        1,
    )
    assert to_sorted_tuples(lake.log("ingest_runs").read(), "output", "rows") == [
        ("gold", 1),
        ("market", 1),
        ("news", 0),
    ]
    assert to_sorted_tuples(report.tickers) == [
        ("B", True),
        ("DOWN", False),
        ("UNKNOWN", False),
    ]
    assert to_sorted_tuples(lake.quarantine("news_pulls").read(), "pull_id") == [(2,)]
    assert to_sorted_tuples(read_gold(lake.gold), *KEY_COLUMNS, HEADLINES) == [
        ("B", TODAY, [])
    ]
    assert (
        next(Path(report.market.path).glob("*.csv"))
        .read_text()
        .startswith("ticker,date,open,")
    )


def test_ingest_fails_when_all_market_pulls_fail(lake, feeds):
    with pytest.raises(ValueError, match="Every market pull failed"):
        ingest(lake, feeds, TODAY, lookback_days=5, tickers=["DOWN"])
    assert has_no_commits(lake)


def test_append_validates_existing_tables_before_writing(spark, lake, feeds):
    df = seed_lake(lake, march_date(11)).market.read()
    for tables, expected_error in [
        ({"market": df, "gold": df}, FileNotFoundError),
        ({"market": df, "news": df.drop("date"), "gold": df}, ValueError),
        ({"market": df, "news": df, "gold": df.limit(0)}, FileNotFoundError),
    ]:
        with pytest.raises(expected_error):
            ingest(Lake(spark, lake.root, **tables), feeds, TODAY, append=1)
    assert has_no_commits(lake)


def test_rerun_completes_interrupted_append(lake, feeds, monkeypatch):
    lake = seed_lake(lake, march_date(11), TODAY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lake.gold, "replace", lambda *_: 1 / 0)
        ingest(lake, feeds, TODAY, append=" ", tickers=[])
    report = ingest(lake, feeds, TODAY, append=" ", tickers=[])
    assert len(report.window) == 1
    assert to_sorted_tuples(
        read_gold(lake.gold), *KEY_COLUMNS, "close", LABEL, HEADLINES
    ) == [
        ("A", march_date(11), 1.0, 1, []),
        ("A", TODAY, 3.0, None, ["first", "second"]),
    ]


def test_default_mode_is_noop_when_files_are_complete(lake, feeds):
    assert ingest(seed_lake(lake, FIRST_DAY, TODAY), feeds, TODAY).action == "complete"
    assert not Path(lake.root).exists()


def test_default_mode_appends_to_and_prunes_only_raw_files(lake, feeds):
    lake = seed_lake(lake, date(2026, 1, 5), march_date(12))
    report = ingest(lake, feeds, TODAY)
    assert (report.action, report.append_from, report.gold) == ("append", TODAY, None)
    assert to_sorted_tuples(lake.market.read(), *KEY_COLUMNS, "close") == [
        ("A", march_date(12), 1.0),
        ("A", TODAY, 3.0),
        ("B", TODAY, 5.0),
    ]
    assert [
        headline
        for _, headline in to_sorted_tuples(lake.news.read(), "row_id", "headline")
    ] == ["first", "second", "first"]
    assert not lake.gold.state().version


def test_default_mode_reloads_missing_files(lake, feeds):
    assert ingest(lake, feeds, TODAY).gold.rows == 3


def test_default_mode_reloads_on_refresh(lake, feeds):
    assert (
        ingest(seed_lake(lake, FIRST_DAY, TODAY), feeds, TODAY, refresh=True).action
        == "reload"
    )


def test_default_mode_reloads_corrupt_file(spark, lake, feeds, tmp_path):
    corrupt_path = tmp_path / "broken.parquet"
    corrupt_path.write_text("made up for the test: this is no Parquet file")
    df = spark.read.schema(INPUT_SCHEMAS["market_raw"]).parquet(str(corrupt_path))
    assert (
        ingest(Lake(spark, lake.root, market=df, news=df), feeds, TODAY).action
        == "reload"
    )


def test_cleaning_jobs_report_before_and_after_counts(spark, lake):
    rows = [
        ("A", "2026-03-01", None, "x"),
        ("A", "2026-03-02", "1", None),
        (None, "2026-03-02", None, "x"),
    ]
    raw_df = create_local_dataframe(
        spark, rows, "ticker string, date string, close string, headline string"
    )
    market_report = raw_files.store_clean_market(raw_df, lake.table("bars"))
    assert (market_report.before, market_report.after) == (
        {"rows": 3, "close": 2},
        {"rows": 2, "close": 0},
    )
    news_report = raw_files.store_clean_news(raw_df, lake.table("articles"))
    assert (news_report.before, news_report.after) == ({"rows": 3}, {"rows": 1})
