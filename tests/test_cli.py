"""Tests for the command-line interface."""

import pytest

from tests.support import to_sorted_tuples
from tickerloom.cli import main
from tickerloom.schemas import HEADLINES, KEY_COLUMNS, LABEL
from tickerloom.sources.outside import read_csv


def test_builds_and_exports_gold_from_existing_csv_files(
    lake, sample_dir, tmp_path, capsys
):
    market_path = tmp_path / "market.csv"
    news_path = tmp_path / "news.csv"
    market_path.write_text(
        "date,close,ticker\n2026-03-12,9,A\n2026-03-12,1,A\n2026-03-13,2,A\n"
    )
    news_path.write_text(
        "date,ticker,headline,url\n2026-03-12,A,second,\n2026-03-12,A,first,\n"
    )
    common_args = ["--inputs", sample_dir, "--lake", lake.root, "--today", "2026-03-13"]
    main(
        [
            "refresh-gold",
            *common_args,
            "--adopt-market",
            str(market_path),
            "--adopt-news",
            str(news_path),
        ]
    )
    main(["export-gold", *common_args, "--to", str(tmp_path / "gold")])
    assert "rows=2" in capsys.readouterr().out
    assert to_sorted_tuples(
        read_csv(lake.spark, str(tmp_path / "gold")), "date", "close", LABEL, HEADLINES
    ) == [
        ("2026-03-12", "1.0", "1", '["second","first"]'),
        ("2026-03-13", "2.0", None, "[]"),
    ]


def test_stream_and_query_commands_write_output_tables(lake, sample_dir):
    common_args = ["--inputs", sample_dir, "--lake", lake.root]
    main(["stream", *common_args, "rolling-features"])
    main(["query", *common_args, "price_returns"])
    returns = to_sorted_tuples(
        lake.table("query.price_returns").read(), *KEY_COLUMNS, "return_1d"
    )
    latest_by_ticker = {
        ticker: (ticker, day, daily_return) for ticker, day, daily_return in returns
    }
    assert to_sorted_tuples(
        lake.table("rolling_features").read(), *KEY_COLUMNS, "return_1d"
    ) == list(latest_by_ticker.values())


def test_job_requires_directory_arguments():
    with pytest.raises(SystemExit):
        main(["train"])
