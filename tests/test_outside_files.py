"""Tests that reading external files preserves row order regardless of size, format and row IDs."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, march_date, to_sorted_tuples
from tickerloom.operators.market import clean_market
from tickerloom.operators.news import clean_news, build_daily_headlines
from tickerloom.plans.raw_files import append_news_file
from tickerloom.schemas import HEADLINES
from tickerloom.session import temporarily
from tickerloom.sources.lake import Lake
from tickerloom.sources.outside import read_csv, read_in_order
from tickerloom.sources.tables import create_local_dataframe, read_table


def test_row_ids_preserve_order_across_files(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"ticker,headline\r\nA,first\r\n")
    (tmp_path / "2.csv").write_bytes(
        b'ticker,headline\nA,"second,\n""quoted"""\nA,third\n'
    )
    headlines = [
        headline
        for _, headline in to_sorted_tuples(
            read_in_order(spark, str(tmp_path)), "row_id", "headline"
        )
    ]
    assert headlines == ["first", 'second,\n"quoted"', "third"]


def test_large_csv_without_multiline_is_partitioned_and_preserves_order(
    spark, tmp_path
):
    path = tmp_path / "bars.csv"
    path.write_text(
        "ticker,date,close\r\n"
        + "".join(f"A,2026-03-01,{line}\r\n" for line in range(20_000))
    )
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        partition_ids_df = read_csv(spark, str(path), line_breaks=False).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids_df.distinct().count() > 3
        df = read_in_order(spark, str(path), line_breaks=False)
    assert [int(close) for _, close in to_sorted_tuples(df, "row_id", "close")] == list(
        range(20_000)
    )


def test_csv_row_ids_are_parsed_as_integers(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_text("row_id,ticker,date,close\n10,A,2026-03-01,2\n9,A,2026-03-01,1\n")
    for reader in (read_in_order, read_csv):
        assert to_sorted_tuples(clean_market(reader(spark, str(path))), "close") == [
            (2.0,)
        ]
    path.write_text("row_id,ticker,date,close\n1.5,A,2026-03-01,2\n")
    with pytest.raises(ValueError, match="whole number, got '1.5'"):
        read_in_order(spark, str(path))


def test_news_file_from_another_lake_can_be_imported_and_appended_to(
    spark, lake, tmp_path
):
    schema = "date date, ticker string, headline string, url string"
    rows = [
        (10, march_date(1), "A", "second", None),
        (9, march_date(1), "A", "first", None),
    ]
    write_result = lake.news.replace(
        create_local_dataframe(spark, rows, f"row_id bigint, {schema}")
    )
    target_lake = Lake(
        spark, str(tmp_path / "adopter"), news=read_in_order(spark, write_result.path)
    )
    fetched_df = create_local_dataframe(
        spark,
        [(1, 0, march_date(1), "A", "third", None)],
        f"pull_id bigint, pos int, {schema}",
    )
    news_df = append_news_file(target_lake, fetched_df).data
    assert to_sorted_tuples(build_daily_headlines(clean_news(news_df)), HEADLINES) == [
        (["first", "second", "third"],)
    ]


def test_large_parquet_file_yields_same_headlines_without_row_ids(
    spark, samples_root, tmp_path
):
    dir_with_ids = f"{samples_root}/sf0.1"
    sorted_table = pq.read_table(f"{dir_with_ids}/news_raw.parquet").sort_by("row_id")
    pq.write_table(
        sorted_table.drop_columns("row_id"),
        tmp_path / "news_raw.parquet",
        row_group_size=20_000,
    )
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        headline_dfs = [
            build_daily_headlines(
                clean_news(read_table(spark, str(data_dir), "news_raw"))
            )
            for data_dir in (tmp_path, dir_with_ids)
        ]
    assert_same_rows(*headline_dfs)
