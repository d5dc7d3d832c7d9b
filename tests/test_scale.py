"""Query plan properties required for large inputs, data skew and task failures."""

import random
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support import to_sorted_tuples
from tickerloom.ml import challengers
from tickerloom.ml.monitoring import top_picks
from tickerloom.operators import joins, quantiles
from tickerloom.plans.features import store_features
from tickerloom.plans.raw_files import append_news_file
from tickerloom.queries import gold, market
from tickerloom.queries.features import price_returns
from tickerloom.sources.formats import FileFormat
from tickerloom.sources.lake import Lake
from tickerloom.sources.scratch import materialize
from tickerloom.sources.tables import create_local_dataframe
from tickerloom.sources.vendors import extract_news_articles, parse_news_pulls


@pytest.mark.usefixtures("shuffle_joins")
@pytest.mark.parametrize("broadcast_bytes", [10_000_000, 10])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    joined = joins.lookup_join(
        facts, spark.range(60_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    sizes = [
        size
        for _, size in joined.filter("value = -key")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 12_000


@pytest.mark.parametrize(
    ("how", "hot_keys"), [("left", 100), ("left", 2), ("inner", 100)]
)
def test_salted_join_returns_each_pair_once(spark, monkeypatch, how, hot_keys):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", hot_keys)
    rng = random.Random(2)
    left = [
        (key, i)
        for i, key in enumerate(rng.choices([None, 1, 2, 4], [30, 30, 1, 30], k=90))
    ]
    right = [
        (key, i % 2)
        for i, key in enumerate(rng.choices([None, 1, 2, 3], [30, 1, 30, 5], k=90))
    ]
    input_dfs = create_local_dataframe(
        spark, left, "key int, a int"
    ), create_local_dataframe(spark, right, "key int, b int")
    unmatched = [None] if how == "left" else []
    expected = [
        (key, a, b)
        for key, a in left
        for b in [b for right_key, b in right if right_key == key] or unmatched
    ]
    assert to_sorted_tuples(
        joins.salted_join(*input_dfs, ["key"], how)
    ) == to_sorted_tuples(
        create_local_dataframe(spark, expected, "key int, a int, b int")
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retries_do_not_change_file_contents_or_row_count(spark, inputs, tmp_path):
    stored = inputs.table("news_raw")
    fetched = extract_news_articles(parse_news_pulls(inputs.table("news_pulls")))
    baseline_lake = Lake(spark, str(tmp_path / "calm"), news=stored)
    retry_lake = Lake(spark, str(tmp_path / "stormy"), news=fail_first_attempt(stored))
    assert (
        append_news_file(retry_lake, fail_first_attempt(fetched)).rows
        == append_news_file(baseline_lake, fetched).rows
    )
    assert to_sorted_tuples(retry_lake.news.read()) == to_sorted_tuples(
        baseline_lake.news.read()
    )


def test_bars_are_deduplicated_before_shuffle_by_ticker(spark, data_dir, plan):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)",
        plan(market.market_filled_runs(spark, data_dir)),
    )
    assert [re.sub(r"#\d+", "", keys) for keys in shuffles] == [
        "ticker",
        "ticker, date",
    ]


def test_ticker_windows_exclude_headline_columns(spark, data_dir, plan):
    for query in (gold.gold_build, gold.gold_relabel):
        window_inputs = re.findall(
            r"\) Window\nInput.*", plan(query(spark, data_dir), "formatted")
        )
        assert window_inputs
        assert not any("headline" in columns for columns in window_inputs)


def test_feature_group_prunes_unused_columns(spark, data_dir, plan):
    query_plan = plan(price_returns(spark, data_dir), "formatted")
    assert (
        "ReadSchema: struct<row_id:bigint,date:date,ticker:string,close:double>"
        in query_plan
    )


def test_date_filter_is_pushed_down_to_scan(spark, data_dir, plan):
    assert "GreaterThanOrEqual(date,2026-02-13)" in plan(
        gold.gold_window_scan(spark, data_dir), "formatted"
    )


def test_scoring_needs_no_shuffle(inputs, lexicon, features, plan):
    assert "Exchange" not in plan(
        lexicon.score(inputs.table("news_raw"), "headline", "score")
    )
    assert "Exchange" not in plan(inputs.forest().score(features.rows))


def test_top_picks_applies_partial_limit_before_shuffle(inputs, features, plan):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan(top_picks(inputs.forest().score(features.rows))),
    )


@pytest.mark.parametrize("rows_per_salt", [200, 50_000])
def test_large_lookup_is_not_broadcast_despite_small_file_size(
    spark, monkeypatch, plan, rows_per_salt
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    lookup = materialize(
        spark.range(5000).selectExpr("id AS key", "-id AS value"), "lookup"
    )
    joined = joins.lookup_join(
        spark.range(5000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key"),
        lookup,
        "key",
    )
    assert [row.value + row.key for row in joined.collect()] == [0] * 5000
    assert set(re.findall(r"(\w+Join) .*Inner", plan(joined))) == {"SortMergeJoin"}


@pytest.mark.usefixtures("shuffle_joins")
def test_feature_table_write_shuffles_once(inputs, lexicon, lake, monkeypatch, plan):
    written, original_write = {}, FileFormat.write

    def spy_write(file_format, df, folder, partition_by=()):
        written[folder] = df
        original_write(file_format, df, folder, partition_by)

    monkeypatch.setattr(FileFormat, "write", spy_write)
    folder = store_features(lake, inputs.gold(), lexicon).path
    assert re.findall(r"Exchange (\w+)", plan(written[folder])) == ["rangepartitioning"]
    partition_dirs = [file.parent for file in Path(folder).rglob("*.parquet")]
    assert len(partition_dirs) < len(set(partition_dirs)) + 8


@pytest.mark.parametrize(("rows_per_task", "tasks"), [(500, 8), (4000, 1)])
def test_boosting_limits_rows_per_task(spark, monkeypatch, rows_per_task, tasks):
    monkeypatch.setattr(challengers, "BOOSTING_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(challengers.Pipeline, "fit", lambda _, df: df)
    train = spark.range(0, 4000, 1, 1).selectExpr(
        "string(id) AS ticker", "1D AS close", "int(id % 2) AS target_up"
    )
    fit_input = challengers.fit_boosted(
        train, ["close"], challengers.BoostingSettings()
    )
    sizes = [
        size for _, size in fit_input.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(sizes), sum(sizes)) == (tasks, 4000)
    assert max(sizes) < 1.2 * rows_per_task


def test_later_median_passes_unpivot_only_rows_near_median(spark, monkeypatch):
    row_counts = []
    original_long_form = quantiles.long_form

    def spy_long_form(df, columns):
        row_counts.append(df.count())
        return original_long_form(df, columns)

    monkeypatch.setattr(quantiles, "long_form", spy_long_form)
    df = spark.range(20_001).selectExpr(
        "id AS whole", "-((id + 5000) % 20001) / 8 AS shifted", "int(NULL) AS gaps"
    )
    medians = quantiles.compute_exact_medians(df, df.columns, buckets=8)
    assert [(median.value, median.count) for median in medians.values()] == [
        (10_000, 20_001),
        (-1250, 20_001),
        (0, 0),
    ]
    assert row_counts[0] == 20_001 and 0 < sum(row_counts[1:]) < 300
