"""Tests for the Bloom filter, which must have no false negatives even when saturated."""

import pytest

from tickerloom.llm.sieve import MAX_WORDS, sieve


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr("id", "unhex(md5(string(id))) AS digest")


@pytest.mark.parametrize(
    ("max_words", "most_rows"), [(MAX_WORDS, 2_400), (100, 7_000), (1, 20_000)]
)
def test_has_no_false_negatives_and_bounded_false_positives(rows, max_words, most_rows):
    filtered_df = sieve(rows, rows.filter("id % 10 = 0").select("digest"), max_words)
    ids = [row.id for row in filtered_df.collect()]
    assert filtered_df.columns == rows.columns
    assert (
        set(ids) >= set(range(0, 20_000, 10)) and len(set(ids)) == len(ids) <= most_rows
    )


def test_skips_filter_that_would_saturate(rows, plan):
    assert "Exchange" not in plan(sieve(rows, rows.select("digest"), max_words=10))


def test_empty_key_set_filters_out_all_rows(rows):
    assert sieve(rows, rows.select("digest").limit(0)).isEmpty()


def test_rows_are_not_shuffled_and_key_is_computed_once(
    spark, sample_dir, plan, shuffle_joins
):
    texts_df = spark.read.parquet(f"{sample_dir}/documents.parquet").selectExpr(
        "text", "sha1(text) AS digest"
    )
    query_plan = plan(
        sieve(texts_df, spark.range(5).selectExpr("string(id) AS digest"))
    )
    assert (
        query_plan.count("Exchange hashpartitioning") == query_plan.count("sha1(") == 1
    )
