"""Tests for exact deduplication, checked against a pure-Python group-by on text."""

import hashlib
import re

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, multisets_equal
from tests.support import to_sorted_tuples
from tickerloom.llm import exact_dedup
from tickerloom.llm.exact_dedup import drop_exact_duplicates, exact_copies, md5_bytes


def colliding_hash(content):
    return (length(content) % 3).cast("string").cast("binary")


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_only_identical_texts_are_duplicates(odd, keep, choose, content_hash):
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        member_ids = [
            row[0] for row in EDGE_CASE_ROWS if (row[1] or "") == (text or "")
        ]
        keep_id = choose(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, len(member_ids), doc_id == keep_id, digest))
    assert multisets_equal(
        to_sorted_tuples(exact_copies(odd, keep, content_hash)), expected
    )

    deduped_df = drop_exact_duplicates(odd, keep, content_hash)
    assert deduped_df.dtypes == odd.dtypes
    assert multisets_equal(
        to_sorted_tuples(deduped_df, "doc_id"),
        [(row[0],) for row in set(expected) if row[3]],
    )
    input_rows = odd.collect()
    assert all(row in input_rows for row in deduped_df.collect())


def test_saturated_bloom_filter_does_not_change_results(odd, monkeypatch):
    expected = to_sorted_tuples(exact_copies(odd))
    monkeypatch.setattr(exact_dedup, "sieve", lambda df, keys: df)
    assert multisets_equal(to_sorted_tuples(exact_copies(odd)), expected)


def test_dedup_is_case_and_whitespace_sensitive(spark):
    assert (
        drop_exact_duplicates(
            make_documents(spark, list(enumerate(["é", "é", "É", "é "])))
        ).count()
        == 4
    )


def test_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "text", "en", source) for source in "abcde"]
    assert to_sorted_tuples(
        drop_exact_duplicates(make_documents(spark, rows))
    ) == to_sorted_tuples(drop_exact_duplicates(make_documents(spark, rows[::-1])))


def test_partial_aggregation_runs_before_single_shuffle(spark, sample_dir, plan):
    query_plan = plan(
        drop_exact_duplicates(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert query_plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*partial_min_by", query_plan
    )


def test_handles_empty_input_and_rejects_invalid_keep(empty):
    assert exact_copies(empty).isEmpty() and drop_exact_duplicates(empty).isEmpty()
    with pytest.raises(ValueError, match="smallest"):
        exact_copies(empty, "first")
