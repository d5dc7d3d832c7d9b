"""Tests for source mixing, checked against a reference implementation of Pareto order sampling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, multisets_equal
from tests.support import to_records, to_sorted_tuples
from tickerloom.llm.mixing import CorpusMix, MixSettings, named_weights, cyclic_weights
from tickerloom.llm.staging import uniform
from tickerloom.operators import joins


def make_sized_documents(spark, sizes_by_source: dict):
    """Build documents from a mapping of source to per-document word counts."""
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_documents(
        spark,
        [(doc_id, text, None, source) for doc_id, (source, text) in enumerate(rows)],
    )


def test_budget_above_source_cap_is_redistributed(spark):
    docs = make_sized_documents(
        spark, {"B": [10], "a": [40], "z": [200], "é": [0], None: [150]}
    )
    report = CorpusMix(docs, MixSettings(cyclic_weights([5, 2, 1]), share=1.5)).report()
    # Of the 600-word budget, B and a are capped at 20 and 80. Null would get 2/3 of the other 500, so it is capped too.
    assert to_sorted_tuples(report, "source", "target", "taken") == [
        (None, 300.0, 300),
        ("B", 20.0, 20),
        ("a", 80.0, 80),
        ("z", 200.0, 200),
        ("é", 0.0, 0),
    ]


def test_sample_is_prefix_of_pareto_order(spark):
    rng = random.Random(1)
    docs = make_sized_documents(
        spark,
        {
            source: [int(rng.paretovariate(1.5) * 5) for _ in range(400)]
            for source in "ab"
        },
    )
    settings = MixSettings(
        named_weights({"a": 1, "b": 3}), share=1.0, preference=lambda size: size, seed=5
    )
    draws = dict(docs.select("doc_id", uniform(5, "doc_id", "text")).collect())
    report = to_records(CorpusMix(docs.repartition(4), settings).report())
    for source in "ab":
        rows = [row for row in report if row["source"] == source]
        full_epochs, remainder = divmod(rows[0]["target"], rows[0]["source_size"])
        scale = remainder / sum(row["size"] ** 2 for row in rows)
        for row in rows:
            draw = draws[row["doc_id"]]
            inclusion_prob = min(1, scale * row["size"])
            row["ranking"] = draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob
        assert any(row["ranking"] == 0 for row in rows)
        cumulative_size = 0
        for row in sorted(rows, key=lambda row: row["ranking"]):
            assert row["copies"] == full_epochs + (
                cumulative_size + row["size"] / 2 <= remainder
            )
            cumulative_size += row["size"]


def test_inclusion_rates_follow_preference_and_meet_target(spark):
    docs = make_sized_documents(spark, {"a": [1, 3] * 2000})
    report = CorpusMix(
        docs, MixSettings(lit(1.0), share=0.5, preference=lambda size: size)
    ).report()
    sampled_counts = Counter(
        size for size, copies in to_sorted_tuples(report, "size", "copies") if copies
    )
    assert math.isclose(sampled_counts[1] / 2000, 0.2, abs_tol=0.03) and math.isclose(
        sampled_counts[3] / 2000, 0.6, abs_tol=0.03
    )
    assert abs(sampled_counts[1] + 3 * sampled_counts[3] - 4000) <= 1.5


def test_duplicates_dominating_a_source_are_partially_sampled(spark, shuffle_joins):
    rows = [(7, "a b c", None, "a")] * 900 + [(None, "d e f", None, None)] * 900
    rows += [
        (doc_id, "g h i", None, source)
        for doc_id in range(10, 110)
        for source in ("a", None)
    ]
    docs = (
        make_documents(spark, rows)
        .repartition(5)
        .selectExpr("*", "1 AS origin", "1 AS row_id", "map('k', 1) AS tags")
    )
    mix = CorpusMix(docs, MixSettings(named_weights({"a": 1, None: 3}), share=1.0))
    assert dict(mix.report().groupBy("source").sum("taken").collect()) == {
        "a": 1500,
        None: 4500,
    }
    mixed_df = mix.rows()
    assert mixed_df.dtypes == docs.dtypes
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 500, None: 1500}


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_mixed_rows_match_reported_copy_counts(odd, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    mix = CorpusMix(odd, MixSettings(cyclic_weights([5, 2, 1]), share=1.5))
    report, mixed_df = mix.report(), mix.rows()
    assert multisets_equal(
        to_sorted_tuples(report, "doc_id", "size"),
        [(row[0], len((row[1] or "").split())) for row in EDGE_CASE_ROWS],
    )
    assert mixed_df.dtypes == odd.dtypes
    copy_counts = to_sorted_tuples(report, "doc_id", "source", "copies")
    assert multisets_equal(
        to_sorted_tuples(mixed_df, "doc_id", "source"),
        [row[:2] for row in copy_counts for _ in range(row[2])],
    )
    assert {row[2] for row in copy_counts} <= {0, 1, 2}


def test_texts_are_not_shuffled(spark, sample_dir, plan):
    mix = CorpusMix(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), MixSettings(lit(1.0))
    )
    assert "Exchange hashpartitioning" not in plan(mix.rows())


def test_empty_input_or_unweighted_sources_yield_empty_mix(spark, empty):
    assert CorpusMix(empty, MixSettings(lit(1.0))).rows().isEmpty()
    assert (
        CorpusMix(
            make_sized_documents(spark, {"a": [3]}),
            MixSettings(named_weights({"b": 1})),
        )
        .rows()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="share"):
        MixSettings(lit(1.0), share=-1)
