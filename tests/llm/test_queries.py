"""Integration tests for the built-in corpus queries and the pipeline, run on the sample tables."""

import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import multisets_equal
from tests.support import assert_same_rows, to_records, to_sorted_tuples
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.__main__ import main
from tickerloom.llm.staging import stage
from tickerloom.llm.token_files import read_token_files

SQL_BY_QUERY = {
    queries.exact_copy_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_copy_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.hamming_neighbors: queries_sql.HAMMING_NEIGHBORS,
}


def run_sql(statement: str, **tables: pd.DataFrame) -> list[dict]:
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name, pdf in tables.items():
            connection.register(name, pdf)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def tables(larger_dir):
    return {
        name: pd.read_parquet(f"{larger_dir}/{name}.parquet")
        for name in ("documents", "labels", "embeddings")
    }


@pytest.fixture(scope="module")
def token_ids(sample_dir, library_ids):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")["text"]
        .sort_index()
    )
    return {doc_id: library_ids(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, larger_dir, tables, query):
    assert_same_rows(query(spark, larger_dir), run_sql(SQL_BY_QUERY[query], **tables))


@pytest.mark.parametrize(
    ("query", "folds", "fold", "truth", "guess", "least_accuracy"),
    [
        (queries.quality_scores, 5, 0, "quality", "predicted", 0.98),
        (queries.toxicity_scores, 3, 1, "toxic", "predicted", 0.95),
        (queries.document_languages, 4, 2, "lang", "lang_pred", 0.98),
    ],
)
def test_classifiers_meet_minimum_accuracy_on_held_out_fold(
    spark, larger_dir, tables, query, folds, fold, truth, guess, least_accuracy
):
    predictions = query(spark, larger_dir).toPandas()
    assert sorted(predictions["doc_id"]) == sorted(tables["documents"]["doc_id"])
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in predictions["doc_id"]
    ]
    held_out = (
        predictions[predictions["held_out"]]
        .merge(tables["labels"])
        .merge(tables["documents"])
    )
    assert (held_out[truth] == held_out[guess]).mean() >= least_accuracy


def test_token_queries_match_reference_tokenizer(spark, sample_dir, token_ids):
    counts = to_sorted_tuples(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == [
        (doc_id, len(ids), len(ids) > 1024) for doc_id, ids in token_ids.items()
    ]

    offsets = accumulate((len(ids) + 1 for ids in token_ids.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids) + 1, checksum([*ids, 0]))
        for doc_id, ids in token_ids.items()
    ]
    assert to_sorted_tuples(queries.stored_tokens(spark, sample_dir)) == expected

    pieces = to_sorted_tuples(
        queries.packed_documents(spark, sample_dir), "doc_id", "start", "ids_crc32"
    )
    ids_with_eos = {doc_id: [*ids, 1] for doc_id, ids in token_ids.items()}
    assert pieces == [
        (doc_id, start, checksum(ids[start : start + 2048]))
        for doc_id, ids in ids_with_eos.items()
        for start in range(0, len(ids), 2048)
    ]


def test_each_source_is_within_half_a_document_of_target_size(spark, larger_dir):
    report = queries.mixed_sources(spark, larger_dir).toPandas()
    sources = report.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), longest=("size", "max")
    )
    assert sources["target"].sum() == pytest.approx(1.5 * report["size"].sum())
    assert (
        (sources["taken"] - sources["target"]).abs() <= sources["longest"] / 2
    ).all()
    assert (report["taken"] <= 2 * report["size"]).all()


def test_each_pipeline_stage_produces_expected_output(spark, larger_dir, tables):
    docs = queries.read_corpus_table(spark, larger_dir)
    stage_outputs = []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == list(tables["documents"].columns)
        docs = stage(transform(spark, docs, larger_dir), name)
        stage_outputs.append(pd.DataFrame(to_records(docs)))
    filtered, exact_deduped, near_deduped, mixed, pieces = stage_outputs

    labels = tables["labels"]
    assert (
        labels["doc_id"].isin(filtered["doc_id"]) == labels["quality"]
    ).mean() > 0.99
    assert sorted(exact_deduped["doc_id"]) == sorted(
        filtered.groupby("text")["doc_id"].min()
    )
    groups = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, documents=exact_deduped)
    assert sorted(near_deduped["doc_id"]) == sorted(
        {row["component_id"] for row in groups}
    )
    assert len(filtered) > len(exact_deduped) > len(near_deduped) and set(
        mixed["doc_id"]
    ) < set(near_deduped["doc_id"])
    word_counts = [
        pdf["text"].str.split().str.len().sum() for pdf in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert sorted(pieces.loc[pieces["start"] == 0, "doc_id"]) == sorted(mixed["doc_id"])


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, odd, empty, tmp_path):
    for name, docs in {"odd": odd, "empty": empty}.items():
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        docs.selectExpr("doc_id", "1 AS quality").write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).isEmpty()
    packed_doc_ids = (
        corpus_pipeline.run(spark, str(tmp_path / "odd")).select("doc_id").distinct()
    )
    # Documents 2 and 4 are dropped as duplicates; 5 is dropped as the only document in a source with no words.
    assert multisets_equal(
        to_sorted_tuples(packed_doc_ids),
        [(None,), (-(1 << 63),), (1,), (3,), (6,), (7,), ((1 << 63) - 1,)],
    )


def test_cli_writes_report(spark, sample_dir, tmp_path):
    main(["exact-copies", sample_dir, str(tmp_path / "report")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")),
        queries.exact_copy_groups(spark, sample_dir),
    )


def test_cli_persists_token_files_and_reuses_cache(
    spark, sample_dir, token_ids, tmp_path
):
    token_dir = str(tmp_path / "tokens")
    cache_dir = tmp_path / "cache"
    main(["token-files", sample_dir, str(tmp_path / "places"), "--folder", token_dir])
    assert read_token_files(spark, token_dir).count() == len(token_ids)

    cache_files = []
    for run in ("first", "second"):
        main(
            [
                "token-counts",
                sample_dir,
                str(tmp_path / run),
                "--cache-path",
                str(cache_dir),
            ]
        )
        cache_files.append(sorted(cache_dir.rglob("*.parquet")))
    assert cache_files[0] == cache_files[1] != []
    assert_same_rows(
        *(spark.read.parquet(str(tmp_path / run)) for run in ("first", "second"))
    )
