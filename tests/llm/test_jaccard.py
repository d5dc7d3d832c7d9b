"""Tests for the Jaccard similarity join, checked against a brute-force comparison of all shingle set pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, multisets_equal
from tests.support import to_sorted_tuples
from tickerloom.llm import blocks
from tickerloom.llm.components import connected_components
from tickerloom.llm.jaccard import JaccardJoin, JaccardSettings
from tickerloom.llm.prefixes import PrefixFilterScheme
from tickerloom.sources.tables import create_local_dataframe


def make_shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def is_similar(left: frozenset, right: frozenset, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def reference_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["x"], ["y", "z"]]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return shuffled texts: near-duplicate chains and clusters, shared boilerplate, exact duplicates, short texts."""
    rng = random.Random(3)
    boilerplate = prose(100, 50)
    corpus = [
        "",
        "a",
        "A",
        "a b",
        "b a",
        "a a a a a a",
        "a a a a a",
        "Ä b c",
        "ä b c",
        "a b",
        "a\tb\n",
    ]
    for seed in range(6):
        variants = [prose(seed, rng.choice([12, 40, 150]))]
        for _ in range(14):
            variants.append(
                apply_random_edits(
                    variants[-1] if seed % 2 else variants[0], rng, rng.randint(0, 3)
                )
            )
        corpus += variants
    corpus += [
        f"{boilerplate} {prose(200 + seed, rng.randint(0, 14))}" for seed in range(40)
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("class_counts", [(), (2,), (3, 8), (2, 2, 2)])
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold, class_counts):
    rng = random.Random(7)
    scheme = PrefixFilterScheme(threshold, class_counts)
    universe = [rng.getrandbits(64) for _ in range(70)]
    sets = [
        frozenset(token for token in universe[:size] if rng.random() < 0.9)
        for size in [*range(1, 70)] * 2
    ]
    sets, counts = [tokens for tokens in sets if tokens], Counter(
        token for tokens in sets for token in tokens
    )
    indexed_sets = []
    for tokens in sets:
        shared = [token for token in tokens if counts[token] > 1]
        signatures_and_bounds = scheme.signatures(
            np.array(shared, np.uint64),
            np.array([counts[t] for t in shared]),
            len(tokens),
        )
        indexed_sets.append((tokens, dict(zip(*signatures_and_bounds, strict=True))))
    similar_pairs = [
        (left, right)
        for left, right in combinations(indexed_sets, 2)
        if is_similar(left[0], right[0], threshold)
    ]
    assert similar_pairs
    for (left, left_bounds), (right, right_bounds) in similar_pairs:
        common_signatures = left_bounds.keys() & right_bounds.keys()
        assert any(
            left_bounds[key] >= len(right) and right_bounds[key] >= len(left)
            for key in common_signatures
        )


def test_indexes_frequent_tokens_in_combinations_and_rare_tokens_individually():
    tokens = np.random.default_rng(0).integers(1 << 63, size=1000, dtype=np.uint64)
    scheme = JaccardSettings().scheme
    rare, frequent = (
        set(scheme.signatures(tokens, np.full(1000, count), 1000)[0].tolist())
        for count in (2, 10**6)
    )
    assert len(rare) == 201 and rare < set(tokens.tolist())
    assert 201 < len(frequent) < 2000 and frequent.isdisjoint(tokens.tolist())


@pytest.mark.parametrize(
    "settings", [JaccardSettings(), JaccardSettings(2, 0.6, (3, 12), bucket_size=300)]
)
def test_groups_and_pairs_match_brute_force(spark, texts, settings, monkeypatch):
    monkeypatch.setattr(blocks, "BITS_PER_HOP", 2)
    sets = [make_shingles(text, settings.width) for text in texts]
    threshold = Fraction(str(settings.threshold))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b], threshold)
    ]
    component_ids = reference_components(range(len(sets)), edges)
    join = JaccardJoin(
        make_documents(spark, list(enumerate(texts))).repartition(3), settings
    )
    assert to_sorted_tuples(join.groups()) == [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in enumerate(sets)
    ]

    class_members = [
        (doc_id, sets.index(shingles))
        for doc_id, shingles in enumerate(sets)
        if shingles and sets.count(shingles) > 1
    ]
    assert to_sorted_tuples(join.members()) == class_members
    class_edges = [
        (a, b) for a, b in edges if (sets.index(sets[a]), sets.index(sets[b])) == (a, b)
    ]
    assert to_sorted_tuples(join.pairs()) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in class_edges
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = prose(1, 104).split()
    rows = [(1, words), (2, words[:84]), (3, words[21:])]
    groups_df = JaccardJoin(
        make_documents(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows])
    ).groups()
    assert to_sorted_tuples(groups_df) == [(1, 100, 1), (2, 80, 1), (3, 79, 3)]


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    candidate_dfs, verify = [], JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda join, pairs: candidate_dfs.append(pairs) or verify(join, pairs),
    )
    docs = make_documents(
        spark, [(doc_id, f"{prose(1, 100)} copy{doc_id}") for doc_id in range(1500)]
    )
    assert to_sorted_tuples(
        JaccardJoin(docs, JaccardSettings(bucket_size=500)).one_per_group(), "doc_id"
    ) == [(0,)]
    assert sum(pairs.count() for pairs in candidate_dfs) < 3 * 1500


def test_handles_edge_case_rows(odd):
    join = JaccardJoin(odd)
    expected = [
        (doc_id, len(make_shingles(text)), 1 if doc_id == 2 else doc_id)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert multisets_equal(to_sorted_tuples(join.groups()), expected)
    assert multisets_equal(
        join.one_per_group().collect(),
        odd.filter("doc_id IS DISTINCT FROM 2").collect(),
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (1, prose(1, 50)),
        (5, prose(1, 50)),
        (5, prose(2, 50)),
        (3, f"{prose(2, 50)} more"),
    ]
    assert set(
        to_sorted_tuples(
            JaccardJoin(make_documents(spark, rows)).groups(), "component_id"
        )
    ) == {(1,)}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_has_no_pairs(spark, rows):
    join = JaccardJoin(make_documents(spark, rows))
    assert to_sorted_tuples(join.groups()) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]
    assert join.pairs().isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    component_ids = reference_components(range(301), edges)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    )
    assert to_sorted_tuples(components_df) == [
        (node, root) for node, root in component_ids.items() if node != root
    ]
