"""Tests for the quality, toxicity and language classifiers: model math, held-out accuracy and edge cases."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose
from tests.support import to_sorted_tuples
from tickerloom.llm.language import (
    ByteNetwork,
    LanguageSettings,
    byte_windows,
    fit_language,
    predict_language,
)
from tickerloom.llm.quality import FactorisationMachine, QualitySettings, fit_quality
from tickerloom.llm.quality_features import Features
from tickerloom.llm.ragged import Ragged
from tickerloom.llm.sampling import SampleLimit, training_sample
from tickerloom.llm.toxicity import (
    TERM,
    ToxicityModel,
    fit_toxicity,
    hashed_terms,
    risk_gradients,
    toxicity_score,
)
from tickerloom.sources.tables import create_local_dataframe

# Synthetic insults used as toxic terms.
INSULTS = ["blorfhead", "snarglet", "dumbwit", "grumplord"]


def assert_gradients(parameters: dict, gradients: dict, loss_fn) -> None:
    """Check the nonzero gradients against central finite differences along a random direction."""
    for name, value in parameters.items():
        direction = (
            np.random.default_rng(0).normal(size=value.shape)
            * (gradients[name] != 0)
            * 1e-6
        )
        assert direction.any()
        losses = []
        for sign in (1, -1):
            parameters[name] = value + sign * direction
            losses.append(loss_fn())
        parameters[name] = value
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[name] * direction).sum(), rel=1e-3
        )


def answers(spark, column, texts: list) -> list:
    return [
        value
        for _, value in to_sorted_tuples(
            make_documents(spark, list(enumerate(texts))).select("doc_id", column)
        )
    ]


def junk(seed: int, words: int) -> str:
    tokens = prose(seed, words).split()
    return [
        " $$$ ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:2] * (words // 2)),
    ][seed % 3]


def insulting(seed: int, words: int) -> str:
    return (
        f"{prose(seed, words)} {random.Random(seed).choice(INSULTS)} {prose(-seed, 5)}"
    )


def test_training_sample_respects_limits_and_class_balance(spark):
    docs = make_documents(
        spark,
        [
            (doc_id, prose(doc_id, 20), "en" if doc_id % 50 else "de")
            for doc_id in range(1000)
        ],
    )
    labels = docs.select("doc_id", "lang")
    balanced_df = training_sample(
        docs, labels, SampleLimit(max_rows=100), balanced=True
    )
    assert (
        90 <= balanced_df.count() <= 100
        and balanced_df.filter("label = 'de'").count() == 20
    )
    first_df, second_df = (
        training_sample(docs.repartition(n), labels, SampleLimit(100, 3000))
        for n in (1, 4)
    )
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df)
    assert 0 < first_df.selectExpr("sum(octet_length(text))").first()[0] <= 3000


def test_factorisation_machine_matches_explicit_pairwise_interactions():
    features = Features.of(
        pa.array([prose(1, 30), "", junk(2, 20)]),
        [pa.array([1.0, None, 50.0])],
        hash_bits=4,
    )
    model = FactorisationMachine(features, QualitySettings(hash_bits=4))
    labels = np.array([1, 1, 0])
    weights = model.parameters
    weights.update(
        {
            name: np.random.default_rng(1).normal(0, 0.2, value.shape)
            for name, value in weights.items()
        }
    )
    inputs = model.inputs(features)
    rows = zip(
        inputs.slots,
        Ragged(inputs.values, inputs.slots.sizes),
        model.forward(inputs)[0],
        strict=True,
    )
    for indices, values, logit in rows:
        vectors = (weights["factors"][:, indices] * values).T
        interactions = sum(left @ right for left, right in combinations(vectors, 2))
        assert len(set(indices)) == len(indices)
        assert logit == pytest.approx(
            weights["bias"][0] + weights["weights"][indices] @ values + interactions
        )

    def compute_loss():
        logits = model.forward(inputs)[0]
        return (np.logaddexp(0, logits) - labels * logits).mean()

    assert_gradients(weights, model.gradients(inputs, labels, 0.0), compute_loss)


def test_quality_classifier_separates_unseen_junk_from_prose_using_full_text(
    spark, odd
):
    docs = make_documents(
        spark, [(n, (prose if n % 5 else junk)(n, 10 + n)) for n in range(300)]
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 > 0)")
    classifier = fit_quality(
        docs, labels, QualitySettings(metadata=("n_chars",), steps=100)
    )
    assert (
        min(
            answers(
                spark,
                classifier.score(),
                [prose(n, n - 990) for n in range(1000, 1100)],
            )
        )
        > 0.7
    )
    unseen_junk = [
        *(junk(n, n - 990) for n in range(1000, 1100)),
        f"{prose(1, 300)} {junk(3, 9000)}",
    ]
    assert max(answers(spark, classifier.score(), unseen_junk)) < 0.3

    scores = [score for (score,) in odd.select(classifier.score()).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = classifier.keep_good(odd, 0.3)
    assert (filtered_df.dtypes, filtered_df.count()) == (
        odd.dtypes,
        sum(score >= 0.3 for score in scores),
    )


def test_pu_risk_applies_class_prior_and_non_negative_correction():
    model = ToxicityModel(np.arange(4, dtype=np.uint32), -2.0, [4])
    toxic = Ragged.of([[(0, 1), (1, 0.5)], [(0, 0.25)]], TERM)
    unlabelled = Ragged.of([[(1, 1), (2, 0.5)], [], [(2, 1), (3, 0.75)]], TERM)

    def compute_negative_class_risk():
        mean_toxic_probs = [
            (odds / (1 + odds)).mean()
            for odds in (model.odds(toxic), model.odds(unlabelled))
        ]
        return mean_toxic_probs[1] - 0.5 * mean_toxic_probs[0]

    def compute_pu_risk():
        return (
            0.5 * np.log1p(1 / model.odds(toxic)).mean() + compute_negative_class_risk()
        )

    for is_overfit, loss_fn in (
        (False, compute_pu_risk),
        (True, lambda: -compute_negative_class_risk()),
    ):
        model.parameters["presence"][0] = 3.0 if is_overfit else -2.0
        assert (compute_negative_class_risk() < 0) == is_overfit
        odds = [model.odds(toxic), model.odds(unlabelled)]
        output_grads = risk_gradients(
            *(value / (1 + value) for value in odds), prior=0.5
        )
        toxic_grads, unlabelled_grads = map(
            model.gradients, (toxic, unlabelled), odds, output_grads
        )
        assert_gradients(
            model.parameters,
            {name: toxic_grads[name] + unlabelled_grads[name] for name in toxic_grads},
            loss_fn,
        )


def test_toxicity_classifier_learns_when_most_positives_are_unlabelled(spark, odd):
    docs = make_documents(
        spark,
        [(n, (prose if n % 10 else insulting)(n, 20 + n % 97)) for n in range(3000)],
    )
    score = toxicity_score(
        fit_toxicity(docs, docs.filter("doc_id % 30 = 0").select("doc_id"), prior=0.1)
    )
    toxic_texts = [
        *(insulting(n, 50) for n in range(5000, 5050)),
        insulting(1, 20_000),
        "«Snarglet!»",
    ]
    assert min(answers(spark, score, toxic_texts)) > 0.7
    assert (
        max(
            answers(
                spark, score, [*(prose(n, 50) for n in range(5000, 5300)), None, ""]
            )
        )
        < 0.7
    )
    assert odd.filter(score.between(0, 1)).count() == len(EDGE_CASE_ROWS)


def test_hashed_terms_returns_words_and_stems_with_density():
    terms = hashed_terms(pa.array(["Abc, abcd" + " x" * 298, "", "ab"]), [3])
    assert terms.sizes.tolist() == [4, 0, 1]
    assert sorted(next(iter(terms))["density"]) == [0.25, 0.25, 0.5, 1]


def test_ambiguous_term_is_toxic_only_at_high_density(spark):
    def make_text(n: int) -> str:
        if n % 10 == 0:
            return prose(n, 100) + f" {INSULTS[0]}" * 3
        return f"{prose(n, 1500)} {INSULTS[0]}" if n % 10 == 1 else prose(n, 100)

    docs = make_documents(spark, [(n, make_text(n)) for n in range(1500)])
    score = toxicity_score(
        fit_toxicity(docs, docs.filter("doc_id % 30 = 0").select("doc_id"), prior=0.1)
    )
    unseen_ids = range(5000, 5200)
    assert [
        value >= 0.7 for value in answers(spark, score, [*map(make_text, unseen_ids)])
    ] == [n % 10 == 0 for n in unseen_ids]


def test_byte_network_gradients_match_finite_differences():
    windows, letter_counts = byte_windows(pa.array(["Ab 1", "", prose(1, 5, "de")]), 16)
    assert windows[0].tobytes() == b"ab 1" + b"\xff" * 12 and (
        letter_counts.values[0],
        letter_counts.sizes[1],
    ) == (2, 0)
    network = ByteNetwork(3, LanguageSettings(filters_per_width=3))
    labels = np.arange(len(windows)) % 3
    weights = network.parameters
    weights.update({name: value.astype(float) for name, value in weights.items()})
    gradients = network.gradients(windows, labels)
    assert not gradients["filters"][~network.within_width].any()
    assert_gradients(
        weights,
        gradients,
        lambda: -network.log_probabilities(windows)[range(len(labels)), labels].mean(),
    )


def test_language_detection_uses_full_text(spark):
    languages = ["en", "de", "el"]
    docs = make_documents(
        spark,
        [(n, prose(n, 60, languages[n % 3]), languages[n % 3]) for n in range(60)],
    )
    prediction_col = predict_language(
        fit_language(docs, docs.select("doc_id", "lang"), LanguageSettings(steps=150))
    )
    lang_by_text = {
        prose(n, 5 + n % 40, languages[n % 3]): languages[n % 3]
        for n in range(100, 250)
    }
    lang_by_text |= {
        f"{prose(1, 2000)} {prose(1, 9000, 'el')}": "el",
        prose(2, 30).upper(): "en",
    }
    actual = answers(spark, prediction_col, list(lang_by_text))
    assert [lang for lang, _ in actual] == list(lang_by_text.values()) and all(
        1 / 3 < score <= 1 for _, score in actual
    )
    assert (
        answers(spark, prediction_col, [None, "", "12 + 3 = 😀"]) == [("und", 0.0)] * 3
    )


def test_classifiers_train_on_edge_case_rows(spark, odd):
    labels = create_local_dataframe(
        spark,
        [(1, 1), (1, 0), (3, 0), (4, None), (None, 1), (7, 1), (99, 0)],
        "id bigint, label int",
    )
    score_cols = [
        fit_quality(
            odd, labels, QualitySettings(metadata=("n_chars", "score"), steps=5)
        ).score(),
        toxicity_score(fit_toxicity(odd, labels.select("id"), 0.5)),
        predict_language(
            fit_language(odd, odd.select("doc_id", "lang"), LanguageSettings(steps=5))
        )["score"],
    ]
    scores = np.array(odd.select(*score_cols).collect())
    assert (
        scores.shape == (len(EDGE_CASE_ROWS), 3)
        and ((scores >= 0) & (scores <= 1)).all()
    )


def test_empty_training_set_yields_default_predictions(spark, empty):
    labels = empty.selectExpr("doc_id", "1")
    assert answers(spark, fit_quality(empty, labels).score(), ["text"]) == [0.5]
    assert (
        answers(
            spark,
            toxicity_score(fit_toxicity(empty, labels.select("doc_id"), 0.1)),
            ["text"],
        )[0]
        < 1e-6
    )
    prediction_col = predict_language(fit_language(empty, labels))
    assert (
        answers(spark, prediction_col, ["text"]) == [("und", 0.0)]
        and empty.select(prediction_col).isEmpty()
    )
