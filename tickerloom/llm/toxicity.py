"""A toxicity classifier trained with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

No negative labels are required. Unlabelled text is toxic with the class prior ``p``, so the loss on clean
text is estimated as the loss on unlabelled text minus ``p`` times the loss on the toxic examples:

    risk = p * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - p * loss(toxic as clean))

Overfitting drives that difference below zero, in which case the step reverses its gradient. The loss "as clean"
is the bounded sigmoid loss, so an inaccurate prior cannot suppress a toxic word's score. The loss "as toxic" is
the logistic loss, whose gradient does not vanish on examples that are still misclassified.

The terms of a text are its hashed words and word stems. Each contributes a presence weight and a density weight,
and the odds are the square of the sum. A word that is always toxic therefore dominates regardless of text length,
while one that also occurs in clean text matters only where it is frequent. Training applies term dropout;
otherwise the model would rely on the most common toxic term in each example and never learn the rarer ones.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tickerloom.llm.learning import Adam, Parameters
from tickerloom.llm.ragged import Ragged
from tickerloom.llm.sampling import SampleLimit, training_sample
from tickerloom.llm.tasks import map_text
from tickerloom.llm.words import combine_hashes, hash_strings, split_words
from tickerloom.sources.scratch import cached

# Non-ASCII punctuation to trim from words.
_TYPOGRAPHIC_MARKS = "¡«»¿–—‘’‚“”„…"

TERM = np.dtype([("id", "<u4"), ("density", "<f2")])

# A term reaches the maximum density of 1 at one occurrence per this many words. Also added to every
# text's word count for smoothing.
_DENSE_WORDS = 100

_MIN_LOG_EVIDENCE = -20.0

# Initial ratio of a term's presence weight to its density weight.
_INITIAL_PRESENCE = 0.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. The two sample limits cap the size of the training set.

    A term enters the vocabulary only if it occurs in at least ``min_examples`` toxic examples. ``shrinkage`` is the
    penalty for raising its score by one, in units of one example's loss. ``dropout`` is the fraction of terms
    dropped in each training step.
    """

    toxic_sample: SampleLimit = SampleLimit(max_rows=10_000, max_bytes=48 << 20)
    unlabelled_sample: SampleLimit = SampleLimit()
    stem_letters: tuple[int, ...] = (3, 4, 5, 6)
    min_examples: int = 2
    steps: int = 300
    toxic_batch: int = 128
    unlabelled_batch: int = 384
    learning_rate: float = 0.3
    shrinkage: float = 0.02
    dropout: float = 0.5
    seed: int = 0


def hashed_terms(texts: pa.Array, stem_letters: Sequence[int]) -> Ragged:
    """Return each text's distinct words and stems as ``TERM`` records with hash ids, ignoring case and punctuation."""
    text_bytes = Ragged.from_binary(texts)
    byte_map = np.arange(256, dtype=np.uint8)
    byte_map[list(string.punctuation.encode())] = ord(" ")
    vocabulary, words = split_words(
        Ragged(byte_map.take(text_bytes.values), text_bytes.sizes)
        .to_binary()
        .view(pa.string())
    )
    vocabulary = pc.utf8_trim(pc.utf8_lower(vocabulary), _TYPOGRAPHIC_MARKS)
    text_keys = words.owners() << 32
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[words.values]
    packed_keys = [text_keys | _short_hashes(vocabulary, 0)[words.values]]
    for stem_length in stem_letters:
        stem_hashes = _short_hashes(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), stem_length
        )
        packed_keys.append(
            (text_keys | stem_hashes[words.values])[word_lengths >= stem_length]
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    terms = np.empty(len(packed_keys), TERM)
    terms["id"] = packed_keys.astype(np.uint32)
    terms["density"] = np.minimum(
        counts * _DENSE_WORDS / (words.sizes[packed_keys >> 32] + _DENSE_WORDS), 1
    )
    return Ragged(terms, np.bincount(packed_keys >> 32, minlength=len(words)))


def _short_hashes(strings: pa.Array, salt: int) -> np.ndarray:
    """Return 32-bit hashes, using ``salt`` to distinguish a stem from a word with the same spelling."""
    encoded = pc.dictionary_encode(strings)
    hashes = combine_hashes(
        hash_strings(encoded.dictionary), np.uint64(salt)
    ) >> np.uint64(32)
    return hashes.view(np.int64)[encoded.indices.to_numpy()]


class ToxicityModel:
    """Log-scale ``presence`` and ``density`` weights for each term, plus a bias (``floor``) shared by all texts."""

    def __init__(
        self, vocabulary: np.ndarray, initial_score: float, stem_letters: Sequence[int]
    ):
        self.vocabulary = pa.array(vocabulary)
        self.stem_letters = stem_letters
        self.parameters = {
            "presence": np.full(
                len(vocabulary), initial_score + np.log(_INITIAL_PRESENCE)
            ),
            "density": np.full(len(vocabulary), initial_score),
            "floor": np.full(1, initial_score),
        }

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        odds = self.odds(_lookup_terms(texts, self.vocabulary, self.stem_letters))
        return pa.array(odds / (1 + odds))

    def odds(self, terms: Ragged) -> np.ndarray:
        """Return the odds that each text is toxic, i.e. the exponential of its logit."""
        presence, density, floor = (
            np.exp(self.parameters[name]) for name in ("presence", "density", "floor")
        )
        term_ids = terms.values["id"].astype(np.intp)
        return (
            floor
            + terms.total(
                presence[term_ids] + density[term_ids] * terms.values["density"]
            )
        ) ** 2

    def gradients(
        self, terms: Ragged, odds: np.ndarray, logit_grads: np.ndarray
    ) -> Parameters:
        """Backpropagate the loss gradients from the texts' logits to the model parameters."""
        text_grads = 2 * logit_grads / np.sqrt(odds)
        term_ids = terms.values["id"].astype(np.intp)
        term_grads = np.repeat(text_grads, terms.sizes)
        weight_grads = {
            "presence": np.bincount(term_ids, term_grads, len(self.vocabulary)),
            "density": np.bincount(
                term_ids, term_grads * terms.values["density"], len(self.vocabulary)
            ),
            "floor": text_grads.sum(),
        }
        return {
            name: np.exp(value) * weight_grads[name]
            for name, value in self.parameters.items()
        }


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Score the toxicity of a whole text from 0 to 1, without a shuffle.

    Texts that are null, empty or have no vocabulary term get the model's floor score, which is close to 0.
    """
    return map_text(model.probabilities, "double", text)


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model with ``docs`` as unlabelled data and those listed in the single-column ``toxic_ids`` as positives.

    ``prior`` is the overall fraction of toxic texts. Null ids are ignored and repeated ids are deduplicated.
    If there are no toxic examples, training is skipped and every text scores close to 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The class prior lies between 0 and 1, got {prior}")
    stem_letters = settings.stem_letters
    samples = [
        training_sample(docs, ids.select("*", lit(1)), limit, seed=settings.seed)
        for ids, limit in (
            (toxic_ids, settings.toxic_sample),
            (docs.select("doc_id"), settings.unlabelled_sample),
        )
    ]
    hash_terms = partial(hashed_terms, stem_letters=stem_letters)
    hashes, doc_freqs = np.unique(
        _collect_terms(samples[0], hash_terms).values["id"], return_counts=True
    )
    vocabulary = hashes[doc_freqs >= settings.min_examples]
    lookup_terms = partial(
        _lookup_terms, vocabulary=pa.array(vocabulary), stem_letters=stem_letters
    )
    toxic, unlabelled = (_collect_terms(sample, lookup_terms) for sample in samples)
    if not (prior and len(toxic) and len(unlabelled)):
        return ToxicityModel(np.empty(0, np.uint32), _MIN_LOG_EVIDENCE, stem_letters)
    # Initialize the weights so that the odds of an average text equal the prior.
    total_weight = unlabelled.values["density"].sum(
        dtype=float
    ) + _INITIAL_PRESENCE * len(unlabelled.values)
    model = ToxicityModel(
        vocabulary,
        np.log(np.sqrt(prior) / (total_weight / len(unlabelled) + 1)),
        stem_letters,
    )
    _train(model, toxic, unlabelled, prior, settings)
    return model


def risk_gradients(
    toxic_probs: np.ndarray, unlabelled_probs: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative risk's gradients with respect to a batch's logits, given its predicted probabilities."""
    toxic_as_clean = prior * toxic_probs * (1 - toxic_probs) / len(toxic_probs)
    unlabelled_as_clean = (
        unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_probs)
    )
    if unlabelled_probs.mean() - prior * toxic_probs.mean() < 0:
        return toxic_as_clean, -unlabelled_as_clean
    return (
        prior * (toxic_probs - 1) / len(toxic_probs) - toxic_as_clean,
        unlabelled_as_clean,
    )


def _train(
    model: ToxicityModel,
    toxic: Ragged,
    unlabelled: Ragged,
    prior: float,
    settings: ToxicitySettings,
) -> None:
    """Train the model in place. Term weights are scaled up during training to compensate for dropout."""
    optimizer = Adam(
        model.parameters, settings.learning_rate, settings.steps, epsilon=1e-5
    )
    rng = np.random.default_rng(settings.seed)
    penalty = settings.shrinkage * prior / len(toxic)

    def sample_batch(texts: Ragged, size: int) -> Ragged:
        batch = texts.take(rng.integers(len(texts), size=size))
        return batch.keep(rng.random(len(batch.values), np.float32) >= settings.dropout)

    def scale_term_weights(factor: float) -> None:
        for name in ("presence", "density"):
            model.parameters[name] += np.log(factor)

    scale_term_weights(1 / (1 - settings.dropout))
    initial_params = {name: value.copy() for name, value in model.parameters.items()}
    for _ in range(settings.steps):
        batches = sample_batch(toxic, settings.toxic_batch), sample_batch(
            unlabelled, settings.unlabelled_batch
        )
        odds = [model.odds(batch) for batch in batches]
        logit_grads = risk_gradients(*(value / (1 + value) for value in odds), prior)
        toxic_grads, unlabelled_grads = map(model.gradients, batches, odds, logit_grads)
        increased = {
            name: value > initial_params[name]
            for name, value in model.parameters.items()
        }
        optimizer.step(
            {
                name: toxic_grads[name]
                + unlabelled_grads[name]
                + penalty * increased[name]
                for name in increased
            }
        )
    scale_term_weights(1 - settings.dropout)


def _lookup_terms(
    texts: pa.Array, vocabulary: pa.Array, stem_letters: Sequence[int]
) -> Ragged:
    """Return each text's terms with their vocabulary indices as ids, dropping out-of-vocabulary terms."""
    terms = hashed_terms(texts, stem_letters)
    vocab_indices = pc.index_in(
        pa.array(terms.values["id"].copy()), value_set=vocabulary
    )
    known_terms = terms.keep(vocab_indices.is_valid().to_numpy(zero_copy_only=False))
    known_terms.values["id"] = vocab_indices.drop_null().to_numpy()
    return known_terms


def _collect_terms(
    sample: DataFrame, extract_terms: Callable[[pa.Array], Ragged]
) -> Ragged:
    """Collect a bounded sample's terms in id order, streaming into a preallocated buffer to avoid a second copy."""
    terms_col = map_text(
        lambda texts: extract_terms(texts).to_binary(), "binary", "text"
    ).alias("terms")
    with cached(sample.select("doc_id", terms_col)) as examples:
        term_counts = dict(
            sorted(
                examples.selectExpr(
                    "doc_id", f"length(terms) DIV {TERM.itemsize}"
                ).collect()
            )
        )
        collected = Ragged(
            np.empty(sum(term_counts.values()), TERM), list(term_counts.values())
        )
        views_by_id = dict(zip(term_counts, collected, strict=True))
        for doc_id, term_bytes in examples.toLocalIterator():
            views_by_id[doc_id][:] = np.frombuffer(term_bytes, TERM)
    return collected
