"""Quality classifier using a factorisation machine (Rendle, 2010) on hashed word, structural and metadata features.

Each feature ``i`` has a weight and a low-rank factor vector, and each pairwise interaction is weighted by the dot
product of the two vectors. The sum of all interactions can be computed in linear time, because for each factor

    sum over i < j of v[i] x[i] v[j] x[j]  =  ((sum of v[i] x[i]) ** 2 - sum of (v[i] x[i]) ** 2) / 2.

The model is trained on a bounded sample and scores full texts within each partition, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tickerloom.llm.learning import Adam, Parameters, sigmoid
from tickerloom.llm.quality_features import FEATURE_TYPE, Features
from tickerloom.llm.ragged import Ragged
from tickerloom.llm.sampling import SampleLimit, training_sample
from tickerloom.llm.tasks import map_text


@dataclass(frozen=True)
class QualitySettings:
    """Configuration for the quality classifier.

    ``metadata`` lists numeric columns to use as additional features, and ``sample`` limits the training set size.
    Dense features are standardized and clipped at ``max_deviations`` during both training and scoring.
    """

    metadata: tuple[str, ...] = ()
    sample: SampleLimit = SampleLimit()
    hash_bits: int = 16
    rank: int = 4
    max_deviations: float = 6.0
    steps: int = 300
    batch_size: int = 128
    learning_rate: float = 0.03
    weight_decay: float = 1e-4
    seed: int = 0


class FactorisationMachine:
    """A factorisation machine with one parameter column per word hash bucket, followed by one per dense feature."""

    def __init__(self, examples: Features, settings: QualitySettings):
        valid = np.ma.masked_invalid(examples.dense)
        self.centre = valid.mean(axis=0).filled(0)
        self.spread = np.maximum(valid.std(axis=0).filled(1), 0.05)
        self.max_deviations = settings.max_deviations
        self.n_slots = 1 << settings.hash_bits
        n_features = self.n_slots + examples.dense.shape[1]
        factors = np.random.default_rng(settings.seed).normal(
            0, 0.01, (settings.rank, n_features)
        )
        self.parameters: Parameters = {
            "bias": np.zeros(1, np.float32),
            "weights": np.zeros(n_features, np.float32),
            "factors": factors.astype(np.float32),
        }

    def inputs(self, features: Features) -> Features:
        """Assemble one sparse feature vector per document, imputing missing dense values with the mean."""
        scaled = np.nan_to_num((features.dense - self.centre) / self.spread)
        scaled = scaled.clip(-self.max_deviations, self.max_deviations)
        n_rows, n_dense = scaled.shape
        row_ends = np.repeat(features.slots.offsets[1:], n_dense)
        indices = np.insert(
            features.slots.values,
            row_ends,
            np.tile(self.n_slots + np.arange(n_dense), n_rows),
        )
        sparse_indices = Ragged(indices, features.slots.sizes + n_dense)
        return Features(
            sparse_indices,
            np.insert(features.values, row_ends, scaled.ravel()),
            scaled[:, :0],
        )

    def forward(self, inputs: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, the products ``v[i] x[i]``, and the sums of those products per factor and document."""
        indices = inputs.slots
        products = (
            self.parameters["factors"].take(indices.values, axis=1) * inputs.values
        )
        sums = np.stack([indices.total(row) for row in products])
        linear = indices.total(
            self.parameters["weights"][indices.values] * inputs.values
        )
        pairwise = (
            (sums**2).sum(axis=0) - indices.total((products**2).sum(axis=0))
        ) / 2
        return self.parameters["bias"] + linear + pairwise, products, sums

    def gradients(
        self, inputs: Features, labels: np.ndarray, weight_decay: float
    ) -> Parameters:
        """Compute the gradients of the mean logistic loss with an L2 penalty."""
        logits, products, sums = self.forward(inputs)
        indices = inputs.slots
        n_features = len(self.parameters["weights"])
        errors = (sigmoid(logits) - labels) / len(labels)
        weight_terms = np.repeat(errors, indices.sizes) * inputs.values
        factor_terms = (
            np.repeat(sums, indices.sizes, axis=1) - products
        ) * weight_terms
        factor_grad = np.stack(
            [np.bincount(indices.values, row, n_features) for row in factor_terms],
            dtype=np.float32,
        )
        return {
            "bias": errors.sum(keepdims=True),
            "weights": np.bincount(indices.values, weight_terms, n_features)
            + weight_decay * self.parameters["weights"],
            "factors": factor_grad + weight_decay * self.parameters["factors"],
        }


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier. If the training set was empty, ``machine`` is ``None`` and every text scores 0.5."""

    machine: FactorisationMachine | None
    settings: QualitySettings

    def score(self) -> Column:
        """Return the probability that a row is high quality, based on its full ``text`` and metadata columns.

        Every row is scored deterministically. Null text is treated as empty; null metadata is imputed with the mean.
        """
        model = self.machine
        hash_bits = self.settings.hash_bits
        if model is None:
            return lit(0.5)

        def predict_proba(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
            logits = model.forward(
                model.inputs(Features.of(texts, metadata, hash_bits))
            )[0]
            return pa.array(sigmoid(logits.astype(np.float64)))

        return map_text(predict_proba, "double", "text", *_metadata(self.settings))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score() >= threshold)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityClassifier:
    """Fit a classifier on labeled documents. ``labels`` holds a document ID and a label: 1 (good) or 0 (bad)."""
    aliases = [f"metadata_{i}" for i in range(len(settings.metadata))]
    hash_bits = settings.hash_bits
    metadata = [
        column.alias(name)
        for column, name in zip(_metadata(settings), aliases, strict=True)
    ]
    sample = training_sample(
        docs, labels, settings.sample, *metadata, seed=settings.seed
    )

    def extract_features(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        return Features.of(texts, metadata, hash_bits).to_arrow()

    features = map_text(
        extract_features, FEATURE_TYPE, "text", *map(col, aliases)
    ).alias("features")
    examples = (
        sample.select("doc_id", expr("float(label = 1) AS label"), features)
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return QualityClassifier(None, settings)
    model = _train(
        Features.from_arrow(examples["features"]),
        examples["label"].to_numpy(),
        settings,
    )
    return QualityClassifier(model, settings)


def _train(
    features: Features, labels: np.ndarray, settings: QualitySettings
) -> FactorisationMachine:
    model = FactorisationMachine(features, settings)
    rng = np.random.default_rng(settings.seed)
    optimizer = Adam(
        model.parameters, settings.learning_rate, settings.steps, epsilon=1e-4
    )
    for _ in range(settings.steps):
        indices = rng.integers(len(labels), size=settings.batch_size)
        optimizer.step(
            model.gradients(
                model.inputs(features.take(indices)),
                labels[indices],
                settings.weight_decay,
            )
        )
    return model


def _metadata(settings: QualitySettings) -> list[Column]:
    return [col(name).try_cast("double") for name in settings.metadata]
