"""Language identification with a byte-level convolutional network (based on Kim, 2014), implemented in NumPy.

Text is lowercased and split into fixed-length windows. Bytes are embedded, convolved with filters of several
widths, max-pooled and passed to a softmax layer. Every window is classified, and the log probabilities are
averaged per text, weighted by each window's letter count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickerloom.llm.learning import Adam, Parameters, log_softmax
from tickerloom.llm.ragged import Ragged, to_contiguous_array
from tickerloom.llm.sampling import SampleLimit, training_sample
from tickerloom.llm.tasks import map_text

UNDETERMINED = "und"
PREDICTION_TYPE = "struct<lang: string, score: double>"

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
_PADDING = 0xFF

# Sized so that a batch's activations fit in one core's cache.
_WINDOWS_PER_BATCH = 16


@dataclass(frozen=True)
class LanguageSettings:
    """Network and training hyperparameters. ``sample`` caps the training set, which is balanced by language."""

    sample: SampleLimit = SampleLimit(max_rows=8_000, max_bytes=24 << 20)
    window_bytes: int = 128
    embedding_size: int = 8
    filter_widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


def byte_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, Ragged]:
    """Return the lowercased texts as padded byte windows, and each window's letter byte count grouped by text."""
    text_bytes = Ragged.from_binary(pc.utf8_lower(texts))
    pad_positions = np.repeat(text_bytes.offsets[1:], -text_bytes.sizes % length)
    windows = np.insert(text_bytes.values, pad_positions, _PADDING).reshape(-1, length)
    is_letter = (windows - np.uint8(ord("a")) < 26) | (
        windows - np.uint8(0x80) < _PADDING - 0x80
    )
    return windows, Ragged(
        np.count_nonzero(is_letter, axis=1), -(-text_bytes.sizes // length)
    )


class ByteNetwork:
    """Byte-level CNN. Filters of all widths are stored as columns of one matrix, zero-padded to the maximum width."""

    def __init__(self, n_classes: int, settings: LanguageSettings):
        rng = np.random.default_rng(settings.seed)
        embed_dim = settings.embedding_size
        widths = np.repeat(settings.filter_widths, settings.filters_per_width)
        self.span = int(widths.max())
        self.within_width = (
            np.arange(self.span * embed_dim)[:, None] < widths * embed_dim
        )
        parameters = {
            "embeddings": rng.normal(0, 0.5, (256, embed_dim)),
            "filters": rng.normal(
                0, (widths * embed_dim) ** -0.5, self.within_width.shape
            )
            * self.within_width,
            "filter_bias": np.zeros(len(widths)),
            "output": rng.normal(0, len(widths) ** -0.5, (len(widths), n_classes)),
            "output_bias": np.zeros(n_classes),
        }
        self.parameters: Parameters = {
            name: value.astype(np.float32) for name, value in parameters.items()
        }

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class log probabilities for each window."""
        pooled = np.empty(
            (len(windows), self.within_width.shape[1]), self.parameters["filters"].dtype
        )
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(self._spans(windows[batch])).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Parameters:
        """Compute the mean cross-entropy gradients. Max pooling backpropagates only through each filter's argmax."""
        spans = self._spans(windows)
        weights = self.parameters
        activations = self._convolve(spans)
        hidden, log_probabilities = self._classify(activations.max(axis=0))
        grad_logits = np.exp(log_probabilities)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ weights["output"].T * (hidden > 0)

        argmax_bytes = spans[
            activations.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        argmax_inputs = (
            weights["embeddings"]
            .take(argmax_bytes, axis=0)
            .reshape(*grad_pooled.shape, -1)
        )
        grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            argmax_bytes.size, -1
        )
        return {
            "embeddings": np.column_stack(
                [
                    np.bincount(argmax_bytes.ravel(), column, 256)
                    for column in grad_inputs.T
                ]
            ),
            "filters": np.einsum("wfi,wf->if", argmax_inputs, grad_pooled)
            * self.within_width,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """Return sliding byte spans for the widest filter, with shape (position, window, filter offset)."""
        padded = np.full(
            (windows.shape[1] + self.span - 1, len(windows)), _PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        return sliding_window_view(padded, self.span, axis=0)

    def _convolve(self, spans: np.ndarray) -> np.ndarray:
        filters = self.parameters["filters"]
        inputs = (
            self.parameters["embeddings"].take(spans, axis=0).reshape(-1, len(filters))
        )
        return (inputs @ filters).reshape(*spans.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.parameters["filter_bias"], 0)
        return hidden, log_softmax(
            hidden @ self.parameters["output"] + self.parameters["output_bias"]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted network and its ``languages``. Without training examples it has neither and always predicts ``und``."""

    languages: list[str]
    network: ByteNetwork | None
    window_bytes: int

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.network is not None:
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            windows, letter_counts = byte_windows(
                texts.filter(has_letters), self.window_bytes
            )
            weighted_sum = letter_counts.total(
                self.network.log_probabilities(windows) * letter_counts.values[:, None]
            )
            log_probabilities = log_softmax(
                weighted_sum / letter_counts.total(letter_counts.values)[:, None]
            )
            predictions[has_letters] = np.array(self.languages, object)[
                log_probabilities.argmax(axis=1)
            ]
            scores[has_letters] = np.exp(log_probabilities.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Predict the language of the full text as a struct of ``lang`` and ``score``, without a shuffle.

    Text that is null or has no letters returns ``und`` with score 0. Ties are broken alphabetically by language.
    """
    return map_text(model.classify, PREDICTION_TYPE, text)


def fit_language(
    docs: DataFrame, labels: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a language classifier on the documents labeled in ``labels``, a table of id and language.

    Null labels and texts without letters are excluded from training.
    """
    sample = training_sample(
        docs, labels, settings.sample, balanced=True, seed=settings.seed
    )
    docs_with_letters = sample.filter(col("text").rlike(r"\p{L}")).selectExpr(
        "doc_id", "string(label)", "text"
    )
    examples = docs_with_letters.toArrow().sort_by("doc_id")
    if not len(examples):
        return LanguageModel([], None, settings.window_bytes)
    languages, class_ids = np.unique(examples["label"].to_numpy(), return_inverse=True)
    windows, letter_counts = byte_windows(
        to_contiguous_array(examples["text"]), settings.window_bytes
    )
    has_letters = letter_counts.values > 0
    network = _train(
        windows[has_letters],
        np.repeat(class_ids, letter_counts.sizes)[has_letters],
        settings,
    )
    return LanguageModel(languages.tolist(), network, settings.window_bytes)


def _train(
    windows: np.ndarray, class_ids: np.ndarray, settings: LanguageSettings
) -> ByteNetwork:
    """Train on uniformly sampled languages, randomly truncating about half the windows to simulate short texts."""
    class_index = Ragged(np.argsort(class_ids, kind="stable"), np.bincount(class_ids))
    network = ByteNetwork(len(class_index), settings)
    rng = np.random.default_rng(settings.seed)
    optimizer = Adam(network.parameters, settings.learning_rate, settings.steps)
    length = settings.window_bytes
    for _ in range(settings.steps):
        labels = rng.integers(len(class_index), size=settings.batch_size)
        batch = windows[
            class_index.values[
                class_index.offsets[labels] + rng.integers(class_index.sizes[labels])
            ]
        ]
        batch[
            np.arange(length)
            >= rng.integers(length // 8 + 1, 2 * length, (len(batch), 1))
        ] = _PADDING
        optimizer.step(network.gradients(batch, labels))
    return network
