"""Activation functions and the Adam optimizer (Kingma and Ba, 2015), shared by the NumPy classifiers."""

from collections.abc import Mapping

import numpy as np

Parameters = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


class Adam:
    """Adam optimizer that updates parameters in place. The learning rate decays linearly to zero over ``steps``."""

    def __init__(
        self,
        parameters: Parameters,
        learning_rate: float,
        steps: int,
        epsilon: float = 1e-8,
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = steps
        self.epsilon = epsilon
        self.moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in parameters.items()
        }
        self.done = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one optimization step using the given gradients."""
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARE_DECAY**self.done)) + self.epsilon
            )
            self.parameters[name] -= (
                learning_rate
                / (1 - _MEAN_DECAY**self.done)
                * first_moment
                / denominator
            )
