"""AdamW optimiser and cosine learning-rate schedule."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from windrow.settings import MIN_LEARNING_RATE

# Weight decay coefficient and gradient clipping threshold.
WEIGHT_DECAY = 1e-4
MAX_GRADIENT_NORM = 0.5


@dataclass
class AdamW:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019) and gradient clipping."""

    weights: np.ndarray
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0
    updates: int = 0

    @classmethod
    def stacked(cls, optimisers: Sequence["AdamW"]) -> "AdamW":
        """Stack optimisers into one batched optimiser. All must have the same update count."""
        (updates,) = {opt.updates for opt in optimisers}
        states = np.empty((3, len(optimisers), *optimisers[0].weights.shape))
        for i, opt in enumerate(optimisers):
            states[0, i], states[1, i], states[2, i] = opt.weights, opt.mean, opt.square
        return cls(*states, updates)

    def unstacked(self) -> list["AdamW"]:
        """Split into one optimiser per run; the inverse of :meth:`stacked`."""
        return [
            AdamW(*state, self.updates)
            for state in zip(self.weights, self.mean, self.square)
        ]

    def update(self, gradient: np.ndarray, learning_rate: np.ndarray | float) -> None:
        """Apply one optimiser step.

        For stacked runs, ``learning_rate`` is indexed [run, 1, 1] and clipping is applied per run.
        """
        flat_grad = gradient.reshape(*np.shape(learning_rate), -1)
        gradient = gradient / np.fmax(
            1.0, np.sqrt(np.vecdot(flat_grad, flat_grad)) / MAX_GRADIENT_NORM
        )
        self.updates += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient**2
        m_hat = self.mean / (1 - 0.9**self.updates)
        v_hat = self.square / (1 - 0.999**self.updates)
        step = m_hat / (np.sqrt(v_hat) + 1e-8) + WEIGHT_DECAY * self.weights
        self.weights = self.weights - learning_rate * step


def cosine_learning_rate(initial_rate: float, epoch: int, max_epochs: int) -> float:
    """Return the learning rate for an epoch under cosine decay."""
    decay_factor = (1 + math.cos(math.pi * epoch / max_epochs)) / 2
    return MIN_LEARNING_RATE + (initial_rate - MIN_LEARNING_RATE) * decay_factor
