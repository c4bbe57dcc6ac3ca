"""A small character-level CNN that classifies a string using its surrounding context.

A *window* is a fixed-length sequence of three fields: left context, a chunk of the value and right
context. Characters are embedded, convolved, then max- and mean-pooled per field. A hidden layer
combines the value and context features. Long values are split into multiple windows and receive
the maximum window score.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hiremill.llm.additive_model import sigmoid
from hiremill.llm.arrays import batched, code_points

BEFORE, VALUE, AFTER = 28, 40, 12

_KERNEL = 5
_EMBEDDING = 8
_FILTERS = 24
_HIDDEN = 16
_FIELD_SLICES = (
    slice(0, BEFORE - _KERNEL // 2),
    slice(BEFORE - _KERNEL // 2, BEFORE + VALUE - _KERNEL // 2),
    slice(BEFORE + VALUE - _KERNEL // 2, None),
)

# ASCII characters keep their code points, 0 is padding, and all non-ASCII characters map to 128.
_PAD, _OTHER = "\0", 128
_WINDOW_BATCH_SIZE = 256


class Example(NamedTuple):
    """A value with the text directly before and after it."""

    before: str
    value: str
    after: str


class CharNetwork:
    """A character-level CNN with randomly initialised weights, trained by ``fit``."""

    def __init__(self, rng: np.random.Generator):
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out)).astype(
                np.float32
            )

        self.weights = {
            "embedding": init_weights(_EMBEDDING, _OTHER + 1).T.copy(),
            "filters": init_weights(_KERNEL * _EMBEDDING, _FILTERS),
            "filter_bias": np.zeros(_FILTERS, dtype=np.float32),
            "hidden": init_weights(2 * len(_FIELD_SLICES) * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN, dtype=np.float32),
            "output": init_weights(_HIDDEN, 1)[:, 0],
        }

    def scores(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the uncalibrated log-odds for each example."""
        max_logits = np.full(len(examples), -np.inf)
        windows = (
            (i, window)
            for i, example in enumerate(examples)
            for window in _split_into_windows(example)
        )
        for batch in batched(windows, _WINDOW_BATCH_SIZE, lambda window: 1):
            example_indices, texts = zip(*batch)
            np.maximum.at(
                max_logits, list(example_indices), self._forward(encode(texts))[-1]
            )
        return max_logits

    def fit(
        self,
        examples: Sequence[Example],
        labels: np.ndarray,
        class_weights: np.ndarray,
        lr_range: tuple[float, float],
        rng: np.random.Generator,
        batch_size: int = 64,
    ) -> None:
        """Minimise weighted log loss with Adam (Kingma and Ba, 2015) for one unshuffled epoch.

        The learning rate decays linearly from the first value of ``lr_range`` towards the second.
        For long values, one window is sampled at random.
        """
        moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in self.weights.items()
        }
        batch_starts = range(0, len(examples), batch_size)
        for step, lr in enumerate(
            np.linspace(*lr_range, len(batch_starts), endpoint=False).tolist(), 1
        ):
            batch = slice(batch_starts[step - 1], step * batch_size)
            char_ids = encode(
                [
                    w[rng.integers(len(w))]
                    for w in map(_split_into_windows, examples[batch])
                ]
            )
            gradients = self.gradients(
                char_ids, labels[batch], class_weights[labels[batch]]
            )
            lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in gradients.items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                self.weights[name] -= (
                    lr * first_moment / (np.sqrt(second_moment) + 1e-7)
                )

    def loss(self, char_ids: np.ndarray, labels: np.ndarray) -> float:
        """Compute the mean log loss over a batch of encoded windows."""
        logits = self._forward(char_ids)[-1]
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    def gradients(
        self,
        char_ids: np.ndarray,
        labels: np.ndarray,
        sample_weights: np.ndarray | float = 1.0,
    ) -> dict[str, np.ndarray]:
        """Compute each parameter's ``loss`` gradient, weighting windows by ``sample_weights``."""
        w = self.weights
        patches, feature_maps, pooled, hidden, logits = self._forward(char_ids)
        grad_logits = (
            sample_weights * (sigmoid(logits) - labels) / len(labels)
        ).astype(logits.dtype)
        grad_hidden = np.outer(grad_logits, w["output"]) * (hidden > 0)
        grad_pooled = np.split(
            grad_hidden @ w["hidden"].T, 2 * len(_FIELD_SLICES), axis=1
        )
        grad_maps = np.empty_like(feature_maps)
        for field, grad_max, grad_mean in zip(
            _FIELD_SLICES, grad_pooled[::2], grad_pooled[1::2]
        ):
            positions = np.arange(len(feature_maps[field]))[:, None, None]
            grad_maps[field] = grad_max * (
                positions == feature_maps[field].argmax(axis=0)
            ) + grad_mean / len(positions)
        grad_maps = (grad_maps * (feature_maps > 0)).reshape(-1, _FILTERS)
        grad_patches = (grad_maps @ w["filters"].T).reshape(
            *feature_maps.shape[:2], _KERNEL, _EMBEDDING
        )
        grad_embedded = np.zeros((*char_ids.shape, _EMBEDDING), dtype=logits.dtype)
        for offset in range(_KERNEL):
            grad_embedded[offset : offset + len(feature_maps)] += grad_patches[
                :, :, offset
            ]
        grad_columns = grad_embedded.reshape(-1, _EMBEDDING).T
        return {
            "embedding": np.stack(
                [np.bincount(char_ids.ravel(), c, _OTHER + 1) for c in grad_columns], 1
            ),
            "filters": patches.T @ grad_maps,
            "filter_bias": grad_maps.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
        }

    def _forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        patches = w["embedding"].take(
            sliding_window_view(char_ids, _KERNEL, axis=0), axis=0
        )
        flat_patches = patches.reshape(-1, _KERNEL * _EMBEDDING)
        feature_maps = np.maximum(
            flat_patches @ w["filters"] + w["filter_bias"], 0
        ).reshape(*patches.shape[:2], -1)
        pooled = np.hstack(
            [
                pool(feature_maps[f], axis=0)
                for f in _FIELD_SLICES
                for pool in (np.max, np.mean)
            ]
        )
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        return flat_patches, feature_maps, pooled, hidden, hidden @ w["output"]


def encode(windows: Sequence[str]) -> np.ndarray:
    """Encode windows as a matrix of character IDs, with one column per window."""
    return (
        np.minimum(code_points("".join(windows)), _OTHER)
        .reshape(len(windows), -1)
        .T.astype(int)
    )


def _split_into_windows(example: Example) -> list[str]:
    """Split an example into windows covering the whole value, with the last aligned to its end."""
    before, value, after = example
    before, after = before[-BEFORE:].rjust(BEFORE, _PAD), after[:AFTER].ljust(
        AFTER, _PAD
    )
    starts = [*range(0, len(value) - VALUE, VALUE), max(len(value) - VALUE, 0)]
    return [
        before + value[start : start + VALUE].ljust(VALUE, _PAD) + after
        for start in starts
    ]
