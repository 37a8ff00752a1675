"""The array arithmetic with which a task applies a stored model to a batch of rows.

Images are channel-last, ``(batch, row, column, channel)``; texts are ``(batch, place, width)``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

LayerArrays = Mapping[str, tuple[np.ndarray, np.ndarray]]

KERNEL_SIZE = 3
NORM_EPSILON = 1e-5
POSITION_BASE = 10000.0
# The exponentials of scores within this bound can be summed without first shifting the scores.
_SAFE_EXPONENT = 500.0


class Layer(NamedTuple):
    """A ``units`` by ``inputs`` matrix and a bias."""

    name: str
    units: int
    inputs: int


class Step:
    layers: tuple[Layer, ...] = ()

    def __call__(self, x: np.ndarray, weights: LayerArrays) -> np.ndarray:
        raise NotImplementedError


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    shares = scores - scores.max(axis, keepdims=True)
    np.exp(shares, out=shares)
    shares /= shares.sum(axis, keepdims=True)
    return shares


@cache
def position_code(places: int, width: int) -> np.ndarray:
    """For each place ``p``: ``sin(p * w)`` at dimension ``2i`` and ``cos(p * w)`` at ``2i + 1``."""
    dimension = np.arange(width)
    angle = np.arange(places)[:, None] * POSITION_BASE ** (
        -(dimension // 2 * 2) / width
    )
    code = np.where(dimension % 2 == 0, np.sin(angle), np.cos(angle))
    code.setflags(write=False)
    return code


class Sequential(Step):
    def __init__(self, *steps: Step):
        self.steps = steps
        self.layers = tuple(layer for step in steps for layer in step.layers)

    def __call__(self, x, weights):
        for step in self.steps:
            x = step(x, weights)
        return x


class Residual(Sequential):
    """Adds the input to the steps' output, at the places that the steps return."""

    def __call__(self, x, weights):
        y = super().__call__(x, weights)
        y += x[:, : y.shape[1]]
        return y


@dataclass
class StatelessStep(Step):
    """A step without weights of its own."""

    function: Callable[[np.ndarray], np.ndarray]

    def __call__(self, x, weights):
        return self.function(x)


def _max_pool_2x2(images: np.ndarray) -> np.ndarray:
    rows = np.maximum(images[:, ::2], images[:, 1::2])
    return np.maximum(rows[:, :, ::2], rows[:, :, 1::2])


FLATTEN = StatelessStep(lambda x: x.reshape(len(x), -1))
MAX_POOL = StatelessStep(_max_pool_2x2)
RELU = StatelessStep(lambda x: np.maximum(x, 0))
SIGMOID = StatelessStep(lambda x: (1 + np.tanh(x / 2)) / 2)


class Linear(Step):
    """A fully connected layer."""

    def __init__(self, name: str, inputs: int, units: int):
        self.name = name
        self.layers = (Layer(name, units, inputs),)

    def __call__(self, x, weights):
        matrix, bias = weights[self.name]
        y = x.reshape(-1, x.shape[-1]) @ matrix.T
        y += bias
        return y.reshape(*x.shape[:-1], -1)

    def sum_inputs(self, x: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        """For each weight and bias: what it multiplies, summed with an amount per row and unit."""
        return np.append(amounts.T @ x, amounts.sum(0))


class Conv(Step):
    """Centred 3x3 cross-correlation; weights run by kernel row, kernel column, input channel."""

    def __init__(self, name: str, channels: int, filters: int):
        self.name = name
        self.layers = (Layer(name, filters, KERNEL_SIZE * KERNEL_SIZE * channels),)

    def __call__(self, x, weights):
        filters, bias = weights[self.name]
        padded = np.pad(x, ((0, 0), (1, 1), (1, 1), (0, 0)))
        neighbourhoods = sliding_window_view(
            padded, (KERNEL_SIZE, KERNEL_SIZE), axis=(1, 2)
        )
        y = np.empty((*x.shape[:-1], len(filters)), x.dtype)
        # The patches of one image fit the CPU cache.
        for windows, response in zip(np.moveaxis(neighbourhoods, 3, -1), y):
            patches = windows.reshape(-1, filters.shape[1])
            np.matmul(patches, filters.T, out=response.reshape(len(patches), -1))
        y += bias
        return y


class Embedding(Step):
    """Token ids to their vectors times ``sqrt(width)``, plus the code of each place."""

    def __init__(self, name: str, tokens: int, width: int):
        self.name, self.scale = name, math.sqrt(width)
        self.layers = (Layer(name, tokens, width),)

    def __call__(self, x, weights):
        y = weights[self.name][0][x] * self.scale
        y += position_code(*y.shape[1:])
        return y


class LayerNorm(Step):
    """Layer normalization; each dimension is a unit whose single weight is its gain."""

    def __init__(self, name: str, width: int):
        self.name = name
        self.layers = (Layer(name, width, 1),)

    def __call__(self, x, weights):
        gain, bias = weights[self.name]
        unit = x - x.mean(-1, keepdims=True)
        variance = np.vecdot(unit, unit)[..., None] / x.shape[-1]
        unit *= 1 / np.sqrt(variance + NORM_EPSILON)
        unit *= gain[:, 0]
        unit += bias
        return unit


class Attention(Step):
    """Unmasked multi-head self-attention, computed for the first ``places`` places or for all."""

    def __init__(self, block: str, width: int, heads: int, places: int | None):
        self.heads, self.places = heads, places
        self.scale = 1 / math.sqrt(width // heads)
        self.projections = [Linear(f"{block}_{role}", width, width) for role in "qkv"]
        self.layers = Sequential(*self.projections).layers

    def __call__(self, x, weights):
        if self.places is None:
            return self.attend(*(project(x, weights) for project in self.projections))
        return self._for_first_places(x, weights)

    def attend(self, q: np.ndarray, k: np.ndarray, v: np.ndarray) -> np.ndarray:
        """The joined heads, from the projections of all places. The result takes over ``q``."""
        q *= self.scale
        shares = self._by_head(k) @ self._by_head(q).mT
        if not -_SAFE_EXPONENT < shares.min() <= shares.max() < _SAFE_EXPONENT:
            shares -= shares.max(-2, keepdims=True)
        np.exp(shares, out=shares)
        np.matmul(shares.mT, self._by_head(v), out=self._by_head(q))
        totals = np.ones(shares.shape[-2]) @ shares
        q *= np.repeat(1 / totals.mT, q.shape[-1] // self.heads, axis=-1)
        return q

    def _for_first_places(self, x: np.ndarray, weights: LayerArrays) -> np.ndarray:
        """With few queries, the key and value matrices go to them instead of to every place.

        The keys' bias adds the same to all scores of a query, so it changes no share.
        """
        query, key, value = self.projections
        to_keys, to_values = (
            weights[layer.name][0].reshape(self.heads, -1, x.shape[-1])
            for layer in (key, value)
        )
        probes = (
            self._by_head(query(x[:, : self.places], weights) * self.scale) @ to_keys
        )
        means = softmax(probes.reshape(len(x), -1, x.shape[-1]) @ x.mT) @ x
        joined = (means.reshape(probes.shape) @ to_values.mT).swapaxes(1, 2)
        return joined.reshape(*joined.shape[:2], -1) + weights[value.name][1]

    def _by_head(self, x: np.ndarray) -> np.ndarray:
        return x.reshape(*x.shape[:2], self.heads, -1).swapaxes(1, 2)


class FusedEmbeddingAttention(Sequential):
    """An ``Embedding``, then the ``Residual`` of an ``Attention`` at all places and a ``Linear``.

    The projections are linear, so each distinct token and each place is projected only once.
    """

    def __call__(self, x, weights):
        embedding, attention, output = self.steps
        ids, numbers = np.unique(x, return_inverse=True)
        vectors = weights[embedding.name][0][ids] * embedding.scale
        parts = np.vstack([vectors, position_code(x.shape[1], vectors.shape[1])])
        projected = []
        for matrix, bias in (weights[layer.name] for layer in attention.layers):
            by_token, by_place = np.split(parts @ matrix.T, [len(ids)])
            projected.append(by_token.take(numbers.reshape(x.shape), axis=0))
            projected[-1] += by_place + bias
        y = output(attention.attend(*projected), weights)
        y += embedding(x, weights)
        return y


class BagOfNgrams(Step):
    """Two-class logits from one weight per token id and per hashed ordered pair of ids.

    Id 0 is padding and contributes nothing. A text's first id is paired with the text's start.
    """

    def __init__(self, name: str, tokens: int, pair_buckets: int):
        self.name = name
        self.tokens = tokens
        self.pair_buckets = pair_buckets
        self.layers = (Layer(name, 1, tokens + pair_buckets),)

    def __call__(self, x, weights):
        (by_gram,), bias = weights[self.name]
        text, grams = self._grams(x)
        score = np.bincount(text, by_gram[grams], len(x)) + bias
        return np.stack([np.zeros_like(score), score], axis=1)

    def sum_inputs(self, x: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        """As ``Linear.sum_inputs``; only the second class has weights."""
        text, grams = self._grams(x)
        by_gram = np.bincount(grams, amounts[text, 1], self.tokens + self.pair_buckets)
        return np.append(by_gram, amounts[:, 1].sum())

    def _grams(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, place = np.nonzero(x)
        ids = np.int64(x[text, place])
        previous = np.int64(x[text, place - 1]) * (place > 0)
        pairs = self.tokens + (previous * self.tokens + ids) % self.pair_buckets
        return np.tile(text, 2), np.append(ids, pairs)
