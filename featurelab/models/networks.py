"""Network architectures for use with stored or newly trained weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from featurelab.functions.tensors import ChannelScale
from featurelab.models.layers import (
    FLATTEN,
    MAX_POOL,
    RELU,
    SIGMOID,
    FusedEmbeddingAttention,
    Attention,
    Sequential,
    Conv,
    Embedding,
    StatelessStep,
    BagOfNgrams,
    LayerArrays,
    Linear,
    LayerNorm,
    Residual,
    Step,
)
from featurelab.operators.images import CLASS_NAMES, IMAGE_SHAPE

IMAGE_CLASSES = len(CLASS_NAMES)
DENSE_UNITS = (512, 256, 128)
BANK_FILTERS = 32
BANK_FEATURES = (IMAGE_SHAPE[0] // 2) * (IMAGE_SHAPE[1] // 2) * BANK_FILTERS

# Use a prime so that bigrams spread evenly across the hash buckets.
PAIR_BUCKETS = 262_139


@dataclass(frozen=True)
class Network:
    """A network architecture. Weights are supplied separately as one flat vector.

    ``rows_at_once`` is the batch size, chosen so that intermediate arrays fit in the CPU cache.
    """

    name: str
    steps: Sequential
    input_type: type[np.number]
    rows_at_once: int

    @property
    def parameter_count(self) -> int:
        return sum(layer.units * (layer.inputs + 1) for layer in self.steps.layers)

    def by_layer(self, weights: np.ndarray) -> LayerArrays:
        """Split a flat vector into views of each layer's weight matrix and bias."""
        arrays, start = {}, 0
        for layer in self.steps.layers:
            bias_start = start + layer.units * layer.inputs
            matrix = weights[start:bias_start].reshape(layer.units, layer.inputs)
            start = bias_start + layer.units
            arrays[layer.name] = matrix, weights[bias_start:start]
        return arrays

    def outputs(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass in batches, returning one output row per input row."""
        params = self.by_layer(weights)
        return np.vstack(
            [self.steps(inputs[batch], params) for batch in self.chunks(len(inputs))]
        )

    def chunks(self, num_rows: int) -> list[slice]:
        return [
            slice(i, i + self.rows_at_once)
            for i in range(0, num_rows, self.rows_at_once)
        ]


def _normalization_step(scale: ChannelScale) -> Step:
    return StatelessStep(lambda pixels: scale.apply(pixels).reshape(-1, *IMAGE_SHAPE))


def _dense_steps(sizes: Sequence[int], activation: Step = RELU) -> list[Step]:
    """Build layers ``fc1``, ``fc2``, ... for ``sizes``, with no activation after the last."""
    steps = []
    for layer_no, (inputs, units) in enumerate(pairwise(sizes), 1):
        steps += [Linear(f"fc{layer_no}", inputs, units), activation]
    return steps[:-1]


def _conv_steps(blocks: Sequence[Sequence[int]]) -> list[Step]:
    """Build layers ``conv1``, ``conv2``, ... with 2x2 max pooling at the end of each block.

    Pooling before the block's last ReLU gives the same result with a quarter of the ReLU work.
    """
    steps, channels, layer_no = [], IMAGE_SHAPE[-1], 0
    for block in blocks:
        for filters in block:
            layer_no += 1
            steps += [Conv(f"conv{layer_no}", channels, filters), RELU]
            channels = filters
        steps.insert(-1, MAX_POOL)
    return steps


def dense_network(scale: ChannelScale, hidden: Sequence[int] = DENSE_UNITS) -> Network:
    """Build a ReLU network over flattened pixels, or a linear model if ``hidden`` is empty."""
    head = _dense_steps([math.prod(IMAGE_SHAPE), *hidden, IMAGE_CLASSES])
    return Network(
        "dense", Sequential(_normalization_step(scale), FLATTEN, *head), np.uint8, 128
    )


def perceptron_network(
    scale: ChannelScale, hidden: Sequence[int] = DENSE_UNITS
) -> Network:
    """Like ``dense_network``, but use sigmoid activations as in MLlib's multilayer perceptron."""
    head = _dense_steps([math.prod(IMAGE_SHAPE), *hidden, IMAGE_CLASSES], SIGMOID)
    return Network(
        "perceptron",
        Sequential(_normalization_step(scale), FLATTEN, *head),
        np.uint8,
        128,
    )


def conv_network(
    scale: ChannelScale,
    blocks: Sequence[Sequence[int]] = ((32, 32), (64, 64)),
    hidden: Sequence[int] = (512,),
) -> Network:
    """Build a CNN of 3x3 convolution blocks with the given filter counts and a dense ReLU head."""
    height, width = (size // 2 ** len(blocks) for size in IMAGE_SHAPE[:2])
    head = _dense_steps([height * width * blocks[-1][-1], *hidden, IMAGE_CLASSES])
    steps = Sequential(_normalization_step(scale), *_conv_steps(blocks), FLATTEN, *head)
    return Network("conv", steps, np.uint8, 32)


def filter_bank(scale: ChannelScale, filters: int = BANK_FILTERS) -> Network:
    """Build a feature extractor from one convolution, max pooling and ReLU.

    It outputs flattened channel-last features rather than class scores.
    """
    steps = Sequential(_normalization_step(scale), *_conv_steps([[filters]]), FLATTEN)
    return Network("conv", steps, np.uint8, 8)


def init_random_filters(bank: Network, seed: int) -> np.ndarray:
    """Return random ``filter_bank`` weights, scaled to roughly preserve the input variance."""
    weights = np.zeros(bank.parameter_count)
    ((filters, _),) = bank.by_layer(weights).values()
    filters[:] = np.random.default_rng(seed).normal(
        0, filters.shape[1] ** -0.5, filters.shape
    )
    return weights


def linear_network(num_features: int, classes: int) -> Network:
    """Build a linear classifier over feature vectors."""
    return Network(
        "linear", Sequential(*_dense_steps([num_features, classes])), np.float32, 128
    )


def bank_classifier(bank: Network, filters: np.ndarray) -> Network:
    """Build a linear classifier on top of a ``filter_bank`` with frozen weights ``filters``.

    The features are ten times the size of the pixels, so they are recomputed rather than cached.
    Each feature map is mean-centred, because thousands of positive inputs would otherwise all push
    a logit in the same direction.
    """

    def extract_features(pixels: np.ndarray) -> np.ndarray:
        features = bank.outputs(np.float64(filters), pixels).reshape(
            len(pixels), -1, BANK_FILTERS
        )
        return features - features.mean(axis=1, keepdims=True)

    head = _dense_steps([BANK_FEATURES, IMAGE_CLASSES])
    return Network(
        "bank_classifier",
        Sequential(StatelessStep(extract_features), FLATTEN, *head),
        np.uint8,
        32,
    )


def ngram_network(tokens: int, pair_buckets: int = PAIR_BUCKETS) -> Network:
    """Build a binary linear classifier over unigrams, plus bigrams to capture word order."""
    return Network(
        "ngram", Sequential(BagOfNgrams("grams", tokens, pair_buckets)), np.int32, 8192
    )


def attention_network(
    tokens: int,
    width: int = 128,
    heads: int = 8,
    blocks: int = 3,
    feed_forward: int = 256,
    classes: int = 2,
) -> Network:
    """Build a post-norm transformer encoder with a classification head on the first position.

    The last block computes only the first position, since its other outputs would be unused.
    """
    steps: list[Step] = [Embedding("embedding", tokens, width)]
    for block_no in range(1, blocks + 1):
        block = f"enc{block_no}"
        query_len = 1 if block_no == blocks else None
        up_projection = Linear(f"{block}_ff1", width, feed_forward)
        down_projection = Linear(f"{block}_ff2", feed_forward, width)
        steps += [
            Residual(
                Attention(block, width, heads, query_len),
                Linear(f"{block}_o", width, width),
            ),
            LayerNorm(f"{block}_norm1", width),
            Residual(up_projection, RELU, down_projection),
            LayerNorm(f"{block}_norm2", width),
        ]
    if blocks > 1:
        steps[:2] = [FusedEmbeddingAttention(steps[0], *steps[1].steps)]
    head = _dense_steps([width, feed_forward, classes])
    return Network("transformer", Sequential(*steps, FLATTEN, *head), np.int32, 8)
