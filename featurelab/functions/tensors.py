"""Tensor operations on images stored as flat arrays, channel-last unless stated otherwise.

Spark interprets ``transform`` lambdas one element at a time. For arrays with thousands of values,
using Arrow batches is about twice as fast, including transfer overhead.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import (
    FLOAT_TYPES,
    from_matrix,
    map_matrices,
    get_list_offsets,
)

MAX_PIXEL = 255
_ROWS_PER_CHUNK = 32


class ChannelScale(NamedTuple):
    """Per-channel mean and standard deviation for normalizing pixels scaled to 0..1."""

    mean: tuple[float, ...]
    std: tuple[float, ...]

    def _along(self, images: np.ndarray) -> tuple[np.ndarray, ...]:
        repeats = images.shape[1] // len(self.mean)
        return tuple(
            np.tile(np.asarray(values, images.dtype), repeats) for values in self
        )

    def apply(self, pixels: np.ndarray) -> np.ndarray:
        """Compute ``(value / 255 - mean) / std`` for a matrix with one image per row."""
        images = np.divide(pixels, MAX_PIXEL, dtype=np.float64)
        mean, std = self._along(images)
        images -= mean
        images /= std
        return images

    def invert(self, tensors: np.ndarray) -> np.ndarray:
        """Invert ``apply``, rounding to the nearest pixel value."""
        mean, std = self._along(tensors)
        return np.rint((tensors * std + mean) * MAX_PIXEL).astype(np.int16)


def normalize_channels(
    pixels: Column,
    scale: ChannelScale,
    *,
    channel_first: bool = False,
    element: str = "float",
) -> Column:
    """Normalize validated, equal-sized images as ``(value / 255 - mean) / std``."""

    def normalize(images: np.ndarray) -> np.ndarray:
        tensors = scale.apply(images).astype(FLOAT_TYPES[element])
        if channel_first:
            tensors = tensors.reshape(len(images), -1, len(scale.mean)).swapaxes(1, 2)
        return tensors.reshape(images.shape)

    return map_matrices(pixels, normalize, f"array<{element}>")


def scale_pixels(pixels: Column) -> Column:
    """Scale pixel values to 0..1 by dividing by 255."""
    return normalize_channels(pixels, ChannelScale(mean=(0.0,), std=(1.0,)))


def denormalize_channels(tensor: Column, scale: ChannelScale) -> Column:
    """Convert a channel-last tensor from ``normalize_channels`` back to 0..255 pixels."""
    return map_matrices(tensor, scale.invert, "array<smallint>")


def to_planes(
    pixels: Column, height: Column, width: Column, element: str = "smallint"
) -> Column:
    """Reshape channel-last values to ``planes[channel][row][column]``; image sizes may vary."""

    def reshape(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for lists, heights, widths in batches:
            images = np.split(lists.flatten().to_numpy(), get_list_offsets(lists)[1:-1])
            reshaped = [
                image.reshape(1, num_rows, num_cols, -1).transpose(0, 3, 1, 2)
                for image, num_rows, num_cols in zip(
                    images, heights.to_numpy(), widths.to_numpy()
                )
            ]
            for start in range(0, len(reshaped), _ROWS_PER_CHUNK):
                yield pa.concat_arrays(
                    map(from_matrix, reshaped[start : start + _ROWS_PER_CHUNK])
                )

    return F.arrow_udf(reshape, f"array<array<array<{element}>>>")(
        pixels, height, width
    )


def flatten_planes(planes: Column) -> Column:
    """Flatten nested planes into a channel-first array."""
    return F.flatten(F.flatten(planes))


def to_channel_last(pixels: Column, channels: Column) -> Column:
    """Convert a flat array from channel-first to channel-last order."""
    plane_size = (F.size(pixels) / channels).cast("int")
    return F.transform(
        pixels,
        lambda _, i: pixels[(i % channels) * plane_size + (i / channels).cast("int")],
    )


def min_max_scale(values: Column, element: str = "float") -> Column:
    """Rescale each array to 0..1 using its own min and max; constant arrays become zeros."""
    dtype = FLOAT_TYPES[element]

    def rescale(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                lists = batch.slice(start, _ROWS_PER_CHUNK)
                flat = lists.flatten().to_numpy().astype(np.float64)
                offsets = get_list_offsets(lists)
                for row in filter(len, np.split(flat, offsets[1:-1])):
                    row -= row.min()
                    row /= row.max() or 1
                yield pa.ListArray.from_arrays(
                    offsets, flat.astype(dtype), mask=lists.is_null()
                )

    return F.arrow_udf(rescale, f"array<{element}>")(values)


def channel_sums(pixels: Column, channels: int) -> Column:
    """Return each image's per-channel count, sum and sum of squares; zeros for a null image."""

    def compute_sums(lists: pa.Array) -> pa.Array:
        sums = np.zeros((len(lists), channels, 3), np.int64)
        images = np.split(lists.flatten().to_numpy(), get_list_offsets(lists)[1:-1])
        for image, (count, total, sum_squares) in zip(images, sums.swapaxes(1, 2)):
            planes = image.reshape(-1, channels).T.astype(np.int64, order="C")
            count[:] = planes.shape[1]
            total[:], sum_squares[:] = planes.sum(1), np.vecdot(planes, planes)
        return from_matrix(sums)

    return F.arrow_udf(compute_sums, "array<array<bigint>>")(pixels)
