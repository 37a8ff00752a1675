"""Validation and per-channel statistics for labelled images."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.features import has_no_nulls
from featurelab.functions.tensors import MAX_PIXEL, ChannelScale, channel_sums
from featurelab.operators.splits import TEST, TRAIN
from featurelab.runtime.bounded import collect_bounded

# Expected image shape (height, width, channels) and the class names for labels 0 to 9.
IMAGE_SHAPE = (32, 32, 3)
CLASS_NAMES = (
    "avion",
    "auto",
    "pajaro",
    "gato",
    "ciervo",
    "perro",
    "rana",
    "caballo",
    "barco",
    "camion",
)

# Fixed RGB means and standard deviations for pixels scaled to [0, 1].
FIXED_SCALE = ChannelScale(mean=(0.4914, 0.4822, 0.4465), std=(0.2470, 0.2434, 0.2616))

# Added to the fitted standard deviation to avoid division by zero on a constant channel.
STD_EPSILON = 1e-7

STATUS_OK = "ok"


def _pixel_checks() -> dict[str, Column]:
    pixels = F.col("pixels")
    height, width, channels = IMAGE_SHAPE
    in_range = (F.array_min(pixels) >= 0) & (F.array_max(pixels) <= MAX_PIXEL)
    return {
        "no_pixels": pixels.isNotNull(),
        "bad_shape": (F.col("height") == height)
        & (F.col("width") == width)
        & (F.col("channels") == channels),
        "bad_length": F.size(pixels) == math.prod(IMAGE_SHAPE),
        "bad_value": in_range & has_no_nulls(pixels),
    }


def _first_failed_check(checks: dict[str, Column]) -> Column:
    failures = (
        F.when(~is_valid.eqNullSafe(True), status)
        for status, is_valid in checks.items()
    )
    return F.coalesce(*failures, F.lit(STATUS_OK))


def is_valid_label(label: Column) -> Column:
    return label.between(0, len(CLASS_NAMES) - 1)


def pixel_status() -> Column:
    """Return the first failed shape or pixel check, or ``ok``. A null result counts as failed."""
    return _first_failed_check(_pixel_checks())


def image_status() -> Column:
    """Like ``pixel_status``, but also validate the label and split after the pixel checks."""
    metadata_checks = {
        "bad_label": is_valid_label(F.col("label")),
        "bad_split": F.col("split").isin(TRAIN, TEST),
    }
    return _first_failed_check({**_pixel_checks(), **metadata_checks})


def filter_valid_images(df: DataFrame) -> DataFrame:
    """Return the images that are valid for inference."""
    return df.filter(pixel_status() == STATUS_OK)


def filter_valid_labelled_images(df: DataFrame, split: str | None = None) -> DataFrame:
    """Return the images that are valid for training or evaluation, optionally for one split."""
    split_df = df if split is None else df.filter(F.col("split") == split)
    return split_df.filter(image_status() == STATUS_OK)


def pixel_sums(condition: Column | None = None) -> Column:
    """Compute the per-image channel sums used by ``channel_statistics``.

    If ``condition`` is given, only the pixels of matching images are summed.
    """
    pixels = (
        F.col("pixels") if condition is None else F.when(condition, F.col("pixels"))
    )
    return channel_sums(pixels, IMAGE_SHAPE[-1])


def channel_statistics(df: DataFrame, sums: Column | None = None) -> DataFrame:
    """Compute the per-channel count, mean and population standard deviation.

    Images must be valid, and pixel values are scaled to [0, 1]. Pass ``sums`` to reuse precomputed
    ``pixel_sums`` instead of reading the pixels. Sums are exact integers regardless of table size.
    """
    channels_df = df.select(
        F.posexplode_outer(pixel_sums() if sums is None else sums).alias(
            "channel", "sums"
        )
    )
    n, total, sum_sq = (
        F.sum(F.col("sums")[power].cast("decimal(19,0)")) for power in range(3)
    )
    denominator = n.cast("double") * MAX_PIXEL
    return channels_df.groupBy("channel").agg(
        n.cast("bigint").alias("value_count"),
        (total.cast("double") / denominator).alias("mean_value"),
        (F.sqrt((n * sum_sq - total * total).cast("double")) / denominator).alias(
            "std_value"
        ),
    )


def scale_from_statistics(stats_df: DataFrame) -> ChannelScale | None:
    """Build a ``ChannelScale`` from ``channel_statistics`` output, or return None if empty."""
    rows = collect_bounded(stats_df, 1_000, "channels")
    rows.sort(key=lambda row: row["channel"])
    if not rows:
        return None
    return ChannelScale(
        mean=tuple(row["mean_value"] for row in rows),
        std=tuple(row["std_value"] + STD_EPSILON for row in rows),
    )
