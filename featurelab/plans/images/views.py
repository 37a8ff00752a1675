"""Jobs that reshape or rescale tensors for visualization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.features import has_no_nulls, label_to_name
from featurelab.functions.tensors import (
    ChannelScale,
    denormalize_channels,
    flatten_planes,
    normalize_channels,
    min_max_scale,
    to_planes,
)
from featurelab.operators.images import (
    CLASS_NAMES,
    FIXED_SCALE,
    channel_statistics,
    scale_from_statistics,
    filter_valid_labelled_images,
)
from featurelab.operators.ordering import head_rows
from featurelab.operators.splits import TRAIN
from featurelab.plans.images.datasets import KEY, read_images
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import checkpoint
from featurelab.sources.tables import read_table, spread


def denormalize_images(tensors: DataFrame, scale: ChannelScale) -> DataFrame:
    """Denormalize each channel-last ``tensor`` to 0..255 and map its ``label`` to a class name."""
    return tensors.select(
        KEY,
        label_to_name(F.col("label"), CLASS_NAMES).alias("class_name"),
        F.array_min("tensor").cast("double").alias("tensor_min"),
        F.array_max("tensor").cast("double").alias("tensor_max"),
        denormalize_channels(F.col("tensor"), scale).alias("restored"),
    )


def image_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first training images after a round trip through each preprocessing method.

    The tensor ranges and restored images help catch incorrect scaling before training.
    """
    train_df = filter_valid_labelled_images(read_images(spark, data_dir), TRAIN)
    head_df, fitted_scale = run_in_parallel(
        spark,
        lambda: checkpoint(head_rows(train_df, KEY, count)),
        lambda: scale_from_statistics(channel_statistics(train_df)),
    )

    def build_preview(method: str, scale: ChannelScale) -> DataFrame:
        tensor = normalize_channels(F.col("pixels"), scale, element="double")
        restored_df = denormalize_images(head_df.withColumn("tensor", tensor), scale)
        return restored_df.select(F.lit(method).alias("preparation"), "*")

    return build_preview("normalized", FIXED_SCALE).union(
        build_preview("standardized", fitted_scale or FIXED_SCALE)
    )


def image_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert images of any consistent shape to channel-first layout, both nested and flat.

    Use ``functions.tensors.to_channel_last`` for the inverse conversion.
    """
    pixels, height, width, channels = map(
        F.col, ("pixels", "height", "width", "channels")
    )
    expected_size = F.try_multiply(F.try_multiply(height, width), channels)
    has_valid_shape = (F.least(height, width, channels) > 0) & (
        F.size(pixels) == expected_size
    )
    return (
        spread(
            read_images(spark, data_dir).filter(has_valid_shape & has_no_nulls(pixels)),
            KEY,
        )
        .select(KEY, to_planes(pixels, height, width).alias("planes"))
        .withColumn("flat", flatten_planes(F.col("planes")))
    )


def image_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each image of any shape to 0..1, skipping those with empty or null pixels."""
    pixels = F.col("pixels")
    images = read_images(spark, data_dir).filter(
        (F.size(pixels) > 0) & has_no_nulls(pixels)
    )
    return spread(images, KEY).select(
        KEY,
        F.array_min(pixels).cast("int").alias("min_value"),
        F.array_max(pixels).cast("int").alias("max_value"),
        min_max_scale(pixels).alias("scaled"),
    )


def filter_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each first-layer filter of the pretrained CNN to 0..1."""
    low = F.col("min_weight")
    high = F.col("max_weight")
    scaled = F.transform(
        "weights", lambda x: F.zeroifnull(F.try_divide(x - low, high - low))
    )
    return (
        read_table(spark, data_dir, "network_weights")
        .filter((F.col("network") == "conv") & (F.col("layer") == "conv1"))
        .withColumn("min_weight", F.array_min("weights").cast("double"))
        .withColumn("max_weight", F.array_max("weights").cast("double"))
        .select("unit_no", low, high, scaled.alias("scaled"))
    )
