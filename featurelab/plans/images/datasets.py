"""Jobs that validate, profile and preprocess images for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.features import label_to_name, one_hot_vector
from featurelab.functions.tensors import ChannelScale, normalize_channels
from featurelab.operators.images import (
    CLASS_NAMES,
    FIXED_SCALE,
    STATUS_OK,
    channel_statistics,
    scale_from_statistics,
    image_status,
    pixel_sums,
    filter_valid_labelled_images,
)
from featurelab.operators.lookup import LookupTable
from featurelab.operators.ordering import Ordering
from featurelab.operators.splits import TEST, TRAIN, batch_number
from featurelab.runtime.bounded import create_local_df
from featurelab.runtime.storage import checkpoint
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import read_table, spread

KEY = "image_id"
BATCH_SIZE = 128


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images")


def quarantine_invalid_images(
    output: OutputFolder, images: DataFrame, **pixel_metrics: Column
) -> DataFrame:
    """Write invalid images to ``quarantine`` and return the valid rows without ``pixels``.

    The ``pixel_metrics`` columns are computed in the same scan as the validation.
    """
    is_valid = F.col("status") == STATUS_OK
    status_df = checkpoint(
        images.withColumn("status", image_status()).withColumns(
            {**pixel_metrics, "pixels": F.when(~is_valid, F.col("pixels"))}
        )
    )
    output.table("quarantine", status_df.filter(~is_valid).drop(*pixel_metrics))
    return status_df.filter(is_valid).drop("pixels")


def validate_and_fit_scale(
    output: OutputFolder, images: DataFrame
) -> tuple[DataFrame, ChannelScale | None]:
    """Quarantine invalid images, write ``channel_statistics``, and return training IDs and scale."""
    is_train = (F.col("status") == STATUS_OK) & (F.col("split") == TRAIN)
    train_df = quarantine_invalid_images(
        output, images, sums=pixel_sums(is_train)
    ).filter(is_train)
    statistics = channel_statistics(train_df, F.col("sums"))
    return train_df.select(KEY), scale_from_statistics(
        output.table("channel_statistics", statistics)
    )


def image_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each image's shape, pixel values, label and split in a single pass.

    Writes ``images`` partitioned by ``subset``: ``train``, ``test`` or ``quarantine``.
    """
    output = OutputFolder.for_job(spark, output_dir, "image_validation")
    subset = F.when(F.col("status") == STATUS_OK, F.col("split")).otherwise(
        "quarantine"
    )
    status_df = (
        spread(read_images(spark, data_dir), KEY)
        .withColumns({"status": image_status(), "value_count": F.array_size("pixels")})
        .withColumn("subset", subset)
    )
    return output.table("images", status_df, ["subset"]).select(
        KEY, "status", "value_count"
    )


def image_dataset_normalized(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Normalize valid images to channel-first tensors using the fixed scale, and assign batches.

    Writes ``tensors`` partitioned by split, ``quarantine``, and a report of row counts per split.
    """
    output = OutputFolder.for_job(spark, output_dir, "image_dataset_normalized")
    images = read_images(spark, data_dir)
    valid_df = quarantine_invalid_images(output, images)
    # Sort only the IDs. Invalid images have no match in the lookup and get a null batch number.
    indexed_df = Ordering(valid_df.select(KEY, "split"), [KEY], by=["split"]).number()
    batch_no = batch_number(F.col("row_index"), batch_size).alias("batch_no")
    batched_df = LookupTable.compute(indexed_df.select(KEY, batch_no), [KEY]).attach(
        images, "batch_no"
    )
    tensors = spread(batched_df.filter(F.col("batch_no").isNotNull()), KEY).select(
        KEY,
        "split",
        "label",
        "batch_no",
        normalize_channels(F.col("pixels"), FIXED_SCALE, channel_first=True).alias(
            "tensor"
        ),
    )
    output.report("split_sizes", valid_df.groupBy("split").count())
    return output.table("tensors", tensors, partition_by=["split"])


def image_dataset_standardized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize valid images with training set channel statistics, and one-hot encode labels.

    Writes ``tensors`` partitioned by split, ``channel_statistics`` and ``quarantine``. If there are
    no valid training images, the statistics are empty and the tensors are null.
    """
    output = OutputFolder.for_job(spark, output_dir, "image_dataset_standardized")
    images = read_images(spark, data_dir)
    _, scale = validate_and_fit_scale(output, images)
    tensor = (
        F.lit(None) if scale is None else normalize_channels(F.col("pixels"), scale)
    )
    tensors = spread(filter_valid_labelled_images(images), KEY).select(
        KEY,
        "split",
        tensor.cast("array<float>").alias("tensor"),
        one_hot_vector(F.col("label"), len(CLASS_NAMES), "float").alias("label_vector"),
    )
    return output.table("tensors", tensors, partition_by=["split"])


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-channel mean and standard deviation over all training image pixels."""
    return channel_statistics(
        filter_valid_labelled_images(read_images(spark, data_dir), TRAIN)
    )


def image_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the train and test sets, with a sample image ID per class."""
    class_placeholders = create_local_df(
        spark,
        [
            (split, label, None)
            for split in (TRAIN, TEST)
            for label in range(len(CLASS_NAMES))
        ],
        f"split string, label int, {KEY} bigint",
    )
    split_size = F.sum("image_count").over(Window.partitionBy("split"))
    return (
        filter_valid_labelled_images(read_images(spark, data_dir))
        .select(*class_placeholders.columns)
        .unionByName(class_placeholders)
        .groupBy("split", "label")
        .agg(F.count(KEY).alias("image_count"), F.min(KEY).alias("first_image_id"))
        .select(
            "split",
            "label",
            label_to_name(F.col("label"), CLASS_NAMES).alias("class_name"),
            "image_count",
            F.try_divide("image_count", split_size).alias("split_share"),
            "first_image_id",
        )
    )
