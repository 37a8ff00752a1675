"""Streaming image classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.features import label_to_name
from featurelab.models.model import Model
from featurelab.operators.images import (
    CLASS_NAMES,
    STATUS_OK,
    is_valid_label,
    pixel_status,
)
from featurelab.plans.images.datasets import KEY
from featurelab.plans.images.stored_models import load_dense_model
from featurelab.runtime.session import run_in_parallel
from featurelab.sources.output import OutputFolder
from featurelab.sources.tables import stream_table
from featurelab.streaming.sinks import AppendTable, cached, process_available_batches


def _predict(model: Model, validated_df: DataFrame) -> DataFrame:
    prediction = F.col("prediction")
    label = F.col("label")
    return model.classify(
        validated_df.filter(F.col("status") == STATUS_OK), "pixels"
    ).select(
        KEY,
        prediction,
        label_to_name(prediction, CLASS_NAMES).alias("class_name"),
        F.array_max("probabilities").alias("confidence"),
        F.when(is_valid_label(label), prediction == label).alias("is_correct"),
    )


def stream_image_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the saved dense model's ``predictions`` and route invalid images to ``quarantine``."""
    output = OutputFolder.for_job(spark, output_dir, "stream_image_scores")
    model = load_dense_model(spark, data_dir)
    images = stream_table(spark, data_dir, "images", files_per_batch)
    validated_df = images.withColumn("status", pixel_status())
    predictions = AppendTable(
        output, "predictions", _predict(model, validated_df).schema
    )
    quarantine = AppendTable(output, "quarantine", validated_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_in_parallel(
                spark,
                lambda: predictions.append(_predict(model, batch_df), batch_id),
                lambda: quarantine.append(
                    batch_df.filter(F.col("status") != STATUS_OK), batch_id
                ),
            )

    process_available_batches(validated_df, output, process_batch)
    return predictions.read()
