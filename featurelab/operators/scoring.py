"""Batch inference for classification models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from featurelab.functions.scores import predict_class, softmax


def with_class_scores(df: DataFrame, logits: Column) -> DataFrame:
    """Add ``logits``, softmax ``probabilities`` and the most probable class as ``prediction``."""
    return (
        df.withColumn("logits", logits)
        .withColumn("probabilities", softmax(F.col("logits")))
        .withColumn("prediction", predict_class(F.col("probabilities")))
    )


def score_batches(
    df: DataFrame,
    input_column: str,
    input_shape: Sequence[int],
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    batch_size: int = 128,
) -> DataFrame:
    """Run batch inference and add the ``with_class_scores`` columns.

    The model can use any framework installed on the executors. Each Python worker calls
    ``load_model`` once. The returned function maps a batch of ``input_column`` arrays, each
    reshaped to ``input_shape``, to a matrix of logits.
    """
    predict = predict_batch_udf(
        load_model,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[list(input_shape)],
    )
    return with_class_scores(df, predict(input_column))
