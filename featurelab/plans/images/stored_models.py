"""Inference jobs for pretrained image networks, using the fixed channel scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.scores import cross_entropy_from_logits, predict_class
from featurelab.models.model import Model, StoredNetwork
from featurelab.models.networks import conv_network, dense_network, filter_bank
from featurelab.operators.images import (
    FIXED_SCALE,
    filter_valid_images,
    filter_valid_labelled_images,
)
from featurelab.operators.metrics import loss_and_accuracy
from featurelab.operators.splits import TEST
from featurelab.plans.images.datasets import KEY, read_images
from featurelab.runtime.session import run_in_parallel
from featurelab.sources.tables import read_table, spread


def _load_network(spark: SparkSession, data_dir: str, name: str) -> StoredNetwork:
    return StoredNetwork(read_table(spark, data_dir, "network_weights"), name)


def _get_layer_units(network: StoredNetwork, *layer_names: str) -> list[int]:
    return [network.layer(name).units for name in layer_names]


def load_dense_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the pretrained four-layer dense network, inferring hidden sizes from its weights."""
    network = _load_network(spark, data_dir, "dense")
    return network.load(
        dense_network(FIXED_SCALE, _get_layer_units(network, "fc1", "fc2", "fc3"))
    )


def load_conv_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the pretrained two-block CNN, inferring filter and hidden unit counts from its weights."""
    network = _load_network(spark, data_dir, "conv")
    blocks = [
        _get_layer_units(network, "conv1", "conv2"),
        _get_layer_units(network, "conv3", "conv4"),
    ]
    return network.load(
        conv_network(FIXED_SCALE, blocks, _get_layer_units(network, "fc1"))
    )


def load_filter_bank(spark: SparkSession, data_dir: str) -> Model:
    """Load the pretrained CNN's 32 first-layer filters as a model with ReLU and pooling."""
    return _load_network(spark, data_dir, "conv").load(filter_bank(FIXED_SCALE))


def conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract spatial features from each valid image using convolution, ReLU and pooling."""
    features = load_filter_bank(spark, data_dir).features(spark, F.col("pixels"))
    images = spread(filter_valid_images(read_images(spark, data_dir)), KEY)
    return images.select(KEY, features.alias("features"))


def _score_images(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    images = spread(filter_valid_images(read_images(spark, data_dir)), KEY)
    return model.classify(images, "pixels").select(KEY, "probabilities", "prediction")


def dense_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid image with the pretrained dense network."""
    return _score_images(spark, data_dir, load_dense_model(spark, data_dir))


def conv_network_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid image with the pretrained CNN."""
    return _score_images(spark, data_dir, load_conv_model(spark, data_dir))


def stored_network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and compare both pretrained networks in a single pass over the test images."""
    dense_model, conv_model = run_in_parallel(
        spark,
        lambda: load_dense_model(spark, data_dir),
        lambda: load_conv_model(spark, data_dir),
    )
    logits_by_network = F.create_map(
        F.lit("dense"),
        dense_model.logits(spark, F.col("pixels")),
        F.lit("conv"),
        conv_model.logits(spark, F.col("pixels")),
    )
    logits = F.col("logits")
    predictions = (
        spread(filter_valid_labelled_images(read_images(spark, data_dir), TEST), KEY)
        .select("label", logits_by_network.alias("both"))
        .select("label", F.explode_outer("both").alias("network", "logits"))
        .withColumn("prediction", predict_class(logits))
        .withColumn("loss", cross_entropy_from_logits(logits, F.col("label")))
    )
    metrics = loss_and_accuracy(predictions, ["network"])
    dense_accuracy = F.when(F.col("network") == "dense", F.col("accuracy"))
    return (
        metrics.agg(
            F.collect_list(F.struct("*")).alias("two_rows"),
            F.max(dense_accuracy).alias("dense"),
        )
        .select(F.inline("two_rows"), "dense")
        .select(
            "network",
            F.col("samples").alias("test_images"),
            "accuracy",
            "loss",
            (F.col("accuracy") - F.col("dense")).alias("gain_over_dense"),
        )
    )
