"""Model inference on Spark columns, and weight storage in a table with one row per unit."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import from_matrix, map_matrices, to_matrix
from featurelab.models.layers import Layer, LayerArrays
from featurelab.models.networks import Network
from featurelab.operators.scoring import with_class_scores
from featurelab.runtime.bounded import collect_bounded

# Limit the model size because the weights are broadcast (256 MB as float32).
MAX_PARAMETERS = 64_000_000
_MAX_LAYERS = 10_000


@dataclass(frozen=True)
class Model:
    network: Network
    weights: np.ndarray

    def __post_init__(self):
        require_broadcast_size(self.network.parameter_count)

    def logits(self, spark: SparkSession, inputs: Column) -> Column:
        """Compute double-precision logits for a column of valid inputs."""
        forward = self._shared(spark)

        def score(batch: pa.Array) -> pa.Array:
            return from_matrix(forward(to_matrix(batch)))

        return F.arrow_udf(score, "array<double>")(inputs)

    def features(self, spark: SparkSession, inputs: Column) -> Column:
        """Like ``logits``, but return float32 in small batches, for thousands of values per row."""
        forward = self._shared(spark)
        return map_matrices(
            inputs, lambda batch: np.float32(forward(batch)), "array<float>"
        )

    def _shared(self, spark: SparkSession) -> Callable[[np.ndarray], np.ndarray]:
        network = self.network
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        return lambda batch: network.outputs(np.float64(broadcast_weights.value), batch)

    def classify(self, df: DataFrame, inputs: str) -> DataFrame:
        """Add the ``logits``, ``probabilities`` and ``prediction`` columns."""
        return with_class_scores(df, self.logits(df.sparkSession, F.col(inputs)))

    def as_stored(self) -> Model:
        """Return the model at ``to_table`` precision, so scores are the same after saving."""
        return Model(self.network, np.float32(self.weights))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with the ``network_weights`` schema."""
        layer_tables = [
            pa.table(
                {
                    "network": [self.network.name] * len(bias),
                    "layer": [name] * len(bias),
                    "unit_no": np.arange(len(bias)),
                    "weights": from_matrix(matrix),
                    "bias": bias,
                }
            )
            for name, (matrix, bias) in self.network.by_layer(
                np.float32(self.weights)
            ).items()
        ]
        return spark.createDataFrame(pa.concat_tables(layer_tables))


def require_broadcast_size(num_parameters: int) -> None:
    if num_parameters > MAX_PARAMETERS:
        raise ValueError(
            f"{num_parameters:,} parameters exceed the limit of {MAX_PARAMETERS:,}"
        )


class StoredNetwork:
    """Reads one network from a weights table, validating shapes before collecting any weights."""

    def __init__(self, table: DataFrame, name: str):
        self.name = name
        self._rows = table.filter(F.col("network") == name)
        shapes = self._rows.groupBy("layer").agg(
            F.count("*").alias("units"),
            F.min(F.size("weights")).alias("fewest_inputs"),
            F.max(F.size("weights")).alias("inputs"),
        )
        self._shapes = {
            row["layer"]: row for row in collect_bounded(shapes, _MAX_LAYERS, "layers")
        }

    def layer(self, name: str) -> Layer:
        """Return the shape of a stored layer."""
        shape = self._shapes.get(name)
        if shape is None:
            raise ValueError(f"network {self.name} has no layer {name}")
        if shape["fewest_inputs"] != shape["inputs"]:
            raise ValueError(
                f"the units of {self.name} layer {name} differ in their input counts"
            )
        return Layer(name, shape["units"], shape["inputs"])

    def load(self, network: Network) -> Model:
        """Load the weights for every layer of ``network``. Shapes must match exactly."""
        for expected in network.steps.layers:
            stored = self.layer(expected.name)
            if (stored.units, stored.inputs) != (expected.units, expected.inputs):
                raise ValueError(
                    f"{self.name} layer {expected.name} does not fit: it has {stored.units} units of "
                    f"{stored.inputs} weights, but {expected.units} of {expected.inputs} are needed"
                )
        arrays = self.fetch(*(layer.name for layer in network.steps.layers))
        return Model(
            network,
            np.concatenate([a.ravel() for pair in arrays.values() for a in pair]),
        )

    def fetch(self, *names: str) -> LayerArrays:
        """Collect each named layer's weight matrix and bias to the driver, in the order given."""
        layers = [self.layer(name) for name in names]
        require_broadcast_size(
            sum(layer.units * (layer.inputs + 1) for layer in layers)
        )
        layers_df = self._rows.filter(F.col("layer").isin(list(names)))
        arrow_table = layers_df.select("layer", "unit_no", "weights", "bias").toArrow()
        arrays = {}
        for name in names:
            units = arrow_table.filter(pc.equal(arrow_table["layer"], name)).sort_by(
                "unit_no"
            )
            if not np.array_equal(units["unit_no"], np.arange(len(units))):
                raise ValueError(
                    f"{self.name} layer {name} has gaps or repeats among its units"
                )
            arrays[name] = (
                to_matrix(units["weights"].combine_chunks()),
                units["bias"].to_numpy(),
            )
        return arrays
