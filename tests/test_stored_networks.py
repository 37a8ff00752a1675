import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from featurelab.models import layers, model
from featurelab.models.model import Model, StoredNetwork
from featurelab.models.networks import attention_network, dense_network, filter_bank
from featurelab.operators.images import FIXED_SCALE
from featurelab.plans import images, text
from featurelab.sources.tables import read_table
from featurelab.streaming import stream_image_scores
from tests import awkward_rows, brute_force
from tests.support import add_parquet_file, assert_same_table, collect_sorted_rows


@pytest.fixture(params=["tiny_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _load_reference_network(data_dir, name):
    return brute_force.Network(f"{data_dir}/network_weights.parquet", name)


def _read_well_formed_images(data_dir):
    return list(filter(brute_force.is_sound, brute_force.table(data_dir, "images")))


def _assert_scores(scores_df, expected):
    keys, probabilities, predictions = zip(*collect_sorted_rows(scores_df))
    assert list(keys) == list(expected)
    np.testing.assert_allclose(probabilities, list(expected.values()), rtol=1e-9)
    assert list(predictions) == [scores.argmax() for scores in expected.values()]


@pytest.mark.parametrize(
    ("job", "name"),
    [(images.dense_network_scores, "dense"), (images.conv_network_scores, "conv")],
)
def test_image_scores_match_reference(spark, data_dir, job, name):
    score_fn = getattr(_load_reference_network(data_dir, name), name)
    expected = {
        image["image_id"]: score_fn(image)
        for image in _read_well_formed_images(data_dir)
    }
    _assert_scores(job(spark, data_dir), expected)


def test_text_scores_match_reference(spark, data_dir):
    sentences = brute_force.table(data_dir, "sentences")
    network = _load_reference_network(data_dir, "transformer")
    token_to_id = brute_force.build_word_ids(sentences)
    expected = {
        row["text_id"]: network.transformer(
            brute_force.encode(row["text"], token_to_id)
        )
        for row in sentences
    }
    _assert_scores(text.transformer_scores(spark, data_dir), expected)


@pytest.mark.parametrize("size", [0.02, 0.5], ids=["small scores", "huge scores"])
def test_only_middle_block_applies_key_and_value_projections(
    tiny_data, monkeypatch, size
):
    network = attention_network(9)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, size, network.parameter_count)
    token_ids = rng.integers(0, 9, (11, 50))
    reference = _load_reference_network(tiny_data, "transformer")
    original_call = layers.Linear.__call__
    called_layers = set()
    reference.layers = network.by_layer(weights)
    monkeypatch.setattr(
        layers.Linear,
        "__call__",
        lambda layer, *args: called_layers.add(layer.name)
        or original_call(layer, *args),
    )
    scores = layers.softmax(network.outputs(weights, token_ids))
    np.testing.assert_allclose(
        scores, list(map(reference.transformer, token_ids)), rtol=1e-9
    )
    assert {name for name in called_layers if name.endswith(("_k", "_v"))} == {
        "enc2_k",
        "enc2_v",
    }


def test_text_scoring_partition_count_is_multiple_of_core_count(
    spark, tiny_data, monkeypatch
):
    expected_df = text.transformer_scores(spark, tiny_data)
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        text.stored_models, "_ATTENTION_TASK_BYTES", 16_000 // num_cores
    )
    scores_df = text.transformer_scores(spark, tiny_data)
    assert scores_df.rdd.getNumPartitions() == 2 * num_cores
    assert_same_table(scores_df, expected_df)


def test_conv_features_match_pooled_first_layer_activations(spark, data_dir):
    network = _load_reference_network(data_dir, "conv")
    expected = [
        network.pooled("conv1", brute_force.normalized(image))
        for image in _read_well_formed_images(data_dir)
    ]
    features = [
        row[1] for row in collect_sorted_rows(images.conv_features(spark, data_dir))
    ]
    np.testing.assert_allclose(features, np.reshape(expected, (-1, 8192)), rtol=1e-6)


def test_comparison_evaluates_both_networks_on_valid_test_images(spark, data_dir):
    test_images = [
        image
        for image in _read_well_formed_images(data_dir)
        if brute_force.is_usable(image, "test")
    ]
    labels = [image["label"] for image in test_images]
    expected = {}
    for name in ("dense", "conv"):
        scores = np.array(
            list(
                map(getattr(_load_reference_network(data_dir, name), name), test_images)
            )
        )
        loss = -np.log(scores[range(len(labels)), labels]).mean()
        expected[name] = (np.mean(scores.argmax(1) == labels), loss)
    assert collect_sorted_rows(images.stored_network_comparison(spark, data_dir)) == [
        pytest.approx(
            (name, len(test_images), accuracy, loss, accuracy - expected["dense"][0])
        )
        for name, (accuracy, loss) in sorted(expected.items())
    ]


def test_streaming_image_predictions_match_dense_network(spark, data_dir):
    network = _load_reference_network(data_dir, "dense")
    rows = collect_sorted_rows(stream_image_scores(spark, data_dir))
    class_names = (
        "avion auto pajaro gato ciervo perro rana caballo barco camion".split()
    )
    for image, row in zip(_read_well_formed_images(data_dir), rows, strict=True):
        scores = network.dense(image)
        prediction = int(scores.argmax())
        is_correct = (
            prediction == image["label"] if image["label"] in range(10) else None
        )
        confidence = pytest.approx(scores[prediction])
        assert row == (
            image["image_id"],
            prediction,
            class_names[prediction],
            confidence,
            is_correct,
        )


def _truncate_layer_weights(layer, unit_filter="true"):
    truncate_expr = f"if(layer = '{layer}' AND {unit_filter}, slice(weights, 2, size(weights)), weights)"
    return lambda df: df.withColumn("weights", F.expr(truncate_expr))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.filter("layer <> 'fc3'"), "has no layer fc3"),
        (lambda df: df.filter("layer <> 'fc2' OR unit_no < 255"), "fc2 does not fit"),
        (
            _truncate_layer_weights("fc4"),
            "fc4 does not fit: it has 10 units of 127 weights",
        ),
        (_truncate_layer_weights("fc4", "unit_no = 3"), "differ in their input counts"),
        (lambda df: df.withColumn("unit_no", F.col("unit_no") * 2), "gaps or repeats"),
    ],
)
def test_invalid_layers_raise_descriptive_errors(spark, tiny_data, damage, message):
    corrupted_df = damage(read_table(spark, tiny_data, "network_weights"))
    with pytest.raises(ValueError, match=message):
        StoredNetwork(corrupted_df, "dense").load(dense_network(FIXED_SCALE))


def test_rejects_conv_filter_shape_mismatch(spark, tiny_data):
    corrupted_df = _truncate_layer_weights("conv1")(
        read_table(spark, tiny_data, "network_weights")
    )
    with pytest.raises(
        ValueError, match="32 units of 26 weights, but 32 of 27 are needed"
    ):
        StoredNetwork(corrupted_df, "conv").load(filter_bank(FIXED_SCALE))


def test_rejects_token_id_without_embedding(spark, tiny_data, tmp_path):
    weights = pq.read_table(
        f"{tiny_data}/network_weights.parquet", filters=pc.field("unit_no") < 9
    )
    add_parquet_file(tmp_path, "network_weights", weights)
    with pytest.raises(
        ValueError, match="only 9 of the .* token ids have a stored vector"
    ):
        text.embed_with_positions(
            spark, add_parquet_file(tmp_path, "sentences", awkward_rows.SENTENCES)
        )


def test_rejects_model_too_large_to_broadcast(spark, tiny_data, monkeypatch):
    monkeypatch.setattr(model, "MAX_PARAMETERS", 1000)
    with pytest.raises(ValueError, match="1,738,890 parameters exceed the limit"):
        images.dense_network_scores(spark, tiny_data)


def test_weights_round_trip_through_dataframe(spark):
    network = dense_network(FIXED_SCALE, hidden=[3])
    weights = np.random.default_rng(0).random(network.parameter_count, np.float32)
    weights_df = Model(network, weights).to_table(spark).repartition(3)
    assert (StoredNetwork(weights_df, "dense").load(network).weights == weights).all()
