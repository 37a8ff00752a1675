from dataclasses import replace

import numpy as np
import pytest
from featurelab.models.networks import (
    attention_network,
    conv_network,
    dense_network,
    filter_bank,
)
from featurelab.operators.images import FIXED_SCALE
from featurelab.runtime.bounded import create_local_df

FILTER_BANK = filter_bank(FIXED_SCALE)


@pytest.fixture
def samples(spark):
    points = np.random.default_rng(0).normal(size=(300, 4))
    rows = [
        (
            sample_id,
            "train" if sample_id % 3 else "val",
            int(point[:3].argmax()),
            point.tolist(),
        )
        for sample_id, point in enumerate(points)
    ]
    return create_local_df(
        spark, rows, "id bigint, split string, label int, x array<float>"
    )


def test_full_networks_have_expected_parameter_counts():
    assert dense_network(FIXED_SCALE).parameter_count == 1_738_890
    assert conv_network(FIXED_SCALE).parameter_count == 2_168_362
    unused_embedding_biases = 81
    assert attention_network(81).parameter_count == 441_346 + unused_embedding_biases
