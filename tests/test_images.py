import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from featurelab.functions.tensors import (
    flatten_planes,
    normalize_channels,
    scale_pixels,
    min_max_scale,
    to_channel_last,
    to_planes,
)
from featurelab.operators.images import (
    FIXED_SCALE,
    channel_statistics,
    scale_from_statistics,
)
from featurelab.operators.scoring import score_batches
from featurelab.plans import images
from featurelab.plans.images.views import denormalize_images
from featurelab.runtime.bounded import create_local_df
from featurelab.sources.tables import read_table
from tests import awkward_rows
from tests.support import read_report, read_rows, collect_sorted_rows


@pytest.fixture
def two_pixels(spark):
    return create_local_df(
        spark, [([0, 51, 255, 255, 51, 0],)], "pixels array<smallint>"
    )


def test_channel_statistics_and_normalization_handle_constant_channel(two_pixels):
    stats_df = channel_statistics(two_pixels)
    assert collect_sorted_rows(stats_df) == [
        (0, 2, 0.5, 0.5),
        (1, 2, 0.2, 0),
        (2, 2, 0.5, 0.5),
    ]
    pixels = F.col("pixels")
    scaled, standardized = two_pixels.select(
        scale_pixels(pixels),
        normalize_channels(pixels, scale_from_statistics(stats_df)),
    ).first()
    assert scaled == pytest.approx([0, 0.2, 1, 1, 0.2, 0])
    assert standardized == pytest.approx([-1, 0, 1, 1, 0, -1])


def test_planes_are_nested_by_channel_row_and_column(two_pixels):
    planes = to_planes(F.col("pixels"), F.lit(1), F.lit(2))
    nested, flat = two_pixels.select(planes, flatten_planes(planes)).first()
    assert nested == [[[0, 255]], [[51, 51]], [[255, 0]]]
    assert flat == [0, 255, 51, 51, 255, 0]


def test_to_channel_last_restores_original_pixels(spark, awkward_data):
    source_df = read_table(spark, awkward_data, "images")
    joined_df = images.image_layouts(spark, awkward_data).join(source_df, "image_id")
    rows = collect_sorted_rows(
        joined_df.select(
            "image_id", "pixels", to_channel_last(joined_df.flat, joined_df.channels)
        )
    )
    expected_ids = [-5, 1, 2, 3, 5, 6, 7, 8, 9, 12, 15, 17, 18, awkward_rows.MAX_LONG]
    assert [
        image_id for image_id, pixels, restored in rows if pixels == restored
    ] == expected_ids


def test_normalization_round_trips_all_pixel_values_in_single_precision(spark):
    pixels = np.repeat(np.arange(256), 3).tolist()
    rows = [(1, 9, pixels), (2, 10, pixels)]
    df = create_local_df(
        spark, rows, "image_id bigint, label int, pixels array<smallint>"
    )
    tensors_df = df.withColumn(
        "tensor", normalize_channels(F.col("pixels"), FIXED_SCALE)
    )
    known_label_row, unknown_label_row = collect_sorted_rows(
        denormalize_images(tensors_df.drop("pixels"), FIXED_SCALE)
    )
    assert (known_label_row[1], unknown_label_row[1]) == ("camion", None)
    assert known_label_row[2:4] == pytest.approx(
        (-0.4914 / 0.2470, (1 - 0.4822) / 0.2434)
    )
    assert known_label_row[4] == pixels


def test_min_max_scale_scales_each_array_independently(spark):
    rows = list(enumerate([[2, 4, 3], [102, 104, 103], [7, 7], [], None]))
    scaled_df = create_local_df(spark, rows, "id int, x array<int>").select(
        "id", min_max_scale(F.col("x"))
    )
    assert [x for _, x in collect_sorted_rows(scaled_df)] == [
        [0, 1, 0.5],
        [0, 1, 0.5],
        [0, 0],
        [],
        None,
    ]


def test_normalize_channels_rejects_ragged_pixel_arrays(spark):
    ragged_df = create_local_df(
        spark, [([1] * 3,), ([1] * 9,)], "pixels array<smallint>"
    ).coalesce(1)
    with pytest.raises(PythonException, match="validate the rows first"):
        ragged_df.select(normalize_channels(F.col("pixels"), FIXED_SCALE)).collect()


def test_validation_routes_every_image_to_train_test_or_quarantine(
    spark, awkward_data, tmp_path
):
    images.image_validation(spark, awkward_data, str(tmp_path))
    train, test, quarantine = (
        read_rows(tmp_path / f"images/subset={name}")
        for name in ("train", "test", "quarantine")
    )
    assert (len(train), len(test), len(quarantine)) == (
        4,
        1,
        len(awkward_rows.IMAGES) - 5,
    )
    assert len({row["status"] for row in quarantine} - {"ok"}) == 6


@pytest.mark.parametrize(
    "job", [images.image_dataset_normalized, images.image_dataset_standardized]
)
def test_dataset_jobs_quarantine_invalid_images_unmodified(
    spark, awkward_data, tmp_path, job
):
    job(spark, awkward_data, str(tmp_path))
    quarantined = {
        row["image_id"]: row["pixels"] for row in read_rows(tmp_path / "quarantine")
    }
    assert quarantined == {row[0]: row[-1] for row in awkward_rows.IMAGES[5:]}
    assert len(read_rows(tmp_path / "tensors/split=train")) == 4
    if job is images.image_dataset_normalized:
        sizes = {
            row["split"]: row["count"] for row in read_report(tmp_path, "split_sizes")
        }
        assert sizes == {"train": 4, "test": 1}
    else:
        assert len(read_rows(tmp_path / "channel_statistics")) == 3


def test_score_batches_passes_reshaped_batches_to_external_model(spark):
    def load_brightest_channel_model():
        return lambda batch: batch.mean(axis=(1, 2))

    rows = [(key, np.roll([255, 0, 0] * 2, key).tolist()) for key in range(7)]
    df = create_local_df(spark, rows, "id int, pixels array<smallint>").coalesce(1)
    tensors_df = df.withColumn("tensor", scale_pixels(F.col("pixels")))
    scored_df = score_batches(
        tensors_df, "tensor", (1, 2, 3), load_brightest_channel_model, batch_size=3
    )
    assert collect_sorted_rows(scored_df["id", "prediction"]) == [
        (key, key % 3) for key in range(7)
    ]
