import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurelab.functions import noise

ROWS, TOKENS = 400, 500


@pytest.mark.parametrize(
    ("versions", "extra"),
    [(noise.edited_versions, [["new"]]), (noise.swapped_versions, [])],
)
def test_chunking_bounds_peak_memory_without_changing_output(
    monkeypatch, versions, extra
):
    token_lists = [
        None,
        [],
        *([f"w{n}" for n in range(TOKENS)] for _ in range(ROWS - 2)),
    ]
    batch = (
        pa.array(token_lists),
        pa.array([[20, 150]] * ROWS),
        pa.array(np.arange(ROWS)),
    )
    monkeypatch.setattr(
        F, "arrow_udf", lambda function, _: lambda *columns: function(*batch)
    )

    def apply_noise(tokens_per_chunk):
        monkeypatch.setattr(noise, "_TOKENS_AT_ONCE", tokens_per_chunk)
        return versions(F.col("tokens"), [F.lit(20), F.lit(150)], F.col("bits"), *extra)

    unchunked = apply_noise(ROWS * TOKENS)
    tracemalloc.start()
    try:
        chunked = apply_noise(4 * TOKENS)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert chunked.equals(unchunked)
    assert peak_bytes < batch[0].nbytes / 2
