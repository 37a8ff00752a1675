"""Incremental jobs built on Structured Streaming.

Each call processes the input files not yet handled by earlier calls with the same ``output_dir``
and returns the cumulative result. Interrupted calls are safe to retry: each micro-batch
overwrites its own directory, so replays are idempotent. Downstream jobs read append-only
tables as plain Parquet and upsert tables with ``sinks.read_upserted``.
"""

from featurelab.streaming.images import stream_image_scores
from featurelab.streaming.passengers import (
    stream_manifest_upsert,
    stream_passenger_features,
)
from featurelab.streaming.runs import stream_epoch_metrics, stream_run_standings
from featurelab.streaming.text import stream_vocabulary

__all__ = [
    "stream_epoch_metrics",
    "stream_image_scores",
    "stream_manifest_upsert",
    "stream_passenger_features",
    "stream_run_standings",
    "stream_vocabulary",
]
