"""Token embeddings with positional encodings, used as the input to an attention network."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrow_lists import from_matrix
from featurelab.functions.text import PAD_ID
from featurelab.models.layers import position_code
from featurelab.models.model import require_broadcast_size

_TOKENS_AT_ONCE = 1024


def embed_tokens(sequences: DataFrame, key_col: str, vectors: np.ndarray) -> DataFrame:
    """Explode ``token_ids`` into one row per non-padding token, with its position and ``embedding``.

    The embedding is ``vectors[token_id] * sqrt(embedding_dim)`` plus the positional encoding.
    """
    require_broadcast_size(vectors.size)
    vocab_size, embedding_dim = vectors.shape
    broadcast_vectors = sequences.sparkSession.sparkContext.broadcast(
        np.float64(vectors) * math.sqrt(embedding_dim)
    )

    def embed(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            ids, positions = (column.to_numpy() for column in batch)
            if (invalid_ids := ids[(ids < 0) | (ids >= vocab_size)]).size:
                raise ValueError(f"token id {invalid_ids[0]} has no stored vector")
            encodings = position_code(positions.max() + 1, embedding_dim)
            for start in range(0, len(ids), _TOKENS_AT_ONCE):
                chunk = slice(start, start + _TOKENS_AT_ONCE)
                yield from_matrix(
                    np.float32(
                        broadcast_vectors.value[ids[chunk]]
                        + encodings[positions[chunk]]
                    )
                )

    tokens = sequences.select(
        key_col, F.posexplode_outer("token_ids").alias("token_no", "token_id")
    )
    embedding = F.arrow_udf(embed, "array<float>")("token_id", "token_no")
    return tokens.filter(F.col("token_id") != PAD_ID).withColumn("embedding", embedding)
