"""Binary text classifiers that pair a vocabulary with a model over its token ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.models.model import Model
from featurelab.models.networks import attention_network, ngram_network
from featurelab.models.schedule import Schedule

# Network factories for loading stored weights. Each takes the vocabulary size.
TEXT_NETWORKS = {"ngram": ngram_network, "transformer": attention_network}

# A large epsilon stops Adam updating rare n-grams as much as frequent ones, which would overfit.
NGRAM_SCHEDULE = Schedule(learning_rate=0.3, epsilon=0.003)


@dataclass(frozen=True)
class TextClassifier:
    vocabulary: Vocabulary
    model: Model

    def classify(self, df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
        """Add ``token_ids``, the ``Model.classify`` columns and the ``probability`` of class 1."""
        encoded_df = df.withColumn(
            "token_ids", self.vocabulary.encode(F.col(tokens_col))
        )
        probability = F.col("probabilities")[1]
        return self.model.classify(encoded_df, "token_ids").withColumns(
            {"probability": probability, "prediction": (probability > 0.5).cast("int")}
        )
