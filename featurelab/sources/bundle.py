"""Save and load a text experiment as a single directory, for scoring without retraining."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from featurelab.models.model import StoredNetwork
from featurelab.models.text_classifier import TEXT_NETWORKS, TextClassifier
from featurelab.operators.vocabulary import Vocabulary
from featurelab.runtime.bounded import materialize_locally
from featurelab.runtime.session import run_in_parallel
from featurelab.runtime.storage import exists, list_names, read_json, write_json
from featurelab.sources.output import MAX_REPORT_ROWS, OutputFolder

MEMBERS = ("weights", "token_to_id", "id_to_token", "history", "results")
_CONTENTS_FILE = "contents.json"


@dataclass(frozen=True)
class Experiment:
    """A classifier, its training history, and its test results per noise condition."""

    classifier: TextClassifier
    history: DataFrame
    results: DataFrame


def save_experiment(
    output: OutputFolder, experiment: Experiment, name: str = "bundle"
) -> str:
    """Write a bundle to a staging directory, replace any existing bundle, and return its path."""
    spark = output.spark
    tables = {
        "weights": experiment.classifier.model.to_table(spark),
        **experiment.classifier.vocabulary.to_maps(spark),
        "history": experiment.history.coalesce(1),
        "results": experiment.results.coalesce(1),
    }
    with output.replacing(name) as staging_dir:
        OutputFolder(spark, staging_dir).tables(tables)
        manifest = {
            member: _list_member_files(spark, staging_dir, member) for member in MEMBERS
        }
        write_json(spark, f"{staging_dir}/{_CONTENTS_FILE}", manifest)
    return output.path(name)


def load_experiment(spark: SparkSession, path: str) -> Experiment:
    """Load a bundle, raising ``FileNotFoundError`` if its file names differ from its manifest."""
    has_manifest = exists(spark, f"{path}/{_CONTENTS_FILE}")
    manifest = read_json(spark, f"{path}/{_CONTENTS_FILE}") if has_manifest else {}
    mismatched = [
        name
        for name in MEMBERS
        if manifest.get(name) != _list_member_files(spark, path, name)
    ]
    if mismatched:
        raise FileNotFoundError(
            f"the bundle {path} lacks these members: {', '.join(mismatched)}"
        )

    def read_member(member: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{member}")

    def read_network() -> StoredNetwork:
        weights = read_member("weights")
        return StoredNetwork(weights, weights.select("network").first().network)

    stored_network, vocabulary, history, results = run_in_parallel(
        spark,
        read_network,
        lambda: Vocabulary.from_table(read_member("id_to_token")),
        lambda: materialize_locally(
            read_member("history"), MAX_REPORT_ROWS, "history rows"
        ),
        lambda: materialize_locally(read_member("results"), MAX_REPORT_ROWS, "results"),
    )
    model = stored_network.load(TEXT_NETWORKS[stored_network.name](len(vocabulary)))
    return Experiment(TextClassifier(vocabulary, model), history, results)


def _list_member_files(spark: SparkSession, path: str, member: str) -> list[str]:
    return list_names(spark, f"{path}/{member}")
