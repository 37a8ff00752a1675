"""Jobs that train text classifiers and evaluate their robustness to noise.

Training and evaluation use only texts labelled 0 or 1, and only training labels affect a model.
Training is deterministic; ``seed`` controls only noise and random labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.draws import DEFAULT_SEED, random_label
from featurelab.functions.scores import predict_class
from featurelab.models.networks import ngram_network
from featurelab.models.schedule import DEFAULT_EPOCHS, Run
from featurelab.models.text_classifier import NGRAM_SCHEDULE, TextClassifier
from featurelab.models.training import train
from featurelab.operators.metrics import (
    accuracy_and_f1,
    confusion_counts,
    build_classification_report,
)
from featurelab.operators.noise import (
    CLEAN,
    COMPARISON_LEVEL,
    CONDITION_COLUMNS,
    SWEEP_LEVELS,
    NoiseCondition,
    TextNoise,
    build_noise_conditions,
    noisy_text,
)
from featurelab.operators.robustness import compare_with_clean
from featurelab.operators.splits import SPLITS, TEST, TRAIN, VAL, OrderedSplit
from featurelab.plans.text.corpus import (
    KEY,
    SplitCorpus,
    is_labelled,
    read_sentences,
    fit_vocabulary_with_length_stats,
    with_tokens,
)
from featurelab.runtime.bounded import materialize_locally, create_local_df
from featurelab.runtime.session import run_in_parallel
from featurelab.sources.bundle import Experiment, load_experiment, save_experiment
from featurelab.sources.output import OutputFolder

_CONFUSION_CELLS = 2 * 2


def fit_classifier(
    corpus: SplitCorpus, epochs: int = DEFAULT_EPOCHS, progress_dir: str | None = None
) -> tuple[TextClassifier, DataFrame]:
    """Fit a unigram and bigram classifier on clean training texts and return it with its history."""
    training = train(
        corpus.labelled(TRAIN, VAL).withColumn(
            "ids", corpus.vocabulary.encode(F.col("tokens"))
        ),
        {CLEAN: Run(ngram_network(len(corpus.vocabulary)), "ids")},
        replace(NGRAM_SCHEDULE, epochs=epochs),
        progress_dir,
    )
    classifier = TextClassifier(corpus.vocabulary, training.models[CLEAN].as_stored())
    return classifier, training.history.drop("run").withColumnRenamed(
        "samples", "texts"
    )


def compute_noise_confusion(
    corpus: SplitCorpus,
    classifier: TextClassifier,
    conditions: Sequence[NoiseCondition],
    seed: int,
) -> DataFrame:
    """Compute test confusion counts for each condition. Noise is applied before encoding."""
    variants = corpus.noise(seed).expand(corpus.labelled(TEST), conditions)
    return _compute_confusion(classifier.classify(variants, "noisy_tokens"), conditions)


def _compute_confusion(
    predictions: DataFrame, conditions: Sequence[NoiseCondition]
) -> DataFrame:
    counts = confusion_counts(predictions, CONDITION_COLUMNS)
    return materialize_locally(
        counts, len(conditions) * _CONFUSION_CELLS, "confusion counts"
    )


def _compute_condition_metrics(
    confusion: DataFrame, conditions: Sequence[NoiseCondition]
) -> DataFrame:
    """Return one row of metrics per condition, including conditions with no texts to evaluate."""
    conditions_df = create_local_df(
        confusion.sparkSession, conditions, "noise_type string, noise_level double"
    )
    metrics = conditions_df.join(
        accuracy_and_f1(confusion, CONDITION_COLUMNS), list(CONDITION_COLUMNS), "left"
    )
    results = compare_with_clean(metrics).select(
        *CONDITION_COLUMNS,
        F.zeroifnull("samples").alias("texts"),
        "accuracy",
        "weighted_f1",
        "drop_pct",
        "most_harmful",
    )
    return materialize_locally(results, len(conditions), "conditions")


def text_robustness_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    epochs: int = DEFAULT_EPOCHS,
) -> DataFrame:
    """Train a classifier on clean texts and measure its degradation per noise type and level.

    Saves the model, vocabulary, history and results as ``bundle``. Reports corpus statistics and
    per-class precision, recall and F1 for each condition.
    """
    output = OutputFolder.for_job(spark, output_dir, "text_robustness_study")
    sentences = read_sentences(spark, data_dir)
    split, (vocabulary, length_stats) = run_in_parallel(
        spark,
        lambda: OrderedSplit.fit(sentences, KEY),
        lambda: fit_vocabulary_with_length_stats(sentences),
    )
    output.report("vocabulary_size", len(vocabulary))
    output.report("split_sizes", split.sizes)
    output.report("text_lengths", [length_stats])
    corpus = SplitCorpus(sentences, split, vocabulary)
    classifier, history = fit_classifier(corpus, epochs)
    conditions = [NoiseCondition(CLEAN), *build_noise_conditions(*SWEEP_LEVELS)]
    confusion = compute_noise_confusion(corpus, classifier, conditions, seed)
    experiment = Experiment(
        classifier, history, _compute_condition_metrics(confusion, conditions)
    )
    run_in_parallel(
        spark,
        lambda: save_experiment(output, experiment),
        lambda: output.report(
            "classes", build_classification_report(confusion, CONDITION_COLUMNS)
        ),
    )
    return experiment.results


def train_text_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a word-order-aware classifier, report held-out metrics and return test predictions."""
    output = OutputFolder.for_job(spark, output_dir, "train_text_classifier")
    corpus = SplitCorpus.of(read_sentences(spark, data_dir))
    classifier, _ = fit_classifier(corpus)
    scored_df = classifier.classify(corpus.texts(VAL, TEST))
    predictions = output.table(
        "predictions",
        scored_df.select(KEY, "split", "label", "probability", "prediction"),
        ["split"],
    )
    confusion = confusion_counts(predictions.filter(is_labelled()), ["split"])
    output.report("quality", accuracy_and_f1(confusion, ["split"]))
    return predictions.filter(F.col("split") == TEST).drop("split")


def experiment_bundle_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save and reload an experiment bundle, returning each sentence's score before and after."""
    output = OutputFolder.for_job(spark, output_dir, "experiment_bundle_reload")
    corpus = SplitCorpus.of(read_sentences(spark, data_dir))
    experiment = run_experiment(corpus, seed)
    loaded_classifier = load_experiment(
        spark, save_experiment(output, experiment)
    ).classifier

    original_scores = experiment.classifier.classify(corpus.texts(*SPLITS)).select(
        KEY, "tokens", F.col("probability").alias("score_saved")
    )
    return loaded_classifier.classify(original_scores).select(
        KEY,
        "token_ids",
        "score_saved",
        F.col("probability").alias("score_loaded"),
        "prediction",
    )


def run_experiment(corpus: SplitCorpus, seed: int = DEFAULT_SEED) -> Experiment:
    """Train a classifier and evaluate it on clean texts and under both noise types."""
    classifier, history = fit_classifier(corpus)
    conditions = [NoiseCondition(CLEAN), *build_noise_conditions(COMPARISON_LEVEL)]
    results = _compute_condition_metrics(
        compute_noise_confusion(corpus, classifier, conditions, seed), conditions
    )
    return Experiment(classifier, history, results)


def evaluate_bundle(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate a saved experiment on the input sentences, clean and under both noise types."""
    return evaluate_bundle_on(
        read_sentences(spark, data_dir), bundle_dir, output_dir, seed
    )


def evaluate_bundle_on(
    sentences: DataFrame,
    bundle_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per labelled sentence and condition, with that condition's accuracy and F1.

    The vocabulary, replacement words and model come from the bundle, which is not modified.
    Writes ``predictions``, and reports per-class metrics and the degradation per noise type.
    """
    spark = sentences.sparkSession
    output = OutputFolder.for_job(spark, output_dir, "evaluate_bundle", bundle_dir)
    classifier = load_experiment(spark, bundle_dir).classifier
    conditions = [NoiseCondition(CLEAN), *build_noise_conditions(COMPARISON_LEVEL)]
    noise = TextNoise(KEY, classifier.vocabulary.words, seed)
    variants = noise.expand(with_tokens(sentences.filter(is_labelled())), conditions)
    sample_text = noisy_text(F.col("text"), F.col("noisy_tokens"), F.col("noise_type"))
    scored_df = classifier.classify(
        variants.withColumn("sample_text", sample_text), "noisy_tokens"
    )
    columns = ["label", "sample_text", "token_ids", "probability", "prediction"]
    predictions = output.table(
        "predictions", scored_df.select(KEY, *CONDITION_COLUMNS, *columns)
    )

    confusion = _compute_confusion(predictions, conditions)
    results, _ = run_in_parallel(
        spark,
        lambda: _compute_condition_metrics(confusion, conditions),
        lambda: output.report(
            "classes", build_classification_report(confusion, CONDITION_COLUMNS)
        ),
    )
    output.report("conditions", results)
    predictions_with_metrics = predictions.join(
        F.broadcast(results), list(CONDITION_COLUMNS)
    )
    return predictions_with_metrics.select(
        KEY, "noise_type", *columns, "accuracy", "weighted_f1"
    )


def text_training_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_after: int = 7,
) -> DataFrame:
    """Train for ``pause_after`` epochs, then resume using only the checkpoint in ``progress``."""
    progress_dir = OutputFolder.for_job(spark, output_dir, "text_training_resume").path(
        "progress"
    )
    corpus = SplitCorpus.of(read_sentences(spark, data_dir))
    fit_classifier(corpus, epochs=pause_after, progress_dir=progress_dir)
    _, history = fit_classifier(corpus, progress_dir=progress_dir)
    return history.select("epoch", "split", "texts", "resumed", "loss", "accuracy")


def random_label_baseline(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train on random labels and return the history, as a sanity check of the pipeline.

    Training accuracy shows how much the model can memorize. Validation accuracy must stay near
    0.5; a significantly higher value means that held-out labels leak into training.
    """
    relabelled_df = read_sentences(spark, data_dir).withColumn(
        "label", random_label(F.col(KEY), seed=seed)
    )
    _, history = fit_classifier(SplitCorpus.of(relabelled_df))
    return history.drop("resumed")


def train_on_noisy_text(
    spark: SparkSession,
    data_dir: str,
    level: float = COMPARISON_LEVEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure whether training on noisy texts improves robustness to each noise type.

    ``gain`` is a model's accuracy minus that of the clean-trained model on the same test set.
    """
    corpus = SplitCorpus.of(read_sentences(spark, data_dir))
    noise = corpus.noise(seed)
    conditions = [NoiseCondition(CLEAN), *build_noise_conditions(level)]
    encoded_cols = {
        c.noise_type: corpus.vocabulary.encode(noise.tokens_under(c))
        for c in conditions
    }
    runs = {
        noise_type: Run(ngram_network(len(corpus.vocabulary)), noise_type)
        for noise_type in encoded_cols
    }
    training = train(
        corpus.labelled(TRAIN).withColumns(encoded_cols), runs, NGRAM_SCHEDULE
    )

    prediction_structs = (
        F.struct(
            F.lit(noise_type).alias("train_noise"),
            predict_class(model.logits(spark, F.col("token_ids"))).alias("prediction"),
        )
        for noise_type, model in training.models.items()
    )
    predictions = (
        noise.expand(corpus.labelled(TEST), conditions)
        .withColumn("token_ids", corpus.vocabulary.encode(F.col("noisy_tokens")))
        .withColumn("verdicts", F.array(*prediction_structs))
        .select(
            F.col("noise_type").alias("test_noise"), "label", F.inline_outer("verdicts")
        )
    )
    group_cols = ["train_noise", "test_noise"]
    noise_pairs = product(encoded_cols, repeat=2)
    results = accuracy_and_f1(confusion_counts(predictions, group_cols), group_cols)
    clean_model_accuracy = F.when(F.col("train_noise") == CLEAN, F.col("accuracy"))
    baseline = F.max(clean_model_accuracy).over(Window.partitionBy("test_noise"))
    return (
        create_local_df(spark, noise_pairs, "train_noise string, test_noise string")
        .join(results, group_cols, "left")
        .select(
            *group_cols,
            F.lit(training.train_rows).cast("bigint").alias("train_texts"),
            F.zeroifnull("samples").alias("test_texts"),
            "accuracy",
            "weighted_f1",
            (F.col("accuracy") - baseline).alias("gain"),
        )
    )
