"""Text jobs: tokenization, sequence encoding, classification and noise robustness evaluation."""

from featurelab.plans.text.corruption import (
    document_noise_examples,
    noisy_datasets,
    semantic_noise,
    single_token_edits,
    syntactic_noise,
)
from featurelab.plans.text.datasets import (
    corpus_repeat,
    decode_sequences,
    document_sequences,
    epoch_shuffle_batches,
    random_labels,
    text_dataset_build,
    text_files_to_dataset,
)
from featurelab.plans.text.experiments import (
    evaluate_bundle,
    experiment_bundle_reload,
    random_label_baseline,
    text_robustness_study,
    text_training_resume,
    train_on_noisy_text,
    train_text_classifier,
)
from featurelab.plans.text.stored_models import (
    embed_with_positions,
    ngram_text_scores,
    stored_model_conditions,
    stored_model_noise_sweep,
    transformer_scores,
)
from featurelab.plans.text.tokens import (
    text_tokenize,
    token_frequencies,
    token_length_histogram,
    token_length_stats,
    vocabulary_approx,
    vocabulary_build,
    vocabulary_coverage,
)

__all__ = [
    "corpus_repeat",
    "decode_sequences",
    "document_noise_examples",
    "document_sequences",
    "embed_with_positions",
    "epoch_shuffle_batches",
    "evaluate_bundle",
    "experiment_bundle_reload",
    "ngram_text_scores",
    "noisy_datasets",
    "random_label_baseline",
    "random_labels",
    "semantic_noise",
    "single_token_edits",
    "stored_model_conditions",
    "stored_model_noise_sweep",
    "syntactic_noise",
    "text_dataset_build",
    "text_files_to_dataset",
    "text_robustness_study",
    "text_tokenize",
    "text_training_resume",
    "token_frequencies",
    "token_length_histogram",
    "token_length_stats",
    "train_on_noisy_text",
    "train_text_classifier",
    "transformer_scores",
    "vocabulary_approx",
    "vocabulary_build",
    "vocabulary_coverage",
]
