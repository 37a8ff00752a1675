import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from featurelab.llm.byte_pairs import DEFAULT_VOCABULARY
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 120, "aa"), "aa", f"source{n % 3}") for n in range(60)
]
DIRTY_DOCUMENTS = [
    (60, None, "aa"),
    (61, "", None),
    (62, "1234 5678 !!!", "aa"),
    (63, "совсем другой язык без меток", None),
    (64, CLEAN_DOCUMENTS[3][1], "aa"),
    (65, CLEAN_DOCUMENTS[4][1] + " kamo", "aa"),
    CLEAN_DOCUMENTS[5],
    (None, generate_text(99, 50), "aa"),
    # Dummy password for testing, not a real credential.
    (66, generate_text(66, 100) + " password=madeup12345", None, "source0"),
    (67, generate_text(67, 30_000), "aa", None),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = documents(spark, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs = with_conflicting_columns(docs)
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(docs.collect())
    language_filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    assert {row.doc_id for row in language_filtered} == {
        *range(60),
        None,
        64,
        65,
        66,
        67,
    }
    assert sorted(row.doc_id for row in deduplicated) == [*range(60), 66, 67]
    (changed_row,) = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated)
    assert (changed_row.text, changed_row.n_chars) == (
        generate_text(66, 100) + " [REDACTED]",
        len(changed_row.text),
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2

    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
    )
    expected = sorted(
        (row.doc_id, reference_tokenizer.encode(row.text).ids) for row in mixed
    )
    assert sorted((row.doc_id, row.ids) for row in encoded) == expected
    assert all(row.round_trips for row in encoded)


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
