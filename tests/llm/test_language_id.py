import numpy as np
import pytest

from featurelab.llm import jobs
from featurelab.llm.language_id import LanguageFilters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_rows, collect_sorted_rows

LANGUAGES = ["aa", "bb", "cc"]
LABELLED = [
    (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
]


@pytest.fixture(scope="module")
def filters(spark):
    invalid_rows = [(90, None, "aa"), (91, "zzz zzz zzz", None), (None, "", "bb")]
    return LanguageFilters.fit(
        with_conflicting_columns(documents(spark, LABELLED + invalid_rows))
    )


def _predict_languages(spark, model, texts):
    return [
        row[-2:]
        for row in collect_sorted_rows(
            model.predict(make_numbered_documents(spark, texts))
        )
    ]


def test_predicts_language_of_held_out_documents(spark, small_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(f"{small_data}/documents.parquet")
    }
    rows = jobs.identify_languages(spark, small_data).collect()
    assert len(rows) == len(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_texts_without_letters_are_undetermined(spark, filters):
    texts = [*EDGE_CASE_TEXTS, "́́"]
    for text, (language, score) in zip(
        texts, _predict_languages(spark, filters, texts), strict=True
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert language in LANGUAGES if has_letter else (language, score) == ("und", 0)


def test_prediction_uses_full_text_and_ignores_case_and_adjacent_rows(spark, filters):
    text = generate_text(1, 2_000, "aa") + " " + generate_text(2, 9_000, "cc")
    lowercase_pred, _, uppercase_pred = _predict_languages(
        spark, filters, [text, generate_text(3, 5, "bb"), text.upper()]
    )
    assert lowercase_pred == uppercase_pred
    assert lowercase_pred[0] == "cc"


def test_scores_correct_for_false_positives_in_saturated_filters(spark, filters):
    noise = np.random.default_rng(0).random(filters.slices.shape[1]) < 0.9
    false_positive_rates = np.array([0.9**3, *filters.false_positive_rates[1:]])
    saturated_filters = LanguageFilters(
        filters.languages, filters.slices | noise, false_positive_rates, filters.orders
    )
    expected_language = filters.languages[1]
    unknown_text = "".join(
        np.random.default_rng(1).choice(list("бвгджзклмнпрстфх "), 3_000)
    )
    mixed_text = generate_text(5, 500, expected_language) + " " + unknown_text
    (language, _), (_, score) = _predict_languages(
        spark, saturated_filters, [mixed_text, unknown_text]
    )
    assert language == expected_language
    assert score < 0.1


def test_supports_more_than_eight_languages(spark):
    texts = [
        "".join(chr(0x4E00 + 50 * n + i % 7) for i in range(60)) for n in range(19)
    ]
    model = LanguageFilters.fit(
        documents(spark, [(n, t, f"l{n}") for n, t in enumerate(texts)])
    )
    assert _predict_languages(spark, model, texts) == [(f"l{n}", 1) for n in range(19)]


def test_tie_break_prefers_language_with_more_training_text(spark):
    rows = [(1, "same", "rare"), (2, "same", "usual"), (2, "same", "usual")]
    model = LanguageFilters.fit(documents(spark, rows))
    assert _predict_languages(spark, model, ["same"]) == [("usual", 1)]


def test_preserves_duplicate_rows_and_extra_columns(spark, filters):
    docs = with_conflicting_columns(
        documents(spark, [(None, generate_text(7, 30, "bb"), "aa")] * 2)
    )
    rows = filters.predict(docs).collect()
    assert [(row.lang_pred, row["a.b"], row["_0"]) for row in rows] == [
        ("bb", "mine", "mine")
    ] * 2


def test_fit_and_predict_handle_empty_input(spark, filters):
    empty_model = LanguageFilters.fit(documents(spark, []))
    assert _predict_languages(spark, empty_model, ["kamo"]) == [("und", 0)]
    assert _predict_languages(spark, filters, []) == []
