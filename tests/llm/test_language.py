"""Test the language classifier against exact kernel ridge regression and on held-out texts."""

import re

import numpy as np
import pyarrow as pa
import pytest

from starsmith.llm import jobs
from starsmith.llm.language import (
    identify_language,
    filter_identified_languages,
    extract_ngrams,
    train_language_classifier,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string, lang string"
TRAINING_EXAMPLES = [
    ("the cat and the dog sleep in the house", "en"),
    ("with the weather this fine they walk there", "en"),
    ("der Hund und die Katze schlafen im Haus", "de"),
    ("bei schönem Wetter gehen sie spazieren", "de"),
    ("кошка и собака спят в доме", "ru"),
]


def grams(text):
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text} ".lower().encode())
    return {
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    }


def compute_kernel_matrix(left_texts, right_texts):
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(grams, right_texts)]
            for a in map(grams, left_texts)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, *example) for doc_id, example in enumerate(TRAINING_EXAMPLES)]
    ignored_rows = [
        (None, *TRAINING_EXAMPLES[0]),
        (7, None, "xx"),
        (8, "123", "xx"),
        (9, "no label", None),
    ]
    return train_language_classifier(
        with_colliding_columns(
            create_df(spark, DOCS_SCHEMA, rows + ignored_rows), "draw"
        )
    )


def test_extracts_distinct_ngrams_per_text():
    texts = ["", "a", "Ab, ab ÄB!", "12 \x00 😀", "aaaaaaa"]
    ngram_arrays = list(extract_ngrams(pa.array(texts)))
    for i, text in enumerate(texts):
        packed_ngrams = [
            int(ngram)
            for values, offsets in ngram_arrays
            for ngram in values[offsets[i] : offsets[i + 1]]
        ]
        assert sorted(
            ngram.to_bytes(4, "big").rstrip(b"\0") for ngram in packed_ngrams
        ) == sorted(grams(text))


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    texts = [
        "the dog walks",
        "die Katze geht",
        "собака спит",
        "qqq",
        "Haus house " * 50_000,
    ]
    training_texts = [text for text, _ in TRAINING_EXAMPLES]
    labels = np.array(
        [
            [lang == candidate for candidate in model.languages]
            for _, lang in TRAINING_EXAMPLES
        ],
        float,
    )
    scores = compute_kernel_matrix(texts, training_texts) @ np.linalg.solve(
        compute_kernel_matrix(training_texts, training_texts) + 0.01 * np.eye(5), labels
    )
    assert model.languages == ["de", "en", "ru"]
    for row in identify_language(
        create_texts_df(spark, enumerate(texts)), model
    ).collect():
        assert row.lang_pred == model.languages[scores[row.doc_id].argmax()]
        assert row.score == pytest.approx(scores[row.doc_id].max(), abs=1e-3)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_rows(), (20, "12 + 3 😀"), (21, "漢字")]
    result = identify_language(
        with_colliding_columns(create_texts_df(spark, rows), "score"), model
    ).collect()
    assert len(result) == len(rows)
    assert_colliding_columns_preserved(result)
    for row in result:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_documents_with_unidentified_language(spark, model):
    docs = create_texts_df(
        spark,
        enumerate(
            [TRAINING_EXAMPLES[0][0], None, "123", "漢字 漢字", TRAINING_EXAMPLES[4][0]]
        ),
    )
    assert sorted(
        row.doc_id for row in filter_identified_languages(docs, model).collect()
    ) == [0, 4]


@pytest.mark.parametrize("rows", [[], [(1, "text", None), (2, "", "en")]])
def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, rows
):
    docs = create_df(spark, DOCS_SCHEMA, rows)
    untrained_model = train_language_classifier(docs)
    assert [
        row.lang_pred for row in identify_language(docs, untrained_model).collect()
    ] == ["und"] * len(rows)
    assert [
        tuple(row)
        for row in filter_identified_languages(docs, untrained_model).collect()
    ] == rows[:1]


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    true_labels = dict(read_sample_rows(medium_data, columns=("doc_id", "lang")))
    result = jobs.language_id(spark, medium_data).collect()
    held_out_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert (
        len(result) == len(true_labels)
        and 0.25 < len(held_out_correct) / len(true_labels) < 0.4
    )
    assert np.mean(held_out_correct) > 0.97
