"""Test word n-gram deduplication against a brute-force index of all n-grams."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from starsmith.llm import arrays, jobs, minimisers
from starsmith.llm.repeated_words import remove_repeated_words
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_matches_reference


def brute_force_deduplicate(rows, window=13):
    def get_ngrams(doc_id, words):
        starts = range(len(words) - window + 1) if doc_id is not None else []
        return [(start, tuple(words[start : start + window])) for start in starts]

    min_doc_ids, result = {}, []
    for doc_id, text in rows:
        for _, words in get_ngrams(doc_id, split_words(text)):
            min_doc_ids[words] = min(min_doc_ids.get(words, doc_id), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in get_ngrams(doc_id, words)
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), kept_text))
    return Counter(result)


def to_result_multiset(rows):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in rows
    )


def test_handles_edge_case_rows(spark, join_mode):
    docs = with_colliding_columns(
        create_texts_df(spark, make_edge_case_rows()), "n_words", "repeats"
    )
    result = remove_repeated_words(docs, bucket_bytes=20_000).collect()
    assert to_result_multiset(result) == brute_force_deduplicate(make_edge_case_rows())
    assert_colliding_columns_preserved(result)


@pytest.mark.parametrize(
    ("window", "vocabulary", "fan_out"), [(1, 3000, 512), (6, 4, 3), (13, 2, 4)]
)
def test_deduplicates_random_texts_across_multiple_shuffle_rounds(
    spark, monkeypatch, window, vocabulary, fan_out
):
    monkeypatch.setattr(minimisers, "SAMPLE_SHARE", 0.3)
    rows = [(i % 70, generate_text(i, i % 60, vocabulary)) for i in range(100)]
    result = remove_repeated_words(create_texts_df(spark, rows), window, 500, fan_out)
    assert to_result_multiset(result.collect()) == brute_force_deduplicate(rows, window)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(arrays, "MIXERS", (np.uint64(0), np.uint64(0)))
    rows = [(i, generate_text(i % 7, 30)) for i in range(10)]
    assert to_result_multiset(
        remove_repeated_words(create_texts_df(spark, rows)).collect()
    ) == brute_force_deduplicate(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_corpus_with_no_complete_window(spark, rows):
    assert to_result_multiset(
        remove_repeated_words(create_texts_df(spark, rows)).collect()
    ) == brute_force_deduplicate(rows)


def test_job_matches_reference_on_sample_data(spark, medium_data):
    expected = brute_force_deduplicate(read_sample_rows(medium_data))
    result = jobs.substring_dedup(spark, medium_data)
    assert_matches_reference(result, medium_data, "substring_dedup")
    assert set(result.collect()) == {
        (*stats, sha256(kept_text.encode()).hexdigest())
        for *stats, kept_text in expected
    }
