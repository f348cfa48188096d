"""Test differences decoded from fingerprints against a direct comparison of paragraphs."""

from collections import Counter

import pytest

from starsmith.llm.fingerprints import (
    compare_fingerprints,
    compare_texts,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import make_edge_case_rows, split_words
from tests.support import create_df


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def count_paragraphs(text):
    return Counter(line for line in (text or "").split("\n") if split_words(line))


def create_versions_df(spark, pairs):
    return create_df(spark, "old string, new string", pairs).repartition(2)


def test_decoding_recovers_changed_digests_and_resizes_tables(spark):
    pairs = [
        (make_paragraphs(0, 5000), make_paragraphs(shift, 5000 + 2 * shift))
        for shift in (0, 1, 2, 7, 30, 400, 6000)
    ]
    digest_cols = [
        paragraph_digests("old").alias("before"),
        paragraph_digests("new").alias("after"),
    ]
    for before, after, diff in (
        create_versions_df(spark, pairs)
        .select(*digest_cols, compare_texts("old", "new"))
        .collect()
    ):
        assert diff.removed == sorted(set(before) - set(after))
        assert diff.added == sorted(set(after) - set(before))
        num_changed = len(diff.removed) + len(diff.added)
        assert num_changed <= diff.cells <= max(24, 6 * num_changed)


def test_similarity_equals_paragraph_jaccard_index(spark):
    texts = [text for _, text in make_edge_case_rows()] + [
        "a\na\na\nb",
        "b\n\n a\na",
        "a\n" * 3000,
        "a\nb\na\na\n",
    ]
    versions_df = create_versions_df(
        spark, [(old, new) for old in texts[:6] + texts[-6:] for new in texts]
    )
    fingerprint_cols = [
        fingerprint("old").alias("before"),
        fingerprint("new").alias("after"),
    ]
    for row in versions_df.select(
        "*", *fingerprint_cols, compare_texts("old", "new").alias("found")
    ).collect():
        old, new = count_paragraphs(row.old), count_paragraphs(row.new)
        assert row.found.likeness == pytest.approx(
            (old & new).total() / (old | new).total() if old | new else 1
        )
        assert (len(row.found.removed), len(row.found.added)) == (
            (old - new).total(),
            (new - old).total(),
        )
        assert (row.before == row.after) == (old == new) and len(row.before) == 768


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    pairs = [
        (make_paragraphs(0, 999), make_paragraphs(1, 1000)),
        (make_paragraphs(0, 999), make_paragraphs(500, 1500)),
        (None, ""),
    ]
    fingerprints_df = create_versions_df(spark, pairs).select(
        "old", "new", fingerprint("old").alias("a"), fingerprint("new").alias("b")
    )
    result = fingerprints_df.select(
        "old", "new", compare_fingerprints("a", "b")["likeness"]
    ).collect()
    assert {(old, new): similarity for old, new, similarity in result} == dict(
        zip(pairs, [0.998, None, 1])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        create_versions_df(spark, [])
        .select(fingerprint("old"), compare_texts("old", "new"))
        .collect()
        == []
    )
