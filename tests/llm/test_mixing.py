"""Test source mixing against an iterative reference implementation of the budget allocation."""

from collections import Counter

import pytest

from starsmith.llm import jobs, mixing
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_sample_rows,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset, create_df, get_physical_plan

DOCS_SCHEMA = "doc_id long, text string, source string"


def expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while weights:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | allocations
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return sizes, targets


def assert_planned_as_expected(result, rows):
    sizes, targets = expected_targets(rows)
    assert Counter(row.doc_id for row in result) == Counter(row[0] for row in rows)
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert int(row.rate) <= row.copies <= min(2, int(row.rate) + 1)


def test_handles_edge_case_rows_and_sources(spark, join_mode):
    rows = [
        (1, "a b c d e f g h " * 50_000, "big"),
        (2, None, "silent"),
        (3, "", "silent"),
        (4, "x\ty\nz", None),
        (4, "x\ty\nz", None),
        (5, "p q", "null"),
        (None, "u v w", "Zed"),
        (6, "m " * 1000, "😀"),
        (7, "n " * 200_000, "￿"),
        (8, "o", ""),
    ]
    docs = with_colliding_columns(
        create_df(spark, DOCS_SCHEMA, rows), "rate", "origin", "copy"
    )
    plan = jobs.standard_mix_plan(docs)
    result = mixing.with_copy_counts(docs, plan).collect()
    assert_planned_as_expected(result, rows)

    mixed_rows = mixing.mix_corpus(docs, plan).collect()
    assert_colliding_columns_preserved(result + mixed_rows)
    expected = [
        (row.doc_id, copy_index) for row in result for copy_index in range(row.copies)
    ]
    assert Counter((row.doc_id, row["copy"]) for row in mixed_rows) == Counter(expected)


def test_sampling_approximates_word_targets_and_is_deterministic(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 11 % 7}") for i in range(30_000)]
    docs = create_df(spark, DOCS_SCHEMA, rows)
    plan = jobs.standard_mix_plan(docs)
    mixed_df = mixing.mix_corpus(docs, plan)
    sampled_word_counts = dict(
        mixing.source_sizes(mixed_df, mixing.word_count()).collect()
    )
    assert sampled_word_counts == pytest.approx(expected_targets(rows)[1], rel=0.05)
    assert to_multiset(mixed_df) == to_multiset(
        mixing.mix_corpus(docs.repartition(5), plan)
    )
    assert to_multiset(mixed_df) != to_multiset(mixing.mix_corpus(docs, plan, seed=1))


def test_excess_budget_caps_every_source_at_max_rate(spark):
    sources = create_df(
        spark,
        "source string, source_size long, weight double",
        [("a", 3, 1), ("b", 9, 4)],
    )
    assert [
        row.rate for row in mixing.plan_mix(sources, budget=5, max_rate=2).collect()
    ] == [2, 2]


def test_empty_corpus_returns_empty_mix(spark):
    docs = create_df(spark, DOCS_SCHEMA, [])
    assert mixing.mix_corpus(docs, jobs.standard_mix_plan(docs)).collect() == []


def test_job_matches_reference_on_sample_data_without_hash_shuffle(spark, small_data):
    result = jobs.source_mix(spark, small_data)
    rows = read_sample_rows(small_data, columns=("doc_id", "text", "source"))
    assert "hashpartitioning" not in get_physical_plan(result)
    assert_planned_as_expected(result.collect(), rows)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text, _ in rows}
    assert all(
        row.taken == word_counts[row.doc_id] * row.copies for row in result.collect()
    )
