"""Test phrase search and decontamination against a brute-force scan of each text."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from starsmith.llm import jobs
from starsmith.llm.decontamination import decontaminate, measure_contamination
from starsmith.llm.phrase_index import build_index
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import to_multiset, create_df

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (2, generate_text("passage", 30).upper().replace(" ", ", ")),
    (10, generate_text("passage", 12)),
    (10, generate_text("twin", 10)),
    (3, "É ß 😀"),
    (4, "é ß"),
    (None, "One!"),
    (5, None),
    (6, "?!"),
    (7, "ab " * 11),
    (8, generate_text(10, 9) + " absent"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        ), bool(hit_positions)


def to_result_multiset(rows):
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in rows
    )


def test_handles_edge_case_rows_and_benchmark_items(spark, join_mode):
    docs = with_colliding_columns(
        create_texts_df(spark, make_edge_case_rows()), "n_hit", "term", "position"
    )
    benchmark = with_colliding_columns(
        create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS), "words", "terms"
    )
    expected = list(brute_force_contamination(make_edge_case_rows(), BENCHMARK_ITEMS))
    metrics = measure_contamination(docs, benchmark).collect()
    decontaminated_df = decontaminate(docs, benchmark)
    assert to_result_multiset(metrics) == Counter(expected)
    assert_colliding_columns_preserved(metrics)
    assert decontaminated_df.columns == docs.columns
    assert to_multiset(decontaminated_df.select("doc_id")) == Counter(
        row[:1] for row in expected if not row[-1]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (make_edge_case_rows()[:6], [])]
)
def test_handles_empty_tables(spark, rows, items):
    metrics_df = measure_contamination(
        create_texts_df(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert to_result_multiset(metrics_df.collect()) == Counter(
        brute_force_contamination(rows, items)
    )


@pytest.mark.parametrize("slop", [0, 3])
def test_finds_exact_and_proximity_matches_in_multiple_blocks(spark, slop):
    rows = [(i, generate_text(i, 150, 6)) for i in range(20)]
    phrases = [(generate_text(f"p{i}", 1 + i % 6, 7).split(), i) for i in range(30)]
    expected = Counter()
    for doc_id, text in rows:
        words = text.split()
        for phrase, label in phrases:
            pattern = re.compile(r"(?:\w+ )*?".join(f"{term} " for term in phrase))
            for start in range(len(words)):
                if match := pattern.match(
                    " ".join(words[start : start + len(phrase) + slop]) + " "
                ):
                    length = match[0].count(" ")
                    expected[
                        doc_id, label, start, start + length, length == len(phrase)
                    ] += 1

    index = build_index(create_texts_df(spark, rows))
    matches_df = index.search(
        create_df(spark, "terms array<string>, label int", phrases),
        slop,
        block_bytes=1500,
    )
    assert to_multiset(matches_df.drop("text_hash")) == expected


def test_edited_quotation_is_proximity_match_but_not_contamination(spark):
    words = generate_text("item", 10).split()
    docs = create_texts_df(
        spark, [(1, " ".join(["so", *words[:4], "very", *words[4:], "ends"]))]
    )
    (row,) = measure_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
    ).collect()
    assert (row.n_words, row.n_hit, row.n_near, row.contaminated) == (13, 0, 11, False)


def test_job_matches_reference_on_sample_data(spark, medium_data):
    items = read_sample_rows(medium_data, "benchmark", ("item_id", "text"))
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in brute_force_contamination(
            read_sample_rows(medium_data), items
        )
    }
    assert any(row[-1] for row in expected)
    assert {
        row[:6] for row in jobs.benchmark_contamination(spark, medium_data).collect()
    } == expected
