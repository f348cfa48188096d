"""Test suffix arrays against a naive sort, and byte deduplication against brute-force counts."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix
from string import ascii_letters

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starsmith.llm import jobs, minimisers
from starsmith.llm.repeated_bytes import remove_repeated_bytes
from starsmith.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)

REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 3]), max_size=60
)


def brute_force_deduplicate(rows, window=400):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return Counter(result)


def brute_force_removed_counts(rows, window=100):
    deduplicated_rows = brute_force_deduplicate(rows, window).elements()
    return Counter(
        (doc_id, n_removed) for doc_id, _, n_removed, *_ in deduplicated_rows
    )


def to_result_multiset(rows):
    return Counter(
        (row.doc_id, row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept_bytes))
        for row in rows
    )


@settings(max_examples=400)
@given(st.binary(max_size=200) | REPETITIVE_CHUNKS.map(b"".join))
@example(b"")
@example(b"\0" * 50)
@example(generate_text(1, 600, 30).encode() * 2)
def test_suffix_and_lcp_arrays_match_reference(text):
    data = np.frombuffer(text, np.uint8)
    suffix_starts = suffix_array(data)
    assert suffix_starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_starts)]
    expected_lcp = [len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert (
        permuted_lcp_array(data, suffix_starts)[suffix_starts].tolist() == expected_lcp
    )


def test_handles_edge_case_rows(spark, join_mode):
    docs = with_colliding_columns(
        create_texts_df(spark, make_edge_case_rows()), "n_bytes", "unique"
    )
    result = remove_repeated_bytes(docs).collect()
    assert to_result_multiset(result) == brute_force_deduplicate(make_edge_case_rows())
    assert_colliding_columns_preserved(result)


def test_handles_match_boundary_conditions(spark):
    text = generate_text("edges", 400)
    rows = [
        (1, f"<{text[:399]}>"),
        (2, f"[{text[:399]}]"),
        (3, f"<{text[400:800]}>"),
        (4, text[400:800]),
        (5, text[900:1100]),
        (6, text[1100:1400]),
        (7, text[900:1400]),
        (8, "z" * 400),
        (9, "y" * 401),
        *[
            (period, (generate_text(period, 99)[:period] * 400)[: 400 + period])
            for period in (10, 336, 337, 338)
        ],
    ]
    assert to_result_multiset(
        remove_repeated_bytes(create_texts_df(spark, rows)).collect()
    ) == brute_force_deduplicate(rows)


@pytest.mark.parametrize(
    ("window", "letters"), [(1, "abé"), (7, "abcé"), (14, "ab"), (30, "aaaaaaab")]
)
def test_deduplicates_random_texts_across_many_small_shards(
    spark, monkeypatch, window, letters
):
    monkeypatch.setattr(minimisers, "SAMPLE_SHARE", 0.2)
    rng = random.Random(window)
    rows = [(i, "".join(rng.choices(letters, k=i))) for i in range(100)] + [(0, "?")]
    result = remove_repeated_bytes(
        create_texts_df(spark, rows), window, shard_bytes=300
    )
    assert to_result_multiset(result.collect()) == brute_force_deduplicate(rows, window)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_with_no_complete_window(spark, rows):
    assert to_result_multiset(
        remove_repeated_bytes(create_texts_df(spark, rows)).collect()
    ) == brute_force_deduplicate(rows)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows(),
        [(1, generate_text(1, 90)), (2, generate_text(1, 90))],
        [
            (
                num_words,
                f"{num_words}:"
                + f"{generate_text(num_words, num_words)}\n" * 9
                + "end",
            )
            for num_words in range(1, 70)
        ],
        [],
    ],
    ids=["odd", "only_copies", "repeated_lines", "none"],
)
def test_report_window_does_not_affect_removed_bytes(spark, rows):
    result = remove_repeated_bytes(
        create_texts_df(spark, rows), report_window=100
    ).collect()
    assert to_result_multiset(result) == brute_force_deduplicate(rows)
    assert Counter(
        (row.doc_id, row.n_repeated) for row in result
    ) == brute_force_removed_counts(rows)


@pytest.mark.parametrize(("window", "report_window"), [(14, 11), (12, 12)])
def test_removal_and_report_windows_match_reference_on_random_texts(
    spark, window, report_window
):
    rng = random.Random(window)
    rows = [(i, "".join(rng.choices("ab", k=i))) for i in range(100)]
    result = remove_repeated_bytes(
        create_texts_df(spark, rows), window, 3000, report_window
    ).collect()
    assert to_result_multiset(result) == brute_force_deduplicate(rows, window)
    repeated_counts = Counter((row.doc_id, row.n_repeated) for row in result)
    assert repeated_counts == brute_force_removed_counts(rows, report_window)


@pytest.mark.parametrize("report_window", [0, 401])
def test_rejects_out_of_range_report_window(spark, report_window):
    with pytest.raises(ValueError, match="report_window"):
        remove_repeated_bytes(create_texts_df(spark, []), report_window=report_window)


def test_job_reports_duplicate_passages_below_removal_threshold(spark, tmp_path):
    # Synthetic passages: 60 words of typical length, and 51 single-letter words.
    typical_passage = generate_text("usual", 60)
    minimal_passage = " ".join(ascii_letters[:51])
    rows = [
        (1, f"{generate_text(1, 80)}<{typical_passage}>{generate_text(2, 80)}"),
        (2, f"[{typical_passage}]{generate_text(3, 80)}"),
        (3, f"{generate_text(4, 80)}({minimal_passage})"),
        (4, minimal_passage),
        (5, generate_text(5, 300)),
    ]
    create_texts_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = jobs.suffix_array_dedup(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_removed for row in result] == [0] * 5
    assert [row.n_repeated for row in result] == [
        len(typical_passage),
        len(typical_passage),
        101,
        101,
        0,
    ]


def test_job_matches_reference_on_sample_data(spark, small_data):
    expected = brute_force_deduplicate(read_sample_rows(small_data))
    repeated_counts = dict(
        brute_force_removed_counts(read_sample_rows(small_data)).elements()
    )
    assert set(jobs.suffix_array_dedup(spark, small_data).collect()) == {
        (*stats, sha256(kept_bytes).hexdigest(), repeated_counts[stats[0]])
        for *stats, kept_bytes in expected
    }
