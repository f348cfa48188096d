"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from starsmith.llm import jobs
from starsmith.llm.pii import find_pii, redact_pii
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
)
from tests.support import get_physical_plan


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn_check(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits)))
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and passes_luhn_check(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans_by_text(spark, texts, **options):
    result = find_pii(create_texts_df(spark, enumerate(texts)), **options).collect()
    return {row.text: row.pii for row in result}


def test_basic_detectors_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"  .-+@_(é😀\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3.4",
        "x@y.z",
        "+49 30 ",
    ]
    fragments += ["4111111111111111", "4111 1111 1111 1111", "555-0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, "a@b.c_d@e.f", "99999999999.1.1.1"]),
        *make_edge_case_rows(),
    ]
    result = find_pii(
        with_colliding_columns(create_texts_df(spark, rows), "pii")
    ).collect()
    assert len(result) == len(rows)
    assert_colliding_columns_preserved(result)
    for row in result:
        basic_spans = [
            (span.kind, span.start, span.end)
            for span in row.pii
            if span.rank < len(REFERENCE_DETECTORS)
        ]
        assert basic_spans == find_reference_spans(row.text)


def test_extended_detectors_validate_checksums_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay to DE89370400440532013000.": ["iban"],
        "pay to DE88370400440532013000.": [],
        "5555555555554444 4111111111111111": ["card"] * 2,
        "5555555555554445 4111111111111112": [],
        "just 4111111111111111": ["card"],
        "Téléphone: (212) 555-0100": ["phone"],
        "item 212-555-0100": [],
        "call about order 212-555-0100": [],
        "phone +1 (212) 555-0100": ["phone"],
        "SSN 123-45-6789": ["ssn"],
        "SSN 666-45-6789": [],
        "ssnx 123-45-6789": [],
    }
    spans_by_text = detect_spans_by_text(spark, expected)
    assert {
        text: [span.kind for span in spans] for text, spans in spans_by_text.items()
    } == expected


def test_context_words_adjust_confidence_score(spark):
    expected = {
        "at 10.1.2.3": 0.75,
        "server 10.1.2.3": 1.0,
        "10.1.2.3 is the host": 1.0,
        "version 10.1.2.3": 0.55,
        f"server {'.' * 50} 10.1.2.3": 0.75,
    }
    assert {
        text: spans[0].score
        for text, spans in detect_spans_by_text(spark, expected).items()
    } == expected
    assert (
        detect_spans_by_text(spark, expected, min_score=0.6)["version 10.1.2.3"] == []
    )


def test_redaction_replaces_only_pii_spans(spark):
    expected = {
        None: None,
        "": "",
        "no data, version 4.0": "no data, version 4.0",
        "😀é ann@example.org, ß 10.0.0.1": "😀é [EMAIL], ß [IP]",
        "a@10.0.0.1 b": "[EMAIL] b",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
        "+4111 1111 1117@x.example!": "[PHONE]!",
        "é a@b.c " * 20_000: "é [EMAIL] " * 20_000,
        "7" * 300_000
        + " "
        + "a" * 300_000
        + " @": "7" * 300_000
        + " "
        + "a" * 300_000
        + " @",
        "a@b" + ".c" * 100_000: "[EMAIL]",
    }
    redacted = dict(redact_pii(create_texts_df(spark, enumerate(expected))).collect())
    assert [redacted[doc_id] for doc_id in range(len(expected))] == list(
        expected.values()
    )


@pytest.mark.parametrize("operator", [find_pii, redact_pii])
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(create_texts_df(spark, [])).collect() == []


def test_job_matches_reference_on_sample_data_without_python_udfs_or_shuffle(
    spark, medium_data
):
    result = jobs.pii_spans(spark, medium_data)
    texts = dict(read_sample_rows(medium_data))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        labels = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        assert row[1:5] == tuple(
            sum(label.startswith(kind) for label in labels)
            for kind in REFERENCE_DETECTORS
        )
