"""Test the pipeline stages on sample data with injected test cases. All PII here is synthetic."""

from collections import Counter

import corpus_pipeline
from starsmith.llm.documents import read_documents
from starsmith.storage.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_colliding_columns_preserved,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import create_df


def test_each_stage_handles_its_injected_cases_and_preserves_the_others(
    spark, small_data
):
    sample = read_sample_rows(small_data, columns=("text", "lang"))
    words = " ".join(
        text for text, lang in sample if lang == "en" and text.count("!") == 0
    ).split()
    unique_texts = [" ".join(words[start::97][:200]) for start in range(6)]
    benchmark_text = read_sample_rows(small_data, "benchmark", ["text"])[2][0]
    injected_texts = {
        1001: None,
        1002: "12 34 !!",
        1003: "漢字 " * 50,
        1004: unique_texts[0],
        1005: unique_texts[0],
        1006: unique_texts[0] + " the end",
        1007: f"{unique_texts[1]} {benchmark_text}",
        1008: f"{unique_texts[2]} ann@example.org",
        1009: unique_texts[3],
        None: unique_texts[4],
        1010: " ".join(reversed(words)),
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items(), (1009, unique_texts[3])]
    ]
    docs = with_colliding_columns(
        read_documents(spark, small_data).union(
            create_df(spark, DOCUMENTS_SCHEMA, rows)
        )
    )

    columns = docs.columns
    ids_before = Counter(row[0] for row in rows)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_data))
        output_rows = docs.collect()
        ids_after = Counter(
            row.doc_id for row in output_rows if row.doc_id in injected_texts
        )
        dropped_by_stage[name], ids_before = (
            sorted((ids_before - ids_after).elements()),
            ids_after,
        )
        assert docs.columns == columns and len(output_rows) > 0.7 * len(sample)
    assert dropped_by_stage == {
        "language_id": [1001, 1002, 1003],
        "near_dedup": [1005, 1006, 1009],
        "decontamination": [1007],
        "pii": [],
    }
    texts = {row.doc_id: row.text for row in output_rows}
    assert (texts[1008], texts[1009]) == (f"{unique_texts[2]} [EMAIL]", unique_texts[3])
    assert all(row.n_chars == len(row.text) for row in output_rows)

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs, small_data).collect()
    assert_colliding_columns_preserved(mixed_rows)
    assert set(Counter(row.doc_id for row in mixed_rows).values()) == {1, 2}
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "item_id long, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (mixed_df.columns, mixed_df.count()) == (
        ["doc_id", "text", "lang", "source", "n_chars", "copy"],
        0,
    )
