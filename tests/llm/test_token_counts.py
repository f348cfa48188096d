"""Compare the token-counting automaton with brute-force greedy longest-prefix matching."""

import os
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from starsmith.llm import jobs
from starsmith.llm.token_counts import PieceAutomaton, count_tokens
from starsmith.llm.vocabulary import read_pieces, word_pieces
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
    split_words,
)

TOKENS = st.tuples(
    st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=5)
).map("".join)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def count_greedy_tokens(word, pieces):
    remaining, count = b" " + word.encode(), 0
    while remaining:
        length = max(
            (
                n
                for n in range(1, min(len(remaining), 80) + 1)
                if remaining[:n] in pieces
            ),
            default=0,
        )
        if not length:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


def expected_counts(text, pieces):
    counts = [count_greedy_tokens(word, pieces) for word in split_words(text)]
    return len(counts), sum(max(count, 1) for count in counts), counts.count(0)


@settings(max_examples=300)
@given(
    st.sets(TOKENS, max_size=40),
    st.lists(st.text("abé", min_size=1, max_size=12), max_size=20),
)
def test_counts_match_wordpiece_tokenizer(tokens, words):
    vocabulary = {
        token: token_id for token_id, token in enumerate(["[UNK]", *sorted(tokens)])
    }
    model = WordPiece(vocabulary, unk_token="[UNK]")
    automaton = PieceAutomaton(word_pieces(tokens))
    for word in words:
        assert automaton.count(word.encode()) == sum(
            piece.id > 0 for piece in model.tokenize(word)
        )


def test_count_tokens_handles_edge_cases(spark):
    pieces = word_pieces(
        [
            "w",
            "w1",
            "w123",
            "ab",
            "x",
            "##xx",
            "##x",
            "##99",
            *[f"##{n}" for n in range(9)],
        ]
    )
    rows = make_edge_case_rows()
    result_rows = count_tokens(
        with_colliding_columns(create_texts_df(spark, rows), "n_words"), pieces
    ).collect()
    assert_colliding_columns_preserved(result_rows)
    actual = Counter(
        (row.doc_id, row.n_words, row.n_tokens, row.n_unknown) for row in result_rows
    )
    assert actual == Counter(
        (doc_id, *expected_counts(text, pieces)) for doc_id, text in rows
    )
    assert count_tokens(create_texts_df(spark, []), pieces).collect() == []


def test_vocabulary_formats(tmp_path):
    json_pieces = read_pieces(get_tokenizer_path("byte_bpe_50k.json"))
    assert json_pieces == read_pieces(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    assert {b" the", b"ing", b"\xff"} <= read_pieces(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    (tmp_path / "vocab.txt").write_text("play\n##ing\n")
    assert read_pieces(str(tmp_path / "vocab.txt")) == {b" play", b"ing"}
    with pytest.raises(ValueError, match="ends of words"):
        read_pieces(get_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_job_on_sample_data(spark, small_data):
    pieces = read_pieces(get_tokenizer_path(jobs.VOCABULARY_FILE))
    result_rows = jobs.token_counts(spark, small_data).collect()
    assert {
        row.doc_id: (row.n_words, row.n_tokens, row.n_unknown) for row in result_rows
    } == {
        doc_id: expected_counts(text, pieces)
        for doc_id, text in read_sample_rows(small_data)
    }
