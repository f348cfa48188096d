"""Test language model scores against reference unigram and context tree weighting formulas."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import median

import pytest

from starsmith.llm import jobs
from starsmith.llm.context_tree import bits_per_byte, train_context_tree
from starsmith.llm.documents import read_documents
from starsmith.llm.scoring import score_texts
from starsmith.llm.unigrams import train_unigrams
from tests.llm.corpus import (
    lower_ascii,
    make_edge_case_rows,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
    split_words,
)
from tests.support import create_df


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def compute_unigram_score(text, counts):
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokenize(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
    )


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes nearest first, bit) for each bit."""
    data = b"\xff" * depth + " ".join(tokenize(text)[:-1]).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], bits[i]) for i in range(8)
        )


def weighted(observations):
    """Return the context tree weighting probability of (context, bit) pairs as an exact fraction."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in observations:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_context_tree_scores_match_exact_conditional_log_probabilities(spark, depth):
    training_texts = [
        "abab abab  ABBA",
        "the cat sat",
        None,
        "the hat é",
        "the cat sat",
    ]
    trees = defaultdict(list)
    for text in training_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            trees[prefix].append((context, bit))

    texts = [*training_texts, "", " The\nrat ", "z😀"]
    model = train_context_tree(create_texts_df(spark, enumerate(training_texts)), depth)
    scored_rows = score_texts(
        create_texts_df(spark, enumerate(texts)), {"tree": model}, block_bytes=30
    ).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        expected = sum(
            math.log10(
                weighted([*trees[prefix], (context, bit)]) / weighted(trees[prefix])
            )
            for prefix, context, bit in get_bit_contexts(texts[row.doc_id], depth)
        )
        assert row.tree.log10 == pytest.approx(expected)


def test_next_byte_probabilities_sum_to_one_and_noise_has_higher_cross_entropy(
    spark, small_data
):
    model = train_context_tree(read_documents(spark, small_data).where("doc_id >= 20"))
    for context in (b"the ", b"qqqe", b"\0\0\0\0"):
        keys = [
            (int.from_bytes(context + bytes([byte]), "little"),) for byte in range(256)
        ]
        log_probs = model.answer(create_df(spark, "key long", keys)).collect()
        assert sum(10**row.log10 for row in log_probs) == pytest.approx(1)

    held_out_text = max(
        (text for doc_id, text in read_sample_rows(small_data) if doc_id < 20), key=len
    )
    texts = [
        held_out_text,
        "".join(random.Random(0).sample(held_out_text, len(held_out_text))),
    ]
    scored_df = score_texts(create_texts_df(spark, enumerate(texts)), {"tree": model})
    cross_entropies = dict(
        scored_df.select("doc_id", bits_per_byte(scored_df.tree)).collect()
    )
    assert cross_entropies[0] < 3.5 < 6 < cross_entropies[1]


@pytest.mark.parametrize(
    "taught", [make_edge_case_rows()[::2], []], ids=["taught", "untaught"]
)
def test_handles_edge_case_rows(spark, taught):
    training_df = with_colliding_columns(create_texts_df(spark, taught), "key", "count")
    models = {
        "words": train_unigrams(training_df),
        "tree": train_context_tree(training_df),
    }
    counts = Counter(token for _, text in taught for token in tokenize(text))
    docs = with_colliding_columns(
        create_texts_df(spark, make_edge_case_rows()), "block"
    )
    scored_rows = score_texts(docs, models, block_bytes=50_000).collect()

    def round_score(doc_id, n_tokens, n_known, score):
        return doc_id, n_tokens, n_known, round(score, 4)

    assert Counter(
        round_score(row.doc_id, *row.words) for row in scored_rows
    ) == Counter(
        round_score(doc_id, *compute_unigram_score(text, counts))
        for doc_id, text in make_edge_case_rows()
    )
    for row in scored_rows:
        uniform_log_prob = -row.tree.n_events * math.log10(256)
        assert (
            -math.inf < row.tree.log10 < 0
            if taught
            else row.tree.log10 == pytest.approx(uniform_log_prob)
        )
    assert score_texts(create_texts_df(spark, []), models).collect() == []


def test_job_trains_on_80_percent_of_sample_data(spark, small_data):
    texts = dict(read_sample_rows(small_data))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    result = jobs.context_tree_scores(spark, small_data).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        expected = compute_unigram_score(texts[row.doc_id], counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    assert median(row.bits_per_byte for row in result if row.held_out) < 3
