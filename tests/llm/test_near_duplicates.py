"""Test MinHash against exact Jaccard similarity, and clustering against all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starsmith.llm import jobs
from starsmith.llm.bag_minhash import shingle_bags, minhash_signatures
from starsmith.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_clusters,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    create_texts_df,
    with_colliding_columns,
    split_words,
)
from tests.support import to_multiset


def count_shingles(text, size=5):
    words = split_words(lower_ascii(text))
    return Counter(
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    )


def jaccard_similarity(left, right):
    intersection_size = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def brute_force_clusters(rows):
    """Return the near-duplicate clusters as lists of document IDs."""
    bags, clusters = [count_shingles(text) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for a, b in combinations(range(len(rows)), 2):
        if (
            clusters[a] is not clusters[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if i in merged else cluster for i, cluster in enumerate(clusters)
            ]
    return [[rows[i][0] for i in cluster] for cluster in set(map(frozenset, clusters))]


def first(ids):
    return min(ids, key=lambda doc_id: (doc_id is None, doc_id or 0))


def expected_rows(rows):
    return Counter(
        (doc_id, first(ids), len(ids))
        for ids in brute_force_clusters(rows)
        for doc_id in ids
    )


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "pair",
    [
        ("a", "a a"),
        ("a " * 5 + "b " * 3, "a " * 7 + "b"),
        ("a " * 1000 + "b", "a " * 700 + "b " * 100),
        (generate_text(1, 300, 40), generate_text(2, 500, 40)),
        (generate_text(3, 5000), apply_random_edits(generate_text(3, 5000), 500, 1)),
        ("a b", "c"),
    ],
)
def test_minhash_signatures_estimate_multiset_jaccard_similarity(pair):
    num_hashes = 20_000
    jaccard = jaccard_similarity(*(count_shingles(text, 1) for text in pair))
    left, right = minhash_signatures(shingle_bags(pa.array(pair), 1), num_hashes)
    assert (
        abs(np.mean(left == right) - jaccard)
        <= 4 * (jaccard * (1 - jaccard) / num_hashes) ** 0.5
    )
    assert (
        minhash_signatures(shingle_bags(pa.array(pair[1:]), 1), num_hashes)[0] == right
    ).all()


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "ONE"),
        (31, "ab " * 350),
        (None, generate_text(10, 100)),
    ]
    docs = with_colliding_columns(
        create_texts_df(spark, rows), "class_id", "node", "place"
    )
    clustered_df = assign_duplicate_clusters(docs)
    deduplicated_df = drop_near_duplicates(docs)
    assert to_multiset(
        clustered_df.select("doc_id", "class_id", "class_size")
    ) == expected_rows(rows)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == Counter(
        (first(ids),) for ids in brute_force_clusters(rows)
    )
    assert_colliding_columns_preserved(
        clustered_df.collect() + deduplicated_df.collect()
    )


def test_finds_connected_components_in_chains_stars_and_skewed_buckets(
    spark_without_broadcast,
):
    chain_words = generate_text("chain", 400).split()
    hub_text = generate_text("hub", 100)
    boilerplate = generate_text("notice", 84)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        hub_text,
        *(apply_random_edits(hub_text, 1 + i % 4, i) for i in range(60)),
    ]
    texts += [f"{boilerplate} {generate_text(i, 9 + i)}" for i in range(40)]
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 36),
        generate_text("past", 44),
        generate_text("past", 35),
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts)) + [hub_text] * 60))
    docs = create_texts_df(spark_without_broadcast, rows)
    clustered_df = assign_duplicate_clusters(
        docs, SimilarityConfig(chunk_shingles=3000)
    )
    assert to_multiset(clustered_df.drop("text")) == expected_rows(rows)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_empty_or_single_document_corpus_is_unchanged(spark, rows):
    assert [
        tuple(row)
        for row in drop_near_duplicates(create_texts_df(spark, rows)).collect()
    ] == rows


def test_job_matches_reference_on_sample_data(spark, small_data):
    result = jobs.near_duplicates(spark, small_data)
    expected = expected_rows(read_sample_rows(small_data))
    assert to_multiset(result) == Counter(
        (doc_id, cluster_id, doc_id != cluster_id) for doc_id, cluster_id, _ in expected
    )
