"""Test connected components, near-duplicate texts and frequent pairs against brute-force references."""

import random
from datetime import date
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from starsmith.operators.components import connected_components
from tests.support import NO_BROADCAST_CONF, to_multiset, create_df, session_settings


def expected_component_roots(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: min(nodes)
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    }


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), max_size=30))
def test_connected_components_match_reference_on_random_graphs(spark, edges):
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert to_multiset(components_df) == to_multiset(
        expected_component_roots(edges).items()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_path_graph_forms_single_component(spark, shuffled):
    nodes = random.Random(1).sample(range(600), 600) if shuffled else range(600)
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", pairwise(nodes))
    )
    assert to_multiset(components_df) == to_multiset(
        (node, 0) for node in range(1, 600)
    )


def test_star_graph_with_max_id_hub_forms_single_component(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        components_df = connected_components(
            spark.range(20_000).withColumn("hub", lit(10**12))
        )
        assert components_df.groupBy("root").count().collect() == [(0, 20_000)]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def generate_words_with_typos(rng, alphabet="abé𠮷 "):
    """Yield random words of varying lengths, each followed by variants with cumulative typos."""
    for length in (0, 1, 2, 3, 4, 5, 7, 9, 12, 16, 40):
        word = "".join(rng.choices(alphabet, k=length))
        for _ in range(8):
            yield word
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", *alphabet])
                + word[position + rng.randint(0, 1) :]
            )
