"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is modelled as eight binary decisions. Each decision, conditioned on the preceding bits,
has a tree of contexts: the last 0, 1, ... `depth` bytes. Nodes use the Krichevsky-Trofimov (KT)
estimator, and the weighted probability of a node's training bits is half its KT estimate plus half
the product of its children's weighted probabilities. A bit is predicted by mixing the estimates at
all depths with the resulting posterior weights. The model is frozen after training, so a text's
score does not depend on which other texts are scored.

Counts of n-grams (a context and its next byte) are materialised in a table that grows with the
corpus. The subtree under each two-byte context is weighted independently, from distinct n-grams.
Only the top two levels, at most 257 * 255 nodes for any corpus size, are collected to the driver.

Text is ASCII-lowercased, whitespace-normalised and terminated with an end-of-text marker. Null text
is treated as empty, and a model trained on no rows assigns eight bits to every byte.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from starsmith.llm.arrays import (
    RaggedArray,
    unaligned_view,
    concat_ranges,
    normalize_whitespace,
)
from starsmith.llm.scoring import EventExtractor, count_events
from starsmith.storage.scratch import materialize

# This byte never occurs in UTF-8. It marks the end of a text and pads the initial context.
MARK = 0xFF
SUBTREE_DEPTH = 2
NODE_SCHEMA = "names long, zeros double, ones double, log_weighted double"


class _Level(NamedTuple):
    """The nodes at one depth of the tree.

    `names` holds node ids: the context, most recent byte highest, followed by a decision byte (a
    leading 1 and the bits seen so far). `own_share` is the posterior weight of each KT estimate.
    """

    names: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """A trained model: stored n-gram `counts` by subtree and the `top` levels (depths 1 and 0)."""

    depth: int
    counts: DataFrame
    top: tuple[_Level, _Level]

    @property
    def events(self) -> EventExtractor:
        return partial(grams, depth=self.depth)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Join each n-gram `key` to its `log10` probability and `known` (seen in training) flag."""
        depth, top_levels = self.depth, self.top
        keys_df = (
            requests_df.select("key")
            .distinct()
            .withColumn("subtree", _subtree_key(depth))
        )
        predictions_df = (
            keys_df.groupBy("subtree")
            .cogroup(self.counts.groupBy("subtree"))
            .applyInArrow(
                lambda keys, counts: _predict(keys, counts, depth, top_levels),
                "key long, log10 double, known boolean",
            )
        )
        return requests_df.join(predictions_df.hint("merge"), "key")


def train_context_tree(docs: DataFrame, depth: int = 4) -> ContextTree:
    """Train on every byte of every row, using contexts of up to `depth` bytes (2 to 6).

    A subtree has at most 256 ** (depth - 1) n-grams, regardless of corpus size or context skew.
    """
    if not SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to 6")

    def compute_roots(subtree_counts: pa.Table) -> pa.Table:
        root = _build_levels(subtree_counts, depth)[-1]
        return pa.table(
            root._replace(names=_parent_node_ids(root.names))._asdict()
        ).drop(["own_share"])

    counts_df = count_events(docs, partial(grams, depth=depth))
    counts_df = materialize(counts_df.withColumn("subtree", _subtree_key(depth)))
    roots_by_parent = (
        counts_df.groupBy("subtree")
        .applyInArrow(compute_roots, NODE_SCHEMA)
        .groupBy("names")
    )
    nodes = (
        roots_by_parent.sum("zeros", "ones", "log_weighted").toArrow().sort_by("names")
    )
    level_one = _build_weighted_level(*(column.to_numpy() for column in nodes.columns))
    return ContextTree(depth, counts_df, (level_one, _build_parent_level(level_one)))


def bits_per_byte(score: Column) -> Column:
    """Convert a `score_texts` score to bits per byte, including the end-of-text marker."""
    return -score["log10"] * math.log2(10) / score["n_events"]


def grams(texts: pa.Array, depth: int) -> RaggedArray:
    """Pack each byte and end-of-text marker into an n-gram key, above its `depth` context bytes."""
    data = normalize_whitespace(pc.ascii_lower(texts))
    padded = np.insert(data.values, np.repeat(data.offsets, depth), MARK)
    text_idx = np.arange(len(data.offsets))
    positions = concat_ranges((data.offsets + depth * text_idx)[:-1], data.lengths + 1)
    return RaggedArray(
        unaligned_view(padded, "<i8")[positions] & ((1 << 8 * (depth + 1)) - 1),
        data.offsets + text_idx,
    )


def _subtree_key(depth: int) -> Column:
    recent_bytes = shiftright("key", 8 * (depth - SUBTREE_DEPTH))
    return recent_bytes.bitwiseAND((1 << 8 * SUBTREE_DEPTH) - 1)


def _leaf_nodes_and_bits(keys: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight leaf node ids of each n-gram and the bit observed at each node."""
    contexts = keys[:, None] & ((1 << 8 * depth) - 1)
    symbols = keys[:, None] >> 8 * depth
    bit_prefixes = (symbols | 0x100) >> np.arange(7, -1, -1)
    return (contexts << 8 | bit_prefixes >> 1).ravel(), (bit_prefixes & 1).ravel()


def _parent_node_ids(node_ids: np.ndarray) -> np.ndarray:
    """Return parent node ids by dropping the oldest context byte and keeping the decision byte."""
    return node_ids >> 16 << 8 | node_ids & 0xFF


def _build_levels(counts: pa.Table, depth: int) -> list[_Level]:
    """Build a subtree's levels from the leaves up to its root."""
    leaf_ids, bits = _leaf_nodes_and_bits(counts["key"].to_numpy(), depth)
    bit_counts = counts["count"].to_numpy().repeat(8)
    node_ids, inverse = np.unique(leaf_ids, return_inverse=True)
    zeros = np.bincount(inverse, bit_counts * (1 - bits))
    ones = np.bincount(inverse, bit_counts * bits)
    levels = [
        _Level(
            node_ids,
            zeros,
            ones,
            _kt_log_probability(zeros, ones),
            np.ones(len(node_ids)),
        )
    ]
    for _ in range(depth - SUBTREE_DEPTH):
        levels.append(_build_parent_level(levels[-1]))
    return levels


def _build_parent_level(level: _Level) -> _Level:
    node_ids, inverse = np.unique(_parent_node_ids(level.names), return_inverse=True)
    sums = (
        np.bincount(inverse, values)
        for values in (level.zeros, level.ones, level.log_weighted)
    )
    return _build_weighted_level(node_ids, *sums)


def _build_weighted_level(
    node_ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> _Level:
    log_kt = _kt_log_probability(zeros, ones)
    log_total = np.logaddexp(log_kt, log_children)
    return _Level(
        node_ids, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
    )


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Compute the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""

    def log_gamma(values: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(values, return_inverse=True)
        return np.fromiter(map(math.lgamma, distinct.tolist()), float)[inverse]

    return (
        log_gamma(zeros + 0.5)
        + log_gamma(ones + 0.5)
        - log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _predict(
    requests: pa.Table, counts: pa.Table, depth: int, top_levels: tuple[_Level, _Level]
) -> pa.Table:
    """Score n-grams by mixing each bit's estimates across depths, using 0.5 for unseen contexts."""
    keys = requests["key"].to_numpy()
    node_ids, bits = _leaf_nodes_and_bits(keys, depth)
    probability = np.full(len(node_ids), 0.5)
    for level in (*_build_levels(counts, depth), *top_levels):
        idx = np.searchsorted(level.names, node_ids)
        seen = np.flatnonzero(np.append(level.names, -1)[idx] == node_ids)
        zeros = level.zeros[idx[seen]]
        ones = level.ones[idx[seen]]
        weight = level.own_share[idx[seen]]
        estimate = (np.where(bits[seen], ones, zeros) + 0.5) / (zeros + ones + 1)
        probability[seen] = weight * estimate + (1 - weight) * probability[seen]
        node_ids = _parent_node_ids(node_ids)
    log10 = np.log10(probability).reshape(-1, 8).sum(axis=1)
    return pa.table(
        {"key": keys, "log10": log10, "known": np.isin(keys, counts["key"].to_numpy())}
    )
