"""Cluster near-duplicate documents using BagMinHash, LSH banding and exact similarity verification.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold,
and a cluster is a connected component of that graph. Exact duplicates collapse into one node up
front, identified by the 64-bit hash of their text. Nodes whose signatures match on a band share a
bucket. Bucket sizes are not capped and candidate pairs are never materialized:

1. Each node is compared with the highest-degree node (the hub) in its buckets, which connects most
   of a cluster in linear time, regardless of its size.
2. Buckets that still contain multiple clusters are compared exhaustively, skipping pairs within the
   largest cluster and nodes whose overlap with all other clusters combined is too small to match.

Comparisons run in tiles of bounded size, each of which returns a spanning forest of its edges.

Null text is treated as empty, and all texts without words are duplicates of each other. A text
shorter than one shingle only matches texts with the same words. Documents are ordered by id, nulls
last, with ties broken by the smaller text hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsmith.llm import arrays
from starsmith.llm.arrays import RaggedArray
from starsmith.llm.bag_minhash import (
    bags_to_sets,
    band_keys,
    shingle_bags,
    minhash_signatures,
)
from starsmith.llm.documents import (
    ROW_KEY,
    attach,
    keyed_texts,
    row_key,
    unused_column_name,
)
from starsmith.operators.components import connected_components
from starsmith.operators.joins import Lookup, enrich
from starsmith.storage.scratch import materialize, materialize_with_cleanup

# Each text counts as at least this many shingles, which also bounds the number of texts per tile.
MIN_LOAD = 512
# Ratio of the largest chunk size to the smallest.
SMALL_CHUNKS = 8
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters.

    With the default bands, the false negative rate is three in a million at a similarity of 0.8 and
    under one in a hundred million at 0.85. A tile holds about twice `chunk_shingles`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    chunk_shingles: int = 1 << 18


def assign_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id` (the id of the cluster's first document) and `class_size` (its row count)."""
    cluster_col = unused_column_name(docs, "found")
    cluster = col(cluster_col)
    new_columns = {
        "class_id": coalesce(cluster["class_id"], col("doc_id").cast("long")),
        "class_size": coalesce(cluster["class_size"], lit(1)),
    }
    clustered = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_clustered_rows(docs, config)
    )
    return (
        attach(docs, clustered, cluster_col).withColumns(new_columns).drop(cluster_col)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster: its first document, deduplicated if that row repeats."""
    cluster_col = unused_column_name(docs, "found")
    order_col = unused_column_name(docs, "place")
    clustered = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_clustered_rows(docs, config)
    )
    annotated = attach(docs, clustered, cluster_col)
    first_rows = coalesce(col(cluster_col)["first_rows"], lit(1))
    unique_rows = annotated.where(first_rows == 1).drop(cluster_col)
    if clustered.where(col("first_rows") > 1).isEmpty():
        return unique_rows
    key_window = Window.partitionBy(*row_key()).orderBy(order_col)
    duplicates = (
        annotated.where(first_rows > 1)
        .drop(cluster_col)
        .withColumn(order_col, to_json(struct("*")))
    )
    ranked = duplicates.withColumn(order_col, row_number().over(key_window))
    return unique_rows.union(ranked.where(col(order_col) == 1).drop(order_col))


def _find_clustered_rows(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the row keys that belong to multi-row clusters.

    `first_rows` is the row count for a cluster's first key, and 0 for all other keys.
    """
    sketches = materialize(_compute_sketches(docs, config))
    nodes = materialize(
        sketches.groupBy("node", "load", "bands").agg(F.min("doc_id").alias("doc_id"))
    )
    roots = _find_components(docs, nodes, config)

    rows = sketches.groupBy("doc_id", col("node").alias("text_hash")).count()
    rows = enrich(
        rows, Lookup(roots, col("text_hash"), col("node"), ["root"]), costly=True
    )
    rows = materialize(rows.withColumn("root", coalesce("root", "text_hash")))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    clusters = rows.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("class_size")
    )
    return _join_groups(rows, clusters.where(col("class_size") > 1), "root").select(
        *ROW_KEY,
        col("first.doc_id").alias("class_id"),
        "class_size",
        when(sort_key == col("first"), col("count")).otherwise(0).alias("first_rows"),
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `node`, tile `load` and LSH band keys (`bands`)."""
    num_hashes = config.bands * config.band_width

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            bags = shingle_bags(batch["text"], config.shingle_words)
            keys = band_keys(minhash_signatures(bags, num_hashes), config.bands)
            bands = RaggedArray(keys.ravel(), np.arange(len(batch) + 1) * config.bands)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "node": batch["text_hash"],
                    "load": np.maximum(bags.lengths, MIN_LOAD),
                    "bands": bands.to_lists(),
                }
            )

    return keyed_texts(docs).mapInArrow(
        sketch_batches, "doc_id long, node long, load long, bands array<long>"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each connected non-root `node` to the `root` of its component."""
    members = _candidate_buckets(nodes)
    assignments = _assign_to_hubs(members)
    texts = _node_texts(docs, assignments).hint("merge")

    hub = col("group").alias("node")
    hubs = assignments.select("group", hub, lit(MIN_LOAD).alias("load")).distinct()
    hub_groups = (
        assignments.where(col("node") != col("group")).drop("doc_id").unionByName(hubs)
    )
    hub_groups = hub_groups.withColumns(
        {"root": col("node"), "in_core": col("node") == col("group")}
    )
    roots = connected_components(
        _find_edges(materialize(hub_groups), texts, config, exhaustive=False)
    )

    clustered = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    mixed_buckets = _multi_cluster_buckets(clustered, config)
    unresolved = mixed_buckets.select("node", "root").distinct().join(texts, "node")
    candidates = materialize(
        mixed_buckets.join(_candidate_size_bounds(unresolved, config), "node")
    )
    min_sizes = candidates.groupBy("group").agg(F.min("size").alias("smallest"))
    candidates = _join_groups(candidates, min_sizes, "group").where(
        "smallest <= largest_partner"
    )
    mixed_buckets = _multi_cluster_buckets(candidates, config)
    new_edges = materialize(_find_edges(mixed_buckets, texts, config, exhaustive=True))
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _join_groups(
    df: DataFrame, groups: DataFrame, key: str, broadcast: bool = True
) -> DataFrame:
    """Inner join `df` to `groups` on `key`, salting hot keys."""
    columns = [column for column in groups.columns if column != key]
    lookup = Lookup(materialize(groups), col(key), col(key), columns)
    return enrich(df, lookup, broadcast=broadcast).where(col(columns[0]).isNotNull())


def _candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets (`group`). `degree` sums a node's bucket sizes."""
    members = nodes.select("node", "doc_id", "load", explode("bands").alias("group"))
    bucket_sizes = members.groupBy("group").count().where(col("count") > 1)
    candidates = _join_groups(members, bucket_sizes, "group", broadcast=False)
    degree = F.sum("count").over(Window.partitionBy("node"))
    return materialize(candidates.withColumn("degree", degree).drop("count"))


def _assign_to_hubs(members: DataFrame) -> DataFrame:
    """Return one row per node, with `group` set to the highest-degree node across its buckets."""
    hubs = members.groupBy("group").agg(F.max(struct("degree", "node")).alias("hub"))
    by_node = _join_groups(members, hubs, "group").groupBy("node", "doc_id", "load")
    return materialize(by_node.agg(F.max("hub")["node"].alias("group")))


def _node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Look up the `text` of each `node` from one of its documents."""
    node_keys = nodes.select("doc_id", col("node").alias("text_hash"), "node")
    matched = attach(docs.select("doc_id", "text"), node_keys, "found").where(
        col("found").isNotNull()
    )
    return materialize(
        matched.select("found.node", "text")
        .fillna({"text": ""})
        .dropDuplicates(["node"])
    )


def _multi_cluster_buckets(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of multi-cluster buckets, flagging the largest cluster as `in_core`.

    Buckets with identical members are deduplicated. A large cluster fills a bucket in every band,
    so those buckets are merged to shuffle its texts once rather than once per band.
    """
    clusters = members.groupBy("group", "root").agg(
        F.sum("load").alias("load"), bit_xor("node").alias("roll")
    )
    buckets = clusters.groupBy("group").agg(
        F.max(struct("load", "root")).alias("core"),
        bit_xor("roll").alias("roll"),
        F.count("*").alias("classes"),
    )
    mixed_buckets = (
        buckets.where("classes > 1")
        .groupBy("roll", "core")
        .agg(F.min("group").alias("group"))
    )
    core = col("core")
    is_large = core["load"] > config.chunk_shingles // SMALL_CHUNKS
    group = when(is_large, core["root"]).otherwise(col("group")).alias("group")
    in_core = (col("root") == core["root"]).alias("in_core")
    selected = _join_groups(members, mixed_buckets.drop("roll"), "group")
    return materialize(
        selected.select(group, "node", "load", "root", in_core).distinct()
    )


def _candidate_size_bounds(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each node's `size` and the maximum size of a cross-cluster match (`largest_partner`).

    A node's overlap with such a match is bounded by how many of its shingles occur in any other
    cluster. Nodes that cannot match are dropped, which prunes the large buckets of texts that only
    share boilerplate.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, 8 * arrays.SLICE_BYTES):
            sets = bags_to_sets(shingle_bags(batch["text"], config.shingle_words))
            order = np.argsort(sets.values)
            row_indices = sets.owners()[order]
            shingles = sets.values[order]
            run_starts = np.flatnonzero(arrays.run_start_mask(shingles))
            roots = batch["root"].to_numpy()[row_indices]
            offsets = np.append(run_starts, len(order))
            node_sizes = pa.StructArray.from_arrays(
                [batch["node"], sets.lengths], ["node", "size"]
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[run_starts].view(np.int64),
                    "low": np.minimum.reduceat(roots, run_starts),
                    "high": np.maximum.reduceat(roots, run_starts),
                    "holders": RaggedArray(
                        node_sizes.take(row_indices), offsets
                    ).to_lists(),
                }
            )

    schema = "shingle long, low long, high long, holders array<struct<node: long, size: long>>"
    # Each shingle has one row per batch it appears in, rather than one per text.
    shingle_window = Window.partitionBy("shingle")
    is_shared = F.min("low").over(shingle_window) != F.max("high").over(shingle_window)
    shared_postings = (
        nodes.mapInArrow(build_postings, schema)
        .withColumn("is_shared", is_shared)
        .where("is_shared")
    )
    counts = shared_postings.select(inline("holders")).groupBy("node", "size").count()
    overlap = col("count")
    max_size = overlap / (config.threshold - FLOAT_TOLERANCE) - col("size") + overlap
    return counts.where(max_size >= overlap).select(
        "node", "size", max_size.alias("largest_partner")
    )


def _find_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, exhaustive: bool
) -> DataFrame:
    """Find edges between each group's clusters: core versus rest, or all pairs if `exhaustive`.

    The core and the rest are each split into chunks, and a tile is a pair of chunks. Small chunks
    are used whenever they add little text replication.
    """
    in_core = col("in_core")
    max_chunk_size = config.chunk_shingles
    loads = {
        "rest": F.sum(when(~in_core, col("load"))),
        "core": F.sum(when(in_core, col("load"))),
    }
    target_size = least(loads["rest"], lit(max_chunk_size)) if exhaustive else lit(0)
    chunk_size = greatest(target_size, lit(max_chunk_size // SMALL_CHUNKS))
    node_counts = {"rest": count_if(~in_core), "core": count_if(in_core)}
    chunk_counts = members.groupBy("group").agg(
        *[
            least(ceil(loads[side] / chunk_size), node_counts[side]).alias(side)
            for side in loads
        ]
    )
    n_rest, n_core = col("rest"), col("core")
    chunk_id = when(in_core, n_rest + pmod("node", n_core)).otherwise(
        pmod("node", n_rest)
    )
    paired_chunks = when(in_core, sequence(lit(0), n_rest - 1)).otherwise(
        array_remove(
            sequence(lit(0) if exhaustive else n_rest, n_rest + n_core - 1), chunk_id
        )
    )
    tile_id = xxhash64(
        "group", least(chunk_id, "partner"), greatest(chunk_id, "partner")
    )
    replicated = _join_groups(members, chunk_counts, "group").withColumn(
        "partner", explode(paired_chunks)
    )
    tiles = replicated.select(tile_id.alias("tile"), "node", "root").join(texts, "node")

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_batch in arrays.rebatch_by_key(batches, "tile", arrays.SLICE_BYTES):
            yield _find_edges_in_tiles(tile_batch, config)

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, "node long, root long")
    )


def _find_edges_in_tiles(tiles: pa.Table, config: SimilarityConfig) -> pa.RecordBatch:
    """Return edges from each text's cluster to the minimum cluster id reachable within its tile."""
    sets = bags_to_sets(shingle_bags(tiles["text"], config.shingle_words))
    roots = tiles["root"].to_numpy()
    sizes = sets.lengths
    min_roots = roots.copy()
    for start, count in zip(
        *arrays.run_starts_and_lengths(arrays.run_start_mask(tiles["tile"].to_numpy()))
    ):
        rows = slice(start, start + count)
        intersection = _pairwise_overlaps(
            sets.values[sets.offsets[rows.start] : sets.offsets[rows.stop]], sizes[rows]
        )
        union = sizes[rows, None] + sizes[rows] - intersection
        min_roots[rows] = _min_component_labels(
            intersection >= (config.threshold - FLOAT_TOLERANCE) * union, roots[rows]
        )
    return pa.record_batch(
        {"node": roots[roots != min_roots], "root": min_roots[roots != min_roots]}
    )


def _pairwise_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of concatenated shingle sets by matrix multiplication."""
    block_size = 4096
    order = np.argsort(shingles)
    doc_freqs = arrays.run_starts_and_lengths(arrays.run_start_mask(shingles[order]))[1]
    row_indices = arrays.lengths_to_parent_indices(sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    col_indices = arrays.lengths_to_parent_indices(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start, count in zip(
        *arrays.run_starts_and_lengths(arrays.run_start_mask(col_indices // block_size))
    ):
        block_cols = col_indices[start : start + count] % block_size
        incidence = np.zeros((len(sizes), block_cols[-1] + 1), np.float32)
        incidence[row_indices[start : start + count], block_cols] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _min_component_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's component. `adjacency` must include self-loops."""
    min_labels = labels.copy()
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        component = frontier = adjacency[unvisited.argmax()]
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        min_labels[component] = labels[component].min()
        unvisited &= ~component
    return min_labels
