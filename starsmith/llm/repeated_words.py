"""Remove word sequences that appear in an earlier document, using super-k-mer partitioning.

Each window of k words is keyed by its minimiser. Consecutive windows that share a minimiser form a
super-k-mer, which is shuffled to the minimiser's bucket as a single string, as in k-mer counters
(Li et al., 2013; Deorowicz et al., 2015). Identical windows land in the same bucket, where sorting
by hash and then by bytes groups them exactly. Only the positions of repeated windows are joined
back to the documents.

Three optimisations limit skew and shuffle size. Each task first deduplicates windows within its own
batch, so it shuffles a single copy. Frequent seeds are avoided as minimisers. And super-k-mers with
the same destination are compressed together into a block; when there are more buckets than
`fan_out`, they are routed through several shuffle stages to avoid small blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)

from starsmith.llm import arrays
from starsmith.llm.arrays import RaggedArray
from starsmith.llm.documents import (
    ROW_KEY,
    attach,
    corpus_bytes,
    keyed_texts,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from starsmith.llm.minimisers import SeedOrder, find_frequent_seeds, sliding_minima
from starsmith.operators.skew import repartition_evenly
from starsmith.storage.scratch import materialize

SEED_WORDS = 4
BATCH_BYTES = 8 << 20
PACKED_BLOCK_SCHEMA = "route int, parcel binary"
REPEAT_SCHEMA = "doc_id long, text_hash long, start int, end int"


def remove_repeated_words(
    docs: DataFrame, window: int = 13, bucket_bytes: int = 8 << 20, fan_out: int = 512
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `n_removed` and `kept_text` (the remaining words joined by single spaces). Words
    are split on ASCII whitespace and compared without normalisation, and duplicates are detected on
    the original input. Uses one bucket per `bucket_bytes` of the corpus.

    Null text has no words. Rows with the same id are not deduplicated against each other. Rows with
    a null id cannot be ordered, so they neither lose words nor cause removals from other rows.
    """

    @arrow_udf("n_words long, n_removed long, kept_text string")
    def remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        slices = arrays.text_slices(texts)
        return pa.concat_arrays(
            [_remove_words(texts[rows], repeats[rows]) for rows in slices]
        )

    repeats_col = unused_column_name(docs, "found")
    repeats = materialize(_find_repeats(docs, window, bucket_bytes, fan_out))
    result = remove_repeats(text_or_empty(), col(repeats_col)["repeats"])
    fields = ["n_words", "n_removed", "kept_text"]
    return with_struct_fields(attach(docs, repeats, repeats_col), result, fields).drop(
        repeats_col
    )


def _find_repeats(
    docs: DataFrame, window: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    """Return `repeats`, the (start, end) word spans, for each row key with repeated windows."""
    total_bytes = corpus_bytes(docs)
    texts = keyed_texts(docs).where(col("doc_id").isNotNull())
    seed_words = min(SEED_WORDS, window)

    def hash_seeds(column: pa.Array) -> np.ndarray:
        return arrays.window_hashes(
            _word_hashes(arrays.to_utf8_bytes(column))[1], seed_words
        )

    n_buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    splitter = _SuperKmerSplitter(
        window,
        seed_words,
        n_buckets,
        find_frequent_seeds(texts, total_bytes, hash_seeds),
    )
    blocks = repartition_evenly(
        _route_to_buckets(texts, splitter, fan_out), "route", n_buckets
    )
    repeats = blocks.groupBy("route").applyInArrow(
        lambda bucket: _find_repeats_in_bucket(_unpack_blocks(bucket), window),
        REPEAT_SCHEMA,
    )
    return repeats.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("repeats")
    )


class _Windows(NamedTuple):
    """Word windows as parallel arrays: text index, word offset, byte span, hash and minimiser."""

    owners: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    minimisers: np.ndarray


@dataclass(frozen=True)
class _SuperKmerSplitter:
    """Splits documents into super-k-mers and assigns each to a bucket."""

    window: int
    seed_words: int
    buckets: int
    frequent: np.ndarray

    def cut(self, batch: pa.RecordBatch) -> pa.Table:
        """Return the batch's super-k-mers. Known repeats replace `words` with a count, `settled`."""
        seed_order = SeedOrder(self.frequent)

        def compute_minimisers(word_hashes: np.ndarray) -> np.ndarray:
            ranks = seed_order.ranks(arrays.window_hashes(word_hashes, self.seed_words))
            return sliding_minima(ranks, self.window - self.seed_words + 1)

        texts = arrays.normalize_whitespace(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        windows = _build_windows(texts, self.window, compute_minimisers)
        is_repeated = _seen_earlier_mask(texts, windows, doc_ids)
        bucket_keys = np.where(
            is_repeated, doc_ids[windows.owners].view(np.uint64), windows.minimisers
        )
        run_starts, run_lengths = arrays.run_starts_and_lengths(
            arrays.run_start_mask(windows.owners, is_repeated, bucket_keys)
        )
        row_indices = windows.owners[run_starts]
        is_known_repeat = is_repeated[run_starts]
        starts = windows.starts[run_starts]
        ends = np.where(
            is_known_repeat, starts, windows.ends[run_starts + run_lengths - 1]
        )
        return pa.table(
            {
                "bucket": (
                    arrays.mix64(bucket_keys[run_starts]) % np.uint64(self.buckets)
                ).astype(np.int32),
                "doc_id": doc_ids[row_indices],
                "text_hash": batch["text_hash"].take(row_indices),
                "start": windows.places[run_starts],
                "settled": np.where(
                    is_known_repeat, run_lengths + self.window - 1, 0
                ).astype(np.int32),
                "words": arrays.take_spans(texts.values, starts, ends),
            }
        )


def _route_to_buckets(
    texts: DataFrame, splitter: _SuperKmerSplitter, fan_out: int
) -> DataFrame:
    """Return compressed blocks of super-k-mers, with `route` set to their destination bucket."""
    widths = [1]
    while widths[0] * fan_out < splitter.buckets:
        widths.insert(0, widths[0] * fan_out)

    def split_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            yield from _pack_blocks(splitter.cut(batch), widths[0]).to_batches()

    def reroute_blocks(blocks: DataFrame, width: int) -> DataFrame:
        """Salt each route of `width` buckets into `width` bucket-sized groups and repack them."""
        salted_blocks = blocks.withColumn("part", pmod(xxhash64("parcel"), lit(width)))
        return salted_blocks.groupBy("route", "part").applyInArrow(
            lambda group: _pack_blocks(_unpack_blocks(group), width // fan_out),
            PACKED_BLOCK_SCHEMA,
        )

    blocks = texts.mapInArrow(split_and_pack, PACKED_BLOCK_SCHEMA)
    for width in widths[:-1]:
        blocks = reroute_blocks(blocks, width)
    return blocks


def _pack_blocks(super_kmers: pa.Table, width: int) -> pa.Table:
    """Build one compressed block per route. Each route covers `width` consecutive buckets."""
    routes = super_kmers["bucket"].to_numpy() // width
    order = np.argsort(routes, kind="stable")
    group_starts, group_sizes = arrays.run_starts_and_lengths(
        arrays.run_start_mask(routes[order])
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    blocks = []
    for start, size in zip(group_starts, group_sizes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, super_kmers.schema, options=options) as writer:
            writer.write_table(super_kmers.take(order[start : start + size]))
        blocks.append(sink.getvalue().to_pybytes())
    return pa.table(
        {"route": routes[order[group_starts]], "parcel": pa.array(blocks, pa.binary())}
    )


def _unpack_blocks(blocks: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(block.as_buffer(), options=options)
        for block in blocks["parcel"]
    )
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()


def _find_repeats_in_bucket(super_kmers: pa.Table, window: int) -> pa.Table:
    """Return the word spans to remove for a bucket, including repeats found before the shuffle."""
    texts = arrays.to_utf8_bytes(super_kmers["words"])
    windows = _build_windows(texts, window)
    is_repeated = _seen_earlier_mask(texts, windows, super_kmers["doc_id"].to_numpy())
    repeat_rows = windows.owners[is_repeated]
    positions = windows.places[is_repeated]
    run_starts, run_lengths = arrays.run_starts_and_lengths(
        arrays.run_start_mask(repeat_rows, positions - np.arange(len(positions)))
    )

    known_repeat_lengths = super_kmers["settled"].to_numpy()
    known_repeat_rows = np.flatnonzero(known_repeat_lengths)
    row_indices = np.concatenate((repeat_rows[run_starts], known_repeat_rows))
    starts = super_kmers["start"].to_numpy()[row_indices]
    starts[: len(run_starts)] += positions[run_starts]
    ends = starts + np.concatenate(
        (run_lengths + window - 1, known_repeat_lengths[known_repeat_rows])
    ).astype(np.int32)
    return pa.table(
        {key: super_kmers[key].take(row_indices) for key in ROW_KEY}
        | {"start": starts, "end": ends}
    )


def _word_hashes(texts: RaggedArray) -> tuple[arrays.WordSpans, np.ndarray]:
    words = arrays.find_words(texts)
    return words, arrays.span_hashes(texts.values, words.starts, words.ends)


def _build_windows(texts: RaggedArray, window: int, minimiser_fn=None) -> _Windows:
    """Return all word windows in order, with their minimisers if `minimiser_fn` is given."""
    chunks = []
    for rows in arrays.slice_by_size(texts.lengths, arrays.SLICE_BYTES):
        offsets = texts.offsets[rows.start : rows.stop + 1]
        base = offsets[0]
        words, hashes = _word_hashes(
            RaggedArray(texts.values[base : offsets[-1]], offsets - base)
        )
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        first_words = arrays.concat_ranges(words.offsets[:-1], window_counts)
        chunk = _Windows(
            owners=np.repeat(
                np.arange(rows.start, rows.stop, dtype=np.int32), window_counts
            ),
            places=arrays.concat_ranges(0, window_counts).astype(np.int32),
            starts=words.starts[first_words] + base,
            ends=words.ends[first_words + window - 1] + base,
            hashes=arrays.window_hashes(hashes, window)[first_words],
            minimisers=(
                minimiser_fn(hashes)[first_words] if minimiser_fn else np.zeros(0)
            ),
        )
        chunks.append(chunk)
    return _Windows(*map(np.concatenate, zip(*chunks)))


def _seen_earlier_mask(
    texts: RaggedArray, windows: _Windows, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that exactly match a window in a document with a smaller id.

    Sorting by hash filters out the many unique windows. The rest are sorted by their bytes.
    """
    n_windows = len(windows.hashes)
    index_mask = np.uint64((1 << n_windows.bit_length()) - 1)
    sorted_keys = np.sort(
        windows.hashes & ~index_mask | np.arange(n_windows, dtype=np.uint64)
    )
    is_new_hash = np.append(arrays.run_start_mask(sorted_keys & ~index_mask), True)
    candidates = (
        sorted_keys[~(is_new_hash[:-1] & is_new_hash[1:])] & index_mask
    ).astype(np.int64)
    group_starts, group_sizes = arrays.run_starts_and_lengths(
        arrays.run_start_mask(windows.hashes[candidates] & ~index_mask)
    )
    group_offsets = np.append(group_starts, len(candidates))

    seen_earlier = np.zeros(n_windows, bool)
    for groups in arrays.slice_by_size(group_sizes, 1 << 14):
        indices = candidates[group_offsets[groups.start] : group_offsets[groups.stop]]
        spans = arrays.take_spans(
            texts.values, windows.starts[indices], windows.ends[indices]
        )
        dense_ranks = pc.rank(spans, tiebreaker="dense").to_numpy().astype(np.int64)
        window_doc_ids = doc_ids[windows.owners[indices]]
        min_doc_ids = np.full(len(indices) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, dense_ranks, window_doc_ids)
        seen_earlier[indices] = window_doc_ids > min_doc_ids[dense_ranks]
    return seen_earlier


def _remove_words(texts: pa.Array, repeats: pa.Array) -> pa.StructArray:
    text_bytes = arrays.to_utf8_bytes(texts)
    words = arrays.find_words(text_bytes)
    kept_indices = np.flatnonzero(
        ~arrays.coverage_mask(
            len(words.starts), *arrays.flatten_intervals(repeats, words.offsets)
        )
    )
    boundaries = np.append(
        np.column_stack((words.starts, words.ends)).ravel(), len(text_bytes.values)
    )
    kept_words = (
        RaggedArray(text_bytes.values, boundaries)
        .to_binary()
        .take(2 * kept_indices)
        .cast(pa.binary())
    )
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    kept_text = pc.binary_join(
        RaggedArray(kept_words, kept_offsets).to_lists(), b" "
    ).cast(pa.string())
    word_counts = np.diff(words.offsets)
    return pa.StructArray.from_arrays(
        [word_counts, word_counts - np.diff(kept_offsets), kept_text],
        ["n_words", "n_removed", "kept_text"],
    )
