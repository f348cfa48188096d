"""Remove long duplicated byte strings from the corpus using sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded by content. Texts
are split into segments whose windows share a minimiser, and segments are partitioned by minimiser.
Identical windows therefore land in the same shard, whose suffix array and longest common prefix
(LCP) array identify exactly which windows are unique. All other windows are removed.

Three lossless optimisations keep the shards small and balanced. A segment whose minimiser occurs
only once cannot have duplicates and is not shuffled. Identical segments are deduplicated and
shuffled once with their count. And if every segment of a minimiser is duplicated in full, none of
its windows can be unique, so suffix sorting skips them.

If shorter repeats are also reported, they are searched first. A window that contains a unique
shorter string is itself unique, which prunes most of the second search.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    exists,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    transform,
)

from starsmith.llm import arrays
from starsmith.llm.arrays import RaggedArray
from starsmith.llm.documents import (
    ROW_KEY,
    attach,
    corpus_bytes,
    keyed_texts,
    row_key,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from starsmith.llm.minimisers import SeedOrder, find_frequent_seeds, sliding_minima
from starsmith.llm.suffix_array import permuted_lcp_array, suffix_array
from starsmith.storage.scratch import materialize, materialize_with_cleanup

SEED_BYTES = 64
HASH_BATCH_SIZE = 1 << 16
OUTPUT_FIELDS = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    shard_bytes: int = 1 << 20,
    report_window: int | None = None,
) -> DataFrame:
    """Remove every occurrence, including the first, of each duplicated `window`-byte substring.

    Adds `n_bytes`, `n_removed`, `n_spans` (the number of removed spans) and `kept_bytes`, which is
    binary because a span boundary may fall inside a character. Duplicates are detected on the
    original input. They may overlap or occur within one document, but never cross document
    boundaries. Each suffix array covers about `shard_bytes`.

    Shorter repeats are not removed. Setting `report_window` (at most `window`) adds `n_repeated`:
    the number of input bytes, removed or not, covered by a duplicated substring of that length.

    Null text is treated as empty. Each row counts as a separate occurrence regardless of its id,
    so text in duplicate rows is removed like any other duplicate.
    """
    if report_window is not None and not 0 < report_window <= window:
        raise ValueError(
            f"report_window must be between 1 and {window}, not {report_window}"
        )
    runs_col = unused_column_name(docs, "found")
    total_bytes = corpus_bytes(docs)

    def find_unique_runs(length: int, known: DataFrame | None = None) -> DataFrame:
        build_runs = partial(
            _find_unique_windows, docs, total_bytes, length, shard_bytes, known
        )
        return materialize_with_cleanup(docs.sparkSession, build_runs)

    if report_window is None:
        runs = find_unique_runs(window)
        report_columns = {}
    else:
        short_runs = find_unique_runs(report_window)
        unique_runs = find_unique_runs(
            window, _widen_unique_runs(short_runs, window - report_window)
        )
        report_runs = short_runs.withColumnRenamed("unique", "reported")
        runs = _collect_runs_by_row_key(
            unique_runs.unionByName(report_runs, allowMissingColumns=True)
        )
        report_columns = {
            "n_repeated": _remove_repeated_windows(
                col(runs_col)["reported"], report_window
            )["n_removed"]
        }
    result = _remove_repeated_windows(col(runs_col)["unique"], window)
    return (
        with_struct_fields(attach(docs, runs, runs_col), result, OUTPUT_FIELDS)
        .withColumns(report_columns)
        .drop(runs_col)
    )


def _remove_repeated_windows(unique_runs: Column, window: int) -> Column:
    """Remove windows that start outside `unique_runs` and return a struct of `OUTPUT_FIELDS`."""

    @arrow_udf("n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    def remove_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
        slices = arrays.text_slices(texts)
        return pa.concat_arrays(
            [_keep_unique_bytes(texts[rows], runs[rows], window) for rows in slices]
        )

    return remove_repeats(text_or_empty(), unique_runs)


def _widen_unique_runs(runs: DataFrame, extra_bytes: int) -> DataFrame:
    """Extend `unique` runs to the windows, `extra_bytes` longer, that contain a unique window."""

    def widen(run: Column) -> Column:
        return run.withField("start", greatest(run["start"] - extra_bytes, lit(0)))

    return runs.withColumn("unique", transform("unique", widen))


def _find_unique_windows(
    docs: DataFrame,
    total_bytes: int,
    window: int,
    shard_bytes: int,
    known: DataFrame | None,
) -> DataFrame:
    """Return `unique` for each row key: the (start, end) runs of windows that occur only once.

    Runs passed in `known` may overlap and may extend past the start of a text's last window.
    """
    texts = keyed_texts(docs)
    seed_bytes = min(SEED_BYTES, max(2 * window // 5, 1))

    def hash_seeds(column: pa.Array) -> np.ndarray:
        return arrays.window_hashes(arrays.to_utf8_bytes(column).values, seed_bytes)

    splitter = _TextSplitter(
        window, seed_bytes, find_frequent_seeds(texts, total_bytes, hash_seeds)
    )
    if known is None:
        spans = texts.mapInArrow(
            splitter.places, f"minimiser long, {SPAN_SCHEMA}, count long"
        )
        known = materialize(
            _merge_spans_per_document(
                _sum_counts_by_key(spans, "minimiser").where(col("count") == 1)
            )
        )

    docs_with_runs = attach(docs.select("doc_id", "text"), known, "found")
    docs_with_runs = docs_with_runs.select(
        *row_key(), "text", col("found.unique").alias("unique")
    )
    last_start = octet_length("text") - window
    is_fully_unique = exists(
        "unique", lambda run: (run["start"] == 0) & (run["end"] > last_start)
    )
    unresolved_docs = docs_with_runs.where(
        (last_start >= 0) & ~is_fully_unique.eqNullSafe(True)
    )
    segments = unresolved_docs.mapInArrow(
        splitter.pieces, f"minimiser long, {SPAN_SCHEMA}, count long, text binary"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in arrays.rebatch_by_key(batches, "minimiser", shard_bytes):
            if candidates := _filter_unique_candidates(shard):
                yield from _find_unique_in_shard(candidates, window).to_batches()

    shards = _sum_counts_by_key(segments, "minimiser", "text").repartition("minimiser")
    unique_spans = shards.sortWithinPartitions("minimiser").mapInArrow(
        search_partition, SPAN_SCHEMA
    )
    return _collect_runs_by_row_key(
        known.unionByName(_merge_spans_per_document(unique_spans))
    )


def _sum_counts_by_key(segments: DataFrame, *keys: str) -> DataFrame:
    """Sum `count` by key. The row key and span columns are only meaningful when the sum is 1."""
    span_aggs = [F.min(column).alias(column) for column in (*ROW_KEY, "start", "end")]
    return segments.groupBy(*keys).agg(F.sum("count").alias("count"), *span_aggs)


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into `unique`, merging adjacent ones. Spans must not overlap."""
    starts = collect_list("start")
    ends = collect_list("end")
    runs = arrays_zip(
        sort_array(array_except(starts, ends)).alias("start"),
        sort_array(array_except(ends, starts)).alias("end"),
    )
    return spans.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(runs.alias("unique"))


def _collect_runs_by_row_key(runs: DataFrame) -> DataFrame:
    """Group by row key and concatenate the run arrays in each non-key column."""
    run_columns = [column for column in runs.columns if column not in ROW_KEY]
    run_aggs = [flatten(collect_list(name)).alias(name) for name in run_columns]
    return runs.groupBy(*ROW_KEY).agg(*run_aggs)


class _Runs(NamedTuple):
    """Runs of windows that share a minimiser. A `periodic` run may contain identical windows."""

    minimisers: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class _TextSplitter:
    """Splits texts into segments by minimiser. Split points do not depend on batching."""

    window: int
    seed_bytes: int
    frequent: np.ndarray

    def places(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimiser and span of each segment. Periodic segments get a count of 2."""
        seed_order = SeedOrder(self.frequent)
        for large_batch in arrays.split_batches(batches, 32 * HASH_BATCH_SIZE):
            span_batches = []
            for batch in arrays.split_batches([large_batch], HASH_BATCH_SIZE):
                texts = arrays.to_utf8_bytes(batch["text"])
                runs = self._runs(
                    texts, seed_order, _window_start_mask(texts, self.window)
                )
                span_batches.append(
                    _runs_to_batch(batch, texts, runs, count=runs.periodic + 1)
                )
            yield pa.concat_batches(span_batches)

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the segments not yet covered by a `unique` run, including their bytes."""
        seed_order = SeedOrder(self.frequent)
        for batch in arrays.split_batches(batches, HASH_BATCH_SIZE):
            texts = arrays.to_utf8_bytes(batch["text"])
            runs = self._runs(
                texts,
                seed_order,
                _uncovered_start_mask(texts, batch["unique"], self.window),
            )
            segment_bytes = arrays.take_spans(
                texts.values, runs.starts, runs.ends + self.window - 1
            )
            yield _runs_to_batch(
                batch,
                texts,
                runs,
                count=np.ones_like(runs.starts),
                text=segment_bytes.cast(pa.binary()),
            )

    def _runs(
        self, texts: RaggedArray, seed_order: SeedOrder, start_mask: np.ndarray
    ) -> _Runs:
        seeds_per_window = self.window - self.seed_bytes + 1
        ranks = seed_order.ranks(arrays.window_hashes(texts.values, self.seed_bytes))
        minimisers = sliding_minima(ranks, seeds_per_window)
        is_selected = start_mask[: len(minimisers)]
        is_run_start = arrays.run_start_mask(minimisers, is_selected)
        is_run_start[texts.offsets[texts.offsets < len(minimisers)]] = True
        run_starts, run_lengths = arrays.run_starts_and_lengths(is_run_start)
        run_starts, run_lengths = (
            run_starts[is_selected[run_starts]],
            run_lengths[is_selected[run_starts]],
        )

        # A run continues after its minimiser leaves the window only if that seed occurs again.
        recurrences = np.flatnonzero(
            (ranks[: len(minimisers)] == minimisers)[:-1] & ~is_run_start[1:]
        )
        first_recurrence = np.searchsorted(recurrences, run_starts)
        n_recurrences = (
            np.searchsorted(recurrences, run_starts + run_lengths) - first_recurrence
        )
        # Split periodic text at whole periods so its segments are identical and shuffled only once.
        strides = np.full(len(run_starts), seeds_per_window)
        strides[n_recurrences > 1] -= (
            seeds_per_window % np.diff(recurrences)[first_recurrence[n_recurrences > 1]]
        )
        segment_counts = -(-run_lengths // strides)
        run_ids = arrays.lengths_to_parent_indices(segment_counts)
        starts = (
            run_starts[run_ids]
            + arrays.concat_ranges(0, segment_counts) * strides[run_ids]
        )
        ends = np.minimum(
            starts + strides[run_ids], (run_starts + run_lengths)[run_ids]
        )
        return _Runs(
            minimisers[starts].view(np.int64), starts, ends, n_recurrences[run_ids] > 0
        )


def _runs_to_batch(
    batch: pa.RecordBatch, texts: RaggedArray, runs: _Runs, **extra_columns
) -> pa.RecordBatch:
    """Build one row per run, with its document's row key and its span within that document."""
    row_indices = np.searchsorted(texts.offsets, runs.starts, "right") - 1
    keys = {key: batch[key].take(row_indices) for key in ROW_KEY}
    start, end = (
        (positions - texts.offsets[row_indices]).astype(np.int32)
        for positions in (runs.starts, runs.ends)
    )
    return pa.record_batch(
        {
            "minimiser": runs.minimisers,
            **keys,
            "start": start,
            "end": end,
            **extra_columns,
        }
    )


def _window_start_mask(texts: RaggedArray, window: int) -> np.ndarray:
    """Return a mask of the start positions of windows that fit within a single text."""
    starts = texts.offsets[:-1]
    return arrays.coverage_mask(
        len(texts.values), starts, np.maximum(starts, texts.offsets[1:] - window + 1)
    )


def _uncovered_start_mask(
    texts: RaggedArray, runs: pa.Array, window: int
) -> np.ndarray:
    """Return a mask of the window start positions not covered by their text's `runs`."""
    is_covered = arrays.coverage_mask(
        len(texts.values), *arrays.flatten_intervals(runs, texts.offsets)
    )
    return _window_start_mask(texts, window) & ~is_covered


def _filter_unique_candidates(shard: pa.Table) -> pa.Table:
    """Keep the segments of minimisers that may still have a unique window.

    Substrings of a minimiser's longest duplicated segment are dropped: they are known duplicates,
    and that segment already covers their windows.
    """
    group_starts, group_sizes = arrays.run_starts_and_lengths(
        arrays.run_start_mask(shard["minimiser"].to_numpy())
    )
    texts = shard["text"].to_numpy()
    is_duplicate = shard["count"].to_numpy() > 1
    order = np.lexsort(
        (
            -arrays.to_utf8_bytes(shard["text"]).lengths,
            ~is_duplicate,
            arrays.lengths_to_parent_indices(group_sizes),
        )
    )
    representatives = np.repeat(order[group_starts], group_sizes)
    is_substring = is_duplicate[representatives] & (
        representatives != np.arange(len(representatives))
    )
    pairs = zip(texts[is_substring], texts[representatives[is_substring]])
    is_substring[is_substring] = [
        text in representative for text, representative in pairs
    ]
    has_candidate = np.logical_or.reduceat(~is_duplicate & ~is_substring, group_starts)
    return shard.filter(np.repeat(has_candidate, group_sizes) & ~is_substring)


def _find_unique_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows that occur exactly once in the shard, as document spans.

    Suffixes that start with the same window are adjacent in the suffix array. Suffixes whose
    window would cross into the next segment are invalid and get zero weight.
    """
    segments = arrays.to_utf8_bytes(shard["text"])
    suffixes = suffix_array(segments.values)
    group_starts, group_sizes = arrays.run_starts_and_lengths(
        permuted_lcp_array(segments.values, suffixes)[suffixes] < window
    )
    capped_counts = np.minimum(shard["count"].to_numpy(), 2).astype(np.int32)
    weights = (
        np.repeat(capped_counts, segments.lengths)
        * _window_start_mask(segments, window)
    )[suffixes]
    is_unique = np.zeros(len(suffixes), bool)
    is_unique[suffixes] = np.repeat(
        np.add.reduceat(weights, group_starts) == 1, group_sizes
    ) & (weights == 1)

    starts, ends = _true_runs(is_unique, segments.offsets)
    row_indices = np.searchsorted(segments.offsets, starts, "right") - 1
    shift = shard["start"].to_numpy()[row_indices] - segments.offsets[row_indices]
    spans = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    return pa.table({key: shard[key].take(row_indices) for key in ROW_KEY} | spans)


def _true_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True values within each text."""
    is_run_start = arrays.run_start_mask(mask)
    is_run_start[offsets[offsets < len(mask)]] = True
    starts, lengths = arrays.run_starts_and_lengths(is_run_start)
    return starts[mask[starts]], (starts + lengths)[mask[starts]]


def _keep_unique_bytes(
    column: pa.Array, unique_runs: pa.Array, window: int
) -> pa.StructArray:
    texts = arrays.to_utf8_bytes(column)
    starts, ends = _true_runs(
        _uncovered_start_mask(texts, unique_runs, window), texts.offsets
    )
    is_removed = arrays.coverage_mask(len(texts.values), starts, ends + window - 1)
    starts, ends = _true_runs(is_removed, texts.offsets)
    span_sizes = RaggedArray(ends - starts, np.searchsorted(starts, texts.offsets))
    kept_bytes = RaggedArray(
        texts.values[~is_removed],
        arrays.lengths_to_offsets(texts.lengths - span_sizes.sums()),
    )
    fields = [
        texts.lengths,
        span_sizes.sums(),
        span_sizes.lengths,
        kept_bytes.to_binary().cast(pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, OUTPUT_FIELDS)
