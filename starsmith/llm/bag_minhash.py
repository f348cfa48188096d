"""BagMinHash signatures (Ertl, 2018) for texts represented as bags (multisets) of word shingles.

A shingle's weight is its frequency in the text. The weight axis is split into a hierarchy of
ranges that double in width: (0, 1], (1, 2], (2, 4] and so on. Each shingle has one Poisson process
per range, seeded independently of the text, with a rate equal to the range's width. Each point is
assigned an integer weight in its range and one signature component, and is accepted if the
shingle's weight in the text is at least that large. Every component keeps its earliest point, so
the probability that two texts match on it is exactly their weighted Jaccard similarity. A weight
of w needs about log w processes, and sampling stops once all components are filled.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsmith.llm import arrays
from starsmith.llm.arrays import GOLDEN_RATIO_64, RaggedArray

LOW_32_MASK = np.uint64(0xFFFFFFFF)
EMPTY_SLOT = np.uint64(2**64 - 1)


def shingle_bags(texts: pa.Array, size: int) -> RaggedArray:
    """Return the sorted hashes of each text's `size`-word shingles, after ASCII lowercasing.

    A text with fewer words, including an empty text, yields a single shingle of all its words.
    """
    data = arrays.to_utf8_bytes(pc.ascii_lower(texts))
    words = arrays.find_words(data)
    word_counts = np.diff(words.offsets)
    padded_offsets = arrays.lengths_to_offsets(np.maximum(word_counts, size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = arrays.span_hashes(
        data.values, words.starts, words.ends
    )

    lengths = np.diff(padded_offsets) - size + 1
    hashes = arrays.window_hashes(padded, size)[
        arrays.concat_ranges(padded_offsets[:-1], lengths)
    ]
    bags = RaggedArray(hashes, arrays.lengths_to_offsets(lengths))
    for bag in np.split(bags.values, bags.offsets[1:-1]):
        bag.sort()
    return bags


def bags_to_sets(bags: RaggedArray) -> RaggedArray:
    """Give each shingle occurrence a distinct hash so that set overlap equals multiset overlap."""
    occurrence_idx = arrays.positions_in_runs(
        arrays.run_start_mask(bags.owners(), bags.values)
    )
    return RaggedArray(
        bags.values + occurrence_idx.view(np.uint64) * GOLDEN_RATIO_64, bags.offsets
    )


def minhash_signatures(bags: RaggedArray, n_components: int) -> np.ndarray:
    """Compute a signature of `n_components` values per bag. Bags must be sorted and non-empty."""
    min_points = np.full((len(bags.lengths), n_components), EMPTY_SLOT)
    # This limit fills all components for about 95% of texts; the rest retry with a doubled limit.
    time_limits = n_components * (math.log(n_components) + 3) / bags.lengths
    processes = _build_poisson_processes(bags)
    while len(processes.owners):
        _advance_processes(processes, time_limits, min_points)
        processes = processes.where(
            (min_points == EMPTY_SLOT).any(axis=1)[processes.owners]
        )
        time_limits = 2 * time_limits
    return min_points & LOW_32_MASK


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each band to a 64-bit key."""
    n_signatures, n_components = signatures.shape
    hashes = arrays.mix64(
        signatures + np.arange(n_components, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return hashes.reshape(n_signatures, n_bands, -1).sum(axis=2).view(np.int64)


class _Processes(NamedTuple):
    """The bag index, seed, rate and point acceptance probability of each Poisson process."""

    owners: np.ndarray
    seeds: np.ndarray
    rates: np.ndarray
    reached: np.ndarray

    def where(self, selector: np.ndarray) -> "_Processes":
        return _Processes(*(column[selector] for column in self))


def _build_poisson_processes(bags: RaggedArray) -> _Processes:
    bag_idx = bags.owners()
    run_starts, weights = arrays.run_starts_and_lengths(
        arrays.run_start_mask(bag_idx, bags.values)
    )
    n_levels = np.frexp(weights - 1)[1] + 1
    shingle_idx = arrays.lengths_to_parent_indices(n_levels)
    levels = arrays.concat_ranges(0, n_levels)
    lower_bounds = (1 << levels) >> 1
    widths = np.maximum(lower_bounds, 1).astype(float)
    seeds = arrays.mix64(bags.values[run_starts[shingle_idx]] + levels.view(np.uint64))
    return _Processes(
        bag_idx[run_starts[shingle_idx]],
        seeds,
        widths,
        (weights[shingle_idx] - lower_bounds) / widths,
    )


def _advance_processes(
    processes: _Processes, time_limits: np.ndarray, min_points: np.ndarray
) -> None:
    """Sample points up to each bag's time limit, updating `min_points` in place.

    Each point packs its arrival time into the high 32 bits and an identifier into the low 32 bits.
    """
    n_components = min_points.shape[1]
    last_times = np.zeros(len(processes.owners))
    n_drawn = 0
    while len(last_times):
        batch_size = 1 + n_drawn // 2
        counters = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[
            :, None
        ]
        draws = arrays.mix64(processes.seeds + counters * GOLDEN_RATIO_64)
        times = np.log(((draws >> 11).view(np.int64) + 0.5) / 2**53) / -processes.rates
        times[0] += last_times
        np.cumsum(times, axis=0, out=times)
        within_limit = times <= time_limits[processes.owners]

        point_idx = np.flatnonzero(within_limit)
        process_idx = point_idx % len(last_times)
        random_bits = arrays.mix64(draws.take(point_idx))
        accepted = (random_bits & LOW_32_MASK) < processes.reached[process_idx] * 2**32
        slots = processes.owners[process_idx] * n_components + (
            (random_bits >> 32) * n_components >> 32
        ).view(np.int64)
        packed_points = (
            times.take(point_idx).view(np.uint64) & ~LOW_32_MASK
            | draws.take(point_idx) & LOW_32_MASK
        )
        np.minimum.at(
            min_points.reshape(-1), slots, np.where(accepted, packed_points, EMPTY_SLOT)
        )

        active = np.flatnonzero(within_limit[-1])
        processes = processes.where(active)
        last_times = times[-1, active]
        n_drawn = n_drawn + batch_size
