"""Build a shard's suffix array and permuted longest common prefix (PLCP) array.

Sorting uses SA-IS (Nong, Zhang and Chan, 2009); the PLCP array follows Kärkkäinen, Manzini and
Puglisi (2009). Textbook induced sorting processes one suffix at a time. This implementation induces
from a contiguous block of filled slots at once, which gives the same order and can be vectorised.
"""

import numpy as np

from starsmith.llm.arrays import (
    run_start_mask,
    unaligned_view,
    lengths_to_offsets,
    concat_ranges,
)

EMPTY_SLOT = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of `data` in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous one in `suffixes`.

    If both suffixes are preceded by the same byte, the length is one less than at the previous
    position. Only the remaining (irreducible) values are computed directly, eight bytes at a time.
    """
    size = len(data)
    positions = np.arange(len(data), dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    preceding_bytes = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    irreducible = np.flatnonzero(
        preceding_bytes[:size] != preceding_bytes[predecessors]
    )

    uint64_view = unaligned_view(data)
    match_ends = np.zeros(size, np.int32)
    pos = irreducible
    prev_pos = predecessors[irreducible].astype(np.int64)
    while len(irreducible):
        diff_bits = uint64_view[pos] ^ uint64_view[prev_pos]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[irreducible] = pos + step
        active = np.flatnonzero(step == 8)
        irreducible = irreducible[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of `text`, which must be positive symbols followed by a 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    lms_by_symbol = np.sort(
        text[lms_positions].astype(np.int64) << 32 | lms_positions
    ).astype(np.int32)
    partially_sorted = buckets.induce(lms_by_symbol)
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    reduced_text = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if reduced_text.max() + 1 < len(reduced_text):
        sorted_lms = lms_positions[_sort_suffixes(reduced_text)]
    return buckets.induce(sorted_lms)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols has one type."""
    run_starts = np.flatnonzero(run_start_mask(text))
    symbols = text[run_starts]
    is_s_type_run = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(text)))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the dense rank of each leftmost S-type (LMS) substring."""
    lms_index_by_position = np.empty(len(text), np.int32)
    lms_index_by_position[lms_positions] = np.arange(len(lms_positions), dtype=np.int32)
    lms_indices = lms_index_by_position[sorted_lms]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[lms_indices]

    is_new_rank = run_start_mask(lengths, text[sorted_lms])
    ties = np.flatnonzero(~is_new_rank)
    tail_lengths = lengths[ties] - 1
    pos = concat_ranges(sorted_lms[ties] + 1, tail_lengths)
    prev_pos = pos + np.repeat(sorted_lms[ties - 1] - sorted_lms[ties], tail_lengths)
    mismatches = np.flatnonzero(text[pos] != text[prev_pos])
    is_new_rank[
        ties[np.searchsorted(lengths_to_offsets(tail_lengths), mismatches, "right") - 1]
    ] = True

    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = np.cumsum(is_new_rank) - 1
    return ranks


class _Buckets:
    """Suffix array slots bucketed by first symbol. In each bucket, L-type precedes S-type."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * int(text.max()) + 2)
        self._text = text
        self._bounds = lengths_to_offsets(sizes)[::2]
        self._smaller_slots = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The symbol before each suffix if that position is L-type or S-type respectively, else 0.
        self._larger_before = np.append(np.int32(0), text[:-1] * ~is_s_type[:-1])
        self._smaller_before = np.append(np.int32(0), text[:-1] * is_s_type[:-1])

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the sorted LMS suffixes.

        During the first scan, unused S-type slots hold suffix 0, which induces nothing.
        """
        suffixes = self._smaller_slots.astype(np.int32) + EMPTY_SLOT
        symbols = self._text[sorted_lms]
        cumulative_counts = np.cumsum(np.bincount(symbols))
        suffixes[
            self._bounds[symbols + 1]
            - cumulative_counts[symbols]
            + np.arange(len(sorted_lms))
        ] = sorted_lms
        _scan(suffixes, self._bounds[:-1].copy(), self._larger_before)

        suffixes[1:][self._smaller_slots[1:]] = EMPTY_SLOT
        _scan(suffixes[::-1], len(suffixes) - self._bounds[1:], self._smaller_before)
        return suffixes


def _scan(
    suffixes: np.ndarray, bucket_heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Run one in-place induction pass, inserting each suffix's predecessor at its bucket's head."""
    max_block_size = 1 << 16
    indices = np.arange(max_block_size + 1)
    cursor, block_size = 0, 64
    while cursor < len(suffixes):
        block = suffixes[cursor : cursor + block_size]
        min_index = block.argmin()
        if block[min_index] == EMPTY_SLOT:
            block = block[:min_index]
        cursor = cursor + len(block)
        block_size = min(2 * len(block) + 64, max_block_size)

        symbols = preceding_symbols.take(block)
        (inducing_indices,) = (symbols != 0).nonzero()
        if not len(inducing_indices):
            continue
        keys = symbols[inducing_indices].astype(np.int64) << 32 | inducing_indices
        keys.sort()
        symbols = keys >> 32
        (boundaries,) = np.concatenate(
            ([True], symbols[1:] != symbols[:-1], [True])
        ).nonzero()
        buckets = symbols[boundaries[:-1]]
        counts = boundaries[1:] - boundaries[:-1]
        slots = (bucket_heads[buckets] - boundaries[:-1]).repeat(counts) + indices[
            : len(keys)
        ]
        suffixes[slots] = block[keys & 0xFFFFFFFF] - 1
        bucket_heads[buckets] += counts
