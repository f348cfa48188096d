"""Array helpers with which a task works on many texts at once instead of one by one."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed about this many bytes at a time, which keeps the temporaries in cache.
SLICE_BYTES = 1 << 19
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class RaggedArray(NamedTuple):
    """Lists of different lengths, end to end. List i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return lengths_to_parent_indices(self.lengths)

    def sums(self) -> np.ndarray:
        """The sum of each list; 0 for an empty one."""
        filled = self.lengths > 0
        totals = np.zeros((len(filled), *self.values.shape[1:]), self.values.dtype)
        totals[filled] = np.add.reduceat(self.values, self.offsets[:-1][filled])
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Lists of bytes as binary strings, without a copy."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


class WordSpans(NamedTuple):
    """Where the words of some texts start and end, and in `offsets` which belong to which text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of lists with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists with these lengths, the number of the list that each value is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """`lengths[i]` numbers from `starts[i]` on, for every i."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a row differs from the one before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts_and_lengths(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position and the length of each run, given where a new one begins."""
    firsts = np.flatnonzero(breaks)
    return firsts, np.diff(firsts, append=len(breaks))


def positions_in_runs(breaks: np.ndarray) -> np.ndarray:
    """How many positions each one is past the beginning of its run."""
    return concat_ranges(0, run_starts_and_lengths(breaks)[1])


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` positions lie in any of the intervals."""
    order = np.argsort(starts)
    reach = np.maximum.accumulate(ends[order])
    new_from = np.maximum(starts[order], np.concatenate(([0], reach))[:-1])
    edges = np.concatenate(([0], np.column_stack((new_from, reach)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive groups that exceed the size `limit` by less than one item."""
    firsts, counts = run_starts_and_lengths(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return (
        slice(first, first + count)
        for first, count in zip(firsts.tolist(), counts.tolist())
    )


def text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES, overhead: int = 1
) -> Iterator[slice]:
    """`slices` of texts by their length, to which each adds an `overhead`. None is cut."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + overhead, limit
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column `text` holds about `limit` bytes at most."""
    for batch in batches:
        yield from (batch[rows] for rows in text_slices(batch["text"], limit))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, limit: int
) -> Iterator[pa.Table]:
    """Rows sorted by `key`, in tables of about `limit` bytes of `text` that divide no key."""
    pending = []
    for batch in split_batches(batches, limit):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group]]).combine_chunks()
            pending = []
        pending.append(batch[last_group:])
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column of a batch or of a table as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The bytes of texts or binary strings that hold no null."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def flatten_intervals(
    lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's list of (start, end), moved by the text's offset. A null list is empty."""
    lists = to_contiguous_array(lists)
    base = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
    flat = lists.flatten()
    return base + flat.field("start").to_numpy(), base + flat.field("end").to_numpy()


def is_space(values: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or one of tab to carriage return."""
    return (values == 32) | (values - np.uint8(9) < 5)


def find_words(texts: RaggedArray) -> WordSpans:
    """The longest runs of bytes within a text that are not white space."""
    solid = ~is_space(texts.values)
    joined = np.zeros(len(solid) + 1, bool)
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[texts.offsets] = False
    starts = np.flatnonzero(solid & ~joined[:-1])
    ends = np.flatnonzero(solid & ~joined[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.offsets))


def normalize_whitespace(texts: pa.Array) -> RaggedArray:
    """Each text's words with one space between them."""
    trimmed = to_utf8_bytes(pc.ascii_trim_whitespace(texts))
    space = is_space(trimmed.values)
    values = np.where(space, np.uint8(32), trimmed.values)
    spare = np.flatnonzero(space[1:] & space[:-1])
    return RaggedArray(
        np.delete(values, spare),
        trimmed.offsets - np.searchsorted(spare, trimmed.offsets),
    )


def unaligned_view(values: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """A view whose item i is the bytes from position i on as one `dtype`; zeros past the end."""
    padded = np.concatenate((values, np.zeros(np.dtype(dtype).itemsize, np.uint8)))
    return np.ndarray(len(values) + 1, dtype, padded, strides=(1,))


def take_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as a binary string. Spans may overlap."""
    width = 64
    lanes = (ends - starts + width - 1) // width
    padded = unaligned_view(values, f"V{width}")[
        concat_ranges(starts, lanes, width)
    ].view(np.uint8)
    edges = np.repeat(lengths_to_offsets(lanes) * width, 2)[:-1]
    edges[1::2] += ends - starts
    return RaggedArray(padded, edges).to_binary().take(np.arange(0, 2 * len(starts), 2))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = (numbers ^ (numbers >> 30)) * MIXERS[0]
    mixed ^= mixed >> 27
    mixed *= MIXERS[1]
    mixed ^= mixed >> 31
    return mixed


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, none of which is empty."""
    lengths = ends - starts
    eight_bytes = unaligned_view(values)
    low_bytes = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
    hashes = mix64(eight_bytes[starts] & low_bytes[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

    long = np.flatnonzero(lengths > 8)
    lanes = (lengths[long] - 1) >> 3
    at = concat_ranges(starts[long] + 8, lanes, 8)
    left = np.repeat(ends[long], lanes) - at
    later = mix64(
        (eight_bytes[at] & low_bytes[np.minimum(left, 8)])
        + left.view(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long] += RaggedArray(later, lengths_to_offsets(lanes)).sums()
    return hashes


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive symbols, by doubling the width."""
    symbols = symbols.astype(np.uint64, copy=False)
    if len(symbols) < width:
        return symbols[:0]
    hashes, reached = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-reached] * np.uint64(pow(int(GOLDEN_RATIO_64), reached, 2**64))
            + hashes[reached:]
        )
        reached *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + symbols[reached:]
            reached += 1
    return mix64(hashes)
