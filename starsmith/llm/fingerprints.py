"""Fingerprints for computing paragraph-level diffs between two versions of a text.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of
paragraph digests. Each digest is inserted into one cell in each of three subtables. Subtracting two
tables cancels any number of shared paragraphs, and the remainder is decoded by peeling (Eppstein et
al., "What's the Difference?", 2011). All operations are column expressions and need no shuffle.

A paragraph is a non-blank line. Paragraphs are compared as multisets: duplicates are counted and
order is ignored. Null text is treated as empty, and two texts with no paragraphs have a similarity
of 1.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    split,
    transform,
    unhex,
    xxhash64,
)

from starsmith.llm import arrays
from starsmith.llm.arrays import GOLDEN_RATIO_64, RaggedArray
from starsmith.llm.documents import WORD_PATTERN

NUM_SUBTABLES = 3
FINGERPRINT_WIDTH = 8
CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
DIFF_SCHEMA = "likeness double, removed array<long>, added array<long>, cells long"


def paragraph_digests(text: Column | str) -> Column:
    """Return the `xxhash64` of each paragraph, in order."""
    lines = split(coalesce(text, lit("")), "\n")
    return transform(
        F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
        lambda line: xxhash64(line),
    )


def fingerprint(text: Column | str) -> Column:
    """Return the text's minimum-size IBLT (24 cells) as a hex string."""

    @arrow_udf("binary")
    def encode_tables(digests: pa.Array) -> pa.Array:
        tables = _build_tables(_make_digests_unique(digests), FINGERPRINT_WIDTH)
        return pa.array([table.tobytes() for table in tables], pa.binary())

    return lower(F.hex(encode_tables(paragraph_digests(text))))


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two stored fingerprints, returning null if the difference is too large to decode.

    The result struct holds the `removed` and `added` digests, the number of `cells` used, and
    `likeness`, the Jaccard similarity of the paragraphs. Duplicates of a paragraph after the first
    occurrence get derived digests. A null fingerprint represents an empty text.
    """

    @arrow_udf(DIFF_SCHEMA)
    def compute_diff(old_bytes: pa.Array, new_bytes: pa.Array) -> pa.Array:
        shape = (-1, NUM_SUBTABLES, FINGERPRINT_WIDTH)
        return _diff_tables(
            *(
                arrays.to_utf8_bytes(side).values.view(CELL_DTYPE).reshape(shape)
                for side in (old_bytes, new_bytes)
            )
        )

    empty_table = lit(bytes(NUM_SUBTABLES * FINGERPRINT_WIDTH * CELL_DTYPE.itemsize))
    return compute_diff(
        coalesce(unhex(old), empty_table), coalesce(unhex(new), empty_table)
    )


def compare_texts(old: Column | str, new: Column | str) -> Column:
    """Diff two texts like `compare_fingerprints`, doubling the table width until decoding succeeds.

    The result is never null.
    """

    @arrow_udf(DIFF_SCHEMA)
    def compute_diff(old_digests: pa.Array, new_digests: pa.Array) -> pa.Array:
        sides = [_make_digests_unique(old_digests), _make_digests_unique(new_digests)]
        pending_rows, width = np.arange(len(old_digests)), FINGERPRINT_WIDTH
        decoded_rows, results = [], []
        while len(pending_rows):
            diffs = _diff_tables(
                *(
                    _build_tables(_take_sets(side, pending_rows), width)
                    for side in sides
                )
            )
            failed = diffs.is_null().to_numpy(zero_copy_only=False)
            decoded_rows.append(pending_rows[~failed])
            results.append(diffs.drop_null())
            pending_rows, width = pending_rows[failed], 2 * width
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(decoded_rows)))

    return compute_diff(paragraph_digests(old), paragraph_digests(new))


class _Entries(NamedTuple):
    """IBLT entries: a table index (`owners`), a digest and a sign (1 to insert, -1 to delete)."""

    owners: np.ndarray
    digests: np.ndarray
    signs: np.ndarray


def _make_digests_unique(digest_lists: pa.ListArray) -> RaggedArray:
    """Salt repeated digests within each text, since an IBLT cannot decode duplicate entries."""
    lengths = digest_lists.value_lengths().to_numpy()
    row_indices = arrays.lengths_to_parent_indices(lengths)
    digests = digest_lists.flatten().to_numpy().view(np.uint64)
    digests = digests[np.lexsort((digests, row_indices))]
    occurrence_indices = arrays.positions_in_runs(
        arrays.run_start_mask(row_indices, digests)
    )
    return RaggedArray(
        digests + occurrence_indices.view(np.uint64) * GOLDEN_RATIO_64,
        arrays.lengths_to_offsets(lengths),
    )


def _take_sets(digest_sets: RaggedArray, rows: np.ndarray) -> RaggedArray:
    lengths = digest_sets.lengths[rows]
    return RaggedArray(
        digest_sets.values[arrays.concat_ranges(digest_sets.offsets[rows], lengths)],
        arrays.lengths_to_offsets(lengths),
    )


def _build_tables(digest_sets: RaggedArray, width: int) -> np.ndarray:
    tables = np.zeros((len(digest_sets.lengths), NUM_SUBTABLES, width), CELL_DTYPE)
    _insert_entries(
        tables,
        _Entries(
            digest_sets.owners(),
            digest_sets.values,
            np.ones(len(digest_sets.values), np.int32),
        ),
    )
    return tables


def _checksums(digests: np.ndarray) -> np.ndarray:
    return arrays.mix64(digests).astype(np.uint32)


def _insert_entries(tables: np.ndarray, entries: _Entries) -> None:
    """Add signed entries to the tables in place.

    The hash is seeded with the width, so digests that collide at one size are unlikely to collide
    at the next.
    """
    table_indices, digests, signs = entries
    cells, width = tables.reshape(-1), tables.shape[2]
    deltas = (
        signs,
        digests * signs.astype(np.uint64),
        _checksums(digests) * signs.astype(np.uint32),
    )
    for subtable in range(NUM_SUBTABLES):
        slots = arrays.mix64(
            digests + np.uint64(width * NUM_SUBTABLES + subtable)
        ) % np.uint64(width)
        cell_indices = (table_indices * NUM_SUBTABLES + subtable) * width + slots.view(
            np.int64
        )
        for field, values in zip(CELL_DTYPE.names, deltas):
            np.add.at(cells[field], cell_indices, values)


def _peel(tables: np.ndarray) -> _Entries:
    """Decode the tables in place by removing digests from pure (single-entry) cells.

    Each removal may expose more pure cells, so this repeats until none remain.
    """
    peeled = []
    while not peeled or any(len(entries.owners) for entries in peeled[-NUM_SUBTABLES:]):
        for subtable in range(NUM_SUBTABLES):
            table_indices, slots = np.nonzero(np.abs(tables["count"][:, subtable]) == 1)
            cells = tables[table_indices, subtable, slots]
            signs = cells["count"]
            digests = cells["digests"] * signs.astype(np.uint64)
            is_pure = _checksums(digests) * signs.astype(np.uint32) == cells["checks"]
            peeled.append(
                _Entries(table_indices[is_pure], digests[is_pure], signs[is_pure])
            )
            _insert_entries(tables, peeled[-1]._replace(signs=-signs[is_pure]))
    return _Entries(*map(np.concatenate, zip(*peeled)))


def _diff_tables(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    """Subtract and decode each pair of tables, returning null where non-empty cells remain."""
    residual = old.copy()
    for field in CELL_DTYPE.names:
        residual[field] -= new[field]
    table_indices, digests, signs = _peel(residual)

    def select_digests(sign: int) -> RaggedArray:
        rows = table_indices[signs == sign]
        values = digests[signs == sign].view(np.int64)
        offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(old)))
        return RaggedArray(values[np.lexsort((values, rows))], offsets)

    removed = select_digests(1)
    added = select_digests(-1)
    old_counts = old["count"][:, 0].sum(axis=1)
    similarity = 1 - (removed.lengths + added.lengths) / np.maximum(
        old_counts + added.lengths, 1
    )
    return pa.StructArray.from_arrays(
        [
            similarity,
            removed.to_lists(),
            added.to_lists(),
            np.full(len(old), NUM_SUBTABLES * old.shape[2]),
        ],
        ["likeness", "removed", "added", "cells"],
        mask=pa.array(residual.view(np.uint32).any(axis=(1, 2))),
    )
