"""Minimisers: keys shared by identical windows, and usually by adjacent windows too.

A window's minimiser is the smallest hash among the shorter seeds it contains. A frequent seed would
cause key skew by mapping many different windows to one key, so frequent seeds are ranked last, as
in Chikhi et al., "On the representation of de Bruijn graphs" (2014). Frequencies are estimated from
a sample. The ranking only affects how windows are partitioned and never changes the results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starsmith.llm.arrays import split_batches

SAMPLE_SHARE = 0.005
MAX_SAMPLE_BYTES = 1 << 30
MIN_SAMPLED_COUNT = 4
MAX_FREQUENT_SEEDS = 1 << 18
# Number of low hash bits that index the frequent-seed table. Collisions cause a few false positives.
MARK_BITS = 22
FREQUENT_SEED_BIT = np.uint64(1 << 63)


def find_frequent_seeds(
    texts: DataFrame, total_bytes: int, extract_seeds: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Return up to `MAX_FREQUENT_SEEDS` of the most frequent seed hashes in a sample of `text`."""

    def count_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            seeds, counts = np.unique(extract_seeds(batch["text"]), return_counts=True)
            yield pa.record_batch({"seed": seeds.view(np.int64), "count": counts})

    fraction = min(SAMPLE_SHARE, MAX_SAMPLE_BYTES / max(total_bytes, 1))
    counts = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_seeds, "seed long, count long")
    )
    totals = counts.groupBy("seed").agg(F.sum("count").alias("count"))
    frequent_seeds = totals.where(col("count") >= MIN_SAMPLED_COUNT).orderBy(
        desc("count"), "seed"
    )
    return frequent_seeds.limit(MAX_FREQUENT_SEEDS).toArrow()["seed"].to_numpy()


class SeedOrder:
    """Seed ordering for minimiser selection: by hash, with frequent seeds last."""

    def __init__(self, frequent_seeds: np.ndarray):
        self._marked = np.zeros(1 << MARK_BITS, bool)
        self._marked[frequent_seeds & ((1 << MARK_BITS) - 1)] = True

    def ranks(self, seeds: np.ndarray) -> np.ndarray:
        """Return each seed's rank, with `FREQUENT_SEED_BIT` set for frequent seeds."""
        ranks = seeds >> np.uint64(1)
        ranks[
            self._marked.take(seeds.view(np.int64) & ((1 << MARK_BITS) - 1))
        ] |= FREQUENT_SEED_BIT
        return ranks


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
