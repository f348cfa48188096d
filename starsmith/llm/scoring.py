"""Score texts with language models that are too large for a single machine.

A model converts a text into events, each a 64-bit key, and a text's score is the sum of its events'
log probabilities. The corpus is partitioned into blocks. Each block looks up only its distinct
events in the model's table, then scores its texts from the results. Texts are therefore shuffled
once, nothing is broadcast, and even the most frequent event is looked up only once per block.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from starsmith.frames import union_all
from starsmith.llm.arrays import RaggedArray, to_contiguous_array, text_slices
from starsmith.llm.documents import corpus_bytes, text_or_empty
from starsmith.operators.skew import repartition_evenly, partition_salt

EventExtractor = Callable[[pa.Array], RaggedArray]
SLICE_BYTES = 2 << 20
SCORE_TYPE = pa.struct(
    [("n_events", pa.int64()), ("n_known", pa.int64()), ("log10", pa.float64())]
)


class LanguageModel(Protocol):
    """The model interface required by `score_texts`. `events` runs on the executors."""

    events: EventExtractor

    def answer(self, requests: DataFrame) -> DataFrame:
        """Look up each row's `key` and add its `log10` probability and a `known` flag."""


def count_events(docs: DataFrame, extract_events: EventExtractor) -> DataFrame:
    """Return each event's `key` and corpus-wide `count`, pre-aggregating within each batch."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch_events(batch["text"], extract_events).to_batches()

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def score_texts(
    docs: DataFrame, models: Mapping[str, LanguageModel], block_bytes: int = 32 << 20
) -> DataFrame:
    """Return one row per document, with its `doc_id` and a score struct named after each model.

    The struct has `n_events`, `n_known` (events seen in training) and `log10`, the log probability
    of the whole text. Null text is scored as empty. Duplicate rows and null ids are scored normally.
    """
    total_bytes = corpus_bytes(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        1,
        math.ceil(total_bytes / block_bytes),
        min(parallelism, math.ceil(total_bytes / SLICE_BYTES)),
    )
    block_id = pmod(
        xxhash64("doc_id", "text", partition_salt(n_blocks)), lit(n_blocks)
    ).cast("int")
    texts = docs.select(
        block_id.alias("block"),
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    blocks = repartition_evenly(texts, "block", n_blocks).groupBy("block")
    extractors_by_name = {name: model.events for name, model in models.items()}

    def look_up_probabilities(model_index: int, model: LanguageModel) -> DataFrame:
        extract_events = model.events

        def extract_distinct_keys(rows: pa.Table) -> pa.Table:
            keys = _count_batch_events(rows["text"], extract_events)["key"]
            return pa.table(
                {"block": pa.repeat(rows["block"][0], len(keys)), "key": keys}
            )

        probabilities = model.answer(
            blocks.applyInArrow(extract_distinct_keys, "block int, key long")
        )
        return probabilities.select(
            "block", lit(model_index).alias("model"), "key", "log10", "known"
        )

    def score_block(rows: pa.Table, probabilities: pa.Table) -> pa.Table:
        scores = {
            name: _aggregate_scores(
                rows["text"],
                extract_events,
                probabilities.filter(pc.equal(probabilities["model"], model_index)),
            )
            for model_index, (name, extract_events) in enumerate(
                extractors_by_name.items()
            )
        }
        return pa.table({"doc_id": rows["doc_id"], **scores})

    probabilities = union_all(
        look_up_probabilities(model_index, model)
        for model_index, model in enumerate(models.values())
    )
    score_columns = [
        f"`{name}` struct<n_events: long, n_known: long, log10: double>"
        for name in models
    ]
    return blocks.cogroup(
        repartition_evenly(probabilities, "block", n_blocks).groupBy("block")
    ).applyInArrow(score_block, ", ".join(["doc_id long", *score_columns]))


def _iter_event_slices(
    texts: pa.Array | pa.ChunkedArray, extract_events: EventExtractor
) -> Iterator[RaggedArray]:
    return (
        extract_events(to_contiguous_array(texts[rows]))
        for rows in text_slices(texts, SLICE_BYTES)
    )


def _count_batch_events(
    texts: pa.Array | pa.ChunkedArray, extract_events: EventExtractor
) -> pa.Table:
    partial_counts = pa.concat_arrays(
        [
            pc.value_counts(keys.values)
            for keys in _iter_event_slices(texts, extract_events)
        ]
    )
    encoded_keys = partial_counts.field("values").dictionary_encode()
    counts = np.bincount(
        encoded_keys.indices.to_numpy(), partial_counts.field("counts").to_numpy()
    )
    return pa.table({"key": encoded_keys.dictionary, "count": counts.astype(np.int64)})


def _aggregate_scores(
    texts: pa.ChunkedArray, extract_events: EventExtractor, probabilities: pa.Table
) -> pa.StructArray:
    lookup_keys = to_contiguous_array(probabilities["key"])
    log10 = probabilities["log10"].to_numpy()
    is_known = probabilities["known"].to_numpy()
    chunks = []
    for keys in _iter_event_slices(texts, extract_events):
        indices = pc.index_in(keys.values, lookup_keys).to_numpy()
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(~is_known.take(indices)), keys.offsets)
        )
        sums = [
            keys.lengths,
            keys.lengths - n_unknown,
            RaggedArray(log10.take(indices), keys.offsets).sums(),
        ]
        chunks.append(pa.StructArray.from_arrays(sums, fields=list(SCORE_TYPE)))
    return pa.concat_arrays(chunks)
