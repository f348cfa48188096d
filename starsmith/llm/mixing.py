"""Mix corpus sources to target weights by upsampling or downsampling their documents.

Words are counted per source and a word budget is allocated by weight. A source's sampling rate is
its target divided by its size. Each document gets floor(rate) copies, plus one more if a hash of
its id falls below the fractional part of the rate. Texts are shuffled only if there are too many
sources to broadcast.

A null source is treated as its own source, and null text has no words. Rows with the same id get
the same sampling hash; rows with a null id are hashed by text. An empty corpus gives an empty mix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsmith.llm.documents import WORD_PATTERN, unused_column_name, text_or_empty
from starsmith.operators.joins import Lookup, enrich
from starsmith.operators.ordering import with_row_numbers
from starsmith.storage.scratch import materialize

PLAN_COLUMNS = ("source_size", "target", "rate")


def word_count() -> Column:
    """Return the number of words in the text."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum `size` per `source` as `source_size`."""
    return materialize(docs.groupBy("source").agg(F.sum(size).alias("source_size")))


def assign_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    ranked = with_row_numbers(sources, [asc_nulls_last("source")], "rank", first=0)
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("rank")


def plan_mix(sources: DataFrame, budget: float, max_rate: float) -> DataFrame:
    """Add `target` and `rate` to sources that have `source_size` and `weight` columns.

    A total of `budget` times the corpus size is allocated by weight. Each target is capped at
    `max_rate` times its source size, and the excess is redistributed to other sources by weight.
    """
    size = col("source_size")
    weight = coalesce("weight", lit(0.0))
    max_target = size * float(max_rate)
    target = least(
        max_target,
        weight * _solve_words_per_weight(sources, budget, max_target, weight),
    )
    rate = when(size > 0, least(target / size, lit(float(max_rate)))).otherwise(0.0)
    return sources.withColumns({"target": target, "rate": rate})


def with_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add the source's `source_size`, `target` and `rate`, and the document's number of `copies`.

    Documents whose source is missing from the plan get zero copies.
    """
    temp_col = unused_column_name(docs, "planned")
    new_columns = {column: col(temp_col)[column] for column in PLAN_COLUMNS}
    new_columns["copies"] = _sample_copy_count(new_columns["rate"], seed)
    return _with_plan(docs, plan, temp_col).withColumns(new_columns).drop(temp_col)


def mix_corpus(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Resample the corpus according to `plan`, with one row per copy and a 0-based `copy` index."""
    temp_col = unused_column_name(docs, "planned")
    num_copies = _sample_copy_count(col(temp_col)["rate"], seed)
    copy_indices = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    return (
        _with_plan(docs, plan, temp_col)
        .withColumn("copy", explode(copy_indices))
        .drop(temp_col)
    )


def _with_plan(docs: DataFrame, plan: DataFrame, output_col: str) -> DataFrame:
    """Join each source's plan row as a struct. The join key is JSON-encoded to be null-safe."""
    join_key = to_json(array("source"))
    keyed_docs = docs.select(join_key.alias("origin"), struct("*").alias("document"))
    plan_lookup = Lookup(
        plan, col("origin"), join_key, [struct(*PLAN_COLUMNS).alias(output_col)]
    )
    return enrich(keyed_docs, plan_lookup).select("document.*", output_col)


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_target: Column, weight: Column
) -> float:
    """Solve for the words per unit of weight that exhaust the budget, using water-filling.

    The value increases as sources reach their caps.
    """
    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_capped = max_target <= weight * words_per_weight
        total_size, capped_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_target).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (budget * total_size - capped_words) / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def _sample_copy_count(rate: Column, seed: int) -> Column:
    """Return floor(`rate`), plus one with probability equal to the rate's fractional part."""
    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    uniform_hash = shiftrightunsigned(xxhash64(sampling_key, lit(seed)), 11) / float(
        1 << 53
    )
    return coalesce(
        floor(rate) + (uniform_hash < rate - floor(rate)).cast("long"), lit(0)
    )
