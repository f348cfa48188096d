"""Detect and remove benchmark-contaminated documents using phrase search on a positional index.

A benchmark has `item_id` and `text` columns. Each sequence of `window` consecutive words in an item
is a phrase; a shorter item is a single phrase. Text is tokenized with `phrase_index.extract_terms`.

Null text is treated as empty in both the corpus and the benchmark. Duplicate item ids are reported
once, and items with a null id count as contamination but are not listed. Duplicate documents get
identical results. If the benchmark is empty, no document is contaminated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from starsmith.llm.documents import ROW_KEY, attach, unused_column_name, text_or_empty
from starsmith.llm.phrase_index import build_index, extract_terms
from starsmith.storage.scratch import materialize_with_cleanup


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Add the `n_words`, `n_hit`, `items`, `contaminated` and `n_near` columns.

    `n_hit` counts the words covered by exact phrase matches, and `items` lists the ids of the
    matched items, sorted as strings. `n_near` counts the words covered by matches with up to
    `slop` intervening words, which helps detect lightly edited quotations.
    """

    def compute_match_stats() -> DataFrame:
        index = build_index(docs)
        span = struct("start", "end")
        is_exact = col("exact")
        labels = collect_set(when(is_exact, col("label")))
        matches = index.search(benchmark_phrases(benchmark, window), slop)
        return (
            matches.unionByName(index.lengths(), allowMissingColumns=True)
            .groupBy(*ROW_KEY)
            .agg(
                F.max("n_words").alias("n_words"),
                _count_covered_words(collect_set(when(is_exact, span))).alias("n_hit"),
                _count_covered_words(
                    collect_set(when(is_exact.isNotNull(), span))
                ).alias("n_near"),
                array_distinct(flatten(labels)).alias("items"),
            )
        )

    temp_col = unused_column_name(docs, "found")
    stats = col(temp_col)
    new_columns = {
        metric: coalesce(stats[metric], lit(0)).cast("long")
        for metric in ("n_words", "n_hit", "n_near")
    }
    new_columns["items"] = sort_array(
        coalesce(stats["items"], array().cast("array<string>"))
    )
    new_columns["contaminated"] = new_columns["n_hit"] > 0
    stats_df = materialize_with_cleanup(docs.sparkSession, compute_match_stats)
    return attach(docs, stats_df, temp_col).withColumns(new_columns).drop(temp_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match a benchmark phrase, allowing up to `slop` intervening words."""

    def find_contaminated_keys() -> DataFrame:
        matches = build_index(docs).search(benchmark_phrases(benchmark, window), slop)
        return matches.groupBy(*ROW_KEY).count()

    temp_col = unused_column_name(docs, "found")
    contaminated_keys = materialize_with_cleanup(
        docs.sparkSession, find_contaminated_keys
    )
    return (
        attach(docs, contaminated_keys, temp_col)
        .where(col(temp_col).isNull())
        .drop(temp_col)
    )


def benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct phrase as `terms`, with the ids of items containing it as `label`."""
    items = benchmark.select(
        col("item_id").cast("string"), extract_terms(text_or_empty()).alias("words")
    )
    start_positions = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = items.where(size("words") > 0).withColumn(
        "first", explode(start_positions)
    )
    return windows.groupBy(F.slice("words", col("first"), window).alias("terms")).agg(
        sort_array(collect_set("item_id")).alias("label")
    )


def _count_covered_words(spans: Column) -> Column:
    """Return the total length of the union of (start, end) intervals."""

    def make_accumulator(total: Column, max_end: Column) -> Column:
        return struct(total.alias("total"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_accumulator(
            acc["total"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(sort_array(spans), make_accumulator(lit(0), lit(0)), merge_span)[
        "total"
    ]
