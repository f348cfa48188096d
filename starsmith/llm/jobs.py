"""Job entry points that each run one operator with standard settings on the corpus in `data_dir`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from starsmith.llm import mixing
from starsmith.llm.context_tree import bits_per_byte, train_context_tree
from starsmith.llm.decontamination import measure_contamination
from starsmith.llm.documents import is_held_out, read_benchmark, read_documents
from starsmith.llm.language import identify_language, train_language_classifier
from starsmith.llm.near_duplicates import assign_duplicate_clusters
from starsmith.llm.pii import RECOGNIZERS, find_pii
from starsmith.llm.repeated_bytes import remove_repeated_bytes
from starsmith.llm.repeated_words import remove_repeated_words
from starsmith.llm.scoring import score_texts
from starsmith.llm.token_counts import count_tokens
from starsmith.llm.unigrams import train_unigrams
from starsmith.llm.vocabulary import read_pieces

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPETITION = 2
# Lower bound on the byte length of any passage longer than 50 words.
REPORTED_REPEAT_BYTES = 100
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def standard_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and a 2x upsampling cap."""
    sources = mixing.assign_cyclic_weights(
        mixing.source_sizes(docs, mixing.word_count()), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(sources, MIX_BUDGET, MAX_REPETITION)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many copies and words each document contributes to the training mix."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    copy_counts = mixing.with_copy_counts(
        docs.withColumn("size", mixing.word_count()), standard_mix_plan(docs)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context tree and unigram models trained with a 20% holdout."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(folds=5)
    train_docs = docs.where(~held_out)
    models = {
        "words": train_unigrams(train_docs),
        "bytes": train_context_tree(train_docs),
    }
    return score_texts(docs, models).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.n_events").alias("n_tokens"),
        col("words.n_known").alias("n_known"),
        lit(models["words"].total).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("bytes.log10").alias("score"),
        bits_per_byte(col("bytes")).alias("bits_per_byte"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and report per-document statistics.

    `n_repeated` counts bytes in repeats of at least 100 bytes, including repeats that are retained.
    """
    docs = read_documents(spark, data_dir)
    deduplicated = remove_repeated_bytes(docs, report_window=REPORTED_REPEAT_BYTES)
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", digest, "n_repeated"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    contamination = measure_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clustered = assign_duplicate_clusters(read_documents(spark, data_dir))
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return clustered.select("doc_id", "class_id", is_duplicate.alias("is_duplicate"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in earlier documents and report per-document statistics."""
    deduplicated = remove_repeated_words(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocab_path: str | None = None
) -> DataFrame:
    """Count subword tokens per document. The vocabulary is read from `TOKENIZER_DIR` by default."""
    vocab = read_pieces(
        vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    counts = count_tokens(read_documents(spark, data_dir), vocab)
    return counts.select("doc_id", "n_tokens", "n_words", "n_unknown")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained with a one-third holdout."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out(folds=3))
    model = train_language_classifier(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the four base PII types."""
    base_kinds = {
        rank: recognizer.kind
        for rank, recognizer in enumerate(RECOGNIZERS)
        if not recognizer.supplement
    }

    def filter_by_rank(*ranks: int) -> Column:
        return F.filter("pii", lambda span: span["rank"].isin(*ranks))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(labels, ",")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_rank(rank)).cast("long").alias(f"n_{kind}")
            for rank, kind in base_kinds.items()
        ],
        sha2(format_spans(filter_by_rank(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        coalesce(array_max("pii.score"), lit(0.0)).alias("top_score"),
    )
