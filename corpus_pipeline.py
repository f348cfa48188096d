"""Build a training mix from a raw corpus in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written as Parquet to the cluster's shared checkpoint directory and read back, so losing an
executor only recomputes part of one stage. Every stage preserves its input columns, and the last
adds one. All columns are nullable, duplicate rows are allowed, and empty input yields empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starsmith.llm.decontamination import decontaminate
from starsmith.llm.documents import read_benchmark, read_documents
from starsmith.llm.jobs import standard_mix_plan
from starsmith.llm.language import (
    filter_identified_languages,
    train_language_classifier,
)
from starsmith.llm.mixing import mix_corpus
from starsmith.llm.near_duplicates import drop_near_duplicates
from starsmith.llm.pii import redact_pii
from starsmith.storage.scratch import materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_identified_languages(docs, train_language_classifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_benchmark(spark, data_dir))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder labels and recompute `n_chars`. No rows are dropped."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, numbering repeated documents in `copy`."""
    return mix_corpus(docs, standard_mix_plan(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("pii", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in data directory `sf_dir` and return the training mix."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
