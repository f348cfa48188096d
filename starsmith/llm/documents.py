"""Shared helpers for corpus operators: table readers, row keys and column expressions.

Operators take a DataFrame with an integer `doc_id` and a `text` column. Other columns pass through
unchanged unless an output column of the same name overwrites them. Ids may be null or duplicated,
so rows are identified by a composite key of the id and a hash of the text.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc_id", "text_hash")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus (`doc_id`, `text`, `lang`, `source`, `n_chars`) from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`) from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def is_held_out(folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `folds`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(1)


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to size their units of work."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns. Every operator gives rows with equal keys the same result."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's row key and text, replacing null text with an empty string."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def attach(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left join `results` on the row key as the struct `output_col`, which is null if unmatched.

    Results scale with the corpus, so they are never broadcast. They are much smaller than the texts
    in the same partition, so a shuffle hash join is used to avoid sorting the texts.
    """
    join_key = unused_column_name(docs, "row_key")
    values = F.struct(*[column for column in results.columns if column not in ROW_KEY])
    keyed_results = results.select(
        F.struct(*ROW_KEY).alias(join_key), values.alias(output_col)
    )
    keyed_docs = docs.withColumn(join_key, F.struct(*row_key()))
    return keyed_docs.join(keyed_results.hint("shuffle_hash"), join_key, "left").drop(
        join_key
    )


def with_struct_fields(
    docs: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, evaluating the struct only once."""
    temp_col = unused_column_name(docs, "fields")
    columns = {field: col(temp_col)[field] for field in fields}
    return docs.withColumn(temp_col, struct).withColumns(columns).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` uses it for many elements."""
    return transform(array(value), lambda x: body(x))[0]


def lower_ascii(word: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(word) == length(word)
    translated = translate(word, ascii_uppercase, ascii_lowercase)
    return (
        when(is_ascii, lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )
