"""Table-agnostic helpers for data quality checks and profiling."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from starsmith.functions.text import is_untrimmed, text_length


def filter_any(rows: DataFrame, *conditions: Column) -> DataFrame:
    """Return rows matching at least one condition. A null condition is treated as false."""
    return rows.where(reduce(or_, conditions))


def find_duplicate_keys(
    rows: DataFrame, key: str, include_null: bool = True
) -> DataFrame:
    """Return duplicate keys with `duplicate_count`; report any null key only if `include_null`."""
    counts = rows.groupBy(key).agg(count("*").alias("duplicate_count"))
    is_duplicate = col("duplicate_count") > 1
    is_null = col(key).isNull()
    return counts.where(
        is_duplicate | is_null if include_null else is_duplicate & ~is_null
    )


def distinct_values(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct combinations of `columns`, compared exactly and including nulls."""
    return rows.select(*columns).distinct()


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], value_col: str = "field_value"
) -> DataFrame:
    """Unpivot `columns` into rows of `column_name` and value in a single scan."""
    return rows.unpivot([], list(columns), "column_name", value_col)


def find_untrimmed_fields(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the values in `columns` that have leading or trailing spaces."""
    return unpivot_columns(rows, columns).where(is_untrimmed(col("field_value")))


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def count_null_fields(rows: DataFrame) -> Column:
    """Build an aggregate expression that counts nulls across all columns."""
    return reduce(add, [count_if(isnull(name)) for name in rows.columns])


def count_fields_equal_to(rows: DataFrame, text: str) -> Column:
    """Build an aggregate expression that counts values equal to `text` across string columns."""
    return reduce(
        add, [count_if(col(name) == text) for name in text_columns(rows)], lit(0)
    )


def measure_text(rows: DataFrame, width: int) -> DataFrame:
    """Return each string column's maximum length and count of values longer than `width`."""
    length_stats = [
        struct(
            lit(name).alias("column_name"),
            F.max(text_length(name)).alias("max_length"),
            count_if(text_length(name) > width).alias("over_width_count"),
        )
        for name in text_columns(rows)
    ]
    return aggregate_to_rows(rows, length_stats)


def aggregate_to_rows(rows: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Aggregate in one pass and return a row per struct in `agg_structs`, even for empty input."""
    return rows.agg(array(*agg_structs).alias("records")).select(inline("records"))


def describe_columns(rows: DataFrame) -> DataFrame:
    """Profile each column: row, null and exact distinct counts, plus min and max as strings.

    The table is scanned once. Each field is exploded into a row with all other columns null, so
    values keep their native type and ordering, and duplicates are pre-aggregated before the shuffle.
    """
    columns = rows.columns
    position = col("_position")
    value_counts = (
        rows.withColumn("_position", explode(lit(list(range(len(columns))))))
        .groupBy(
            position,
            *[when(position == i, col(c)).alias(c) for i, c in enumerate(columns)]
        )
        .agg(count("*").alias("_rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_rows"))), lit(0))

    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_rows_where(position == 0).alias("row_count"),
            count_rows_where((position == index) & isnull(name)).alias("null_count"),
            count(name).alias("distinct_count"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
        )
        for index, name in enumerate(columns)
    ]
    return aggregate_to_rows(value_counts, column_stats)
