"""Utilities for broadcast size checks, repartitioning and handling data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    grouping,
    spark_partition_id,
    when,
    xxhash64,
)

# Minimum fraction of rows for a key to be hot. Milder skew is left to adaptive query execution.
HOT_KEY_THRESHOLD = 0.002
SAMPLE_FRACTION = 0.02
MIN_SAMPLED_ROWS = 20
MAX_UNITS_PER_TASK = 16
ROWS_PER_TASK = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' size is within `spark.sql.autoBroadcastJoinThreshold`.

    This is the test that Spark applies itself: the size of the files behind the rows, scaled to
    the columns in use. Filters are not assumed to remove anything, so store a small result of a
    large table before asking.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def num_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, unit_col: str, num_units: int) -> DataFrame:
    """Repartition by `unit_col`, an int column indexing `num_units` similarly sized work units.

    Hash partitioning is uneven with so few values, so units are assigned round-robin. The
    partition count grows as needed to stay within `MAX_UNITS_PER_TASK` units per task.
    """
    units_per_task = min(
        math.ceil(num_units / num_shuffle_partitions(df)), MAX_UNITS_PER_TASK
    )
    return df.repartitionById(math.ceil(num_units / units_per_task), unit_col)


def repartition_by_size(df: DataFrame, num_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the approximate `num_rows`.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in a single task.
    """
    return df.repartition(
        max(num_shuffle_partitions(df), math.ceil(num_rows / ROWS_PER_TASK)), *keys
    )


def partition_salt(num_salts: int) -> Column:
    """Return a salt in `[0, num_salts)` that preserves the input distribution of a group's rows.

    The salt is derived from the input partition id. Unlike a row hash it can separate exact
    duplicates, and unlike a random salt it is stable across task retries.
    """
    return spark_partition_id() % num_salts


def find_hot_keys(df: DataFrame, key: Column) -> list:
    """Return up to 500 keys, including null, that each hold at least `HOT_KEY_THRESHOLD` of rows.

    Frequencies are estimated from a sample. This only affects partitioning, never query results.
    """
    return find_hot_keys_per_column(df, [key])[0]


def find_hot_keys_per_column(df: DataFrame, keys: Sequence[Column]) -> list[list]:
    """Return the hot keys of several columns in a single pass. See `find_hot_keys`."""
    if not keys:
        return []
    names = [f"key_{i}" for i in range(len(keys))]
    key_name = coalesce(*[when(grouping(name) == 0, name) for name in names])
    counts = (
        df.select(*keys)
        .toDF(*names)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupingSets([[], *[[name] for name in names]], *names)
        .agg(key_name.alias("which"), count("*").alias("sampled"))
        .orderBy(desc("sampled"), "which", *names)
        .take(len(keys) * int(1 / HOT_KEY_THRESHOLD) + 1)
    )
    sample_size = counts[0].sampled if counts else 0
    hot_rows = [
        row
        for row in counts
        if row.sampled >= max(MIN_SAMPLED_ROWS, HOT_KEY_THRESHOLD * sample_size)
    ]
    return [[row[name] for row in hot_rows if row.which == name] for name in names]


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Group and aggregate a materialized DataFrame in which most groups have one or two rows.

    Partial aggregation does not shrink such groups and makes each task buffer its whole input. Only
    hot groups are aggregated before the shuffle; the rest go through `repartition_by_size` first.
    """
    group_hash = xxhash64(*keys)
    is_hot = null_safe_isin(group_hash, find_hot_keys(df, group_hash))
    subsets = df.where(is_hot), repartition_by_size(
        df.where(~is_hot), df.count(), *keys
    )
    hot_agg, non_hot_agg = (subset.groupBy(*keys).agg(*agg_exprs) for subset in subsets)
    return hot_agg.union(non_hot_agg)


def null_safe_isin(key: Column, values: Sequence) -> Column:
    """Test membership like `isin`, but treat null as a regular value and never return null."""
    non_null_values = [value for value in values if value is not None]
    return when(key.isNull(), None in values).otherwise(key.isin(non_null_values))
