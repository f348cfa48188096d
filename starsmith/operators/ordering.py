"""Distributed row numbers and running totals for data too large for a single task.

A plain window sends each group, or the whole table if unpartitioned, to one task. These operators
range-partition by the sort order, compute within each partition, and then add an offset from the
preceding partitions. Spark picks range boundaries by sampling, so the partitioned data is
materialized: every downstream step, including a recomputed task, must see the same boundaries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from starsmith.frames import literal_array
from starsmith.functions.numbers import zero_if_null
from starsmith.storage.scratch import materialize

# `monotonically_increasing_id` puts the row index in the low bits and the partition ID above them.
POSITION_BITS = 33


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers sorted by `order_by`, starting at `first`.

    Ties get consecutive numbers and may span partitions, so duplicate sort keys do not cause skew.
    """
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_place"))
    )
    partition_id = shiftright("_place", POSITION_BITS).cast("int")
    row_index = col("_place").bitwiseAND((1 << POSITION_BITS) - 1)

    # Collects only one count per shuffle partition, regardless of data size.
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    partition_offset = literal_array(list(offsets), "bigint")[partition_id]
    return partitioned.select(
        (partition_offset + row_index).alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    lags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running totals and lag columns, ascending by `order_by`, which must be unique per group.

    `sums` maps output names to expressions summed through the current row; summing ones gives row
    numbers. `lags` maps output names to columns whose value is taken from the previous row.
    """
    lags = lags or {}
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    local_window = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carryover = col("_carry")
    join_condition = [
        col(key).eqNullSafe(carryover[key]) for key in ("_range", *group_by)
    ]

    # Each boundary splits at most one group, so there are fewer carryovers than shuffle partitions.
    carryovers = broadcast(
        _partition_carryovers(partitioned, group_by, order_by, sums, lags)
    )
    return partitioned.join(carryovers, join_condition, "left").select(
        *df.columns,
        *[
            (
                zero_if_null(F.sum(expr).over(running_window))
                + zero_if_null(carryover[name])
            ).alias(name)
            for name, expr in sums.items()
        ],
        *[
            when(row_number().over(local_window) == 1, carryover[name])
            .otherwise(lag(column).over(local_window))
            .alias(name)
            for name, column in lags.items()
        ],
    )


def _partition_carryovers(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    lags: Mapping[str, str],
) -> DataFrame:
    """Compute the prefix sums and lag values carried into each partition that starts mid-group."""
    partial_aggs = partitioned.groupBy("_range", *group_by).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
        *[
            max_by(column, struct(*order_by)).alias(name)
            for name, column in lags.items()
        ],
    )
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = struct(
        "_range",
        *group_by,
        *[F.sum(name).over(preceding_window).alias(name) for name in sums],
        *[lag(name).over(group_window).alias(name) for name in lags],
    )
    return (
        partial_aggs.select(
            carryover.alias("_carry"), row_number().over(group_window).alias("_piece")
        )
        .where(col("_piece") > 1)
        .select("_carry")
    )
