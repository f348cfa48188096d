"""Operators for versioned records: deduplication, validity periods, as-of joins and diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc_nulls_last,
    explode_outer,
    lead,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from starsmith.functions.numbers import integer_divide
from starsmith.functions.text import concat_flag_names
from starsmith.operators.joins import Lookup, enrich
from starsmith.operators.skew import partition_salt
from starsmith.storage.scratch import materialize

SAME_DAY_SALTS = 256

# Bin width in days for the as-of join. Only entities with more versions than this are binned.
SPAN_DAYS = 32


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order_by`. Null keys form one group.

    Spark also applies this rank filter before the shuffle, so each task shuffles only its
    top-ranked row for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], date_col: str, tiebreak: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key. Null dates rank last, and `tiebreak` breaks ties."""
    return first_per_key(df, keys, [desc_nulls_last(date_col), *tiebreak])


def with_validity_end(
    versions: DataFrame, entity: Column, start: str, tiebreak: Sequence[str], end: str
) -> DataFrame:
    """Set `end` to the day before the entity's next version starts, or null for its last version.

    Versions are ordered by `start`, then `tiebreak`, nulls first. An entity can only have a huge
    history through duplicate start dates, and the end date of a version superseded on the same day
    does not depend on the rest. Those versions go to separate salted window partitions, leaving at
    most one version per date and salt to sort in the entity's main partition.
    """
    same_day_window = Window.partitionBy("_entity", start, "_salt").orderBy(
        *[desc_nulls_last(column) for column in tiebreak]
    )
    is_superseded = col("_followed")
    salted_group = when(is_superseded, struct(start, "_salt"))
    history_window = Window.partitionBy("_entity", salted_group).orderBy(
        start, *tiebreak
    )
    next_start = when(is_superseded, col(start)).otherwise(
        lead(start).over(history_window)
    )
    return (
        versions.withColumns(
            {"_entity": entity, "_salt": partition_salt(SAME_DAY_SALTS)}
        )
        .withColumn("_followed", row_number().over(same_day_window) > 1)
        .withColumn(end, date_sub(next_start, 1))
        .drop("_entity", "_salt", "_followed")
    )


def join_as_of(
    df: DataFrame,
    as_of_date: Column,
    versions: Lookup,
    start: str,
    prefer: Sequence[Column | str],
) -> DataFrame:
    """Join each row to the latest version that started on or before its `as_of_date`.

    Versions with the same start date are deduplicated, keeping the first by `prefer`. They are then
    converted to non-overlapping periods, so each row matches at most one and the join cannot fan
    out. Each row is compared with at most `SPAN_DAYS` periods, regardless of history length.
    """
    entity = col("_entity")
    period_start = col("_from")
    next_start = col("_before")
    keyed_versions = versions.table.withColumn("_entity", versions.table_key)
    keyed_versions = keyed_versions.dropna(subset=["_entity", start])
    history_window = Window.partitionBy(entity)
    periods = materialize(
        first_per_key(keyed_versions, [entity, start], prefer).select(
            *versions.columns,
            entity,
            col(start).alias("_from"),
            lead(start).over(history_window.orderBy(start)).alias("_before"),
            (count("*").over(history_window) > SPAN_DAYS).alias("_is_long"),
        )
    )
    in_period = (as_of_date >= period_start) & (
        next_start.isNull() | (as_of_date < next_start)
    )
    columns = [name for name in periods.columns if name not in ("_entity", "_is_long")]
    lookup = Lookup(periods, versions.key, entity, columns, in_period)
    if periods.where("_is_long").isEmpty():
        return enrich(df, lookup).drop("_from", "_before")
    return _binned_range_join(df, as_of_date, lookup).drop("_from", "_before")


def _binned_range_join(df: DataFrame, as_of_date: Column, periods: Lookup) -> DataFrame:
    """Join on entity and date bin, exploding closed periods of long histories into their bins.

    Open-ended periods and all periods of short histories use a null bin.
    """

    def to_bin(date: Column) -> Column:
        return integer_divide(unix_date(date), SPAN_DAYS)

    entity = col("_entity")
    period_start = col("_from")
    next_start = col("_before")
    last_starts = materialize(
        periods.table.where(col("_is_long") & next_start.isNull()).select(
            entity, period_start
        )
    )
    df = enrich(
        df,
        Lookup(last_starts, periods.key, entity, [period_start.alias("_last_start")]),
    )
    row_bin = when(as_of_date < col("_last_start"), to_bin(as_of_date))

    bins = when(col("_is_long"), sequence(to_bin(period_start), to_bin(next_start - 1)))
    binned_lookup = Lookup(
        materialize(periods.table.withColumn("_span", explode_outer(bins))),
        xxhash64(periods.key.cast("string"), row_bin),
        xxhash64(entity.cast("string"), "_span"),
        [*periods.columns, entity, "_span"],
        periods.condition & (periods.key == entity) & row_bin.eqNullSafe(col("_span")),
    )
    return enrich(df, binned_lookup).drop("_last_start", "_entity", "_span")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the row-level changes between two snapshots. `key` must be unique and non-null.

    `change_type` is insert, update or delete. The other columns hold the new values, or the old
    values for a delete. For updates, `changed_columns` lists the columns that differ.
    """
    value_cols = [column for column in new_df.columns if column != key]
    before, after = col("_before"), col("_after")
    joined = old_df.select(key, struct(*value_cols).alias("_before")).join(
        new_df.select(key, struct(*value_cols).alias("_after")), key, "full"
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_cols = concat_flag_names(
        {column: ~before[column].eqNullSafe(after[column]) for column in value_cols}
    )
    return joined.where(~before.eqNullSafe(after)).select(
        key,
        *[coalesce(after, before)[column].alias(column) for column in value_cols],
        change_type.alias("change_type"),
        when(change_type == "update", changed_cols).alias("changed_columns"),
    )
