"""Skew-resistant left joins."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence, when

from starsmith.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    find_hot_keys_per_column,
    null_safe_isin,
    partition_salt,
    num_shuffle_partitions,
)
from starsmith.storage.scratch import materialize

MIN_SALTS = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup join that fetches `columns` from `table` where `key` equals `table_key`.

    `condition` is an extra join predicate and may reference both sides. Set `repeats` if the
    lookup table itself may have heavily duplicated keys, as a raw extract can.
    """

    table: DataFrame
    key: Column
    table_key: Column
    columns: Sequence[Column | str]
    condition: Column | None = None
    repeats: bool = False

    def __post_init__(self) -> None:
        if self.repeats and self.condition is not None:
            raise ValueError(
                "a lookup with a condition needs a bounded number of rows per key"
            )

    def entries(self) -> DataFrame:
        """Select the join key and lookup columns, dropping rows with a null key."""
        projected = self.table.select(self.table_key.alias("_key"), *self.columns)
        return projected.where(isnotnull("_key"))

    def matches(self) -> Column:
        """Return the join condition between the left side and `entries`."""
        keys_match = self.key == col("_key")
        return keys_match if self.condition is None else keys_match & self.condition


def presence(table: DataFrame, key: Column, table_key: Column, flag_col: str) -> Lookup:
    """Build a lookup that sets `flag_col` to true if the key exists, else null, without fan-out."""
    distinct_keys = table.select(table_key.alias("_known")).distinct()
    return Lookup(distinct_keys, key, col("_known"), [lit(True).alias(flag_col)])


def needs_shuffle(lookups: Sequence[Lookup]) -> bool:
    """Return whether `enrich` needs a shuffle join for any of these lookups."""
    return not all(fits_broadcast(lookup.entries()) for lookup in lookups)


def enrich(
    df: DataFrame,
    *lookups: Lookup,
    costly: bool = False,
    broadcast: bool = True,
    hashed: bool = False,
) -> DataFrame:
    """Left-join lookups. Unmatched rows get nulls, multiple matches fan out, null keys never match.

    Lookups within the session's broadcast threshold are broadcast. Larger ones use a shuffle join
    with salted hot keys, which are detected for all lookups in one extra pass. Set `costly` to
    materialize `df` for that pass instead of computing it twice. Disable `broadcast` to get the
    same plan regardless of data size. Set `hashed` to use a shuffle hash join, which avoids
    sorting `df` and suits lookups that are much smaller than it.
    """
    lookup_dfs = [lookup.entries() for lookup in lookups]
    broadcast_flags = [
        broadcast and fits_broadcast(lookup_df) for lookup_df in lookup_dfs
    ]
    if costly and not all(broadcast_flags):
        df = materialize(df)
    pending_keys = [
        lookup.key
        for lookup, use_broadcast in zip(lookups, broadcast_flags)
        if not use_broadcast
    ]
    enriched = df
    left_hot_keys = find_hot_keys_per_column(df, pending_keys)
    for lookup, lookup_df, use_broadcast in zip(lookups, lookup_dfs, broadcast_flags):
        if use_broadcast:
            enriched = enriched.join(
                F.broadcast(lookup_df), lookup.matches(), "left"
            ).drop("_key")
            continue
        right_hot_keys = find_hot_keys(lookup_df, col("_key")) if lookup.repeats else []
        if hashed or not broadcast:
            lookup_df = lookup_df.hint("shuffle_hash" if hashed else "merge")
        enriched = _salted_left_join(
            enriched, lookup_df, lookup, left_hot_keys[0], right_hot_keys
        )
        # Fan-out from hot keys in the lookup can skew the remaining join keys, so recheck them.
        pending_keys = pending_keys[1:]
        left_hot_keys = (
            find_hot_keys_per_column(enriched, pending_keys)
            if right_hot_keys
            else left_hot_keys[1:]
        )
    return enriched


def enrich_selective(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Run `enrich` on expensive-to-compute rows that match few lookup keys, such as invalid rows.

    Large lookups are pruned with a broadcast semi-join, so only matching rows are shuffled.
    """
    if not needs_shuffle(lookups):
        return enrich(df, *lookups)
    df = materialize(df)
    return enrich(df, *[_prune_lookup(lookup, df) for lookup in lookups])


def _prune_lookup(lookup: Lookup, df: DataFrame) -> Lookup:
    """Filter a large lookup to the keys in `df`, unless there are too many keys to broadcast."""
    if fits_broadcast(lookup.entries()):
        return lookup
    join_keys = materialize(df.select(lookup.key.alias("_asked")).distinct())
    if not fits_broadcast(join_keys):
        return lookup
    keys_match = lookup.table_key == col("_asked")
    return replace(
        lookup, table=lookup.table.join(F.broadcast(join_keys), keys_match, "left_semi")
    )


def _salted_left_join(
    left: DataFrame,
    right: DataFrame,
    lookup: Lookup,
    left_hot_keys: list,
    right_hot_keys: list,
) -> DataFrame:
    """Left-join, salting each side's hot keys and replicating the matching rows on the other side.

    With no hot keys this is a plain join, whose partitioning can be reused downstream.
    """
    num_salts = max(MIN_SALTS, num_shuffle_partitions(left))
    right_key = col("_key")
    join_condition = lookup.matches()

    def assign_salt(key: Column, hot_keys: list) -> Column:
        return when(null_safe_isin(key, hot_keys), partition_salt(num_salts)).otherwise(
            0
        )

    def explode_salts(key: Column, hot_keys: list) -> Column:
        max_salt = when(null_safe_isin(key, hot_keys), num_salts - 1).otherwise(0)
        return explode(sequence(lit(0), max_salt))

    if left_hot_keys:
        left = left.withColumn("_salt", assign_salt(lookup.key, left_hot_keys))
        right = right.withColumn("_salt_copy", explode_salts(right_key, left_hot_keys))
        join_condition &= col("_salt") == col("_salt_copy")
    if right_hot_keys:
        right = right.withColumn("_shard", assign_salt(right_key, right_hot_keys))
        left = left.withColumn("_shard_copy", explode_salts(lookup.key, right_hot_keys))
        join_condition &= col("_shard") == col("_shard_copy")

    joined = left.join(right, join_condition, "left")
    if right_hot_keys:
        # Right-side hot keys always have a match, so unmatched replicas are only salting artifacts.
        joined = joined.where(
            right_key.isNotNull() | ~null_safe_isin(lookup.key, right_hot_keys)
        )
    return joined.drop("_key", "_salt", "_salt_copy", "_shard", "_shard_copy")
