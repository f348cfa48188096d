"""Referential integrity checks that find orphaned rows while avoiding a child table shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit

from starsmith.operators.joins import enrich, presence
from starsmith.operators.skew import fits_broadcast
from starsmith.storage.scratch import materialize

# Keys compress so well that millions fit the broadcast threshold, yet each task would hold them all.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: `key` references `parent_key` in `parent`."""

    key: Column
    parent: DataFrame
    parent_key: Column


def flag_orphans(df: DataFrame, **foreign_keys: ForeignKey) -> DataFrame:
    """Add a flag per foreign key: true if the key is null or missing from the parent, else false.

    If a parent is too large to broadcast, it is compared with only the distinct child keys. `df` is
    then joined to the resulting orphan keys, which are few in mostly valid data. If those are also
    too large to broadcast, a shuffle hash join is used, so `df` is shuffled but never sorted.
    """
    lookups, flags = [], {}
    for flag_col, fk in foreign_keys.items():
        parent_lookup = presence(fk.parent, fk.key, fk.parent_key, flag_col)
        if (
            fits_broadcast(parent_lookup.entries())
            and parent_lookup.table.count() <= MAX_BROADCAST_KEYS
        ):
            lookups.append(parent_lookup)
            flags[flag_col] = isnull(flag_col)
        else:
            orphan_keys = materialize(_find_orphan_keys(df, fk))
            lookups.append(presence(orphan_keys, fk.key, col("_used"), flag_col))
            flags[flag_col] = fk.key.isNull() | isnotnull(flag_col)
    return enrich(df, *lookups, hashed=True).withColumns(flags)


def filter_not_in(df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return rows whose key is not in the parent, following SQL `NOT IN` null semantics.

    Any null parent key makes the result empty, and a row with a null key is kept only if the
    parent is empty. Spark's built-in `NOT IN` broadcasts the parent regardless of its size.
    """
    parent_has_null = fk.parent.agg(bool_or(fk.parent_key.isNull())).scalar()
    parent_is_empty = parent_has_null.isNull()
    is_absent = col("_orphan") & fk.key.isNotNull() & ~parent_has_null
    return (
        flag_orphans(df, _orphan=fk).where(parent_is_empty | is_absent).drop("_orphan")
    )


def _find_orphan_keys(df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Find orphan keys with a union, since a join would aggregate and sort each side separately."""
    child_keys = df.select(fk.key.alias("_used"), lit(False).alias("_is_known"))
    all_keys = child_keys.union(fk.parent.select(fk.parent_key, lit(True)))
    flagged_keys = all_keys.groupBy("_used").agg(
        bool_or("_is_known").alias("_is_known")
    )
    return flagged_keys.where(~col("_is_known")).select("_used")
