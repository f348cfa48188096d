from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from starsmith.operators.orphans import ForeignKey, flag_orphans, filter_not_in
from tests.support import to_multiset, create_df, get_physical_plan, session_settings

keys = st.lists(st.none() | st.integers(0, 5), max_size=8)


def make_link(parent_df, child_col="key"):
    return ForeignKey(col(child_col), parent_df, col("key"))


def test_flags_each_foreign_key_without_duplicating_rows(spark, join_mode):
    child_df = create_df(spark, "a int, b int", [(1, 1), (1, 2), (2, None), (2, None)])
    parent_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    flagged_df = flag_orphans(
        child_df, no_a=make_link(parent_df, "a"), no_b=make_link(parent_df, "b")
    )
    assert flagged_df.columns == ["a", "b", "no_a", "no_b"]
    assert to_multiset(flagged_df) == to_multiset(
        [
            (1, 1, False, False),
            (1, 2, False, True),
            (2, None, True, True),
            (2, None, True, True),
        ]
    )


def test_large_parent_does_not_trigger_sort_merge_join(spark):
    child_df = spark.range(-3, 100_000).toDF("key")
    parent_df = spark.range(100_000).toDF("key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        orphans_df = flag_orphans(child_df, lost=make_link(parent_df)).where("lost")
        assert to_multiset(orphans_df.select("key")) == to_multiset(
            [(-3,), (-2,), (-1,)]
        )
        assert "SortMergeJoin" not in get_physical_plan(orphans_df)


@given(child_keys=keys, parent_keys=keys)
@example(child_keys=[1, 2, None], parent_keys=[1])
@example(child_keys=[1, 2, None], parent_keys=[1, None])
@example(child_keys=[1, 2, None], parent_keys=[])
def test_filter_not_in_matches_sql_semantics(spark, join_mode, child_keys, parent_keys):
    child_df, parent_df = (
        create_df(spark, "key int", zip(values)) for values in (child_keys, parent_keys)
    )
    statement = "SELECT key FROM {child} WHERE key NOT IN (SELECT key FROM {parent})"
    expected_df = spark.sql(statement, child=child_df, parent=parent_df)
    assert to_multiset(filter_not_in(child_df, make_link(parent_df))) == to_multiset(
        expected_df
    )
