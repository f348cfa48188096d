import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, lit, row_number, when

from starsmith.operators.ordering import with_row_numbers, with_running_totals
from tests.support import to_multiset, create_df

small_ints = st.none() | st.integers(-2, 2)


def largest_file_share(spark, df):
    """Return the fraction of rows in the largest file of the materialized range partitions."""
    row_counts = [spark.read.parquet(path).count() for path in df.inputFiles()]
    return max(row_counts) / sum(row_counts)


@given(
    st.lists(
        st.tuples(small_ints, st.none() | st.text("a𠮷ｚ ", max_size=2)), max_size=60
    )
)
def test_row_numbers_match_global_window(spark, values):
    df = create_df(spark, "a int, b string", values)
    order_by = [desc("a"), "b"]
    expected_df = df.select(row_number().over(Window.orderBy(*order_by)), "*")
    assert to_multiset(with_row_numbers(df, order_by, "number")) == to_multiset(
        expected_df
    )


def test_row_numbers_can_exceed_int32_range(spark):
    numbered_df = with_row_numbers(spark.range(20), ["id"], "number", first=2**31 - 5)
    assert to_multiset(numbered_df) == to_multiset(
        (2**31 - 5 + i, i) for i in range(20)
    )


def test_row_numbers_distribute_duplicate_keys_across_tasks(spark):
    df = spark.range(30_000, numPartitions=32).select(
        when(col("id") % 2 == 0, col("id"))
    )
    numbered_df = with_row_numbers(df.toDF("value"), ["value"], "number")
    assert sorted(numbered_df.toArrow()["number"].to_pylist()) == list(range(1, 30_001))
    assert largest_file_share(spark, numbered_df) < 0.25


@pytest.mark.parametrize("group", [["owner"], []])
@given(
    values=st.lists(
        st.tuples(st.sampled_from([None, 1, 1, 1, 2]), small_ints), max_size=60
    )
)
def test_running_totals_match_window_functions(spark, group, values):
    df = create_df(
        spark,
        "step int, owner int, amount int",
        [(i, *v) for i, v in enumerate(values)],
    )
    window = Window.partitionBy(*group).orderBy("step")
    expected_df = df.select(
        "*",
        row_number().over(window),
        coalesce(F.sum("amount").over(window), lit(0)),
        lag("amount").over(window),
    )
    sums = {"position": lit(1), "so_far": col("amount")}
    assert to_multiset(
        with_running_totals(df, group, ["step"], sums, {"before": "amount"})
    ) == to_multiset(expected_df)


def test_running_totals_distribute_large_group_across_tasks(spark):
    df = spark.range(30_000).withColumn("owner", lit(1))
    totals_df = with_running_totals(df, ["owner"], ["id"], {"so_far": col("id")})
    assert totals_df.where("so_far = id * (id + 1) div 2").count() == 30_000
    assert largest_file_share(spark, totals_df) < 0.25
