import random
from datetime import date, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    date_sub,
    desc,
    lead,
    lit,
    sign,
)

from starsmith.operators.joins import Lookup
from starsmith.operators.versions import (
    diff_snapshots,
    join_as_of,
    latest_per_key,
    with_validity_end,
)
from tests.support import to_multiset, create_df, largest_task_share

JAN, FEB = date(2020, 1, 1), date(2020, 2, 1)
RECORD_SCHEMA = "entity int, start date, version int"

entities = st.sampled_from([None, 1, 1, 2])
days = st.none() | st.dates(date(2020, 2, 27), date(2020, 3, 2))
numbers = st.none() | st.integers(0, 3)
records = st.lists(st.tuples(entities, days, numbers), min_size=5, max_size=40)


def test_latest_per_key_keeps_latest_record_with_null_dates_last(spark):
    rows = [
        (1, JAN, 0),
        (1, FEB, 2),
        (1, FEB, 1),
        (1, None, 0),
        (2, None, 5),
        (None, JAN, 7),
    ]
    latest_df = latest_per_key(
        create_df(spark, RECORD_SCHEMA, rows), ["entity"], "start", ["version"]
    )
    assert to_multiset(latest_df) == to_multiset(
        [(1, FEB, 1), (2, None, 5), (None, JAN, 7)]
    )


@given(records)
def test_latest_per_key_ignores_input_order_and_duplicates(spark, rows):
    def get_latest_records(input_rows):
        return to_multiset(
            latest_per_key(
                create_df(spark, RECORD_SCHEMA, input_rows),
                ["entity"],
                "start",
                ["version"],
            )
        )

    assert get_latest_records(rows) == get_latest_records(rows[::-1] * 2)


@given(records)
def test_validity_end_matches_lead_window(spark, rows):
    versions_df = create_df(spark, RECORD_SCHEMA, rows * 2)
    next_start = lead("start").over(
        Window.partitionBy("entity").orderBy("start", "version")
    )
    result_df = with_validity_end(
        versions_df.coalesce(3), col("entity"), "start", ["version"], "end"
    )
    assert to_multiset(result_df) == to_multiset(
        versions_df.select("*", date_sub(next_start, 1))
    )


def test_validity_end_distributes_duplicate_versions_across_tasks(spark):
    duplicates_df = spark.range(20_000, numPartitions=64).select(
        lit(JAN).alias("start"), sign("id")
    )
    result_df = with_validity_end(
        duplicates_df.toDF("start", "v"), lit(1), "start", ["v"], "end"
    )
    assert to_multiset(result_df.select("end")) == {
        (date(2019, 12, 31),): 19_999,
        (None,): 1,
    }
    assert largest_task_share(result_df) < 0.3


def assert_as_of_join_matches(spark, version_starts, events):
    versions = [
        (entity, start, version)
        for version, (entity, start, *_) in enumerate(version_starts)
    ]

    def get_expected_version(entity, day):
        candidates = [
            (s, v)
            for e, s, v in versions
            if e and e == entity and s and day and s <= day
        ]
        return max(candidates)[1] if candidates else None

    lookup = Lookup(
        create_df(spark, RECORD_SCHEMA, versions),
        col("about"),
        col("entity"),
        ["version"],
    )
    events_df = create_df(spark, "about int, day date", events)
    joined_df = join_as_of(
        events_df, col("day"), lookup, "start", prefer=[desc("version")]
    )
    assert to_multiset(joined_df) == to_multiset(
        (*event, get_expected_version(*event)) for event in events
    )


@given(
    versions=records,
    events=st.lists(st.tuples(entities, days), min_size=5, max_size=20),
)
def test_as_of_join_with_short_histories(spark, join_mode, versions, events):
    assert_as_of_join_matches(spark, versions, events)


def test_as_of_join_with_mixed_history_lengths(spark, join_mode):
    calendar = [date(1969, 1, 1) + timedelta(offset) for offset in range(800)]
    rng = random.Random(3)
    version_counts = {1: 500, 2: 33, 3: 32, 4: 1}
    versions = [
        (entity, day)
        for entity in version_counts
        for day in rng.sample(calendar, version_counts[entity])
    ]
    versions += [(1, date(1000, 1, 1)), (1, None), (None, JAN), *versions[:50]]
    event_dates = [*calendar, date(1, 1, 1), date(1500, 6, 1), date(9999, 12, 31), None]
    events = [
        (entity, day) for entity in (*version_counts, 5, None) for day in event_dates
    ]
    assert_as_of_join_matches(spark, versions, events)


def test_as_of_join_avoids_full_history_scan_for_hot_key(spark):
    """A naive join comparing a million rows with 200,000 versions each would not finish."""
    day = date_from_unix_date((col("id") % 200_000).cast("int"))
    versions_df = spark.range(200_000).select(
        lit(1).alias("entity"), day.alias("start")
    )
    events_df = spark.range(1_000_000).select(lit(1).alias("about"), day.alias("day"))
    lookup = Lookup(versions_df, col("about"), col("entity"), ["start"])
    joined_df = join_as_of(events_df, col("day"), lookup, "start", prefer=["start"])
    assert joined_df.groupBy(col("day") == col("start")).count().collect() == [
        (True, 1_000_000)
    ]


def test_diff_snapshots_reports_change_type_and_changed_columns(spark):
    schema = "id int, a string, b string"
    old_df = create_df(
        spark, schema, [(1, "x", None), (2, "x", None), (3, None, None), (5, "x", "y")]
    )
    new_df = create_df(
        spark, schema, [(1, "x", None), (2, "x", ""), (4, None, None), (5, None, None)]
    )
    assert sorted(diff_snapshots(old_df, new_df, "id").collect()) == [
        (2, "x", "", "update", "b"),
        (3, None, None, "delete", None),
        (4, None, None, "insert", None),
        (5, None, None, "update", "a,b"),
    ]
