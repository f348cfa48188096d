"""Streaming output is the same regardless of arrival order, batch boundaries and restarts."""

import random
import re
import shutil

import pytest

from starsmith.loads.jobs import load_bronze, load_gold, load_silver
from starsmith.sources.delivery import read_csv_files
from starsmith.sources.extracts import DELIVERY, stream_extract
from starsmith.sources.schemas import BRONZE, CUSTOMERS, LOCATIONS, SALES
from starsmith.storage.files import Folder
from starsmith.streaming import ingest, jobs, sales
from starsmith.streaming.batches import ExistingRowsError
from starsmith.warehouse import Warehouse
from tests.support import add_file, to_multiset, written_plans

STREAMS = [
    (jobs.stream_bronze_files, DELIVERY),
    (jobs.stream_silver_customers, CUSTOMERS),
    (jobs.stream_distinct_sales, SALES),
    (jobs.stream_fact_sales, SALES),
    (jobs.stream_daily_sales, SALES),
    (jobs.stream_quality_monitor, SALES),
]


def inject_batch_failure(monkeypatch, tables_published):
    """Make the stream fail after `tables_published` tables have published a micro-batch."""
    allowed_publishes = iter(range(tables_published))

    def with_failure(publish):
        def publish_and_fail(*args):
            if next(allowed_publishes, None) is not None:
                publish(*args)
            raise RuntimeError("planted failure")

        return publish_and_fail

    for method_name in ("move_to", "replace_text"):
        monkeypatch.setattr(
            Folder, method_name, with_failure(getattr(Folder, method_name))
        )


def test_fact_stream_requires_opt_in_to_append_to_full_load(
    spark, warehouse, odd_data, tmp_path
):
    load_gold(spark, odd_data, warehouse)
    initial_count = warehouse.read_star().fact_sales.count()
    add_file(tmp_path, SALES, [("NEW", "unknown", -1, 0, 0, 0, 6, 2, 3)])
    sales_df = stream_extract(spark, str(tmp_path), SALES)
    with pytest.raises(ExistingRowsError, match="gold.fact_sales"):
        sales.start_fact_stream(sales_df, warehouse)
    for other_rows in ("keep", "refuse"):
        sales.start_fact_stream(
            sales_df, warehouse, other_rows=other_rows
        ).awaitTermination()
        assert warehouse.read_star().fact_sales.count() == initial_count + 1


def test_customer_batch_writes_only_arrivals_and_upsert_keeps_existing_rows(
    spark, warehouse, odd_data, tmp_path
):
    load_silver(spark, odd_data, warehouse)
    initial_count = warehouse.read_silver().customers.count()
    add_file(tmp_path, CUSTOMERS, [(99_999, "K", "A", "B", "S", "F", None)])
    with written_plans() as plans:
        ingest.start_customer_stream(
            stream_extract(spark, str(tmp_path), CUSTOMERS), warehouse
        ).awaitTermination()
    assert ["customer_arrivals" in path for path in plans] == [True]
    ingest.upsert_pending_customers(warehouse)
    assert warehouse.read_silver().customers.count() == initial_count + 1


def test_small_sales_batch_filters_stored_rows_before_shuffle(
    spark, warehouse, tmp_path
):
    for order_number in ("O1", "O2"):
        add_file(tmp_path, SALES, [(order_number, "P1", 1, 20240101, 0, 0, 6, 2, 3)])
        with written_plans() as plans:
            jobs.stream_distinct_sales(spark, str(tmp_path), warehouse)
    (plan,) = (plan for path, plan in plans.items() if "distinct_sales" in path)
    assert re.search(r"BroadcastHashJoin \[xxhash64.*LeftSemi", plan)
    assert "GreaterThanOrEqual(sort_key,O2)" in plan


def test_streamed_bronze_matches_full_load(spark, warehouse, odd_data):
    lines_df = stream_extract(spark, odd_data, DELIVERY, max_files_per_batch=1)
    query = ingest.start_bronze_stream(lines_df, warehouse)
    query.awaitTermination()
    assert len(query.recentProgress) == 2

    batch_warehouse = Warehouse.temporary(spark)
    load_bronze(spark, odd_data, batch_warehouse)
    for name in BRONZE:
        assert to_multiset(
            spark.table(warehouse.bronze(name).full_name)
        ) == to_multiset(batch_warehouse.bronze(name).read())
    assert to_multiset(warehouse.rejected_lines.read()) == to_multiset(
        batch_warehouse.rejected_lines.read()
    )


def test_running_stream_ingests_new_csv_files(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines_df = read_csv_files(spark, {LOCATIONS: str(input_dir)}, streaming=True)
    query = ingest.start_bronze_stream(lines_df, warehouse, interval="100 milliseconds")
    try:
        for name, text in [
            ("a.csv", "CID,CNTRY\nK1,US\nK2\n"),
            ("b.csv", "CID,CNTRY\r\nK3,\r\n"),
        ]:
            (tmp_path / name).write_bytes(text.encode())
            shutil.move(tmp_path / name, input_dir)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.bronze(LOCATIONS).read()) == to_multiset(
        [("K1", "US"), ("K3", None)]
    )
    assert sorted(ingest.read_file_log(warehouse).collect()) == [
        ("a.csv", LOCATIONS, 1, 1, 1),
        ("b.csv", LOCATIONS, 1, 0, 1),
    ]


def test_new_checkpoint_does_not_skip_initial_batches(spark, warehouse, tmp_path):
    for order_number in ("O1", "O2"):
        add_file(
            tmp_path / order_number, SALES, [(order_number, "P1", 1, 0, 0, 0, 6, 2, 3)]
        )
        stored_df = jobs.stream_distinct_sales(
            spark, str(tmp_path / order_number), warehouse
        )
        (tmp_path / "warehouse" / "_streams").rename(
            tmp_path / order_number / "checkpoints"
        )
    assert to_multiset(stored_df.select("sls_ord_num")) == to_multiset(
        [("O1",), ("O2",)]
    )


def test_far_future_date_does_not_drop_subsequent_rows(spark, warehouse, tmp_path):
    for day in (20620101, 20190101, 20190101):
        add_file(tmp_path, SALES, [("O1", "P1", 1, day, day, day, 6, 2, 3)])
        jobs.stream_daily_sales(spark, str(tmp_path), warehouse)
    totals = sorted(sales.get_daily_sales_table(warehouse).read().collect())
    assert [(day.year, *sums) for day, *sums in totals] == [
        (2019, 2, 4, 12),
        (2062, 1, 2, 6),
    ]
