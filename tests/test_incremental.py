import re
from datetime import date, datetime

import pytest

from starsmith.loads import incremental, jobs
from starsmith.sources.extracts import read_bronze
from starsmith.sources.schemas import BRONZE, CUSTOMERS, FACT_SALES, SALES
from starsmith.storage.table import Table
from tests.support import (
    assert_matches_reference,
    create_df,
)

NOW = datetime(2025, 1, 1)


def load_late_sales(warehouse, rows):
    incremental.apply_late_sales(
        warehouse, create_df(warehouse.spark, BRONZE[SALES], rows), NOW
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.upsert_customers,
        jobs.merge_late_sales,
        jobs.merge_late_facts,
        jobs.restate_monthly_sales,
        jobs.customer_keys_stable,
        jobs.resolve_late_customers,
    ],
)
def test_merge_is_idempotent(spark, warehouse, odd_data, job):
    job(spark, odd_data, warehouse)
    assert_matches_reference(job(spark, odd_data, warehouse), odd_data, job.__name__)


def test_idempotency_key_distinguishes_null_positions_and_duplicates(spark):
    batches = [[], [(1, None)], [(None, 1)], [(1, None)] * 2, [(None, 1)] * 2]
    batch_dfs = [create_df(spark, "a int, b int", rows) for rows in batches]
    assert len(set(map(incremental.content_receipt, batch_dfs))) == len(batches)


def test_customer_surrogate_keys_are_stable_and_never_reused(spark, warehouse):
    for ids in ([30, 10, 10, None], [20, 5], [20, 5], [], [10, 1]):
        keys_df = incremental.extend_customer_keys(
            warehouse, create_df(spark, "cst_id bigint", zip(ids))
        )
    assert sorted(keys_df.collect()) == [(1, 5), (5, 3), (10, 1), (20, 4), (30, 2)]
