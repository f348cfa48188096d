"""Check that the jobs produce physical plans that scale to a large cluster."""

import re

import pytest

from starsmith.loads.jobs import export_sales_wide
from tests.support import get_physical_plan

UNSCALABLE_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"


def test_year_filter_prunes_export_partitions(spark, warehouse, odd_data):
    export_sales_wide(spark, odd_data, warehouse)
    filtered_df = spark.table(warehouse.gold("sales_wide").full_name).where(
        "order_year = 2020"
    )
    assert re.search(
        r"PartitionFilters: \[.*order_year#\d+ = 2020", get_physical_plan(filtered_df)
    )
