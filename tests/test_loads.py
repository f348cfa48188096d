import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from starsmith.loads import jobs
from starsmith.plans import silver
from starsmith.plans.jobs import data_dictionary
from starsmith.sources import schemas
from starsmith.sources.extracts import DELIVERY, read_bronze
from tests.support import (
    assert_matches_reference,
    to_multiset,
    run_reference_query,
    read_extract_rows,
    query,
    write_extracts,
)

NOON = datetime(2025, 1, 1, 12, 30)
REFRESH_COLUMNS = [
    *schemas.GOLD[schemas.FACT_SALES].names,
    *("customer_id", "country", "gender", "product_number", "category"),
]


def write_parsed_delivery(text, data_type):
    if not text:
        return None
    if data_type == schemas.TEXT and len(text) <= 50:
        return text
    if data_type == schemas.DATE and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    bound = {schemas.INT: 2**31, schemas.BIGINT: 2**63}.get(data_type, 0)
    if re.fullmatch(r"[+-]?\d+", text, re.ASCII) and -bound <= int(text) < bound:
        return int(text)
    raise ValueError(text)


def parsed_delivery(data_dir, output_dir):
    """Parse the delivery in pure Python, write valid rows to `output_dir` and return its path."""
    accepted_rows = defaultdict(list)
    for _, line_no, table, text in read_extract_rows(data_dir, DELIVERY):
        if line_no > 1 and table in schemas.BRONZE:
            fields = zip(
                text.removesuffix("\r").split(","), schemas.BRONZE[table], strict=True
            )
            try:
                accepted_rows[table].append(
                    [write_parsed_delivery(field, c.dataType) for field, c in fields]
                )
            except ValueError:
                continue
    return write_extracts(output_dir, **accepted_rows)


def expected_refresh(data_dir, scratch_dir):
    parsed_dir = parsed_delivery(data_dir, scratch_dir)
    return to_multiset(
        run_reference_query(
            parsed_dir, "sales_with_attributes", ", ".join(REFRESH_COLUMNS)
        )
    )


def get_statuses(report):
    return [outcome.status for outcome in report.outcomes]


def test_validating_before_load_does_not_double_count_rejects(
    spark, warehouse, odd_data
):
    jobs.ingest_rejected_lines(spark, odd_data, warehouse)
    assert_matches_reference(
        jobs.load_bronze(spark, odd_data, warehouse), odd_data, "load_bronze"
    )
    assert_matches_reference(
        warehouse.rejected_lines.read(), odd_data, "ingest_rejected_lines"
    )
