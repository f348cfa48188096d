"""Streaming ingestion into the bronze and silver layers.

These streams use no watermark, because late records must never be dropped. Unbounded state is
stored in partitioned tables instead of the executors' state store.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starsmith.frames import run_concurrently
from starsmith.loads.incremental import merge_customers
from starsmith.operators.skew import fits_broadcast
from starsmith.plans.silver import cleanse_customers, latest_customer_records
from starsmith.sources import delivery, schemas
from starsmith.sources.schemas import BIGINT, CUSTOMERS, SALES, TEXT, schema
from starsmith.storage.scratch import materialize, short_lived_scratch
from starsmith.storage.table import StagedFiles, IdempotencyKey, Table
from starsmith.streaming.batches import ExistingRowsPolicy, start_micro_batch_stream
from starsmith.warehouse import (
    AUDIT,
    BRONZE,
    DISTINCT_SALES,
    LATEST_CUSTOMERS,
    Warehouse,
)

FILE_KEY = ("file_name", "source_table")
FILE_LOG_SCHEMA = schema(
    file_name=TEXT,
    source_table=TEXT,
    accepted_count=BIGINT,
    rejected_count=BIGINT,
    skipped_count=BIGINT,
)


def start_bronze_stream(
    lines: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    other_rows: ExistingRowsPolicy = "refuse",
) -> StreamingQuery:
    """Append delivery lines to the bronze tables or the quarantine, and count them per file."""

    def apply_batch(batch: DataFrame, batch_key: IdempotencyKey) -> None:
        validated_df = delivery.validate_lines(
            delivery.with_line_numbers(batch)
        ).persist()
        counts = delivery.count_lines(validated_df)

        def append_accepted(name: str) -> None:
            warehouse.bronze(name).append(
                delivery.get_accepted_rows(validated_df, name), batch_key
            )

        try:
            run_concurrently(
                batch.sparkSession,
                *[partial(append_accepted, name) for name in schemas.BRONZE],
                lambda: warehouse.rejected_lines.append(
                    delivery.rejected_lines(validated_df), batch_key
                ),
                lambda: _get_file_log_table(warehouse).append(counts, batch_key),
            )
        finally:
            validated_df.unpersist()

    tables = [
        *map(warehouse.bronze, schemas.BRONZE),
        warehouse.rejected_lines,
        _get_file_log_table(warehouse),
    ]
    return start_micro_batch_stream(
        lines, warehouse, "bronze_files", apply_batch, interval, tables, other_rows
    )


def read_file_log(warehouse: Warehouse) -> DataFrame:
    """Return accepted, rejected and skipped line counts per file, summed across batches."""
    counts = [
        F.sum(name).alias(name)
        for name in FILE_LOG_SCHEMA.names
        if name not in FILE_KEY
    ]
    return _get_file_log_table(warehouse).read().groupBy(*FILE_KEY).agg(*counts)


def _get_file_log_table(warehouse: Warehouse) -> Table:
    return warehouse.table(AUDIT, "file_log", FILE_LOG_SCHEMA)


def start_customer_stream(
    records: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    upsert_every: int = 60,
) -> StreamingQuery:
    """Upsert each customer's latest record into silver, regardless of arrival order.

    Scattered ids touch nearly every partition of the customers table, so each batch only appends
    its latest raw records to a staging table, which is upserted every `upsert_every` batches. Call
    `upsert_pending_customers` after the stream stops to flush the remaining records.
    """

    def apply_batch(batch: DataFrame, batch_key: IdempotencyKey) -> None:
        _get_arrivals_table(warehouse).append(
            latest_customer_records(batch.dropna(subset=["cst_id"])), batch_key
        )
        if (batch_key.sequence + 1) % upsert_every == 0:
            upsert_pending_customers(warehouse)

    return start_micro_batch_stream(
        records, warehouse, "silver_customers", apply_batch, interval
    )


def upsert_pending_customers(warehouse: Warehouse) -> None:
    """Upsert the staged customer records into silver. Safe to retry after an interruption.

    Ties are broken on raw values, which cleansing loses, so the latest raw records are stored too.
    """
    staging_table = _get_arrivals_table(warehouse)
    latest_table = warehouse.table(
        BRONZE, LATEST_CUSTOMERS, schemas.BRONZE[CUSTOMERS]
    ).unlisted()
    pending_df = staging_table.read()
    if partitions := latest_table.partitions_of(pending_df):
        latest_table.update(
            latest_customer_records(
                latest_table.read(partitions).unionByName(pending_df)
            ),
            partitions,
        )
        with short_lived_scratch(warehouse.spark):
            changed_df = latest_table.read(partitions).join(
                pending_df, "cst_id", "left_semi"
            )
            merge_customers(
                warehouse, materialize(cleanse_customers(changed_df)), datetime.now()
            )
        staging_table.replace(StagedFiles(staging_table.schema))


def _get_arrivals_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        BRONZE, "customer_arrivals", schemas.BRONZE[CUSTOMERS]
    ).unlisted()


def get_distinct_sales_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated raw order lines written by the stream."""
    return warehouse.table(BRONZE, DISTINCT_SALES, schemas.BRONZE[SALES])


def start_distinct_sales_stream(
    sales: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and append raw order lines, no matter how late the duplicates arrive.

    Duplicates share an order date and number, so each batch reads only the matching quarter
    partitions and order number range. If the batch's row hashes can be broadcast, only the stored
    lines with a matching hash are shuffled.
    """
    table = get_distinct_sales_table(warehouse)

    def apply_batch(batch: DataFrame, batch_key: IdempotencyKey) -> None:
        lines = materialize(
            batch.distinct().withColumn("digest", xxhash64(*batch.columns))
        )
        min_order, max_order = lines.agg(
            F.min("sls_ord_num"), F.max("sls_ord_num")
        ).first()
        in_range = col("sort_key").between(min_order, max_order) | isnull("sort_key")
        existing = table.read(table.partitions_of(lines), in_range)
        hashes = lines.select("digest")
        if fits_broadcast(hashes):
            hash_matches = xxhash64(*batch.columns) == col("digest")
            existing = existing.join(broadcast(hashes), hash_matches, "left_semi")
        join_condition = [
            col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in batch.columns
        ]
        table.append(
            lines.alias("new").join(existing.alias("old"), join_condition, "left_anti"),
            batch_key,
        )

    return start_micro_batch_stream(
        sales, warehouse, "distinct_sales", apply_batch, interval
    )
