"""Streams that incrementally update the sales fact and its aggregates from raw order lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, split
from pyspark.sql.streaming import StreamingQuery

from starsmith.frames import run_concurrently
from starsmith.functions.dates import month_start
from starsmith.functions.numbers import total
from starsmith.loads.totals import add_to_totals
from starsmith.plans.gold import build_fact_sales
from starsmith.plans.silver import cleanse_sales
from starsmith.quality.quarantine import with_fault_reasons
from starsmith.sources import schemas
from starsmith.sources.extracts import Layer
from starsmith.sources.schemas import BIGINT, DATE, TEXT, schema
from starsmith.storage.scratch import materialize
from starsmith.storage.table import IdempotencyKey, Table
from starsmith.streaming.batches import ExistingRowsPolicy, start_micro_batch_stream
from starsmith.warehouse import AUDIT, GOLD, Warehouse

DAILY_SALES_SCHEMA = schema(
    order_date=DATE, line_count=BIGINT, quantity=BIGINT, sales_amount=BIGINT
)
FAULT_COUNTS_SCHEMA = schema(order_month=DATE, reasons=TEXT, line_count=BIGINT)


def start_fact_stream(
    sales: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    other_rows: ExistingRowsPolicy = "refuse",
) -> StreamingQuery:
    """Cleanse incoming lines, look up their surrogate keys and append them to the sales fact.

    The dimensions are snapshotted at startup, so stop the stream while gold is being refreshed.
    """
    star = warehouse.read_star()
    fact = warehouse.gold(schemas.FACT_SALES)

    def apply_batch(batch: DataFrame, batch_key: IdempotencyKey) -> None:
        fact.append(
            build_fact_sales(batch, star.dim_customers, star.dim_products), batch_key
        )

    lines = cleanse_sales(sales)
    return start_micro_batch_stream(
        lines, warehouse, "fact_sales", apply_batch, interval, [fact], other_rows
    )


def get_daily_sales_table(warehouse: Warehouse) -> Table:
    """Return the table of streamed sales totals per order date."""
    return warehouse.table(GOLD, "daily_sales", DAILY_SALES_SCHEMA)


def start_daily_sales_stream(
    sales: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    other_rows: ExistingRowsPolicy = "refuse",
) -> StreamingQuery:
    """Incrementally aggregate line count, quantity and sales amount by order date.

    Each batch is added to the stored totals, which have one row per calendar day. There is no
    watermark: a single mistyped year would advance it and every valid line would be dropped.
    """
    table = get_daily_sales_table(warehouse)

    def apply_batch(batch: DataFrame, batch_key: IdempotencyKey) -> None:
        totals = batch.groupBy(col("sls_order_dt").alias("order_date")).agg(
            count("*").alias("line_count"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
        add_to_totals(table, totals, ["order_date"], batch_key)

    # Spark cannot prune columns through foreachBatch, so select the required ones up front.
    lines = cleanse_sales(sales).select("sls_order_dt", "sls_quantity", "sls_sales")
    return start_micro_batch_stream(
        lines, warehouse, "daily_sales", apply_batch, interval, [table], other_rows
    )


def start_fault_monitor(
    sales: DataFrame,
    silver: Layer,
    warehouse: Warehouse,
    interval: str | None = None,
    other_rows: ExistingRowsPolicy = "refuse",
) -> StreamingQuery:
    """Incrementally count lines by order month and combination of data quality faults.

    The customer and product lookups are snapshotted at startup.
    """
    table = _get_fault_counts_table(warehouse)
    customers, products = run_concurrently(
        warehouse.spark,
        lambda: materialize(silver.customers.select("cst_id")),
        lambda: materialize(silver.products.select("prd_key").distinct()),
    )

    def apply_batch(batch: DataFrame, batch_key: IdempotencyKey) -> None:
        counts = (
            with_fault_reasons(batch, customers, products)
            .groupBy(month_start("sls_order_dt").alias("order_month"), "reasons")
            .agg(count("*").alias("line_count"))
        )
        add_to_totals(table, counts, ["order_month", "reasons"], batch_key)

    lines = cleanse_sales(sales)
    return start_micro_batch_stream(
        lines, warehouse, "faults", apply_batch, interval, [table], other_rows
    )


def compute_fault_rates(warehouse: Warehouse) -> DataFrame:
    """Return the count and share of each month's lines affected by each observed fault."""
    monthly_line_count = F.sum("line_count").over(Window.partitionBy("order_month"))
    return (
        _get_fault_counts_table(warehouse)
        .read()
        .withColumn("month_lines", monthly_line_count)
        .where(col("reasons") != "")
        .withColumn("fault", explode(split("reasons", ",")))
        .groupBy("order_month", "fault")
        .agg(
            F.sum("line_count").alias("fault_count"),
            (F.sum("line_count") / F.max("month_lines")).alias("fault_rate"),
        )
    )


def _get_fault_counts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(AUDIT, "fault_counts", FAULT_COUNTS_SCHEMA)
