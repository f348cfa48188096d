"""Entry points that stream an extract from a data folder until all available files are processed.

Each returns the table it maintains. Given the same `warehouse` again, it resumes from its
checkpoint and processes only new files; without one it starts from scratch in a temporary
warehouse. The folder holds the whole extract, so rows from a full load are replaced to avoid
duplicates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsmith.loads.gold import gold_phase
from starsmith.loads.steps import run_load
from starsmith.plans.silver import DEFAULT_RUN_DATE, read_silver
from starsmith.sources.extracts import DELIVERY, stream_extract
from starsmith.sources.schemas import CUSTOMERS, DIMENSIONS, FACT_SALES, SALES
from starsmith.streaming import ingest, sales
from starsmith.warehouse import GOLD, Warehouse


def stream_bronze_files(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest CSV lines into bronze exactly once and return the line counts per file."""
    warehouse = warehouse or Warehouse.temporary(spark)
    lines = stream_extract(spark, data_dir, DELIVERY)
    ingest.start_bronze_stream(
        lines, warehouse, other_rows="replace"
    ).awaitTermination()
    return ingest.read_file_log(warehouse)


def stream_silver_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the silver customers from CRM records that may arrive out of order."""
    warehouse = warehouse or Warehouse.temporary(spark)
    records = stream_extract(spark, data_dir, CUSTOMERS)
    ingest.start_customer_stream(records, warehouse).awaitTermination()
    ingest.upsert_pending_customers(warehouse)
    return warehouse.read_silver().customers


def stream_distinct_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate raw order lines across all batches."""
    warehouse = warehouse or Warehouse.temporary(spark)
    lines = stream_extract(spark, data_dir, SALES)
    ingest.start_distinct_sales_stream(lines, warehouse).awaitTermination()
    return ingest.get_distinct_sales_table(warehouse).read()


def stream_fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Append incoming order lines to the sales fact, building the dimensions first if missing."""
    warehouse = warehouse or Warehouse.temporary(spark)
    if not all(warehouse.gold(name).exists() for name in DIMENSIONS):
        warehouse.create(GOLD)
        silver = read_silver(spark, data_dir, run_date)
        run_load(warehouse, gold_phase(warehouse, silver, DIMENSIONS))
    lines = stream_extract(spark, data_dir, SALES)
    sales.start_fact_stream(lines, warehouse, other_rows="replace").awaitTermination()
    return warehouse.gold(FACT_SALES).read()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally aggregate sales by order date, including late-arriving lines."""
    warehouse = warehouse or Warehouse.temporary(spark)
    lines = stream_extract(spark, data_dir, SALES)
    sales.start_daily_sales_stream(
        lines, warehouse, other_rows="replace"
    ).awaitTermination()
    return sales.get_daily_sales_table(warehouse).read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track data quality fault rates of incoming order lines by month and fault type."""
    warehouse = warehouse or Warehouse.temporary(spark)
    lines = stream_extract(spark, data_dir, SALES)
    silver = read_silver(spark, data_dir)
    sales.start_fault_monitor(
        lines, silver, warehouse, other_rows="replace"
    ).awaitTermination()
    return sales.compute_fault_rates(warehouse)
