"""Read-only entry points that profile a directory of extracts or a loaded warehouse."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsmith.functions.text import match_key
from starsmith.operators.audit import describe_columns, measure_text
from starsmith.operators.sketches import heavy_keys
from starsmith.plans.silver import (
    DEFAULT_RUN_DATE,
    cleanse,
    latest_customer_records,
    read_silver,
)
from starsmith.profiling import links, values
from starsmith.profiling.drift import column_drift
from starsmith.profiling.findings import count_findings
from starsmith.sources.extracts import NEXT_CUSTOMERS, Source, read_bronze, read_extract
from starsmith.sources.schemas import MAX_TEXT_LENGTH
from starsmith.warehouse import Warehouse


def profile_sources(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Count occurrences of twelve known data issues and write affected rows to the audit layer."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return count_findings(warehouse, read_bronze(spark, source), run_date)


def preview_sales(spark: SparkSession, source: Source, rows: int = 200) -> DataFrame:
    """Return up to `rows` raw order lines, scanning only as much of the table as needed."""
    return read_bronze(spark, source).sales.limit(rows)


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report the null count, distinct count and value range of each raw column."""
    return values.profile_each(read_bronze(spark, source), describe_columns)


def profile_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Report each raw text column's maximum length and how many values exceed `MAX_TEXT_LENGTH`."""
    measure_lengths = partial(measure_text, width=MAX_TEXT_LENGTH)
    return values.profile_each(read_bronze(spark, source), measure_lengths)


def profile_value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sorted distinct values of each categorical column after cleansing."""
    return values.value_domains(read_silver(spark, source))


def profile_code_mappings(spark: SparkSession, source: Source) -> DataFrame:
    """Report the cleansed value for each raw gender and country, revealing gaps in the mappings."""
    return values.code_mappings(read_bronze(spark, source))


def profile_latest_raw_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest raw record for each customer id. Null ids form one group."""
    return latest_customer_records(read_bronze(spark, source).customers)


def profile_customer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column drift between the current and next customer extracts."""
    next_customers = read_extract(spark, data_dir, NEXT_CUSTOMERS)
    return column_drift(read_bronze(spark, data_dir).customers, next_customers)


def profile_repair_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's amount and price before and after repair."""
    return values.repair_preview(read_bronze(spark, source).sales)


def profile_gender_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often CRM and ERP genders agree, and which value the dimension uses."""
    return values.gender_conflicts(read_silver(spark, source))


def profile_unsold_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleansed product versions with no matching sales."""
    bronze = read_bronze(spark, source)
    return links.unsold_products(cleanse(bronze).products, bronze.sales)


def profile_sales_without_product(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw order lines with no match in the product table."""
    bronze = read_bronze(spark, source)
    return links.sales_without_product(bronze.sales, cleanse(bronze).products)


def profile_sales_without_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw order lines with no match in the customer table."""
    bronze = read_bronze(spark, source)
    return links.sales_without_customer(bronze.sales, cleanse(bronze).customers)


def profile_orphan_demographics(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return cleansed ERP demographics with no matching CRM customer."""
    silver = read_silver(spark, source, run_date)
    return links.erp_orphans(silver.demographics, silver.customers)


def profile_orphan_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleansed ERP locations with no matching CRM customer."""
    silver = read_silver(spark, source)
    return links.erp_orphans(silver.locations, silver.customers)


def profile_key_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with zero, one or multiple matches for each relationship between tables."""
    return links.key_coverage(read_silver(spark, source))


def approx_key_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of each key column in a single scan, without a large shuffle."""
    return values.key_cardinalities(read_bronze(spark, source))


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and product keys that each account for roughly 1% or more of order lines."""
    keys = {"sls_cust_id": col("sls_cust_id"), "sls_prd_key": match_key("sls_prd_key")}
    return heavy_keys(read_bronze(spark, source).sales, keys)
