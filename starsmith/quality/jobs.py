"""Data quality jobs that run against a directory of extracts or a loaded warehouse.

Jobs that persist their results accept a `warehouse` and default to a temporary one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsmith.plans.gold import read_star
from starsmith.plans.silver import (
    DEFAULT_RUN_DATE,
    read_silver,
    with_materialized_customers,
)
from starsmith.quality import checks, orders, suites
from starsmith.quality.quarantine import split_sales, with_fault_reasons
from starsmith.quality.reconcile import reconcile_sales
from starsmith.sources.extracts import Source, read_bronze
from starsmith.warehouse import AUDIT, Warehouse


def quality_checks_silver(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the 16 silver checks, publish to the audit layer and return one result per check."""
    warehouse = warehouse or Warehouse.temporary(spark)
    silver = with_materialized_customers(read_silver(spark, source, run_date))
    results_df = suites.check_silver(
        warehouse, read_bronze(spark, source), silver, run_date
    )
    return warehouse.publish(AUDIT, suites.SILVER_VERDICTS, results_df)


def quality_checks_gold(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the three gold checks, publish to the audit layer and return one result per check."""
    warehouse = warehouse or Warehouse.temporary(spark)
    results_df = suites.check_gold(warehouse, read_star(spark, source, run_date))
    return warehouse.publish(AUDIT, suites.GOLD_VERDICTS, results_df)


def check_duplicate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate or null customer and product IDs in the raw data."""
    return checks.find_duplicate_raw_ids(read_bronze(spark, source))


def check_untrimmed_text(spark: SparkSession, source: Source) -> DataFrame:
    """Find keys, codes and names with leading or trailing spaces."""
    return checks.find_untrimmed_text(
        read_bronze(spark, source), read_silver(spark, source)
    )


def check_product_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or negative raw product costs and flag those still invalid after cleansing."""
    return checks.find_invalid_costs(read_bronze(spark, source).products)


def check_product_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleansed product versions whose end date precedes their start date."""
    return checks.find_invalid_version_ranges(read_silver(spark, source).products)


def check_raw_sales_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find raw order and due dates outside the plausible yyyymmdd range."""
    return checks.find_out_of_range_raw_dates(
        read_bronze(spark, source).sales, *checks.RAW_DATE_RANGES
    )


def check_sales_date_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find cleansed order lines whose ship or due date precedes the order date."""
    return checks.find_invalid_sales_date_order(read_silver(spark, source).sales)


def check_sales_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Return sorted amount, quantity and price combinations still inconsistent after cleansing."""
    return checks.find_inconsistent_amounts(read_silver(spark, source).sales).orderBy(
        *checks.SALES_MEASURE_COLUMNS
    )


def check_order_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose lines have conflicting customers or dates, which reports double-count."""
    return orders.contradictory_orders(read_silver(spark, source).sales)


def check_repeated_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count of exact duplicate order lines per month and the sales amount they add."""
    return orders.surplus_copies(read_bronze(spark, source).sales)


def check_sales_before_launch(spark: SparkSession, source: Source) -> DataFrame:
    """Find products ordered before their first version's start date, when no cost applied yet."""
    silver = read_silver(spark, source)
    return orders.sales_before_launch(silver.sales, silver.products)


def check_price_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find order lines priced above twice or below half the product's typical price that year."""
    return orders.price_outliers(read_silver(spark, source).sales)


def check_birthdate_range(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find out-of-range raw birth dates and flag those that remain after cleansing."""
    return checks.find_out_of_range_birth_dates(
        read_bronze(spark, source).demographics, run_date
    )


def check_erp_repeats(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ERP customers, which cause duplicate customer and sales rows in gold."""
    return checks.find_duplicate_erp_customers(read_silver(spark, source))


def check_dimension_keys(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find duplicate dimension keys, which cause fan-out when joined to sales."""
    return checks.find_duplicate_dimension_keys(read_star(spark, source, run_date))


def check_fact_integrity(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find fact rows missing a customer or product, along with any dimension row that matches."""
    return checks.find_unmatched_facts(read_star(spark, source, run_date))


def reconcile_sales_layers(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare monthly sales row counts and amounts across bronze, silver and gold."""
    raw_sales_df = read_bronze(spark, source).sales
    star = read_star(spark, source, run_date)
    return reconcile_sales(raw_sales_df, star.fact_sales)


def quarantine_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid and invalid order lines separately and return the invalid ones with reasons."""
    silver = read_silver(spark, source)
    validated_df = with_fault_reasons(silver.sales, silver.customers, silver.products)
    _, quarantine = split_sales(warehouse or Warehouse.temporary(spark), validated_df)
    return quarantine.read()
