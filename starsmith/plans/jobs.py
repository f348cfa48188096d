"""Entry points that each compute one sales model table from the extracts in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsmith.plans.calendar import build_dim_dates
from starsmith.plans.costing import cost_at_order_date
from starsmith.plans.dictionary import describe_star
from starsmith.plans.gold import build_dim_customers, build_dim_products, read_star
from starsmith.plans.silver import DEFAULT_RUN_DATE, read_silver


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CRM record for each customer, with trimmed names and decoded labels."""
    return read_silver(spark, data_dir).customers


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with split keys, cost and line defaults, and derived end dates."""
    return read_silver(spark, data_dir).products


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with parsed dates and repaired amounts and prices."""
    return read_silver(spark, data_dir).sales


def silver_demographics(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return ERP customers with normalized ids and genders, and future birth dates set to null."""
    return read_silver(spark, data_dir, run_date).demographics


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP locations with normalized ids and country names."""
    return read_silver(spark, data_dir).locations


def dim_customers(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the customer dimension: CRM and ERP attributes with consecutive surrogate keys."""
    return build_dim_customers(read_silver(spark, data_dir, run_date))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current versions, categories and consecutive surrogate keys."""
    return build_dim_products(read_silver(spark, data_dir))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: every day of the years covered by sales, with week and month."""
    return build_dim_dates(read_silver(spark, data_dir).sales)


def fact_sales(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the sales fact table: all order lines with product and customer surrogate keys."""
    return read_star(spark, data_dir, run_date).fact_sales


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines costed with the product version in effect on the order date."""
    silver = read_silver(spark, data_dir)
    return cost_at_order_date(silver.sales, silver.products)


def data_dictionary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the data type, description, row count and null count of each star schema column."""
    return describe_star(read_star(spark, data_dir, run_date))
