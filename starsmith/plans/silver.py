"""Cleansing rules that transform bronze tables into silver tables.

Each table's columns are computed in one `select`, so every rule reads raw values only.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from starsmith.functions.dates import int_to_date, null_if_after
from starsmith.functions.numbers import zero_if_null, repair_amount, repair_price
from starsmith.functions.text import (
    decode,
    match_key,
    replace_separator,
    split_composite_key,
    strip_prefix,
    normalize_spellings,
)
from starsmith.operators.versions import latest_per_key, with_validity_end
from starsmith.sources import schemas
from starsmith.sources.extracts import Layer, Source, StoredLayers, read_bronze
from starsmith.storage.scratch import materialize

# Used when a job is given no run date. Rules never read the system clock, so runs are reproducible.
DEFAULT_RUN_DATE = date(2025, 1, 1)

# Canonical warehouse labels mapped to their source system values.
MARITAL_STATUSES = {"Single": ["S"], "Married": ["M"]}
CRM_GENDERS = {"Female": ["F"], "Male": ["M"]}
ERP_GENDERS = {"Female": ["F", "Female"], "Male": ["M", "Male"]}
PRODUCT_LINES = {
    "Mountain": ["M"],
    "Road": ["R"],
    "Touring": ["T"],
    "Other Sales": ["S"],
}
COUNTRIES = {
    "United States": ["US", "USA", "United States"],
    "Germany": ["DE", "Germany"],
}

# Source system key formats.
CATEGORY_CODE_LENGTH = 5
ERP_CUSTOMER_PREFIX = "NAS"

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def latest_customer_records(customers: DataFrame) -> DataFrame:
    """Return the latest raw record per customer id, breaking ties deterministically by raw value."""
    tiebreak = [
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
    ]
    return latest_per_key(customers, ["cst_id"], "cst_create_date", tiebreak)


def cleanse_customers(customers: DataFrame) -> DataFrame:
    """Keep the latest record per non-null customer id, trim names and map codes to labels."""
    return latest_customer_records(customers.dropna(subset=["cst_id"])).select(
        "cst_id",
        "cst_key",
        trim("cst_firstname").alias("cst_firstname"),
        trim("cst_lastname").alias("cst_lastname"),
        decode(col("cst_marital_status"), MARITAL_STATUSES).alias("cst_marital_status"),
        decode(col("cst_gndr"), CRM_GENDERS).alias("cst_gndr"),
        "cst_create_date",
    )


def cleanse_products(products: DataFrame) -> DataFrame:
    """Split composite product keys, fill null costs, decode product lines and derive end dates.

    Source end dates are unreliable, so each version ends the day before the next one starts.
    """
    category_code, product_number = split_composite_key(
        col("prd_key"), CATEGORY_CODE_LENGTH
    )
    versions = with_validity_end(
        products,
        entity=match_key("prd_key"),
        start="prd_start_dt",
        tiebreak=["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line"],
        end="prd_end_dt",
    )
    return versions.select(
        "prd_id",
        replace_separator(category_code, "-", "_").alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        zero_if_null("prd_cost").alias("prd_cost"),
        decode(col("prd_line"), PRODUCT_LINES).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )


def repaired_amount_and_price() -> tuple[Column, Column]:
    """Return expressions for the repaired amount and price of a raw order line.

    The repairs are independent, so the results can still be inconsistent; the checks report this.
    """
    raw_measures = col("sls_sales"), col("sls_quantity"), col("sls_price")
    return repair_amount(*raw_measures), repair_price(*raw_measures)


def cleanse_sales(sales: DataFrame) -> DataFrame:
    """Parse the integer dates and repair the amount and price of each order line."""
    amount, price = repaired_amount_and_price()
    return sales.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        *[int_to_date(col(name)).alias(name) for name in SALES_DATES],
        amount.alias("sls_sales"),
        "sls_quantity",
        price.alias("sls_price"),
    )


def cleanse_demographics(demographics: DataFrame, run_date: date) -> DataFrame:
    """Strip the ERP customer id prefix, set future birth dates to null and normalize gender."""
    return demographics.select(
        strip_prefix(col("cid"), ERP_CUSTOMER_PREFIX).alias("cid"),
        null_if_after(col("bdate"), run_date).alias("bdate"),
        decode(col("gen"), ERP_GENDERS).alias("gen"),
    )


def cleanse_locations(locations: DataFrame) -> DataFrame:
    """Remove hyphens from ERP customer ids and normalize country names."""
    return locations.select(
        replace_separator(col("cid"), "-").alias("cid"),
        normalize_spellings(col("cntry"), COUNTRIES).alias("cntry"),
    )


def cleanse_categories(categories: DataFrame) -> DataFrame:
    """Select the silver category columns, leaving their values unchanged."""
    return categories.select(schemas.SILVER[schemas.CATEGORIES].names)


def cleanse(bronze: Layer, run_date: date = DEFAULT_RUN_DATE) -> Layer:
    """Return a silver layer that lazily cleanses each of the six bronze tables."""
    rules = {
        schemas.CUSTOMERS: cleanse_customers,
        schemas.PRODUCTS: cleanse_products,
        schemas.SALES: cleanse_sales,
        schemas.DEMOGRAPHICS: lambda df: cleanse_demographics(df, run_date),
        schemas.LOCATIONS: cleanse_locations,
        schemas.CATEGORIES: cleanse_categories,
    }
    return Layer(lambda name: rules[name](bronze[name]), is_stored=False)


def with_materialized_customers(silver: Layer) -> Layer:
    """Return the layer with customers materialized, so jobs that reuse them deduplicate once."""
    if silver.is_stored:
        return silver
    return silver.with_table(schemas.CUSTOMERS, materialize(silver.customers))


def read_silver(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> Layer:
    """Read a warehouse's stored silver layer, or build one from extracts as of `run_date`."""
    if isinstance(source, StoredLayers):
        return source.read_silver()
    return cleanse(read_bronze(spark, source), run_date)
