"""Warehouse data-quality checks. Each returns its violations, so an empty result is a pass."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, nullifzero, when

from starsmith.frames import union_all
from starsmith.functions.numbers import is_valid_amount
from starsmith.functions.text import is_untrimmed, match_key
from starsmith.operators.audit import (
    unpivot_columns,
    find_duplicate_keys,
    find_untrimmed_fields,
    filter_any,
)
from starsmith.operators.joins import Lookup, enrich_selective
from starsmith.plans.gold import Star
from starsmith.sources import schemas
from starsmith.sources.extracts import Layer

# Plausibility bounds: the earliest birth date and the range of each raw yyyymmdd integer column.
MIN_BIRTH_DATE = date(1924, 1, 1)
RAW_DATE_RANGES = {
    "sls_order_dt": (19000000, 20500000),
    "sls_due_dt": (19000101, 20500101),
}

CATEGORY_TEXT_COLUMNS = ("cat", "subcat", "maintenance")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


def find_duplicate_raw_ids(bronze: Layer) -> DataFrame:
    """Return duplicate or null customer and product ids in the raw tables."""
    return union_all(
        find_duplicate_keys(bronze[table], key).select(
            lit(table).alias("table_name"), col(key).alias("id"), "duplicate_count"
        )
        for table, key in [(schemas.CUSTOMERS, "cst_id"), (schemas.PRODUCTS, "prd_id")]
    )


def find_untrimmed_text(bronze: Layer, silver: Layer) -> DataFrame:
    """Return keys, codes and names with leading or trailing spaces."""
    return union_all(
        [
            find_untrimmed_fields(silver.customers, "cst_key"),
            find_untrimmed_fields(bronze.customers, "cst_marital_status"),
            find_untrimmed_fields(bronze.products, "prd_nm"),
            find_untrimmed_fields(bronze.categories, *CATEGORY_TEXT_COLUMNS),
        ]
    )


def find_untrimmed_categories(categories: DataFrame) -> DataFrame:
    """Return category rows with leading or trailing spaces in a name or flag."""
    return filter_any(
        categories, *[is_untrimmed(col(name)) for name in CATEGORY_TEXT_COLUMNS]
    )


def find_invalid_costs(products: DataFrame) -> DataFrame:
    """Return product versions with a null or negative cost. Cleansing only fixes null costs."""
    cost = col("prd_cost")
    return filter_any(products, cost.isNull(), cost < 0).select(
        "prd_id", "prd_key", cost, cost.isNotNull().alias("fails_in_silver")
    )


def find_invalid_version_ranges(products: DataFrame) -> DataFrame:
    """Return cleansed product versions that end before they start, e.g. due to tied start dates."""
    return products.where(col("prd_end_dt") < col("prd_start_dt"))


def find_out_of_range_raw_dates(sales: DataFrame, *columns: str) -> DataFrame:
    """Return one row per out-of-range raw date. The missing-date sentinel 0 is reported as null."""
    out_of_range = {
        name: ~col(name).between(*RAW_DATE_RANGES[name]) for name in columns
    }
    violations = filter_any(sales, *out_of_range.values()).select(
        "sls_ord_num",
        *[when(out_of_range[name], col(name)).alias(name) for name in columns],
    )
    return (
        violations.unpivot("sls_ord_num", list(columns), "column_name", "raw_value")
        .dropna(subset=["raw_value"])
        .withColumn("raw_value", nullifzero("raw_value"))
    )


def has_invalid_date_order() -> Column:
    """Return whether a cleansed order line's ship or due date precedes its order date."""
    return col("sls_order_dt") > least("sls_ship_dt", "sls_due_dt")


def find_invalid_sales_date_order(sales: DataFrame) -> DataFrame:
    """Return cleansed order lines whose ship or due date precedes the order date."""
    return sales.where(has_invalid_date_order())


def find_inconsistent_amounts(sales: DataFrame) -> DataFrame:
    """Return the distinct amount, quantity and price combinations that remain invalid after repair.

    `zero_only` flags those that are arithmetically consistent but contain a zero, e.g. a free gift.
    """
    measures = [col(name) for name in SALES_MEASURE_COLUMNS]
    return (
        sales.select(*measures)
        .where(~is_valid_amount(*measures))
        .distinct()
        .withColumn("zero_only", is_valid_amount(*measures, minimum=0))
    )


def find_out_of_range_birth_dates(demographics: DataFrame, run_date: date) -> DataFrame:
    """Return birth dates that are too early or in the future. Cleansing only nulls future dates."""
    too_early = col("bdate") < lit(MIN_BIRTH_DATE)
    return (
        filter_any(demographics, too_early, col("bdate") > lit(run_date))
        .select("bdate", too_early.alias("fails_in_silver"))
        .distinct()
    )


def find_duplicate_erp_customers(silver: Layer) -> DataFrame:
    """Return duplicate customer numbers in each ERP table, flagging those with conflicting rows."""

    def find_duplicates(table: str) -> DataFrame:
        attribute_cols = [name for name in schemas.SILVER[table].names if name != "cid"]
        return (
            silver[table]
            .groupBy(match_key("cid").alias("customer_number"), *attribute_cols)
            .count()
            .groupBy(lit(table).alias("table_name"), "customer_number")
            .agg(
                F.sum("count").alias("row_count"), (count("*") > 1).alias("is_conflict")
            )
            .where("customer_number IS NOT NULL AND row_count > 1")
        )

    return union_all(map(find_duplicates, [schemas.DEMOGRAPHICS, schemas.LOCATIONS]))


def find_duplicate_dimension_keys(star: Star) -> DataFrame:
    """Return duplicate surrogate and natural dimension keys, which cause sales joins to fan out."""
    customers = star.dim_customers.select(
        col("customer_key").cast("string"), col("customer_id").cast("string")
    )
    products = star.dim_products.select(
        col("product_key").cast("string"),
        match_key("product_number").alias("product_number"),
    )
    return (
        union_all(
            unpivot_columns(df, df.columns, "key_value") for df in (customers, products)
        )
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("duplicate_count"))
        .where(col("duplicate_count") > 1)
    )


def find_unmatched_facts(
    star: Star, unmatched_facts: DataFrame | None = None
) -> DataFrame:
    """Return fact rows missing a customer or product, with all columns of any matched dimension."""

    def build_lookup(dimension: DataFrame, key: str) -> Lookup:
        renamed = dimension.withColumnRenamed(key, f"dim_{key}")
        return Lookup(renamed, col(key), col(f"dim_{key}"), renamed.columns)

    return enrich_selective(
        star.unlinked_facts() if unmatched_facts is None else unmatched_facts,
        build_lookup(star.dim_customers, "customer_key"),
        build_lookup(star.dim_products, "product_key"),
    )
