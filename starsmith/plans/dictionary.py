"""Data dictionary for the star schema. The descriptions also appear in `DESCRIBE` output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct

from starsmith.frames import union_all
from starsmith.operators.audit import aggregate_to_rows
from starsmith.plans.gold import Star
from starsmith.sources.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

COLUMN_DESCRIPTIONS = {
    DIM_CUSTOMERS: {
        "customer_key": "Row number in order of customer id; holds until the next refresh",
        "customer_id": "The CRM's id; repeats if the ERP lists the customer more than once",
        "customer_number": "The number by which CRM and ERP are linked, as the CRM spells it",
        "firstname": "From the newest CRM record, without surrounding spaces",
        "lastname": "From the newest CRM record, without surrounding spaces",
        "country": "From the ERP; n/a if it is blank there, null if the ERP lacks the customer",
        "marital_status": "Single, Married or n/a",
        "gender": "Female, Male or n/a; the ERP is asked only if the CRM does not know",
        "birth_date": "From the ERP; null if unknown or after the run date",
        "create_date": "When the newest CRM record was made",
    },
    DIM_PRODUCTS: {
        "product_key": "Row number in order of start date; holds until the next refresh",
        "product_id": "The CRM's id of the current version",
        "product_number": "The number that order lines name; may occur in two categories",
        "product_name": "As the CRM has it",
        "category_id": "The category code at the head of the CRM's product key",
        "category": "From the ERP's list; null if the code is not in it",
        "subcategory": "From the ERP's list; null if the code is not in it",
        "maintenance": "The ERP's flag for subcategories that need servicing",
        "cost": "Unit cost of the current version in whole units; 0 if the CRM has none",
        "product_line": "Mountain, Road, Touring, Other Sales or n/a",
        "start_date": "The first day of the current version",
    },
    FACT_SALES: {
        "order_number": "Shared by the lines of one order",
        "product_key": "Points to dim_products; null if the product is unknown",
        "customer_key": "Points to dim_customers; null if the customer is unknown",
        "order_date": "Null if the source's number is no calendar date",
        "shipping_date": "Null if the source's number is no calendar date",
        "due_date": "When payment is due; null if the source's number is no calendar date",
        "sales_amount": "Quantity times price in whole units, or the source's amount without them",
        "quantity": "Units, as the source has them",
        "price": "Unit price; the source's amount per unit if its price is missing or negative",
    },
}


def describe_star(star: Star) -> DataFrame:
    """Return the data type, description, row count and null count of each star schema column."""
    tables = {
        DIM_CUSTOMERS: star.dim_customers,
        DIM_PRODUCTS: star.dim_products,
        FACT_SALES: star.fact_sales,
    }

    def describe_table(table: str) -> DataFrame:
        entries = [
            struct(
                lit(table).alias("table_name"),
                lit(column).alias("column_name"),
                lit(data_type).alias("data_type"),
                lit(COLUMN_DESCRIPTIONS[table][column]).alias("meaning"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
            )
            for column, data_type in tables[table].dtypes
        ]
        return aggregate_to_rows(tables[table], entries)

    return union_all(map(describe_table, tables))
