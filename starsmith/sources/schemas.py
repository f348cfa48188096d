"""Warehouse table names and schemas. Schemas are never inferred, and all columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

MAX_TEXT_LENGTH = 50
LOAD_TIME_COLUMN = "dwh_create_date"

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
DIMENSIONS = (DIM_CUSTOMERS, DIM_PRODUCTS)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Tables are listed in load order, and columns in CSV field order.
BRONZE = {
    CUSTOMERS: schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Persisted silver tables have an additional trailing column, `LOAD_TIME_COLUMN`.
SILVER = {
    **BRONZE,
    PRODUCTS: schema(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
}

GOLD = {
    DIM_CUSTOMERS: schema(
        customer_key=BIGINT,
        customer_id=BIGINT,
        customer_number=TEXT,
        firstname=TEXT,
        lastname=TEXT,
        country=TEXT,
        marital_status=TEXT,
        gender=TEXT,
        birth_date=DATE,
        create_date=DATE,
    ),
    DIM_PRODUCTS: schema(
        product_key=BIGINT,
        product_id=BIGINT,
        product_number=TEXT,
        product_name=TEXT,
        category_id=TEXT,
        category=TEXT,
        subcategory=TEXT,
        maintenance=TEXT,
        cost=INT,
        product_line=TEXT,
        start_date=DATE,
    ),
    FACT_SALES: schema(
        order_number=TEXT,
        product_key=BIGINT,
        customer_key=BIGINT,
        order_date=DATE,
        shipping_date=DATE,
        due_date=DATE,
        sales_amount=BIGINT,
        quantity=INT,
        price=BIGINT,
    ),
}

DELIVERY_LINES = schema(
    file_name=TEXT, line_no=BIGINT, source_table=TEXT, line_text=TEXT
)
REJECTED_LINES = schema(source_table=TEXT, file_name=TEXT, line_text=TEXT, reason=TEXT)
