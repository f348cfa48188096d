"""Gold-layer star schema: customer and product dimensions and the sales fact table.

Surrogate keys are consecutive row numbers and are not stable across builds, so the fact table is
always built together with the dimensions it references.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from starsmith.frames import run_concurrently
from starsmith.functions.text import match_key, coalesce_known
from starsmith.operators.joins import Lookup, enrich
from starsmith.operators.ordering import with_row_numbers
from starsmith.operators.orphans import ForeignKey, flag_orphans
from starsmith.plans.silver import DEFAULT_RUN_DATE, read_silver
from starsmith.sources.extracts import Layer, Source, StoredLayers
from starsmith.storage.scratch import materialize


def erp_lookup(erp_table: DataFrame, *columns: Column | str) -> Lookup:
    """Build a lookup from CRM customers to an ERP table, which may have duplicate join keys."""
    return Lookup(
        erp_table, match_key("cst_key"), match_key("cid"), columns, repeats=True
    )


def build_dim_customers(silver: Layer, first_key: int = 1) -> DataFrame:
    """Build the customer dimension from CRM customers and their ERP birth date, gender and country.

    Duplicate ERP records produce multiple rows, which `find_duplicate_dimension_keys` reports.
    """
    customers = enrich(
        silver.customers,
        erp_lookup(silver.demographics, "bdate", "gen"),
        erp_lookup(silver.locations, "cntry"),
        costly=not silver.is_stored,
    ).select(
        col("cst_id").alias("customer_id"),
        col("cst_key").alias("customer_number"),
        col("cst_firstname").alias("firstname"),
        col("cst_lastname").alias("lastname"),
        col("cntry").alias("country"),
        col("cst_marital_status").alias("marital_status"),
        coalesce_known(col("cst_gndr"), col("gen")).alias("gender"),
        col("bdate").alias("birth_date"),
        col("cst_create_date").alias("create_date"),
    )
    order_by = ["customer_id", "country", "gender", "birth_date"]
    return with_row_numbers(customers, order_by, "customer_key", first_key)


def build_dim_products(silver: Layer) -> DataFrame:
    """Build the product dimension from current versions and categories, numbered by start date."""
    category_lookup = Lookup(
        silver.categories,
        match_key("cat_id"),
        match_key("id"),
        ["cat", "subcat", "maintenance"],
    )
    products = (
        enrich(
            current_versions(silver.products),
            category_lookup,
            costly=not silver.is_stored,
        )
        .select(
            col("prd_id").alias("product_id"),
            col("prd_key").alias("product_number"),
            col("prd_nm").alias("product_name"),
            col("cat_id").alias("category_id"),
            col("cat").alias("category"),
            col("subcat").alias("subcategory"),
            "maintenance",
            col("prd_cost").alias("cost"),
            col("prd_line").alias("product_line"),
            col("prd_start_dt").alias("start_date"),
        )
        .distinct()
    )
    order_by = ["start_date", match_key("product_number"), *products.columns]
    return with_row_numbers(products, order_by, "product_key")


def current_versions(products: DataFrame) -> DataFrame:
    """Return the silver product versions that have no end date."""
    return products.where(col("prd_end_dt").isNull())


def key_lookups(
    dim_customers: DataFrame,
    dim_products: DataFrame,
    customer: Sequence[str] = (),
    product: Sequence[str] = (),
) -> list[Lookup]:
    """Build surrogate key lookups for order lines, widest last to avoid shuffling its columns."""
    product_lookup = Lookup(
        dim_products,
        match_key("sls_prd_key"),
        match_key("product_number"),
        ["product_key", *product],
        repeats=True,
    )
    customer_lookup = Lookup(
        dim_customers,
        col("sls_cust_id"),
        col("customer_id"),
        ["customer_key", *customer],
        repeats=True,
    )
    return sorted(
        [product_lookup, customer_lookup], key=lambda lookup: len(lookup.columns)
    )


def build_fact_sales(
    sales: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    customer: Sequence[str] = (),
    product: Sequence[str] = (),
    hashed: bool = False,
) -> DataFrame:
    """Add surrogate keys and the given `customer` and `product` attributes to silver order lines.

    All lines are kept: an unmatched customer or product gets a null key. The current product
    version is used regardless of order date. `hashed` is passed to `enrich` and suits full loads.
    """
    lookups = key_lookups(dim_customers, dim_products, customer, product)
    return enrich(sales, *lookups, hashed=hashed).select(
        col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        col("sls_order_dt").alias("order_date"),
        col("sls_ship_dt").alias("shipping_date"),
        col("sls_due_dt").alias("due_date"),
        col("sls_sales").alias("sales_amount"),
        col("sls_quantity").alias("quantity"),
        col("sls_price").alias("price"),
        *customer,
        *product,
    )


class Star:
    """A sales fact table and the two dimensions it references."""

    def __init__(
        self, dim_customers: DataFrame, dim_products: DataFrame, fact_sales: DataFrame
    ):
        self.dim_customers = dim_customers
        self.dim_products = dim_products
        self.fact_sales = fact_sales

    def sales_with(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Return all fact rows enriched with the given customer and product attributes."""
        return enrich(self.fact_sales, *self.lookups(customer, product))

    def lookups(self, customer: Sequence[str], product: Sequence[str]) -> list[Lookup]:
        """Return the dimension lookups that `sales_with` uses for the given attributes."""
        dimensions = [
            (self.dim_customers, col("customer_key"), customer),
            (self.dim_products, col("product_key"), product),
        ]
        return [
            Lookup(table, key, key, columns)
            for table, key, columns in dimensions
            if columns
        ]

    def unlinked_facts(self) -> DataFrame:
        """Return fact rows whose customer or product key is null or missing from its dimension."""
        customer_key = col("customer_key")
        product_key = col("product_key")
        flagged = flag_orphans(
            self.fact_sales,
            no_customer=ForeignKey(customer_key, self.dim_customers, customer_key),
            no_product=ForeignKey(product_key, self.dim_products, product_key),
        )
        return flagged.where("no_customer OR no_product").select(
            self.fact_sales.columns
        )

    def audit_facts(self) -> tuple[int, DataFrame]:
        """Return the total fact row count and the unmatched rows from `unlinked_facts`."""
        return self.fact_sales.count(), self.unlinked_facts()


class DerivedStar(Star):
    """A star schema whose surrogate keys are assigned once and whose fact table is computed lazily.

    Attributes are fetched in the surrogate key lookups to avoid joining each dimension twice.
    """

    def __init__(self, silver: Layer):
        self.dim_customers, self.dim_products, self._sales = run_concurrently(
            silver.customers.sparkSession,
            lambda: build_dim_customers(silver),
            lambda: build_dim_products(silver),
            lambda: silver.sales,
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.sales_with()

    def sales_with(
        self, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        return build_fact_sales(
            self._sales, self.dim_customers, self.dim_products, customer, product
        )

    def lookups(self, customer: Sequence[str], product: Sequence[str]) -> list[Lookup]:
        return key_lookups(self.dim_customers, self.dim_products, customer, product)

    def unlinked_facts(self) -> DataFrame:
        """Return fact rows with a null key. Non-null keys come from the dimensions, so all match."""
        return self.fact_sales.where(_has_null_key())

    def audit_facts(self) -> tuple[int, DataFrame]:
        """Count all fact rows and materialize only the unmatched ones in a single pass."""
        observation = Observation()
        facts = self.fact_sales.observe(observation, count(lit(1)).alias("facts"))
        unmatched_facts = materialize(facts.where(_has_null_key()))
        return observation.get["facts"], unmatched_facts


def read_star(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> Star:
    """Read a warehouse's published star schema, or build one from extracts as of `run_date`."""
    if isinstance(source, StoredLayers):
        return source.read_star()
    return DerivedStar(read_silver(spark, source, run_date))


def _has_null_key() -> Column:
    return isnull("customer_key") | isnull("product_key")
