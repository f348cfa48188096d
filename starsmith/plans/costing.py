"""Point-in-time costing of order lines. The star schema only holds current product versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from starsmith.functions.numbers import line_total
from starsmith.functions.text import match_key
from starsmith.operators.joins import Lookup
from starsmith.operators.versions import join_as_of


def cost_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per silver order line, with product version and margin as of the order date.

    Excluding versions superseded on their start date, a product's silver versions have no gaps from
    its first start date onward. The most recently started version is therefore always valid.
    """
    valid_versions = products.where(
        col("prd_end_dt").isNull() | (col("prd_end_dt") >= col("prd_start_dt"))
    )
    version_lookup = Lookup(
        valid_versions,
        match_key("sls_prd_key"),
        match_key("prd_key"),
        ["prd_id", "prd_start_dt", "prd_cost"],
    )
    sales_with_cost = join_as_of(
        sales.select(
            "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
        ),
        col("sls_order_dt"),
        version_lookup,
        start="prd_start_dt",
        prefer=[desc_nulls_last("prd_id"), desc("prd_cost")],
    )
    line_cost = line_total(col("sls_quantity"), col("prd_cost"))
    return sales_with_cost.withColumn("margin", col("sls_sales") - line_cost)
