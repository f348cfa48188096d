"""Reporting jobs that run against a directory of extracts or a loaded warehouse.

Jobs that publish their report accept a `warehouse` and default to a temporary one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsmith.plans.gold import read_star
from starsmith.plans.silver import DEFAULT_RUN_DATE, read_silver
from starsmith.reports import customers, estimates, products, sales
from starsmith.sources.extracts import Source, read_bronze
from starsmith.warehouse import GOLD, Warehouse


def report_customers(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish `gold.report_customers`: who each customer is, and what and when they bought."""
    report_df = customers.customer_report(read_star(spark, source, run_date), run_date)
    return (warehouse or Warehouse.temporary(spark)).publish(
        GOLD, "report_customers", report_df
    )


def report_products(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish `gold.report_products` with the reach, sales and margin of each current product."""
    report_df = products.product_report(read_star(spark, source, run_date))
    return (warehouse or Warehouse.temporary(spark)).publish(
        GOLD, "report_products", report_df
    )


def report_sales_monthly(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish `gold.report_sales_monthly` with month-over-month and year-over-year trends."""
    report_df = sales.monthly_report(read_star(spark, source, run_date))
    return (warehouse or Warehouse.temporary(spark)).publish(
        GOLD, "report_sales_monthly", report_df
    )


def report_sales_cube(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate sales by year, country and category, with all subtotals and the grand total."""
    return sales.sales_cube(read_star(spark, source, run_date))


def report_sales_by_demographics(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate sales by gender, marital status and age band, including non-buyers."""
    return customers.sales_by_demographics(read_star(spark, source, run_date), run_date)


def top_products_by_category(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return products.top_products(read_star(spark, source, run_date))


def top_customers_by_country(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the ten highest-value customers per country and year."""
    return customers.top_customers(read_star(spark, source, run_date))


def product_yearly_performance(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each product's yearly sales with its prior-year and average sales."""
    return products.yearly_performance(read_star(spark, source, run_date))


def product_abc_classes(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Classify products as A, B or C by cumulative share of sales."""
    return products.abc_classes(read_star(spark, source, run_date))


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.bought_together(read_bronze(spark, source).sales)


def shipping_lead_times(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return typical and tail order-to-ship lead times in days, per country and year."""
    return sales.lead_times(read_star(spark, source, run_date))


def sales_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales with a 7-day moving average and rolling 30-day active customers."""
    return sales.daily_trend(read_silver(spark, source).sales)


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count, order count and value of the unshipped backlog for each day."""
    return sales.order_backlog(read_silver(spark, source).sales)


def sales_growth_bridge(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Break down each category's yearly sales change into volume, price, new and lost products."""
    return sales.growth_bridge(read_star(spark, source, run_date))


def customer_rfm_scores(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_silver(spark, source).sales, run_date)


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-purchase month."""
    return customers.cohort_retention(read_silver(spark, source).sales)


def customer_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's orders, with days since the previous order and cumulative spend."""
    return customers.order_history(read_silver(spark, source).sales)


def approx_buyers_by_period(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish monthly buyer sketches and use them to estimate buyers by month, quarter and year."""
    sketches_df = estimates.monthly_buyer_sketches(read_silver(spark, source).sales)
    published_df = (warehouse or Warehouse.temporary(spark)).publish(
        GOLD, "monthly_buyers", sketches_df
    )
    return estimates.buyers_by_period(published_df)


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate order value percentiles for each year."""
    return estimates.order_value_quantiles(read_silver(spark, source).sales)
