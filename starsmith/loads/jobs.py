"""Entry points that load a warehouse from the extracts in a data directory.

Each job returns its result as read back from storage, using a temporary warehouse if none is given.
Merge jobs bootstrap a missing target table from the directory's initial extract.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, count_distinct, lit

from starsmith.analytics import run_analytics
from starsmith.frames import union_all
from starsmith.functions.text import NOT_AVAILABLE
from starsmith.loads import incremental
from starsmith.loads.bronze import import_bronze, refresh_bronze
from starsmith.loads.gold import export_wide, refresh_gold
from starsmith.loads.refresh import import_warehouse, refresh_warehouse
from starsmith.loads.silver import refresh_silver, stamp, start_of
from starsmith.loads.steps import LoadError
from starsmith.loads.totals import monthly_totals, monthly_totals_table
from starsmith.operators.audit import count_fields_equal_to, count_null_fields
from starsmith.operators.versions import diff_snapshots
from starsmith.plans.gold import read_star
from starsmith.plans.silver import (
    DEFAULT_RUN_DATE,
    cleanse_customers,
    cleanse_sales,
    read_silver,
)
from starsmith.sources import delivery, schemas
from starsmith.sources.extracts import (
    DELIVERY,
    LATE_SALES,
    NEXT_CUSTOMERS,
    read_bronze,
    read_extract,
)
from starsmith.storage.table import Table
from starsmith.warehouse import Warehouse

# Analytics default to a future as-of date so that reports show projected ages.
OUTLOOK_DATE = date(2030, 6, 30)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run a full refresh from the CSV delivery; return facts with selected dimension attributes."""
    warehouse = warehouse or Warehouse.temporary(spark)
    refresh_warehouse(
        warehouse, read_extract(spark, data_dir, DELIVERY), start_of(run_date)
    )
    return warehouse.read_star().sales_with(
        customer=["customer_id", "country", "gender"],
        product=["product_number", "category"],
    )


def analytics_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = OUTLOOK_DATE,
) -> DataFrame:
    """Load the CSV delivery, then publish the standard reports from the stored star schema only."""
    warehouse = warehouse or Warehouse.temporary(spark)
    refresh_warehouse(
        warehouse, read_extract(spark, data_dir, DELIVERY), start_of(run_date)
    )
    return run_analytics(spark, warehouse.root, run_date, prefix=warehouse.prefix)


def load_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run a full refresh from typed extracts; return each table's status and row count.

    Durations vary between runs and are recorded in `audit.load_log`.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    report = import_warehouse(
        warehouse, read_bronze(spark, data_dir), start_of(run_date)
    )
    return report.to_frame(spark).select("layer", "table_name", "status", "row_count")


def load_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh bronze from the CSV delivery; return row, null and reject counts per table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    refresh_bronze(warehouse, read_extract(spark, data_dir, DELIVERY))
    bronze = warehouse.read_bronze()
    table_counts = union_all(
        _summarize_table(bronze[name], name, null_count=count_null_fields(bronze[name]))
        for name in schemas.BRONZE
    )
    reject_counts = (
        warehouse.rejected_lines.read()
        .groupBy(col("source_table").alias("table_name"))
        .agg(count("*").alias("rejected_count"))
    )
    return table_counts.join(reject_counts, "table_name", "left").fillna(0)


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh only the bronze sales table from the CSV delivery and return its typed rows."""
    warehouse = warehouse or Warehouse.temporary(spark)
    refresh_bronze(
        warehouse, read_extract(spark, data_dir, DELIVERY), tables=[schemas.SALES]
    )
    return warehouse.bronze(schemas.SALES).read()


def ingest_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the CSV delivery without loading it; quarantine and return the invalid lines."""
    quarantine = (warehouse or Warehouse.temporary(spark)).rejected_lines
    validated = delivery.validate_lines(read_extract(spark, data_dir, DELIVERY))
    quarantine.replace(delivery.rejected_lines(validated))
    return quarantine.read()


def load_stop_and_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    max_rejects: int = 10,
) -> DataFrame:
    """Load the CSV delivery with a reject limit, retry without it, and report on both attempts.

    This exercises failure recovery: bronze is seeded from the typed extracts, and the result
    shows that an aborted load leaves the failed table and all subsequent tables unchanged.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    import_bronze(warehouse, read_bronze(spark, data_dir))
    lines = read_extract(spark, data_dir, DELIVERY)
    delivery_id = f"{data_dir}/{DELIVERY}"
    try:
        first_report = refresh_bronze(warehouse, lines, max_rejects, delivery_id)
    except LoadError as error:
        first_report = error.report
    tables_before_retry = {
        name: warehouse.bronze(name).read() for name in schemas.BRONZE
    }
    retry_report = refresh_bronze(warehouse, lines, delivery_id=delivery_id)
    return union_all(
        tables_before_retry[first_outcome.table_name].agg(
            lit(first_outcome.table_name).alias("table_name"),
            lit(first_outcome.status).alias("first_status"),
            count("*").alias("rows_after_stop"),
            lit(retry_outcome.row_count).cast("bigint").alias("rows_after_restart"),
        )
        for first_outcome, retry_outcome in zip(
            first_report.outcomes, retry_report.outcomes
        )
    )


def load_silver(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh silver; return each table's input row count and output row, null and n/a counts."""
    warehouse = warehouse or Warehouse.temporary(spark)
    bronze = read_bronze(spark, data_dir)
    refresh_silver(warehouse, bronze, start_of(run_date))

    def summarize(name: str) -> DataFrame:
        df = warehouse.silver(name).read()
        na_count = count_fields_equal_to(df, NOT_AVAILABLE)
        return _summarize_table(
            df, name, null_count=count_null_fields(df), na_count=na_count
        )

    input_counts = union_all(
        _summarize_table(bronze[name], name) for name in schemas.BRONZE
    )
    return input_counts.withColumnRenamed("row_count", "rows_read").join(
        union_all(map(summarize, schemas.SILVER)), "table_name"
    )


def silver_categories(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Refresh only the silver categories table and return it."""
    warehouse = warehouse or Warehouse.temporary(spark)
    bronze = read_bronze(spark, data_dir)
    refresh_silver(warehouse, bronze, start_of(run_date), [schemas.CATEGORIES])
    return warehouse.read_silver().categories


def load_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the star schema; return row, distinct key and null counts per catalog table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    refresh_gold(warehouse, read_silver(spark, data_dir, run_date))

    def summarize(name: str) -> DataFrame:
        df = spark.table(warehouse.gold(name).full_name)
        key_counts = {
            f"{key}s": (
                count_distinct(key) if key in df.columns else lit(None).cast("bigint")
            )
            for key in ("customer_key", "product_key")
        }
        return _summarize_table(
            df, name, **key_counts, null_count=count_null_fields(df)
        )

    return union_all(map(summarize, schemas.GOLD)).withColumnRenamed(
        "table_name", "object_name"
    )


def export_sales_wide(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by order year and return it."""
    return export_wide(
        warehouse or Warehouse.temporary(spark), read_star(spark, data_dir)
    ).read()


def refresh_customers_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Overwrite the silver customers with the next day's extract; return the catalog table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    table = _stored_silver(warehouse, data_dir, schemas.CUSTOMERS, run_date)
    next_day = start_of(run_date + timedelta(days=1))
    table.replace(stamp(_read_next_customers(spark, data_dir), next_day))
    return spark.table(table.full_name)


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers added, changed or removed between two consecutive cleansed snapshots."""
    old_snapshot = read_silver(spark, data_dir).customers
    return diff_snapshots(old_snapshot, _read_next_customers(spark, data_dir), "cst_id")


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Upsert the next customer extract into silver without deleting any customers."""
    warehouse = warehouse or Warehouse.temporary(spark)
    _stored_silver(warehouse, data_dir, schemas.CUSTOMERS, run_date)
    incremental.merge_customers(
        warehouse, _read_next_customers(spark, data_dir), start_of(run_date)
    )
    return warehouse.read_silver().customers


def customer_keys_stable(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign stable surrogate keys across two consecutive extracts; flag new and current IDs."""
    warehouse = warehouse or Warehouse.temporary(spark)
    old_extract = read_bronze(spark, data_dir).customers
    new_extract = read_extract(spark, data_dir, NEXT_CUSTOMERS)
    incremental.extend_customer_keys(warehouse, old_extract)
    key_map = incremental.extend_customer_keys(warehouse, new_extract)
    tagged_ids = old_extract.select("cst_id", lit(False)).union(
        new_extract.select("cst_id", lit(True))
    )
    flags = (
        tagged_ids.toDF("customer_id", "in_next")
        .groupBy("customer_id")
        .agg(
            bool_and("in_next").alias("is_new"), bool_or("in_next").alias("is_current")
        )
    )
    return key_map.join(flags, "customer_id", "left").fillna(False)


def resolve_late_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Add the next extract's new customers to the dimension and backfill keys on their sales."""
    warehouse = warehouse or Warehouse.temporary(spark)
    silver = read_silver(spark, data_dir, run_date)
    if not warehouse.gold(schemas.FACT_SALES).exists():
        refresh_gold(warehouse, silver)
    elif warehouse.silver(schemas.SALES).exists():
        silver = silver.with_table(schemas.SALES, warehouse.read_silver().sales)
    next_silver = silver.with_table(
        schemas.CUSTOMERS, _read_next_customers(spark, data_dir)
    )
    incremental.add_late_customers(warehouse, next_silver)
    return warehouse.read_star().sales_with(
        customer=["customer_id", "customer_number", "gender"]
    )


def merge_late_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Idempotently merge late and corrected orders into silver sales; return the full table."""
    warehouse = warehouse or Warehouse.temporary(spark)
    _stored_silver(warehouse, data_dir, schemas.SALES, run_date)
    late_sales = read_extract(spark, data_dir, LATE_SALES)
    incremental.apply_late_sales(warehouse, late_sales, start_of(run_date))
    return warehouse.read_silver().sales


def merge_late_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Merge late and corrected orders into the fact table without rebuilding the star schema."""
    warehouse = warehouse or Warehouse.temporary(spark)
    fact_table = warehouse.gold(schemas.FACT_SALES)
    late_sales = read_extract(spark, data_dir, LATE_SALES)
    if not fact_table.exists():
        refresh_gold(warehouse, read_silver(spark, data_dir, run_date))
    incremental.merge_facts(
        warehouse, cleanse_sales(late_sales), incremental.content_receipt(late_sales)
    )
    return fact_table.read()


def restate_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Create the monthly totals if missing, apply late orders and return the restated months."""
    warehouse = warehouse or Warehouse.temporary(spark)
    sales = _stored_silver(warehouse, data_dir, schemas.SALES, run_date)
    totals = monthly_totals_table(warehouse)
    late_sales = read_extract(spark, data_dir, LATE_SALES)
    if not totals.exists():
        totals.replace(monthly_totals(sales.read()))
    idempotency_key = incremental.apply_late_sales(
        warehouse, late_sales, start_of(run_date)
    )
    return incremental.restated_months(warehouse, idempotency_key)


def _read_next_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_customers(read_extract(spark, data_dir, NEXT_CUSTOMERS))


def _stored_silver(
    warehouse: Warehouse, data_dir: str, name: str, run_date: date
) -> Table:
    table = warehouse.silver(name)
    if not table.exists():
        cleansed = read_silver(warehouse.spark, data_dir, run_date)[name]
        table.replace(stamp(cleansed, start_of(run_date)))
    return table


def _summarize_table(rows: DataFrame, name: str, **metrics: Column) -> DataFrame:
    return rows.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        *[metric.alias(column) for column, metric in metrics.items()],
    )
