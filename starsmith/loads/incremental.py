"""Incremental loads that merge late-arriving data into existing tables without a full reload.

Each write is committed atomically with its idempotency key. A failed merge leaves the previous
rows readable, and rerunning a merge is a no-op.
"""

from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from starsmith.functions.numbers import zero_if_null, total
from starsmith.functions.text import match_key
from starsmith.loads.silver import stamp
from starsmith.loads.totals import add_to_totals, monthly_totals, monthly_totals_table
from starsmith.operators.joins import enrich, presence
from starsmith.operators.ordering import with_row_numbers
from starsmith.operators.versions import latest_per_key
from starsmith.plans.gold import build_dim_customers, build_fact_sales
from starsmith.plans.silver import cleanse_sales
from starsmith.sources.extracts import Layer
from starsmith.sources.schemas import (
    BIGINT,
    CUSTOMERS,
    DATE,
    DIM_CUSTOMERS,
    FACT_SALES,
    SALES,
    TEXT,
    schema,
)
from starsmith.storage.scratch import materialize
from starsmith.storage.table import IdempotencyKey, Table
from starsmith.warehouse import AUDIT, GOLD, Warehouse

CUSTOMER_KEYS_SCHEMA = schema(customer_id=BIGINT, customer_key=BIGINT)
MONTHLY_CHANGES_SCHEMA = schema(
    change=TEXT, order_month=DATE, line_count=BIGINT, sales_amount=BIGINT
)
# Idempotency source for the fact table's high-water mark: the highest customer key backfilled.
OFFERED_KEYS = "customer keys"


def content_receipt(delivery: DataFrame) -> IdempotencyKey:
    """Build an idempotency key from an order-independent checksum, for a delivery with no ID."""
    row_hash = xxhash64(to_json(struct(*delivery.columns))).cast("decimal(38, 0)")
    row_count, checksum = delivery.agg(count("*"), F.sum(row_hash)).first()
    return IdempotencyKey(f"rows:{row_count}:{checksum}")


def merge_customers(
    warehouse: Warehouse, customers: DataFrame, loaded_at: datetime
) -> None:
    """Upsert cleansed customers into silver without deleting any or overwriting newer records."""
    table = warehouse.silver(CUSTOMERS)
    affected_partitions = table.partitions_of(customers)
    existing = table.read(affected_partitions).withColumn("_incoming", lit(False))
    incoming = stamp(customers, loaded_at).withColumn("_incoming", lit(True))
    merged = latest_per_key(
        existing.unionByName(incoming),
        ["cst_id"],
        "cst_create_date",
        [desc("_incoming")],
    )
    table.update(merged.drop("_incoming"), affected_partitions)


def extend_customer_keys(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Assign surrogate keys to IDs missing from `gold.customer_keys` and return the full mapping.

    The mapping is append-only, so keys are never changed or reused.
    """
    table = warehouse.table(GOLD, "customer_keys", CUSTOMER_KEYS_SCHEMA)
    key_map = table.read()
    customer_ids = (
        customers.select(col("cst_id").alias("customer_id")).dropna().distinct()
    )
    new_ids = customer_ids.join(key_map, "customer_id", "left_anti")
    (max_key,) = key_map.agg(zero_if_null(F.max("customer_key"))).first()
    table.append(
        with_row_numbers(new_ids, ["customer_id"], "customer_key", first=max_key + 1)
    )
    return table.read()


def add_late_customers(warehouse: Warehouse, silver: Layer) -> None:
    """Append late-arriving customers to the dimension and backfill their keys in the fact table.

    Existing dimension rows and keys never change. The dimension is written first so readers never
    see an orphaned foreign key. Only order-year partitions with rows to backfill are rewritten.
    """
    dim_table = warehouse.gold(DIM_CUSTOMERS)
    fact_table = warehouse.gold(FACT_SALES)
    published = dim_table.read()
    max_key = published.count()
    if OFFERED_KEYS not in fact_table.state().receipts:
        fact_table.acknowledge(IdempotencyKey(OFFERED_KEYS, max_key))
    missing = silver.customers.join(
        published, col("cst_id") == col("customer_id"), "left_anti"
    )
    late_silver = silver.with_table(CUSTOMERS, materialize(missing))
    if not late_silver.customers.isEmpty():
        dim_table.append(build_dim_customers(late_silver, first_key=max_key + 1))

    star = warehouse.read_star()
    idempotency_key = IdempotencyKey(OFFERED_KEYS, star.dim_customers.count())
    if fact_table.confirm(idempotency_key):
        return
    is_new = col("customer_key") > fact_table.state().receipts[OFFERED_KEYS]
    new_customers = materialize(star.dim_customers.where(is_new))
    customer_lookup = presence(
        new_customers, col("sls_cust_id"), col("customer_id"), "_waits"
    )
    late_sales = materialize(
        enrich(silver.sales, customer_lookup).where("_waits").drop("_waits")
    )
    unresolved_facts = build_fact_sales(
        late_sales, new_customers.limit(0), star.dim_products
    )
    resolved_facts = materialize(
        build_fact_sales(late_sales, new_customers, star.dim_products)
    )
    affected_partitions = fact_table.partitions_of(resolved_facts)
    existing = fact_table.read(affected_partitions)
    has_key = isnotnull("customer_key")
    updated = existing.where(~has_key).exceptAll(unresolved_facts).union(resolved_facts)
    fact_table.update(
        updated, affected_partitions, idempotency_key, kept=existing.where(has_key)
    )


def apply_late_sales(
    warehouse: Warehouse,
    delivery: DataFrame,
    loaded_at: datetime,
    delivery_id: str | None = None,
) -> IdempotencyKey:
    """Upsert complete raw orders into silver, replacing all lines with the same order number.

    The fact table and monthly totals are also updated if they exist. Silver is written last, so a
    failure at any point can be recovered by reapplying the delivery. Returns the delivery's
    idempotency key, which can be passed to `restated_months`.
    """
    table = warehouse.silver(SALES)
    idempotency_key = (
        IdempotencyKey(f"delivery:{delivery_id}")
        if delivery_id
        else content_receipt(delivery)
    )
    if table.confirm(idempotency_key):
        return idempotency_key
    late_sales = cleanse_sales(delivery)
    if not table.exists():
        table.replace(table.read())
    replaced = materialize(
        _read_replaced_lines(table, late_sales, "sls_ord_num").select(
            "sls_order_dt", "sls_sales"
        )
    )
    deltas = _record_changes(warehouse, replaced, late_sales, idempotency_key)
    if monthly_totals_table(warehouse).exists():
        add_to_totals(
            monthly_totals_table(warehouse), deltas, ["order_month"], idempotency_key
        )
    if warehouse.gold(FACT_SALES).exists():
        merge_facts(warehouse, late_sales, idempotency_key)
    _replace_orders(
        table, "sls_ord_num", replaced, stamp(late_sales, loaded_at), idempotency_key
    )
    return idempotency_key


def merge_facts(
    warehouse: Warehouse, late_sales: DataFrame, idempotency_key: IdempotencyKey
) -> None:
    """Upsert complete cleansed orders into the fact table, using the published dimension keys."""
    table = warehouse.gold(FACT_SALES)
    if table.confirm(idempotency_key):
        return
    star = warehouse.read_star()
    late_facts = materialize(
        build_fact_sales(late_sales, star.dim_customers, star.dim_products)
    )
    replaced = _read_replaced_lines(table, late_facts, "order_number").select(
        "order_date"
    )
    _replace_orders(table, "order_number", replaced, late_facts, idempotency_key)


def restated_months(warehouse: Warehouse, idempotency_key: IdempotencyKey) -> DataFrame:
    """Return the before and after totals for each month changed by an applied delivery.

    The totals are reconstructed from `gold.monthly_sales` and the deltas recorded per delivery,
    so later deliveries do not affect the result.
    """
    applied = list(warehouse.silver(SALES).state().receipts)
    change_id, *later_ids = [
        _change_id(warehouse, source)
        for source in applied[applied.index(idempotency_key.source) :]
    ]
    deltas = (
        _changes_table(warehouse)
        .read()
        .where(col("change").isin(change_id, *later_ids))
    )
    combined = (
        monthly_totals_table(warehouse)
        .read()
        .unionByName(deltas, allowMissingColumns=True)
    )

    before_sign = when(isnull("change"), 1).otherwise(-1)
    after_sign = when(col("change") == change_id, 0).otherwise(before_sign)
    measures = [
        total(sign * col(column)).alias(f"{measure}_{suffix}")
        for measure, column in (("lines", "line_count"), ("amount", "sales_amount"))
        for suffix, sign in (("before", before_sign), ("after", after_sign))
    ]
    restated = combined.groupBy("order_month").agg(*measures)
    return restated.where(
        "lines_before != lines_after OR amount_before != amount_after"
    )


def _changes_table(warehouse: Warehouse) -> Table:
    return warehouse.table(AUDIT, "monthly_changes", MONTHLY_CHANGES_SCHEMA)


def _change_id(warehouse: Warehouse, source: str) -> str:
    """Build an ID from a delivery and the prior silver state, since both determine its deltas."""
    state = warehouse.silver(SALES).state()
    prior_sources = takewhile(
        lambda applied_source: applied_source != source, state.receipts
    )
    return IdempotencyKey("|".join([state.folder, *prior_sources, source])).marker


def _record_changes(
    warehouse: Warehouse,
    replaced: DataFrame,
    late_sales: DataFrame,
    idempotency_key: IdempotencyKey,
) -> DataFrame:
    """Idempotently append the delivery's monthly deltas to the audit table and return them."""
    deltas = monthly_totals(late_sales).union(monthly_totals(replaced, sign=-1))
    change_id = _change_id(warehouse, idempotency_key.source)
    _changes_table(warehouse).append(
        deltas.withColumn("change", lit(change_id)), IdempotencyKey(change_id)
    )
    return deltas


def _replace_orders(
    table: Table,
    order_col: str,
    replaced: DataFrame,
    incoming: DataFrame,
    idempotency_key: IdempotencyKey,
) -> None:
    """Replace orders, rewriting only the partitions with `replaced` or `incoming` lines."""
    affected_partitions = table.partitions_of(
        replaced.union(incoming.select(replaced.columns))
    )
    unchanged = _flag_resent_lines(
        table.read(affected_partitions), incoming, order_col
    ).where(isnull("_resent"))
    table.update(
        unchanged.drop("_resent").unionByName(incoming),
        affected_partitions,
        idempotency_key,
    )


def _read_replaced_lines(
    table: Table, incoming: DataFrame, order_col: str
) -> DataFrame:
    """Read the existing lines whose order number appears in `incoming`.

    Order numbers increase over time and the files are sorted by them, so Parquet min/max
    statistics skip nearly all data outside the delivery's range.
    """
    min_key, max_key = incoming.agg(
        F.min(match_key(order_col)), F.max(match_key(order_col))
    ).first()
    in_range = table.read(where=col("sort_key").between(min_key, max_key))
    return _flag_resent_lines(in_range, incoming, order_col).where("_resent")


def _flag_resent_lines(
    existing: DataFrame, incoming: DataFrame, order_col: str
) -> DataFrame:
    join_key = match_key(order_col)
    return enrich(existing, presence(incoming, join_key, join_key, "_resent"))
