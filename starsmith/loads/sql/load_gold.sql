SELECT
    'dim_customers' AS object_name,
    count(*) AS row_count,
    count(DISTINCT customer_key) AS customer_keys,
    NULL::BIGINT AS product_keys,
    coalesce(sum(10 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT AS null_count
FROM dim_customers
UNION ALL
SELECT
    'dim_products', count(*), NULL, count(DISTINCT product_key),
    coalesce(sum(11 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT
FROM dim_products
UNION ALL
SELECT
    'fact_sales', count(*), count(DISTINCT customer_key), count(DISTINCT product_key),
    coalesce(sum(9 - list_count([UNPACK(COLUMNS(*)::VARCHAR)])), 0)::BIGINT
FROM fact_sales
