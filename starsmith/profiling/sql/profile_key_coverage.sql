WITH
children(link_name, key) AS (
    SELECT 'sales_product', upper(rtrim(sls_prd_key, ' ')) FROM silver_sales
    UNION ALL SELECT 'sales_customer', sls_cust_id::VARCHAR FROM silver_sales
    UNION ALL SELECT 'customer_demographics', upper(rtrim(cst_key, ' ')) FROM silver_customers
    UNION ALL SELECT 'customer_location', upper(rtrim(cst_key, ' ')) FROM silver_customers
    UNION ALL SELECT 'product_category', upper(rtrim(cat_id, ' ')) FROM silver_products
),
parents(link_name, key) AS (
    SELECT 'sales_product', upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'sales_customer', cst_id::VARCHAR FROM silver_customers
    UNION ALL SELECT 'customer_demographics', upper(rtrim(cid, ' ')) FROM silver_demographics
    UNION ALL SELECT 'customer_location', upper(rtrim(cid, ' ')) FROM silver_locations
    UNION ALL SELECT 'product_category', upper(rtrim(id, ' ')) FROM silver_categories
),
matched AS (
    SELECT *, true AS is_child
    FROM children
    LEFT JOIN (SELECT *, count(*) AS partners FROM parents GROUP BY ALL) USING (link_name, key)
),
unused AS (
    SELECT link_name, count(*) AS unused_rows
    FROM parents ANTI JOIN children USING (link_name, key)
    GROUP BY link_name
)
SELECT
    link_name,
    count(is_child) FILTER (key IS NULL) AS null_rows,
    count(key) FILTER (partners IS NULL) AS orphan_rows,
    count(key) FILTER (partners = 1) AS single_rows,
    count(key) FILTER (partners > 1) AS multiple_rows,
    coalesce(max(unused_rows), 0) AS unused_parent_rows
FROM (VALUES
    ('sales_product'), ('sales_customer'), ('customer_demographics'), ('customer_location'),
    ('product_category')
) links(link_name)
LEFT JOIN matched USING (link_name)
LEFT JOIN unused USING (link_name)
GROUP BY link_name
