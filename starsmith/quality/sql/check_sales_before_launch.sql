SELECT
    product_number,
    launch_date,
    min(sls_order_dt) AS first_order_date,
    count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM silver_sales
JOIN (
    SELECT upper(rtrim(prd_key, ' ')) AS product_number, min(prd_start_dt) AS launch_date
    FROM silver_products
    GROUP BY product_number
) ON product_number = upper(rtrim(sls_prd_key, ' '))
WHERE sls_order_dt < launch_date
GROUP BY product_number, launch_date
