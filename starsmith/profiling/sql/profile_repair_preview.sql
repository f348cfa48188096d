SELECT
    s.sls_sales AS sls_sales_old,
    s.sls_price AS sls_price_old,
    amount AS sls_sales,
    sls_quantity,
    price AS sls_price
FROM sales_before_and_after s
WHERE NOT is_late
