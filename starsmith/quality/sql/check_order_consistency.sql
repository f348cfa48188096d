SELECT
    sls_ord_num AS order_number,
    count(*) AS line_count,
    count(DISTINCT sls_cust_id) > 1 AS customers_differ,
    min(sls_order_dt) AS first_order_date,
    max(sls_order_dt) AS last_order_date
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING customers_differ OR count(DISTINCT sls_order_dt) > 1
