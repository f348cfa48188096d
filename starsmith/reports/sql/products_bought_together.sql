WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (
        SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product
        FROM crm_sales_details
        WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    )
)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS pair_orders,
    a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT sls_ord_num) FROM contents) / (a.orders * b.orders) AS lift
FROM contents a
JOIN contents b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING pair_orders >= 3
