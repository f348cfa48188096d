SELECT
    order_date,
    sales_amount,
    sum(sales_amount) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) / 7
        AS avg_amount_7d,
    (
        SELECT count(DISTINCT sls_cust_id)
        FROM silver_sales
        WHERE sls_order_dt BETWEEN order_date - 29 AND order_date
    ) AS buyers_30d
FROM stream_daily_sales
WHERE order_date IS NOT NULL
