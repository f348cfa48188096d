SELECT
    *,
    row_number() OVER history AS order_seq,
    (order_date - lag(order_date) OVER history)::INT AS days_since_previous,
    (sum(order_amount) OVER history)::BIGINT AS running_amount
FROM (
    SELECT
        sls_cust_id AS customer_id,
        sls_ord_num AS order_number,
        min(sls_order_dt) AS order_date,
        coalesce(sum(sls_sales), 0)::BIGINT AS order_amount
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY sls_cust_id, sls_ord_num
)
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_number)
