SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS line_count,
    count(*) FILTER (occurrence > 1) AS surplus_lines,
    coalesce(sum(amount) FILTER (occurrence > 1), 0)::BIGINT AS surplus_amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
            sls_sales, sls_quantity, sls_price
    ) AS occurrence
    FROM sales_before_and_after
    WHERE NOT is_late
)
GROUP BY order_month
HAVING surplus_lines > 0
