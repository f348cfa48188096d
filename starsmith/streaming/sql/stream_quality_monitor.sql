SELECT order_month, fault, count(*) AS fault_count, count(*) / month_lines AS fault_rate
FROM (
    SELECT
        date_trunc('month', sls_order_dt)::DATE AS order_month,
        count(*) OVER (PARTITION BY order_month) AS month_lines,
        unnest(faults) AS fault
    FROM sales_faults
)
GROUP BY order_month, fault, month_lines
