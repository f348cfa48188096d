WITH
lines AS (SELECT * FROM silver_sales WHERE sls_ship_dt >= sls_order_dt),
days AS (SELECT DISTINCT unnest([sls_order_dt, sls_ship_dt]) AS backlog_date FROM lines)
SELECT
    backlog_date,
    count(*) FILTER (sls_order_dt = backlog_date) AS ordered_lines,
    count(*) FILTER (sls_ship_dt = backlog_date) AS shipped_lines,
    count(*) FILTER (sls_ship_dt > backlog_date) AS open_lines,
    count(DISTINCT sls_ord_num) FILTER (sls_ship_dt > backlog_date) AS open_orders,
    coalesce(sum(sls_sales) FILTER (sls_ship_dt > backlog_date), 0)::BIGINT AS open_amount
FROM days
JOIN lines ON backlog_date BETWEEN sls_order_dt AND sls_ship_dt
GROUP BY backlog_date
