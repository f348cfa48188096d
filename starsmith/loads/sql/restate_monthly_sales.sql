SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) FILTER (NOT merged) AS lines_before,
    count(*) FILTER (merged) AS lines_after,
    coalesce(sum(sls_sales) FILTER (NOT merged), 0)::BIGINT AS amount_before,
    coalesce(sum(sls_sales) FILTER (merged), 0)::BIGINT AS amount_after
FROM (SELECT *, false AS merged FROM silver_sales UNION ALL SELECT *, true FROM merge_late_sales)
GROUP BY order_month
HAVING lines_before <> lines_after OR amount_before <> amount_after
