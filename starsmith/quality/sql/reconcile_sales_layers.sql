SELECT
    raw.order_month, line_count, fact_count, repaired_count,
    bronze_amount, silver_amount, gold_amount
FROM (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS line_count,
        count(*) FILTER (amount IS DISTINCT FROM sls_sales OR price IS DISTINCT FROM sls_price)
            AS repaired_count,
        coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
        coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM sales_before_and_after
    WHERE NOT is_late
    GROUP BY order_month
) raw
JOIN (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS fact_count,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM fact_sales
    GROUP BY order_month
) gold ON gold.order_month IS NOT DISTINCT FROM raw.order_month
