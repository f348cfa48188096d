SELECT
    sls_ord_num,
    upper(rtrim(sls_prd_key, ' ')) AS product_number,
    sls_order_dt,
    sls_quantity,
    sls_price,
    quantile_disc(sls_price, 0.5) OVER peers AS usual_price,
    count(*) OVER peers AS line_count
FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price > 0
WINDOW peers AS (PARTITION BY product_number, year(sls_order_dt))
QUALIFY line_count >= 5 AND (sls_price > 2 * usual_price OR 2 * sls_price < usual_price)
