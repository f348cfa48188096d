SELECT
    sls_sales,
    sls_quantity,
    sls_price,
    (adds_up AND least(sls_sales, sls_quantity, sls_price) = 0) IS TRUE AS zero_only
FROM (SELECT *, sls_sales = sls_quantity::HUGEINT * sls_price AS adds_up FROM silver_sales)
WHERE (adds_up AND least(sls_sales, sls_quantity, sls_price) > 0) IS NOT TRUE
GROUP BY ALL
ORDER BY ALL NULLS FIRST
