SELECT table_name, customer_number, count(*) AS row_count, count(DISTINCT details) > 1 AS is_conflict
FROM (
    SELECT 'erp_cust_az12', upper(rtrim(cid, ' ')), [bdate::VARCHAR, gen] FROM silver_demographics
    UNION ALL
    SELECT 'erp_loc_a101', upper(rtrim(cid, ' ')), [cntry] FROM silver_locations
) erp(table_name, customer_number, details)
WHERE customer_number IS NOT NULL
GROUP BY table_name, customer_number
HAVING row_count > 1
