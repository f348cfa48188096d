SELECT 'cst_marital_status' AS column_name, cst_marital_status AS field_value FROM silver_customers
UNION SELECT 'prd_line', prd_line FROM silver_products
UNION SELECT 'gen', gen FROM silver_demographics
UNION SELECT 'cntry', cntry FROM silver_locations
UNION SELECT 'id', id FROM erp_px_cat_g1v2
UNION SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
ORDER BY ALL NULLS FIRST
