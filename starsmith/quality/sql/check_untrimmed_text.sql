SELECT *
FROM (
    SELECT 'cst_key' AS column_name, cst_key AS field_value FROM silver_customers
    UNION ALL SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
)
WHERE regexp_matches(field_value, '^ | $')
