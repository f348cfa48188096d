SELECT
    table_name,
    raw_rows AS rows_read,
    count(fields) AS row_count,
    coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_count,
    coalesce(sum(len(list_filter(fields, lambda field: field = 'n/a'))), 0)::BIGINT AS na_count
FROM raw_row_counts
LEFT JOIN (
    SELECT 'crm_cust_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_categories
) silver(table_name, fields) USING (table_name)
GROUP BY table_name, raw_rows
