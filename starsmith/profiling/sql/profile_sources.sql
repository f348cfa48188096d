SELECT 'repeated_product_ids' AS finding, count(*) AS row_count
    FROM check_duplicate_ids WHERE table_name = 'crm_prd_info'
UNION ALL SELECT 'marital_status_spaces', count(*)
    FROM check_untrimmed_text WHERE column_name = 'cst_marital_status'
UNION ALL SELECT 'product_name_spaces', count(*)
    FROM check_untrimmed_text WHERE column_name = 'prd_nm'
UNION ALL SELECT 'product_cost', count(*) FROM check_product_cost
UNION ALL SELECT 'order_date', count(*) FROM check_raw_sales_dates WHERE column_name = 'sls_order_dt'
UNION ALL SELECT 'sales_mismatch', count(*) FROM check_sales_consistency WHERE NOT zero_only
UNION ALL SELECT 'birthdate_range', count(*) FROM check_birthdate_range
UNION ALL SELECT 'unsold_products', count(*) FROM profile_unsold_products
UNION ALL SELECT 'sales_without_product', count(*) FROM profile_sales_without_product
UNION ALL SELECT 'sales_without_customer', count(*) FROM profile_sales_without_customer
UNION ALL SELECT 'orphan_demographics', count(*) FROM profile_orphan_demographics
UNION ALL SELECT 'orphan_locations', count(*) FROM profile_orphan_locations
