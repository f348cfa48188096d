SELECT *, row_count = 0 AS passed
FROM (VALUES
    ('customer_id', (SELECT count(*) - count(DISTINCT cst_id) FROM silver_customers)),
    ('product_id', (SELECT count(*) FROM check_duplicate_ids WHERE table_name = 'crm_prd_info')),
    ('customer_key_spaces',
        (SELECT count(*) FROM check_untrimmed_text WHERE column_name = 'cst_key')),
    ('product_name_spaces',
        (SELECT count(*) FROM check_untrimmed_text WHERE column_name = 'prd_nm')),
    ('product_cost', (SELECT count(*) FROM check_product_cost WHERE fails_in_silver)),
    ('product_date_order', (SELECT count(*) FROM check_product_date_order)),
    ('sales_date_order', (SELECT count(*) FROM check_sales_date_order)),
    ('sales_consistency', (SELECT count(*) FROM check_sales_consistency)),
    ('due_date', (SELECT count(*) FROM check_raw_sales_dates WHERE column_name = 'sls_due_dt')),
    ('birthdate_range', (SELECT count(*) FROM check_birthdate_range WHERE fails_in_silver)),
    ('category_spaces', (
        SELECT count(*) FROM erp_px_cat_g1v2
        WHERE list_bool_or([regexp_matches(text, '^ | $') FOR text IN [cat, subcat, maintenance]])
    ))
) rules(check_name, row_count)
UNION ALL
SELECT check_name, count(column_name), NULL
FROM (VALUES
    ('marital_status', 'cst_marital_status'),
    ('product_line', 'prd_line'),
    ('gender', 'gen'),
    ('country', 'cntry'),
    ('maintenance', 'maintenance')
) domains(check_name, checked)
LEFT JOIN profile_value_domains ON column_name = checked
GROUP BY check_name
