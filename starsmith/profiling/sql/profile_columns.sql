SELECT table_name, name AS column_name, value.*
FROM (
    SELECT 'crm_cust_info' AS table_name, * FROM (UNPIVOT (
        SELECT {
            row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR
        } FROM crm_cust_info
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, * FROM (UNPIVOT (
        SELECT {
            row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR
        } FROM crm_prd_info
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, * FROM (UNPIVOT (
        SELECT {
            row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR
        } FROM crm_sales_details
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, * FROM (UNPIVOT (
        SELECT {
            row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR
        } FROM erp_cust_az12
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_loc_a101' AS table_name, * FROM (UNPIVOT (
        SELECT {
            row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR
        } FROM erp_loc_a101
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, * FROM (UNPIVOT (
        SELECT {
            row_count: count(*), null_count: count(*) - count(COLUMNS(*)),
            distinct_count: count(DISTINCT COLUMNS(*)),
            min_value: min(COLUMNS(*))::VARCHAR, max_value: max(COLUMNS(*))::VARCHAR
        } FROM erp_px_cat_g1v2
    ) ON COLUMNS(*))
)
