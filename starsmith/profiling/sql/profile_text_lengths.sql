SELECT
    table_name,
    name AS column_name,
    list_max([length(rtrim(text, ' ')) FOR text IN value])::INT AS max_length,
    len([text FOR text IN value IF length(rtrim(text, ' ')) > 50]) AS over_width_count
FROM (
    SELECT 'crm_cust_info' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(*)), [])
        FROM (SELECT cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr FROM crm_cust_info)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_prd_info' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(*)), [])
        FROM (SELECT prd_key, prd_nm, prd_line FROM crm_prd_info)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'crm_sales_details' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(*)), [])
        FROM (SELECT sls_ord_num, sls_prd_key FROM crm_sales_details)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_cust_az12' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(*)), [])
        FROM (SELECT cid, gen FROM erp_cust_az12)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_loc_a101' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(*)), [])
        FROM (SELECT cid, cntry FROM erp_loc_a101)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_px_cat_g1v2' AS table_name, * FROM (UNPIVOT (
        SELECT coalesce(list(COLUMNS(*)), [])
        FROM (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2)
    ) ON COLUMNS(*))
)
