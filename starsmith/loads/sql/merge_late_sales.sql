SELECT s.*
FROM silver_sales s
ANTI JOIN crm_sales_details_late l
    ON upper(rtrim(l.sls_ord_num, ' ')) = upper(rtrim(s.sls_ord_num, ' '))
UNION ALL
SELECT * EXCLUDE (is_late) FROM cleansed_deliveries WHERE is_late
