SELECT sls_ord_num, 'sls_due_dt' AS column_name, nullif(sls_due_dt, 0) AS raw_value
FROM crm_sales_details
WHERE sls_due_dt NOT BETWEEN 19000101 AND 20500101
UNION ALL
SELECT sls_ord_num, 'sls_order_dt', nullif(sls_order_dt, 0)
FROM crm_sales_details
WHERE sls_order_dt NOT BETWEEN 19000000 AND 20500000
