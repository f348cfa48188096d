SELECT *
FROM silver_products
WHERE upper(rtrim(prd_key, ' ')) NOT IN (SELECT upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details)
