SELECT
    *,
    list_filter([
        if(sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL, 'missing_date', NULL),
        if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
        if(sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price,
            NULL, 'amount'),
        if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'no_customer'),
        if(upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products),
            NULL, 'no_product')
    ], lambda fault: fault IS NOT NULL) AS faults
FROM silver_sales
