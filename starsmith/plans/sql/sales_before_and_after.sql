SELECT
    *,
    CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS order_date,
    CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS shipping_date,
    CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
        THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS due_date,
    CASE
        WHEN sls_quantity IS NOT NULL AND sls_price IS NOT NULL
            THEN sls_quantity * abs(sls_price::BIGINT)
        WHEN sls_sales >= 0 THEN sls_sales
    END AS amount,
    CASE
        WHEN sls_price >= 0 THEN sls_price
        WHEN sls_quantity <> 0 THEN sls_sales::BIGINT // sls_quantity
    END AS price
FROM (
    SELECT *, false AS is_late FROM crm_sales_details
    UNION ALL
    SELECT *, true FROM crm_sales_details_late
)
