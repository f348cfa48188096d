WITH
arrived AS (
    SELECT cst_id, cst_key, cntry, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate
    FROM next_silver_customers
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE cst_id NOT IN (SELECT customer_id FROM dim_customers)
),
extended AS (
    SELECT customer_key, customer_id, customer_number, gender FROM dim_customers
    UNION ALL
    SELECT
        (SELECT count(*) FROM dim_customers)
            + row_number() OVER (ORDER BY cst_id, cntry NULLS FIRST, gender, bdate NULLS FIRST),
        cst_id, cst_key, gender
    FROM arrived
)
SELECT
    sls_ord_num AS order_number, product_key, customer_key,
    sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date,
    sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
    customer_id, customer_number, gender
FROM silver_sales
LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN extended ON customer_id = sls_cust_id
