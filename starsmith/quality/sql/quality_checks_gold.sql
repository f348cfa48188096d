SELECT *, row_count = 0 AS passed
FROM (VALUES
    (
        'customer_key_unique',
        (SELECT count(*) FROM dim_customers),
        (SELECT count(*) FROM check_dimension_keys WHERE column_name = 'customer_key')
    ),
    (
        'product_key_unique',
        (SELECT count(*) FROM dim_products),
        (SELECT count(*) FROM check_dimension_keys WHERE column_name = 'product_key')
    ),
    (
        'fact_integrity',
        (SELECT count(*) FROM fact_sales),
        (SELECT count(*) FROM check_fact_integrity)
    )
) rules(check_name, rows_checked, row_count)
