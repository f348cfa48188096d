SELECT
    fact.*,
    customer.* RENAME (customer_key AS dim_customer_key),
    product.* RENAME (product_key AS dim_product_key)
FROM fact_sales fact
LEFT JOIN dim_customers customer ON customer.customer_key = fact.customer_key
LEFT JOIN dim_products product ON product.product_key = fact.product_key
WHERE customer.customer_key IS NULL OR product.product_key IS NULL
